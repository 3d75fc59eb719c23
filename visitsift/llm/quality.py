"""Quality rules based on how far a document's character and word distributions diverge from those of its language.

Two histograms are compared with the language's reference by Jensen-Shannon distance. The character class histogram
detects excessive upper case, markup and symbols; the common word histogram detects keyword lists and other non-prose
text. Short samples deviate from any reference by chance, so each check requires a minimum length, and its threshold
allows for the divergence expected from sampling noise.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, row_number

from visitsift.llm import frames
from visitsift.llm.words import (
    N_CLASSES,
    Spans,
    split_on_whitespace,
    character_classes,
    count_per_group,
    distinct,
    is_any_of,
    is_continuation,
    offsets_to_group_ids,
    lookup_indices,
    extract_normalised_words,
    find_byte_runs,
    splitmix64_mix,
    sequence_hashes,
    to_utf8_buffer,
)
from visitsift.sources import storage

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 8
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_DIVERGENCE_SCHEMA = (
    "reference string, char_distance double, word_distance double, diverges boolean"
)
_WORD, _ALL_WORDS = N_CLASSES, N_CLASSES + 1
_PROPORTION_BINS = 500


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``evaluate_quality``, with a margin of ``chance_factor`` times the expected sampling divergence."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.19
    max_word_distance: float = 0.17
    min_chars_to_compare: int = 80
    min_words_to_compare: int = 40
    chance_factor: float = 2.5


@dataclass(frozen=True)
class ReferenceDistributions:
    """Character class and common word distributions, one row per language. The last word bin covers all other words.

    ``bins[l, w]`` is the histogram bin of ``words[w]`` in language ``l``; its last column is for out-of-vocabulary words.
    """

    languages: pa.Array
    class_shares: np.ndarray
    word_shares: np.ndarray
    words: pa.Array
    bins: np.ndarray


def fit_reference_distributions(
    docs_df: DataFrame,
    n_common_words: int = 16,
    min_words: int = 1000,
    max_languages: int = 500,
) -> ReferenceDistributions:
    """Fit reference distributions per ``lang``, skipping null languages and those with fewer than ``min_words`` words.

    Character class proportions are medians over documents, so a mostly clean corpus can serve as its own reference.
    Ties between common words are broken by sort order. Raises ``ValueError`` if ``max_languages`` is exceeded.
    """
    labelled_df = docs_df.filter(isnotnull("lang")).select("text", "lang")
    counts_df = frames.map_slices(
        labelled_df,
        _count_by_language,
        "lang string, kind int, key string, n long",
        8 << 20,
    )
    totals_df = counts_df.groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "key"))
    max_rows = max_languages * (n_common_words + N_CLASSES * (_PROPORTION_BINS + 1) + 1)
    with storage.temporary_folder(docs_df.sparkSession, "histograms") as temp_dir:
        totals_df = storage.materialize(totals_df, temp_dir)
        top_words_df = (
            totals_df.filter(col("kind") == _WORD)
            .withColumn("place", rank)
            .filter(col("place") <= n_common_words)
        )
        reference_df = top_words_df.unionByName(
            totals_df.filter(col("kind") != _WORD), allowMissingColumns=True
        )
        rows = frames.collect_at_most(reference_df, max_rows, "languages").to_pylist()

    word_totals = {
        row["lang"]: row["n"]
        for row in rows
        if row["kind"] == _ALL_WORDS and row["n"] >= max(min_words, 1)
    }
    if len(word_totals) > max_languages:
        raise ValueError("too many languages")
    rows = [row for row in rows if row["lang"] in word_totals]
    lang_to_id = {lang: i for i, lang in enumerate(sorted(word_totals))}
    word_to_id = {
        word: i
        for i, word in enumerate(
            sorted({row["key"] for row in rows if row["kind"] == _WORD})
        )
    }
    class_histograms = np.zeros((len(lang_to_id), N_CLASSES, _PROPORTION_BINS + 1))
    word_counts = np.zeros((len(lang_to_id), n_common_words + 1))
    bins = np.full((len(lang_to_id), len(word_to_id) + 1), n_common_words, np.int16)
    for row in rows:
        lang_id = lang_to_id[row["lang"]]
        if row["kind"] < N_CLASSES:
            class_histograms[lang_id, row["kind"], int(row["key"])] = row["n"]
        elif row["kind"] == _WORD:
            word_counts[lang_id, row["place"] - 1] = row["n"]
            bins[lang_id, word_to_id[row["key"]]] = row["place"] - 1
    word_counts[:, -1] = [word_totals[lang] for lang in lang_to_id] - word_counts.sum(
        axis=1
    )
    medians = (
        2 * class_histograms.cumsum(axis=2)
        < class_histograms.sum(axis=2, keepdims=True)
    ).sum(axis=2)
    languages, vocabulary = (
        pa.array(list(keys), pa.string()) for keys in (lang_to_id, word_to_id)
    )
    return ReferenceDistributions(
        languages,
        _normalise_counts(medians),
        _normalise_counts(word_counts),
        vocabulary,
        bins,
    )


def evaluate_quality(
    docs_df: DataFrame,
    references: ReferenceDistributions,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add basic counts, both distances and the ``kept`` flag, without a shuffle.

    - ``n_words`` and ``word_chars``: whitespace-separated words and their code points; ``n_symbols``: ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words inside an eight-word window that occurs more than once in the text.
    - ``base_failed``: too few words (including null and empty texts) or too many repeated words. Such texts are not kept.
    - ``reference``: the reference language. This is ``lang`` if that column exists and has a reference, otherwise the
      closest by common words, with ties broken by sort order. If there are no references, it and the distances are null.
    - ``diverges``: either distance exceeds its threshold. A distance is null and ignored if the text is too short.
    """
    input_cols = (
        ["text", "lang"] if "lang" in map(str.lower, docs_df.columns) else ["text"]
    )
    compute_metrics = partial(_compute_quality_metrics, references, rules)
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        frames.add_columns(
            docs_df,
            input_cols,
            compute_metrics,
            f"{_COUNTS_SCHEMA}, {_DIVERGENCE_SCHEMA}",
        )
        .withColumn("base_failed", (col("n_words") < rules.min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & ~col("diverges"))
    )


def jensen_shannon_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Jensen-Shannon distance along the last axis: 0 for identical distributions, 1 for disjoint ones."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((left + right) / 2) - (entropy(left) + entropy(right)) / 2, 0, 1
        )
    )


def _count_by_language(texts: pa.Array, langs: pa.Array) -> frames.Arrays:
    """Return ``(lang, kind, key, n)`` rows: document counts per class proportion bin, word counts, and word totals."""
    languages, lang_ids = distinct(langs)
    chunks = []

    def append_counts(
        lang: pa.Scalar, kind: int, keys: pa.Array, counts: np.ndarray
    ) -> None:
        chunks.append(
            (
                pa.repeat(lang, len(keys)),
                pa.repeat(kind, len(keys)),
                keys.cast(pa.string()),
                pa.array(counts),
            )
        )

    for lang_id, lang in enumerate(languages):
        lang_texts = texts.filter(lang_ids == lang_id)
        proportions = _normalise_counts(_count_character_classes(lang_texts))
        for kind, bins in enumerate(
            np.rint(proportions[proportions.any(axis=1)] * _PROPORTION_BINS)
            .astype(int)
            .T
        ):
            bins, n_docs = np.unique(bins, return_counts=True)
            append_counts(lang, kind, pa.array(bins), n_docs)
        words, word_ids = extract_normalised_words(lang_texts).distinct()
        append_counts(lang, _WORD, words, np.bincount(word_ids))
        append_counts(lang, _ALL_WORDS, pa.array([""]), np.array([len(word_ids)]))
    return [pa.concat_arrays(column) for column in zip(*chunks)]


def _compute_quality_metrics(
    references: ReferenceDistributions,
    rules: QualityRules,
    texts: pa.Array,
    langs: pa.Array | None = None,
) -> list:
    data, offsets = to_utf8_buffer(texts)
    words = split_on_whitespace(texts)
    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.bounds]
    )
    return [
        words.counts,
        word_bytes - count_per_group(is_continuation(data), offsets),
        count_per_group(is_any_of(data, _SYMBOLS), offsets),
        _count_duplicate_lines(find_byte_runs(data, offsets, data != ord("\n")), words),
        _count_repeated_words(words),
        *_compute_divergence(
            texts,
            pa.nulls(len(texts), pa.string()) if langs is None else langs,
            references,
            rules,
        ),
    ]


def _count_duplicate_lines(lines: Spans, words: Spans) -> np.ndarray:
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    keys = np.sort(
        (offsets_to_group_ids(lines.bounds) << 32 | lines.distinct()[1])[has_word]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(lines.counts)
    )


def _count_repeated_words(words: Spans) -> np.ndarray:
    text_ids = offsets_to_group_ids(words.bounds)
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + _REPEAT_WINDOW <= words.bounds[text_ids + 1]
    )
    window_hashes = sequence_hashes(
        words.hashes(), starts, starts + _REPEAT_WINDOW
    ) + splitmix64_mix(text_ids[starts])
    sorted_hashes = np.sort(window_hashes)
    repeat_starts = starts[
        lookup_indices(
            pa.array(window_hashes),
            pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
        )
        >= 0
    ]
    is_repeated = np.zeros(len(text_ids), bool)
    for shift in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + shift] = True
    return count_per_group(is_repeated, words.bounds)


def _compute_divergence(
    texts: pa.Array,
    langs: pa.Array,
    references: ReferenceDistributions,
    rules: QualityRules,
) -> list:
    n_texts = len(texts)
    n_bins = references.word_shares.shape[1]
    if not len(references.languages):
        return [
            pa.nulls(n_texts),
            pa.nulls(n_texts),
            pa.nulls(n_texts),
            np.zeros(n_texts, bool),
        ]
    words = extract_normalised_words(texts)
    text_ids = offsets_to_group_ids(words.bounds)
    word_ids = lookup_indices(words.strings(), references.words)

    def build_histograms(text_ids: np.ndarray, bins: np.ndarray) -> np.ndarray:
        return np.bincount(
            text_ids * n_bins + bins, minlength=n_texts * n_bins
        ).reshape(n_texts, n_bins)

    lang_ids = lookup_indices(langs, references.languages)
    if (lang_ids < 0).any():
        unmatched_text_ids = text_ids[lang_ids[text_ids] < 0]
        unmatched_word_ids = word_ids[lang_ids[text_ids] < 0]
        distances = [
            jensen_shannon_distance(
                _normalise_counts(
                    build_histograms(unmatched_text_ids, bins[unmatched_word_ids])
                ),
                ref_probs,
            )
            for bins, ref_probs in zip(references.bins, references.word_shares)
        ]
        lang_ids = np.where(lang_ids < 0, np.argmin(distances, axis=0), lang_ids)

    def check_divergence(
        counts: np.ndarray, ref_probs: np.ndarray, min_size: int, max_distance: float
    ) -> tuple[pa.Array, np.ndarray]:
        sample_size = counts.sum(axis=1)
        distance = jensen_shannon_distance(
            _normalise_counts(counts), ref_probs[lang_ids]
        )
        too_short = sample_size < max(min_size, 1)
        sampling_divergence = (counts.shape[1] - 1) / (
            8 * np.log(2) * np.maximum(sample_size, 1)
        )
        exceeds_threshold = (
            distance**2 > max_distance**2 + rules.chance_factor * sampling_divergence
        )
        return pa.array(distance, mask=too_short), exceeds_threshold & ~too_short

    class_counts = _count_character_classes(texts)
    word_counts = build_histograms(
        text_ids, references.bins[lang_ids[text_ids], word_ids]
    )
    char_result = check_divergence(
        class_counts,
        references.class_shares,
        rules.min_chars_to_compare,
        rules.max_char_distance,
    )
    word_result = check_divergence(
        word_counts,
        references.word_shares,
        rules.min_words_to_compare,
        rules.max_word_distance,
    )
    return [
        references.languages.take(lang_ids),
        char_result[0],
        word_result[0],
        char_result[1] | word_result[1],
    ]


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(texts)
    indices = np.repeat(np.arange(len(texts)) * (N_CLASSES + 1), np.diff(offsets))
    indices += np.maximum(
        character_classes(data), is_continuation(data) * np.uint8(N_CLASSES)
    )
    return np.bincount(indices, minlength=len(texts) * (N_CLASSES + 1)).reshape(
        len(texts), -1
    )[:, :N_CLASSES]


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
