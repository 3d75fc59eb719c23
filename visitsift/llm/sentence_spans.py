"""Remove duplicate passages across the corpus by hashing sliding windows of sentences (spans).

A sentence ends at a line break, at a word ending in ``.``, ``!`` or ``?`` (optionally followed by a closing quote or
bracket), or at the full-width form of one of these marks. Spans are compared by their exact words, ignoring the
whitespace between them. Only a 64-bit hash and a position per span are shuffled to find duplicates.

A duplicate may start or end mid-sentence, and unpunctuated text, such as a transcript, is a single sentence. Long
sentences are therefore split into clauses, which are then treated as sentences. A clause starts at the shortest word in
each ten-word window (the first on a tie), unless that word equals the previous one. Boundaries depend only on nearby
words, so a passage is split the same way wherever it appears, and a run of one repeated word is never split. A passage
that such a run may leave with too few clauses is emitted as its own span.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from visitsift.llm import frames
from visitsift.llm.words import (
    is_any_of,
    is_blank,
    offsets_to_group_ids,
    indices_within_groups,
    find_byte_runs,
    sequence_hashes,
    to_utf8_buffer,
)
from visitsift.sources import storage

_STOPS = b".!?"
_CLOSERS = b"\"')]"
_WIDE_STOPS = "。！？"
_CLAUSE_WORDS = 10
_SPANS_SCHEMA = "span_hash long, doc_id long, text_hash long, start int, end int"
_REMOVED_RANGES_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SpanRules:
    """Span size settings. Spans are built both forward and backward from every sentence.

    A span normally covers ``sentences`` sentences. It is extended until it has ``min_words`` words, because a few very
    short sentences can match by chance, and stops early at ``enough_words`` words, because a few very long ones never
    do. Sentences longer than ``longest_sentence`` words are split into clauses. With the defaults, every exact
    duplicate of more than 50 words contains a span regardless of alignment, and is removed except for up to ten words
    at either end.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    longest_sentence: int = _CLAUSE_WORDS

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 1 <= min_words <= enough_words"
            )
        if self.longest_sentence < _CLAUSE_WORDS:
            raise ValueError(f"longest_sentence must be at least {_CLAUSE_WORDS}")


def remove_repeated_spans(docs: DataFrame, rules: SpanRules = SpanRules()) -> DataFrame:
    """Remove every sentence in a duplicate span from ``text``, and add ``removed`` and ``removed_bytes`` columns.

    The first occurrence, by ``doc_id`` and then position, is kept; duplicates within one text are also removed.
    ``removed`` lists the deleted UTF-8 byte ranges of the original text, including trailing whitespace. Null texts stay
    null, texts too short for a span are unchanged, and fully duplicated texts become empty. Null ids sort last, and
    ties on id are broken by text hash. Rows with the same id and text count as one document and get the same result.
    """
    key_col = frames.unique_column_name(docs, "key")
    ranges = find_duplicate_spans(docs, rules).select(
        struct("doc_id", "text_hash").alias(key_col), "removed"
    )
    joined = (
        docs.drop("removed")
        .withColumn(key_col, frames.document_key())
        .join(ranges, key_col, "left")
        .drop(key_col)
    )
    removed = coalesce("removed", array().cast(_REMOVED_RANGES_TYPE))
    return joined.withColumns(
        {
            "text": when(isnull("removed"), col("text")).otherwise(
                _remove_byte_ranges(col("text"), col("removed"))
            ),
            "removed": removed,
            "removed_bytes": aggregate(
                removed, lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
            ),
        }
    )


def find_duplicate_spans(docs: DataFrame, rules: SpanRules = SpanRules()) -> DataFrame:
    """Return ``(doc_id, text_hash, removed)`` for documents with duplicate spans, merging overlapping ranges."""
    keyed = docs.select(
        "text", col("doc_id").cast("long"), xxhash64("text").alias("text_hash")
    )
    position = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "start")
    doc_key_cols = ["doc_id", "text_hash"]
    doc_window = Window.partitionBy(*doc_key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with storage.temporary_folder(docs.sparkSession, "spans") as tmp_dir:
        spans = storage.materialize(
            frames.map_slices(keyed, partial(_extract_spans, rules), _SPANS_SCHEMA),
            f"{tmp_dir}/all",
        )
        # Nearly all spans are unique, so filter them out first using only the hash column.
        duplicates = (
            spans.groupBy("span_hash")
            .count()
            .filter(col("count") > 1)
            .select("span_hash")
        )
        duplicates = spans.join(
            storage.materialize(duplicates, f"{tmp_dir}/hashes"),
            "span_hash",
            "left_semi",
        )
        duplicates = storage.materialize(duplicates, f"{tmp_dir}/shared")
        first_seen = storage.materialize(
            duplicates.groupBy("span_hash").agg(F.min(position).alias("first")),
            f"{tmp_dir}/firsts",
        )
        removed_ranges = (
            duplicates.join(first_seen, "span_hash")
            .filter(position != col("first"))
            .withColumn("opens_cut", col("start") > coalesce(prev_max_end, lit(-1)))
            .withColumn("cut", count_if("opens_cut").over(doc_window))
            .groupBy(*doc_key_cols, "cut")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy(*doc_key_cols)
            .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
        )
        return frames.materialise(removed_ranges, "cuts")


def _remove_byte_ranges(text: Column, ranges: Column) -> Column:
    """Return ``text`` without the given byte ranges, which must be sorted and disjoint."""
    starts = concat(array(lit(0)), ranges.end)
    ends = concat(ranges.start, array(octet_length(text)))

    def concat_remaining(data: Column) -> Column:
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(parts, "")

    # Wrap the text in a one-element array so it is cast to binary once rather than once per range.
    return transform(array(text.cast("binary")), concat_remaining)[0]


def _extract_spans(
    rules: SpanRules, texts: pa.Array, doc_ids: pa.Array, text_hashes: pa.Array
) -> frames.Arrays:
    data, offsets = to_utf8_buffer(texts)
    cjk_ends = _find_cjk_sentence_ends(data)
    words = find_byte_runs(data, np.append(offsets, cjk_ends), ~is_blank(data))
    word_offsets = words.starts.searchsorted(offsets)
    word_hashes = words.hashes()

    last_byte = data[words.ends - 1]
    prev_byte = data[np.maximum(words.ends - 2, words.starts)]
    is_sentence_end = is_any_of(last_byte, _STOPS) | is_any_of(
        last_byte, _CLOSERS
    ) & is_any_of(prev_byte, _STOPS)
    is_sentence_start = np.append(True, is_sentence_end)
    is_sentence_start[
        words.starts.searchsorted(
            np.append(np.flatnonzero(data == ord("\n")), cjk_ends)
        )
    ] = True
    is_sentence_start[word_offsets] = True
    shortest = _find_shortest_words(
        np.flatnonzero(is_sentence_start), words.ends - words.starts, rules
    )
    is_sentence_start[shortest[word_hashes[shortest] != word_hashes[shortest - 1]]] = (
        True
    )
    sentence_starts = np.flatnonzero(is_sentence_start)
    sentence_offsets = sentence_starts.searchsorted(word_offsets)
    sentence_to_text = offsets_to_group_ids(sentence_offsets)

    start, end = _find_sentence_ranges(
        sentence_starts, sentence_offsets, sentence_to_text, rules
    )
    sentence_spans = (
        sentence_to_text[start],
        sentence_starts[start],
        sentence_starts[end],
        sentence_starts[end],
    )
    periodic_spans = _find_periodic_ranges(word_hashes, word_offsets, rules)
    text_idx, start, hashed_end, end = map(
        np.concatenate, zip(sentence_spans, periodic_spans)
    )
    start_bytes = words.starts[start] - offsets[text_idx]
    end_bytes = (
        np.minimum(np.append(words.starts, len(data))[end], offsets[text_idx + 1])
        - offsets[text_idx]
    )
    hashes = sequence_hashes(word_hashes, start, hashed_end).view(np.int64)
    return (
        hashes,
        doc_ids.take(text_idx),
        text_hashes.take(text_idx),
        start_bytes,
        end_bytes,
    )


def _find_shortest_words(
    sentence_starts: np.ndarray, word_lengths: np.ndarray, rules: SpanRules
) -> np.ndarray:
    """Return the index of the shortest word, in bytes, in each sliding window of a long sentence."""
    sentence_lengths = np.diff(sentence_starts)
    n_windows = np.where(
        sentence_lengths > rules.longest_sentence,
        sentence_lengths - _CLAUSE_WORDS + 1,
        0,
    )
    windows = np.repeat(sentence_starts[:-1], n_windows) + indices_within_groups(
        n_windows
    )
    if not len(windows):
        return windows
    return windows + sliding_window_view(word_lengths.astype(np.int32), _CLAUSE_WORDS)[
        windows
    ].argmin(axis=1)


def _find_sentence_ranges(
    sentence_starts: np.ndarray,
    offsets: np.ndarray,
    text_idx: np.ndarray,
    rules: SpanRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``[start, end)`` sentence indices of every span.

    A text with at least ``min_words`` words that is too short for a full span becomes a single span.
    """
    idx, (text_start, text_end) = np.arange(len(text_idx)), (
        offsets[text_idx],
        offsets[text_idx + 1],
    )
    word_limits = (rules.min_words, rules.enough_words)
    lower, upper = (
        sentence_starts.searchsorted(sentence_starts[:-1] + n_words)
        for n_words in word_limits
    )
    end = np.clip(idx + rules.sentences, lower, upper)
    upper, lower = (
        sentence_starts.searchsorted(sentence_starts[1:] - n_words, "right") - 1
        for n_words in word_limits
    )
    start = np.clip(idx + 1 - rules.sentences, lower, upper)
    is_whole_text = (
        (idx == text_start)
        & (end > text_end)
        & (sentence_starts[text_end] - sentence_starts[text_start] >= rules.min_words)
    )
    ranges = [
        (idx, end, end <= text_end),
        (start, idx + 1, start >= text_start),
        (text_start, text_end, is_whole_text),
    ]
    keys = np.sort(
        np.concatenate(
            [(start << 32 | end)[is_valid] for start, end, is_valid in ranges]
        )
    )
    keys = keys[keys != np.append(-1, keys[:-1])]
    return keys >> 32, keys & 0xFFFFFFFF


def _find_periodic_ranges(
    word_hashes: np.ndarray, offsets: np.ndarray, rules: SpanRules
) -> tuple[np.ndarray, ...]:
    """Return ``(text_idx, start, hashed_end, end)`` word ranges for passages that may contain no clause-based span.

    A clause normally starts in the ten words after a passage's first word and in its last ten, with enough words for a
    span in between. This can fail if either window starts with a repeated word. Identical passages within one run of a
    repeated word are merged, so that the run is not flagged as a duplicate of itself.
    """
    length = rules.enough_words + 2 * _CLAUSE_WORDS + 1
    repeats = np.flatnonzero(word_hashes[1:] == word_hashes[:-1]) + 1
    start = np.union1d(repeats - 1, repeats + _CLAUSE_WORDS - length)
    text_idx = offsets.searchsorted(start, "right") - 1
    in_bounds = (start >= 0) & (start + length <= offsets[text_idx + 1])
    start = start[in_bounds]
    text_idx = text_idx[in_bounds]
    merged = (
        repeats.searchsorted(start + length) - repeats.searchsorted(start) == length
    ) & (start > offsets[text_idx])
    return (
        text_idx[~merged],
        start[~merged],
        start[~merged] + length,
        start[~np.roll(merged, -1)] + length,
    )


def _find_cjk_sentence_ends(data: np.ndarray) -> np.ndarray:
    lead_idx = np.flatnonzero(data[:-2] >= 0xE0)
    utf8_codes = (
        data[lead_idx].astype(np.int64) << 16
        | data[lead_idx + 1].astype(np.int64) << 8
        | data[lead_idx + 2]
    )
    return (
        lead_idx[
            np.isin(utf8_codes, [int.from_bytes(char.encode()) for char in _WIDE_STOPS])
        ]
        + 3
    )
