"""A class-based n-gram language model (Brown et al., Computational Linguistics 1992) for scoring documents.

``P(word | history) = P(class | classes of the history) * P(word | class)``. Tokens are whitespace-separated words with
A-Z lowercased, followed by an end token that has its own class. Transition probabilities come from a fixed-size table.
Emission probabilities use per-word counts from a vocabulary table that stays distributed and has no size limit.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from visitsift.llm import frames
from visitsift.llm.word_classes import (
    LOOKUP_SLICE_BYTES,
    ClusteringConfig,
    Tokens,
    WordClasses,
    cluster_words,
    collect_top_words,
    count_ngrams,
    with_overflow,
)
from visitsift.llm.words import counts_to_offsets, offsets_to_group_ids, lookup_indices

_SMOOTHING_PSEUDOCOUNT = 0.5
_MAX_TRANSITIONS = 1 << 23
_PARTIAL_SCORES_SCHEMA = "n_tokens long, class_score double, n_known long, word_score double, unigram_score double, rare_words array<string>"


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based n-gram model.

    ``vocabulary`` is the ``(word, n)`` table; ``transitions[a, b, c]`` is ``log10 P(class c | classes a, b)``.
    ``P(word | class)`` is ``(n + 0.5) / emission_totals[class]``, which reserves probability mass for one unseen word
    per word class. ``n_tokens`` and ``n_types`` are the total and distinct training token counts, including end tokens.
    ``overflow`` holds the class assignments of any frequent words that do not fit in ``classes``.
    """

    vocabulary: DataFrame
    classes: WordClasses
    transitions: np.ndarray
    emission_totals: np.ndarray
    n_texts: int
    n_tokens: int
    n_types: int
    overflow: DataFrame | None = None


def fit_class_model(
    docs: DataFrame, order: int = 3, clustering: ClusteringConfig = ClusteringConfig()
) -> ClassModel:
    """Fit the model on the full text of every row, including duplicates. Empty input gives uniform probabilities."""
    if order < 1 or clustering.n_classes**order > _MAX_TRANSITIONS:
        raise ValueError(
            f"the order must be at least 1 and give at most {_MAX_TRANSITIONS} sequences of classes"
        )
    texts = docs.select("text")
    word_counts = frames.map_slices(
        texts, _count_words, "word string, n long", frames.LARGE_SLICE_BYTES
    )
    vocabulary = frames.materialise(
        word_counts.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary"
    )
    classes, overflow = cluster_words(texts, vocabulary, clustering)

    def count_types(
        acc: np.ndarray, words: pa.Array, overflow_classes: pa.Array
    ) -> None:
        acc += np.bincount(
            overflow_classes.fill_null(
                pa.array(classes.classes[classes.units_of(words)])
            ),
            minlength=len(acc),
        )

    words = vocabulary.withColumn("home", lit(None).cast("long"))
    if overflow is not None:
        words = vocabulary.join(overflow, "word", "left")
    type_counts = frames.sum_over_slices(
        words.select("word", "home"),
        count_types,
        [classes.n_classes],
        LOOKUP_SLICE_BYTES,
    )
    ngram_counts = count_ngrams(with_overflow(texts, classes, overflow), classes, order)
    token_counts = ngram_counts.reshape(-1, classes.n_classes).sum(axis=0)
    emission_totals = token_counts + _SMOOTHING_PSEUDOCOUNT * (type_counts + 1)
    n_texts = int(token_counts[-1])
    corpus_stats = (
        n_texts,
        int(token_counts.sum()),
        int(type_counts.sum()) + (n_texts > 0),
    )
    return ClassModel(
        vocabulary,
        classes,
        np.log10(_smooth_witten_bell(ngram_counts)),
        emission_totals,
        *corpus_stats,
        overflow,
    )


def score_texts(
    docs: DataFrame, model: ClassModel, lookup_words: int = 1 << 18
) -> DataFrame:
    """Replace ``text`` with its ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the same under an add-one
    unigram baseline. ``n_known`` counts the tokens seen in training. A null or empty text contains only the end token.
    Each row is scored independently, regardless of its id.

    Counts for the ``lookup_words`` most frequent words are sent to every task; all other words are joined against the
    vocabulary. This setting affects performance only, not the result.
    """
    classes = model.classes
    n_texts = model.n_texts
    ngram_scores = model.transitions - np.log10(model.emission_totals)
    top_words, top_counts = collect_top_words(model.vocabulary, lookup_words)

    def compute_partial_scores(texts: pa.Array, overflow: pa.Array) -> frames.Arrays:
        words, word_indices, offsets = tokens = Tokens.of(texts)
        token_scores = ngram_scores.take(
            classes.including(overflow).ngrams(tokens, ngram_scores.ndim)
        )
        class_score = np.add.reduceat(
            token_scores, offsets[:-1] + np.arange(len(texts))
        )
        counts = np.append(top_counts, 0)[lookup_indices(words, top_words)]
        text_indices = offsets_to_group_ids(offsets)
        rare_positions = np.flatnonzero((counts == 0)[word_indices])
        n_rare = np.bincount(text_indices[rare_positions], minlength=len(texts))

        def sum_log_counts(pseudocount: float) -> np.ndarray:
            log_counts = np.where(counts > 0, np.log10(counts + pseudocount), 0)
            return np.bincount(
                text_indices, log_counts[word_indices], len(texts)
            ) + np.log10(n_texts + pseudocount)

        rare_words = pa.ListArray.from_arrays(
            counts_to_offsets(n_rare).astype(np.int32),
            words.take(word_indices[rare_positions]),
        )
        n_known = np.diff(offsets) - n_rare + (n_texts > 0)
        return (
            np.diff(offsets) + 1,
            class_score,
            n_known,
            sum_log_counts(_SMOOTHING_PSEUDOCOUNT),
            sum_log_counts(1),
            rare_words,
        )

    passthrough_names = docs.drop(
        "text", "n_tokens", "n_known", "base_score", "score", "perplexity"
    ).columns
    passthrough_cols = [
        frames.quoted_column(name).alias(f"other_{i}")
        for i, name in enumerate(passthrough_names)
    ]
    renamed = with_overflow(
        docs.select("text", *passthrough_cols), classes, model.overflow
    )
    input_cols = ["text", "overflow"]
    partial_scores = frames.add_columns(
        renamed,
        input_cols,
        compute_partial_scores,
        _PARTIAL_SCORES_SCHEMA,
        LOOKUP_SLICE_BYTES,
        drop=input_cols,
    )
    partial_scores = frames.materialise(
        partial_scores.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_scores = (
        partial_scores.select("row", explode("rare_words").alias("word"))
        .join(model.vocabulary, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("n") + _SMOOTHING_PSEUDOCOUNT)).alias("rare_word_score"),
            F.sum(log10(col("n") + 1)).alias("rare_unigram_score"),
        )
    )
    unigram_log_normaliser = col("n_tokens") * float(
        np.log10(model.n_tokens + model.n_types + 1)
    )
    unseen_score = (size("rare_words") - zeroifnull("rare_known")) * float(
        np.log10(_SMOOTHING_PSEUDOCOUNT)
    )
    score = (
        col("class_score")
        + col("word_score")
        + zeroifnull("rare_word_score")
        + unseen_score
    )
    return partial_scores.join(rare_scores, "row", "left").select(
        *(col(f"other_{i}").alias(name) for i, name in enumerate(passthrough_names)),
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (
            col("unigram_score")
            + zeroifnull("rare_unigram_score")
            - unigram_log_normaliser
        ).alias("base_score"),
        score.alias("score"),
        F.pow(lit(10), -score / col("n_tokens")).alias("perplexity"),
    )


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing: histories with more distinct successors give the lower-order model more weight."""
    if counts.ndim == 1:
        return (counts + 1) / (counts + 1).sum()
    n_successors = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + n_successors * _smooth_witten_bell(counts.sum(axis=0))) / (
        counts.sum(axis=-1, keepdims=True) + n_successors
    )


def _count_words(texts: pa.Array) -> frames.Arrays:
    words, word_indices, _ = Tokens.of(texts)
    return words, np.bincount(word_indices)
