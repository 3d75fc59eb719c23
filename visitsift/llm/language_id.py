"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalised TF-IDF vector of the character 1- to 3-grams of its lower-cased words, using
signed feature hashing. Spherical k-means fits several centroids per language to cover different scripts or styles. The
centroid with the highest cosine similarity determines the language, and the text is rejected if that similarity is too
low. The threshold depends on text length, since a short text contains only some of its language's n-grams.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from visitsift.llm import frames
from visitsift.llm.words import (
    MARK,
    UNCASED,
    counts_to_offsets,
    character_classes,
    code_points,
    is_continuation,
    to_utf8_buffer,
)

UNDETERMINED = "und"

_NGRAM_ORDERS = 3
_FEATURE_BITS = 13
_N_FEATURES = 1 << _FEATURE_BITS
_SLICE_BYTES = 128 << 10
_K_MEANS_STEPS = 20
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Row ``c`` of ``centroids`` belongs to ``languages[c]``.

    The expected cosine similarity for a text of ``n`` characters in that language is ``1 / sqrt(1 + noise[c] / n)``,
    capped at ``typical[c]``, the median similarity of the language's training texts.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    noise: np.ndarray
    typical: np.ndarray


def fit_language_model(
    docs_df: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 1000,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a model using only ``text`` and ``lang``. Rows with a null language or no letters are ignored.

    Document frequencies are computed over all labelled rows. Each language's centroids are fitted in a separate task
    on a hash-based sample of at most ``texts_per_language`` distinct, untruncated texts.
    """
    labelled_df = docs_df.filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    ).select("text", "lang")
    frequencies = frames.sum_over_slices(
        labelled_df.select("text"),
        _accumulate_document_frequencies,
        [_N_FEATURES + 1],
        _SLICE_BYTES,
    )
    idf = (np.log((frequencies[-1] + 1) / (frequencies[:-1] + 1)) + 1).astype(
        np.float32
    )

    def vectorise(texts: pa.Array) -> frames.Arrays:
        vectors, lengths, _ = _compute_tfidf_vectors(texts, idf)
        return [vector.tobytes() for vector in vectors.astype(np.float16)], lengths

    sample_df = _sample_per_language(labelled_df, texts_per_language, max_languages)
    vectors_df = frames.add_columns(
        sample_df,
        ["text"],
        vectorise,
        "vector binary, length long",
        _SLICE_BYTES,
        drop=["text"],
    )
    schema = "lang string, number long, centroid binary, noise double, typical double"
    centroids_df = vectors_df.groupBy("lang").applyInArrow(
        lambda group: _fit_language(group, centroids_per_language), schema
    )
    table = centroids_df.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    centroids = np.frombuffer(
        b"".join(table["centroid"].to_pylist()), np.float32
    ).reshape(-1, _N_FEATURES)
    noise = table["noise"].to_numpy()
    median_similarity = table["typical"].to_numpy()
    return LanguageModel(
        idf, table["lang"].to_pylist(), centroids, noise, median_similarity
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, tolerance: float = 0.4
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected``, based only on the full text.

    A text is rejected if its score is below ``tolerance`` times the expected score for its length; ``lang_pred`` still
    holds the nearest language, with ties broken by sort order. Null texts, texts without letters, and all texts when
    the model is empty are labelled ``und``, scored 0 and rejected.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return frames.add_columns(
        docs_df, ["text"], partial(_predict, model, tolerance), schema, _SLICE_BYTES
    )


def _predict(model: LanguageModel, tolerance: float, texts: pa.Array) -> frames.Arrays:
    if not model.languages:
        return (
            [UNDETERMINED] * len(texts),
            np.zeros(len(texts)),
            np.ones(len(texts), bool),
        )
    vectors, lengths, has_letter = _compute_tfidf_vectors(texts, model.idf)
    # Use one matrix-vector product per text, so that rounding does not depend on the other rows in the batch.
    similarities = np.matvec(model.centroids, vectors)
    nearest = similarities.argmax(axis=1)
    scores = np.clip(similarities.max(axis=1), 0, 1) * has_letter
    expected_scores = np.minimum(
        model.typical[nearest], (1 + model.noise[nearest] / lengths) ** -0.5
    )
    languages = pa.array([*model.languages, UNDETERMINED]).take(
        np.where(has_letter, nearest, len(model.languages))
    )
    return (
        languages,
        scores.astype(float).round(6),
        ~has_letter | (scores < tolerance * expected_scores),
    )


def _sample_per_language(
    labelled_df: DataFrame, size: int, max_languages: int
) -> DataFrame:
    """Sample about ``size`` distinct texts per language by smallest hash. Only the sampled texts are shuffled.

    The cutoff is derived from counts per hash band, so no single task processes all of a language's hashes.
    """
    hashed_df = labelled_df.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    band = floor(log2(col("draw") + 1.0) * _BANDS_PER_DOUBLING)
    counts_df = (
        hashed_df.select("lang", "draw")
        .distinct()
        .groupBy("lang", band.alias("band"))
        .count()
    )
    cumulative_df = counts_df.withColumn(
        "reached", F.sum("count").over(Window.partitionBy("lang").orderBy("band"))
    )
    selected_bands_df = cumulative_df.filter(
        col("reached") <= greatest(lit(size), "count")
    )
    cutoffs_df = selected_bands_df.groupBy("lang").agg(F.max("band").alias("last"))
    cutoffs_df = labelled_df.sparkSession.createDataFrame(
        frames.collect_at_most(cutoffs_df, max_languages, "languages")
    )
    return (
        hashed_df.join(broadcast(cutoffs_df), "lang")
        .filter(band <= col("last"))
        .distinct()
    )


def _fit_language(table: pa.Table, n_centroids: int) -> pa.Table:
    """Run spherical k-means with random-partition initialisation, dropping clusters under a tenth of an even split."""
    table = table.sort_by("draw")
    vectors = (
        to_utf8_buffer(table["vector"].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, _N_FEATURES)
        .astype(np.float32)
    )
    assignments = np.arange(len(vectors)) % n_centroids
    for _ in range(_K_MEANS_STEPS):
        membership = np.eye(n_centroids, dtype=np.float32)[assignments].T
        centroids = _l2_normalise(
            membership[membership.sum(axis=1) * 10 * n_centroids >= len(vectors)]
            @ vectors
        )
        similarities = vectors @ centroids.T
        if np.array_equal(assignments, assignments := similarities.argmax(axis=1)):
            break
    scores = np.clip(similarities.max(axis=1).astype(float), 1e-3, 1)
    noise = np.median(table["length"].to_numpy() * (scores**-2 - 1))
    median_similarity = np.median(scores)
    stats = {
        "lang": table["lang"][0].as_py(),
        "noise": noise,
        "typical": median_similarity,
    }
    return pa.Table.from_pylist(
        [
            stats | {"number": i, "centroid": row.tobytes()}
            for i, row in enumerate(centroids)
        ]
    )


def _accumulate_document_frequencies(total: np.ndarray, texts: pa.Array) -> None:
    total[:-1] += (_count_hashed_ngrams(texts)[0] != 0).sum(axis=0, dtype=np.uint16)
    total[-1] += len(texts)


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts, lengths, has_letter = _count_hashed_ngrams(texts)
    return (
        _l2_normalise(np.copysign(np.sqrt(np.abs(counts)), counts) * idf),
        lengths,
        has_letter,
    )


def _count_hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's signed hashed n-gram counts, character length as single-spaced words, and has-letter flag."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(" ", lowercased, " ", "")
    )
    classes = character_classes(data)
    has_letter = np.minimum.reduceat(classes, offsets[:-1]) <= UNCASED
    in_word = classes <= MARK
    keep_mask = in_word | np.append(False, in_word[:-1])
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(
        keep_mask > is_continuation(data) & in_word, offsets[:-1], dtype=np.int32
    )
    codes = code_points(np.maximum(data * in_word, ord(" "))[keep_mask])

    counts = np.zeros(len(texts) * _N_FEATURES + 1, np.float32)
    ends = counts_to_offsets(lengths)[1:]
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) * _N_FEATURES, lengths
    )
    hashes = np.zeros(len(codes), np.uint32)
    for shift in range(min(_NGRAM_ORDERS, len(codes))):
        hashes = (hashes[: len(codes) - shift] + codes[shift:]) * 0x9E3779B1
        hashes ^= hashes >> 15
        mixed = hashes * 0x85EBCA6B
        indices = row_offsets[: len(mixed)] + (mixed >> (32 - _FEATURE_BITS))
        # Send n-grams that cross a text boundary to an extra bucket, which is discarded.
        cross_boundary = (ends[:, None] - 1 - np.arange(shift)).ravel()
        indices[
            cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(indices))]
        ] = (len(counts) - 1)
        np.add.at(
            counts,
            indices,
            (mixed >> (30 - _FEATURE_BITS) & 2).view(np.int32).astype(np.float32) - 1,
        )
    return counts[:-1].reshape(len(texts), _N_FEATURES), lengths, has_letter


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.maximum(np.vecdot(vectors, vectors), 1e-12))[:, None]
