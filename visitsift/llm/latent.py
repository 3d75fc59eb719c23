"""Latent semantic analysis of short passages, using a randomised SVD of the corpus's TF-IDF matrix.

Each matrix row is a 32-word sliding window with a stride of 16, so any 16 consecutive words of a text fall within one
passage. Terms are weighted in a large set of hash buckets and then projected, with random signs, onto fewer columns.
The projection bounds the model size regardless of vocabulary size. It also lets rare words, which best identify a
passage, contribute to every latent component instead of being truncated with the small singular values.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from visitsift.llm.frames import sum_over_slices
from visitsift.llm.words import (
    counts_to_offsets,
    extract_normalised_words,
    indices_within_groups,
)

BLOCK_WORDS = 16

_N_HASH_BUCKETS = 1 << 18
_PADDING_BUCKET = _N_HASH_BUCKETS
_N_COLUMNS = 1 << 11
_OVERSAMPLING = 8
_BLOCKS_PER_BATCH = 64
_SKETCH_SLICE_BYTES = 2 << 20


class Passages(NamedTuple):
    """Texts split into blocks of words. Passage ``p`` spans block ``first_block[p]`` and the following block."""

    slots: np.ndarray
    first_block: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    @staticmethod
    def of(hashes: np.ndarray, counts: np.ndarray) -> "Passages":
        """Build passages from the flattened word hashes and the word count of each text."""
        n_blocks = np.where(counts > 0, np.maximum(-(-counts // BLOCK_WORDS), 2), 0)
        offsets = counts_to_offsets(n_blocks)
        buckets = np.full(offsets[-1] * BLOCK_WORDS, _PADDING_BUCKET, np.int32)
        buckets[
            np.repeat(offsets[:-1] * BLOCK_WORDS, counts)
            + indices_within_groups(counts)
        ] = hashes_to_buckets(hashes)
        buckets = np.sort(buckets.reshape(-1, BLOCK_WORDS), axis=1)
        # Deduplicate words within each block, or a repeated word would dominate the block and get its own component.
        buckets[:, 1:][buckets[:, 1:] == buckets[:, :-1]] = _PADDING_BUCKET
        n_passages = np.maximum(n_blocks - 1, 0)
        text_ids = np.repeat(np.arange(len(counts)), n_passages)
        positions = indices_within_groups(n_passages)
        return Passages(
            buckets, offsets[text_ids] + positions, text_ids, positions * BLOCK_WORDS
        )


@dataclass(frozen=True)
class LatentSpace:
    """Signed IDF weights per hash bucket, and the top right singular vectors with their singular values."""

    weights: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return a unit vector per passage, whitened so that sharing a language does not make passages similar."""
        blocks = _multiply_tfidf(
            passages.slots,
            self.weights,
            self.basis / self.singular_values.astype(np.float32),
        )
        vectors = blocks[passages.first_block] + blocks[passages.first_block + 1]
        return (
            vectors / np.sqrt(np.maximum(np.vecdot(vectors, vectors), 1e-12))[:, None]
        )

    def rarity(self, hashes: np.ndarray) -> np.ndarray:
        return np.abs(self.weights[hashes_to_buckets(hashes)])


def fit_latent_space(
    docs_df: DataFrame, rank: int = 160, passes: int = 1, seed: int = 42
) -> LatentSpace:
    """Factorise the corpus's passage matrix ``A`` without materialising or shuffling it.

    The first scan counts terms. Each of the ``passes`` further scans computes ``A'A`` times a thin test matrix, which
    is random at first and then the orthonormalised result of the previous scan. The factors are derived from the last
    product with the Nystrom method (Halko, Martinsson and Tropp, SIAM Review 2011, section 5.4). A corpus with fewer
    than ``rank`` independent passages yields fewer components, and one without words yields none.
    """
    if min(rank, passes) < 1:
        raise ValueError("rank and passes must be at least 1")
    texts_df = docs_df.select("text")
    frequencies = sum_over_slices(
        texts_df, _accumulate_block_frequencies, [_N_HASH_BUCKETS + 1]
    )
    rng = np.random.default_rng(seed)
    weights = np.log1p(frequencies[_PADDING_BUCKET] / (frequencies + 1)) * rng.choice(
        [-1, 1], _N_HASH_BUCKETS + 1
    )
    weights = np.append(weights[:_PADDING_BUCKET], 0).astype(np.float32)

    sketch = rng.standard_normal((_N_COLUMNS, min(rank + _OVERSAMPLING, _N_COLUMNS)))
    for _ in range(passes):
        test_matrix = np.linalg.qr(sketch).Q
        sketch = _gram_product(texts_df, weights, test_matrix.astype(np.float32))
    eigvals, eigvecs = np.linalg.eigh(test_matrix.T @ sketch)
    significant = eigvals > 1e-6 * eigvals.max()
    basis, singular_values, _ = np.linalg.svd(
        sketch @ eigvecs[:, significant] / np.sqrt(eigvals[significant]),
        full_matrices=False,
    )
    return LatentSpace(
        weights,
        np.ascontiguousarray(basis[:, :rank], np.float32),
        singular_values[:rank],
    )


def split_passages(texts: pa.Array) -> Passages:
    words = extract_normalised_words(texts)
    return Passages.of(words.hashes(), words.counts)


def hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_N_HASH_BUCKETS - 1)).astype(np.int32)


def _accumulate_block_frequencies(total: np.ndarray, texts: pa.Array) -> None:
    """Add the number of blocks containing each hash bucket to ``total``. The last element counts all blocks."""
    buckets = split_passages(texts).slots
    total[:_PADDING_BUCKET] += np.bincount(buckets.ravel(), minlength=_N_HASH_BUCKETS)[
        :_PADDING_BUCKET
    ]
    total[_PADDING_BUCKET] += len(buckets)


def _gram_product(
    texts_df: DataFrame, weights: np.ndarray, test_matrix: np.ndarray
) -> np.ndarray:
    def accumulate(total: np.ndarray, texts: pa.Array) -> None:
        buckets, first_block, *_ = split_passages(texts)
        blocks = _multiply_tfidf(buckets, weights, test_matrix)
        passages = blocks[first_block] + blocks[first_block + 1]
        blocks[:] = 0
        blocks[first_block] = passages
        blocks[first_block + 1] += passages

        columns = (buckets.ravel() & (_N_COLUMNS - 1)).astype(np.uint16)
        order = np.argsort(columns, kind="stable")
        values = weights[buckets.ravel()[order]]
        rows = order // BLOCK_WORDS
        offsets = counts_to_offsets(np.bincount(columns, minlength=_N_COLUMNS)).tolist()
        total += [
            values[start:end] @ blocks.take(rows[start:end], axis=0)
            for start, end in zip(offsets, offsets[1:])
        ]

    return sum_over_slices(texts_df, accumulate, test_matrix.shape, _SKETCH_SLICE_BYTES)


def _multiply_tfidf(
    buckets: np.ndarray, weights: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the blocks' TF-IDF rows by a dense matrix, in small batches so the gathered rows stay in CPU cache."""
    values = weights[buckets][:, None, :]
    columns = buckets & (_N_COLUMNS - 1)
    product = np.empty((len(buckets), 1, matrix.shape[1]), np.float32)
    for start in range(0, len(buckets), _BLOCKS_PER_BATCH):
        batch = slice(start, start + _BLOCKS_PER_BATCH)
        np.matmul(
            values[batch], matrix.take(columns[batch], axis=0), out=product[batch]
        )
    return product[:, 0]
