"""Byte-level BPE that applies the vocabulary's merges to the distinct words of a corpus.

Spark counts the words in the corpus and partitions the distinct ones across tasks. Each task indexes its words by token
pair and applies the merges in rank order, each to all of its occurrences at once. The resulting size-bounded lexicon is
sent to the tasks that encode the documents. Words too rare for the lexicon are encoded locally with the same algorithm,
one slice of the corpus at a time, so every word is encoded exactly and no text is shuffled.
"""

import base64
import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from visitsift.llm import frames
from visitsift.llm.frames import LARGE_SLICE_BYTES
from visitsift.llm.pieces import (
    SPLIT_PATTERN,
    concatenate_by_group,
    flatten,
    ids_type,
    split_independent_pieces,
    pack_ids,
)
from visitsift.llm.words import distinct, from_bytes, lookup_indices, to_utf8_buffer
from visitsift.sources import storage

_NONE = -1
_MAX_LEXICON_WORD_LENGTH = 64
_MERGE_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: tokens by rank, the token id of each byte, and the sorted merge pairs with their ranks."""

    tokens: pa.BinaryArray
    byte_tokens: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @staticmethod
    def load(path: str) -> "Vocabulary":
        """Load a rank file with one Base64 token and its rank per line. Ranks must be contiguous and start at 0."""
        with open(path, "rb") as rank_file:
            tokens_by_rank = {
                int(rank): base64.b64decode(token)
                for token, rank in map(bytes.split, rank_file)
            }
        return Vocabulary.of(
            [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]
        )

    @staticmethod
    def of(tokens: Sequence[bytes]) -> "Vocabulary":
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        pairs, pair_ranks = np.array(
            sorted([*merges, (np.iinfo(np.int64).max, _NONE)])
        ).T.copy()
        byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return Vocabulary(
            pa.array(tokens, pa.binary()),
            byte_tokens,
            pairs,
            pair_ranks.astype(np.int32),
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the token each pair merges into, or -1 if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.pair_ranks[indices], _NONE)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    lexicon_words: int = 1 << 18,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each full text and add ``ids`` and ``n_tokens``. Null and empty texts produce no tokens.

    There are no special tokens. ``packed`` returns the ids as little-endian 32-bit integers in a BINARY column instead
    of an array. ``with_decoded`` also adds the output of ``decode``, without a second round trip to Python.
    ``lexicon_words`` limits the size of the lexicon sent to every task; it affects performance only, not the result.
    """
    lexicon = build_lexicon(docs, vocabulary, lexicon_words)
    known_words, known_ids = (column.combine_chunks() for column in lexicon.columns)

    def encode_slice(texts: pa.Array) -> frames.Arrays:
        pieces = split_independent_pieces(texts)
        distinct_pieces, piece_indices = pieces.distinct()
        text_offsets = pieces.bounds
        del pieces
        words, word_indices, piece_offsets = _pretokenize(distinct_pieces)
        lexicon_indices = lookup_indices(words, known_words).copy()
        rare_indices = np.flatnonzero(lexicon_indices < 0)
        lexicon_indices[rare_indices] = len(known_words) + np.arange(len(rare_indices))
        word_ids = pa.concat_arrays(
            [
                known_ids,
                apply_merges(words.take(rare_indices), vocabulary).cast(known_ids.type),
            ]
        )
        ids = concatenate_by_group(
            concatenate_by_group(
                word_ids, lexicon_indices[word_indices], piece_offsets
            ),
            piece_indices,
            text_offsets,
        )
        return (
            pack_ids(ids) if packed else ids,
            ids.value_lengths(),
            *(_decode(ids, vocabulary) if with_decoded else []),
        )

    schema = f"ids {ids_type(packed)}, n_tokens long" + (
        ", decoded binary" if with_decoded else ""
    )
    return frames.add_columns(docs, ["text"], encode_slice, schema, _MERGE_SLICE_BYTES)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids``, packed or not, with their bytes in ``decoded``. Null ids produce no bytes; unknown ids raise.

    The result is BINARY because a sequence of ids may end partway through a multi-byte character.
    """
    return frames.add_columns(
        df,
        ["ids"],
        partial(_decode, vocabulary=vocabulary),
        "decoded binary",
        drop=["ids"],
    )


def build_lexicon(docs: DataFrame, vocabulary: Vocabulary, max_words: int) -> pa.Table:
    """Return ``(word, ids)`` for the most frequent words in the corpus, encoding them across the cluster."""
    spark = docs.sparkSession
    word_counts = (
        frames.map_slices(
            docs.select("text"), _count_words, "word string, n long", LARGE_SLICE_BYTES
        )
        .filter(octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    with storage.temporary_folder(spark, "words") as temp_dir:
        top_words = frames.top_k_words(
            storage.materialize(word_counts, temp_dir), max_words
        ).select("word")
        repartitioned = top_words.repartition(spark.sparkContext.defaultParallelism)
        encode_words = partial(_encode_words, vocabulary=vocabulary)
        return frames.map_slices(
            repartitioned,
            encode_words,
            "word string, ids array<int>",
            _MERGE_SLICE_BYTES,
        ).toArrow()


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply the BPE merges and return the token ids of each word.

    The tokens of all words share one doubly linked list. An inverted index maps each merge rank to the positions of its
    adjacent pairs. The lowest-ranked merge is applied everywhere, left to right where occurrences overlap, and only the
    pairs on either side of a merged position are looked up and reindexed. Stale entries are skipped when popped.
    """
    data, offsets = to_utf8_buffer(words)
    sentinel = len(data)
    tokens = np.append(vocabulary.byte_tokens[data], np.int32(len(vocabulary.tokens)))
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = np.arange(-1, sentinel, dtype=np.int32)
    next_pos[offsets - 1] = prev_pos[offsets] = sentinel
    pending_ranks = np.full(sentinel + 1, _NONE, np.int32)
    positions_by_rank: dict[int, list[np.ndarray]] = {}
    rank_heap: list[int] = []

    def index_pairs(positions: np.ndarray) -> None:
        pending_ranks[positions] = ranks = vocabulary.merge_ranks(
            tokens[positions], tokens[next_pos[positions]]
        )
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(ranks != np.append(_NONE, ranks[:-1]))
        for rank, start, end in zip(
            ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), None]
        ):
            if rank not in positions_by_rank:
                heapq.heappush(rank_heap, rank)
            positions_by_rank.setdefault(rank, []).append(positions[start:end])

    index_pairs(np.arange(sentinel, dtype=np.int32))
    while rank_heap:
        rank = heapq.heappop(rank_heap)
        left = np.concatenate(positions_by_rank.pop(rank))
        left = left[pending_ranks[left] == rank]
        if not len(left):
            continue
        if tokens[left[0]] == tokens[next_pos[left[0]]]:
            left = _drop_overlapping_pairs(np.unique(left), next_pos)
        right = next_pos[left]
        tokens[left], tokens[right], pending_ranks[right] = rank, _NONE, _NONE
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        neighbours = prev_pos[left]
        index_pairs(np.concatenate([neighbours[tokens[neighbours] != rank], left]))
        if rank_heap and rank_heap[0] < rank:
            raise ValueError(
                f"token {rank_heap[0]} is built from the later token {rank}: ranks are not a merge order"
            )

    remaining = np.flatnonzero(tokens[:sentinel] != _NONE)
    return pa.ListArray.from_arrays(
        np.searchsorted(remaining, offsets).astype(np.int32), tokens[remaining]
    )


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical tokens, starting from the left."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _decode(column: pa.Array, vocabulary: Vocabulary) -> frames.Arrays:
    ids, row_offsets = flatten(column)
    data, byte_offsets = to_utf8_buffer(vocabulary.tokens.take(ids))
    return [from_bytes(data, byte_offsets[row_offsets])]


def _pretokenize(pieces: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct matches of the split pattern, each match's index into them, and the piece offsets."""
    find_words = regex.compile(SPLIT_PATTERN).findall
    matches = pa.array(
        map(find_words, pieces.to_numpy(zero_copy_only=False)),
        pa.list_(pa.string()),
        size=len(pieces),
    )
    return *distinct(matches.values), matches.offsets.to_numpy()


def _count_words(texts: pa.Array) -> frames.Arrays:
    distinct_pieces, piece_indices = split_independent_pieces(texts).distinct()
    words, word_indices, piece_offsets = _pretokenize(distinct_pieces)
    weights = np.repeat(np.bincount(piece_indices), np.diff(piece_offsets))
    return words, np.bincount(word_indices, weights).astype(np.int64)


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> frames.Arrays:
    return words, apply_merges(words, vocabulary)
