"""Assign word classes by exchange clustering (Martin, Liermann and Ney, Speech Communication 1998).

The exchange algorithm reassigns one unit at a time to the class that maximizes the corpus's class bigram likelihood.
Each sufficiently frequent word is its own unit. Rare words have too little data to be clustered individually, so they
are bucketed by suffix, as are unseen words. Every token in the corpus is therefore counted and has a class.

The most frequent words determine the classes and must be reassigned sequentially; their bigram table has a small, fixed
size. All other words are then reassigned in parallel across the cluster, each scored against the same class counts
(following Uszkoreit and Brants, ACL 2008).

Classes are sent to tasks in a size-limited lookup table. Units that do not fit are kept in a distributed overflow table
``(word, unit, home)``, which is joined to the texts on ``word``. The ``home`` column holds the class id.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    monotonically_increasing_id,
    nvl,
    octet_length,
    struct,
    xxhash64,
)

from visitsift.llm import frames
from visitsift.llm.frames import LARGE_SLICE_BYTES, Batches
from visitsift.llm.words import (
    Spans,
    split_on_whitespace,
    counts_to_offsets,
    from_bytes,
    offsets_to_group_ids,
    lookup_indices,
    to_utf8_buffer,
)
from visitsift.sources import storage

LOOKUP_SLICE_BYTES = 4 << 20

_SUFFIX_BYTES = 3
_MAX_LOOKUP_WORD_LENGTH = 64
_CONTEXT_DTYPE = np.dtype([("kind", "<u2"), ("n", "<u4")])
_OVERFLOW_TYPE = "array<struct<word: string, unit: long, home: long>>"


@dataclass(frozen=True)
class ClusteringConfig:
    """Configuration for ``cluster_words``.

    Attributes:
        n_classes: Total number of classes. The last is reserved for the end token.
        n_endings: Number of suffix buckets, into which rare words are hashed by their last three bytes.
        seed_words: Number of most frequent words that are clustered sequentially along with the suffix buckets.
        seed_sweeps: Maximum number of sequential passes; stops early on convergence.
        min_count: Minimum frequency for a word to be its own unit.
        max_words: Maximum number of words in the lookup table sent to tasks, which always includes the seed words.
            Affects performance only, never the result.
        sweeps: Number of distributed passes over the non-seed words. Each pass scans the corpus.
    """

    n_classes: int = 64
    n_endings: int = 512
    seed_words: int = 512
    seed_sweeps: int = 8
    min_count: int = 30
    max_words: int = 1 << 18
    sweeps: int = 1

    def __post_init__(self) -> None:
        if self.n_classes < 2 or self.n_endings < 1:
            raise ValueError(
                "there must be at least two classes and one group of endings"
            )


class WordClasses(NamedTuple):
    """Lookup table from unit to class. Unit ids cover ``words`` first, then the suffix buckets, then the end token."""

    words: pa.Array
    classes: np.ndarray

    @property
    def n_classes(self) -> int:
        return int(self.classes[-1]) + 1

    def including(self, overflow: pa.Array) -> "WordClasses":
        """Return the table extended with the words in a slice's ``overflow`` column, numbered after ``words``."""
        words, _, class_ids = _distinct_entries(overflow)
        if not len(words):
            return self
        words = pa.concat_arrays([self.words, words.cast(self.words.type)])
        return WordClasses(words, np.insert(self.classes, len(self.words), class_ids))

    def units_of(self, words: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_buffer(words)
        suffixes = Spans(
            data,
            np.maximum(offsets[:-1], offsets[1:] - _SUFFIX_BYTES),
            offsets[1:],
            offsets,
        )
        buckets = suffixes.hashes() % (len(self.classes) - len(self.words) - 1)
        indices = lookup_indices(words, self.words)
        return np.where(
            indices >= 0, indices, len(self.words) + buckets.astype(np.int64)
        )

    def unit_sequence(self, tokens: "Tokens") -> np.ndarray:
        """Return the unit ids of all texts, with an end token after each text and before the first."""
        return np.insert(
            self.units_of(tokens.words)[tokens.places],
            tokens.bounds,
            len(self.classes) - 1,
        )

    def ngrams(self, tokens: "Tokens", order: int) -> np.ndarray:
        """Return each token's index in a flattened class n-gram table. Texts are left-padded with end tokens."""
        sequence = self.classes[self.unit_sequence(tokens)]
        end_class = self.classes[-1]
        flat_idx, history = sequence[1:], sequence[:-1]
        for lag in range(1, order):
            flat_idx = flat_idx + history * self.n_classes**lag
            history = np.where(history == end_class, end_class, np.roll(history, 1))
        return flat_idx


class Tokens(NamedTuple):
    """Dictionary-encoded, whitespace-separated, ASCII-lowercased tokens.

    ``words`` holds the distinct words, ``places`` each token's index into ``words``, and ``bounds`` the text offsets.
    """

    words: pa.Array
    places: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Tokens":
        words = split_on_whitespace(pc.ascii_lower(texts))
        return Tokens(*words.distinct(), words.bounds)


def cluster_words(
    texts: DataFrame,
    vocabulary: DataFrame,
    config: ClusteringConfig = ClusteringConfig(),
) -> tuple[WordClasses, DataFrame | None]:
    """Cluster the words in ``texts`` and return the lookup table and the overflow table, if any.

    ``vocabulary`` is the materialized ``(word, n)`` table of word counts for ``texts``.
    """
    frequent_words = vocabulary.filter(col("n") >= config.min_count)
    words, _ = collect_top_words(
        frequent_words, max(config.max_words, config.seed_words)
    )
    seeds = words[: config.seed_words]
    identity_lookup = WordClasses(seeds, np.arange(len(seeds) + config.n_endings + 1))
    bigrams = count_ngrams(
        with_overflow(texts, identity_lookup, None), identity_lookup, 2
    )
    seed_classes = run_sequential_exchange(
        bigrams, config.n_classes, config.seed_sweeps
    )
    lookup = WordClasses(
        words,
        np.append(
            seed_classes[identity_lookup.units_of(words)], seed_classes[len(seeds) :]
        ),
    )
    n_words = frequent_words.count()
    overflow = (
        _build_overflow_table(frequent_words, lookup) if n_words > len(words) else None
    )
    for _ in range(config.sweeps if n_words > len(seeds) else 0):
        lookup, overflow = _run_parallel_exchange(
            texts, lookup, overflow, first_word=len(seeds)
        )
    return lookup, overflow


def with_overflow(
    df: DataFrame, lookup: WordClasses, overflow: DataFrame | None
) -> DataFrame:
    """Add an ``overflow`` column with the overflow table's entries for the words in each ``text``."""
    empty = array().cast(_OVERFLOW_TYPE)
    if overflow is None:
        return df.withColumn("overflow", empty)

    def find_missing_words(texts: pa.Array, text_hashes: pa.Array) -> frames.Arrays:
        words, indices, offsets = Tokens.of(texts)
        missing = np.flatnonzero((lookup_indices(words, lookup.words) < 0)[indices])
        text_idx, word_idx = np.divmod(
            np.unique(
                offsets_to_group_ids(offsets)[missing] * len(words) + indices[missing]
            ),
            len(words),
        )
        return words.take(word_idx), text_hashes.take(text_idx)

    # Hash collisions are harmless: the affected texts just get extra, unused entries.
    keyed = df.withColumn("text_hash", xxhash64("text"))
    texts = keyed.select("text", "text_hash")
    entries = (
        frames.map_slices(
            texts, find_missing_words, "word string, text_hash long", LOOKUP_SLICE_BYTES
        )
        .join(overflow, "word")
        .groupBy("text_hash")
        .agg(collect_set(struct("word", "unit", "home")).alias("overflow"))
    )
    return keyed.join(entries, "text_hash", "left").select(
        *df.columns, nvl("overflow", empty).alias("overflow")
    )


def count_ngrams(texts: DataFrame, lookup: WordClasses, order: int) -> np.ndarray:
    """Count class n-grams in ``(text, overflow)`` rows. The result has one axis per n-gram position."""

    def accumulate(counts: np.ndarray, texts: pa.Array, overflow: pa.Array) -> None:
        np.add.at(
            counts.reshape(-1),
            lookup.including(overflow).ngrams(Tokens.of(texts), order),
            1.0,
        )

    return frames.sum_over_slices(
        texts, accumulate, [lookup.n_classes] * order, LOOKUP_SLICE_BYTES
    )


def collect_top_words(vocabulary: DataFrame, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Collect up to ``limit`` words and their counts, most frequent first, skipping words over the maximum length."""
    table = frames.top_k_words(
        vocabulary.filter(octet_length("word") <= _MAX_LOOKUP_WORD_LENGTH), limit
    ).toArrow()
    return table["word"].combine_chunks(), table["n"].to_numpy()


def run_sequential_exchange(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Return each unit's class, given the unit bigram counts. The last class is reserved for the last unit."""
    unit_counts = bigrams.sum(axis=1)
    active_units = [
        unit
        for unit in np.argsort(-unit_counts[:-1], kind="stable")
        if unit_counts[unit]
    ]
    classes = np.zeros(len(unit_counts), np.intp)
    classes[active_units], classes[-1] = (
        np.arange(len(active_units)) % (n_classes - 1),
        n_classes - 1,
    )
    membership = np.eye(n_classes)[classes]
    class_bigrams = membership.T @ bigrams @ membership
    for _ in range(max_sweeps):
        prev_classes = classes.copy()
        for unit in active_units:
            self_loops = bigrams[unit, unit]
            contexts = np.array(
                [
                    np.bincount(classes, freqs, n_classes)
                    for freqs in (bigrams[unit], bigrams[:, unit])
                ]
            )
            contexts[:, classes[unit]] -= self_loops
            class_bigrams = _add_unit_counts(
                class_bigrams, classes[unit], *-contexts, -self_loops
            )
            classes[unit] = _find_best_class(class_bigrams, *contexts, self_loops)
            class_bigrams = _add_unit_counts(
                class_bigrams, classes[unit], *contexts, self_loops
            )
        if np.array_equal(classes, prev_classes):
            break
    return classes


def _build_overflow_table(frequent_words: DataFrame, lookup: WordClasses) -> DataFrame:
    """Return the frequent words missing from ``lookup``, numbered after its words, in their suffix bucket's class."""

    def find_missing_words(words: pa.Array) -> frames.Arrays:
        units = lookup.units_of(words)
        missing = np.flatnonzero(units >= len(lookup.words))
        return words.take(missing), lookup.classes[units[missing]]

    overflow = frames.map_slices(
        frequent_words.select("word"),
        find_missing_words,
        "word string, home long",
        LOOKUP_SLICE_BYTES,
    )
    return frames.materialise(
        overflow.withColumn("unit", monotonically_increasing_id() + len(lookup.words)),
        "classes",
    )


def _distinct_entries(overflow: pa.Array) -> list[pa.Array]:
    """Return the words, units and classes in a slice's ``overflow`` column, deduplicated and sorted by unit."""
    entries = overflow.flatten()
    return entries.take(
        np.unique(entries.field("unit"), return_index=True)[1]
    ).flatten()


def _run_parallel_exchange(
    texts: DataFrame, lookup: WordClasses, overflow: DataFrame | None, first_word: int
) -> tuple[WordClasses, DataFrame | None]:
    """Reassign all words from ``first_word`` onward. Only lookup table assignments are collected to the driver."""
    texts = with_overflow(texts, lookup, overflow)
    if overflow is None:
        units, class_ids = (
            _assign_best_classes(texts, lookup, first_word).toArrow().columns
        )
    else:
        with storage.temporary_folder(texts.sparkSession, "exchange") as tmp_dir:
            texts = storage.materialize(texts, f"{tmp_dir}/texts")
            assignments = storage.materialize(
                _assign_best_classes(texts, lookup, first_word), f"{tmp_dir}/moves"
            )
            units, class_ids = (
                assignments.filter(col("unit") < len(lookup.words)).toArrow().columns
            )
            overflow = frames.materialise(
                overflow.drop("home").join(assignments, "unit"), "classes"
            )
    classes = lookup.classes.copy()
    classes[units] = class_ids
    return WordClasses(lookup.words, classes), overflow


def _assign_best_classes(
    texts: DataFrame, lookup: WordClasses, first_word: int
) -> DataFrame:
    """Count each word's neighbouring classes per slice, aggregate the counts by unit, and select the best class."""
    class_bigrams = count_ngrams(texts, lookup, 2)
    n_classes = lookup.n_classes
    # A context is the next token's class, the previous token's class, or the same word on either side (a self-loop).
    n_kinds = 2 * n_classes + 1

    def count_contexts(texts: pa.Array, overflow: pa.Array) -> frames.Arrays:
        local_lookup = lookup.including(overflow)
        sequence = local_lookup.unit_sequence(Tokens.of(texts))
        idx = np.flatnonzero(
            (sequence >= first_word) & (sequence < len(local_lookup.words))
        )
        neighbours = sequence[[idx + 1, idx - 1]]
        kinds = np.where(
            neighbours == sequence[idx],
            n_kinds - 1,
            local_lookup.classes[neighbours] + [[0], [n_classes]],
        )
        flat_idx, counts = np.unique(
            sequence[idx] * n_kinds + kinds, return_counts=True
        )
        units, sizes = np.unique(flat_idx // n_kinds, return_counts=True)
        contexts = np.rec.fromarrays([flat_idx % n_kinds, counts], _CONTEXT_DTYPE)
        packed = from_bytes(
            contexts.tobytes(), counts_to_offsets(sizes) * _CONTEXT_DTYPE.itemsize
        )
        global_units = np.append(
            np.arange(len(lookup.words)), _distinct_entries(overflow)[1]
        )
        return global_units[units], local_lookup.classes[units], packed

    def sum_contexts(batches: Batches) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            data, offsets = to_utf8_buffer(batch["contexts"])
            contexts = data.view(_CONTEXT_DTYPE)
            units, first_idx, inverse = np.unique(
                batch["unit"], return_index=True, return_inverse=True
            )
            flat_idx = (
                inverse[offsets_to_group_ids(offsets // _CONTEXT_DTYPE.itemsize)]
                * n_kinds
                + contexts["kind"]
            )
            counts = np.bincount(flat_idx, contexts["n"], len(units) * n_kinds).reshape(
                -1, n_kinds
            )
            yield from zip(
                units.tolist(), batch["home"].take(first_idx).to_pylist(), counts
            )

    def assign(unit: int, class_id: int, counts: np.ndarray) -> dict[str, int]:
        neighbour_counts = counts[:-1].reshape(2, -1)
        self_loops = counts[-1] / 2
        bigrams_without_unit = _add_unit_counts(
            class_bigrams, class_id, *-neighbour_counts, -self_loops
        )
        return {
            "unit": unit,
            "home": _find_best_class(
                bigrams_without_unit, *neighbour_counts, self_loops
            ),
        }

    def assign_classes(batches: Batches) -> Batches:
        by_unit = groupby(sum_contexts(batches), itemgetter(0, 1))
        rows = (
            assign(unit, class_id, sum(counts for *_, counts in group))
            for (unit, class_id), group in by_unit
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(rows, 10_000)
        )

    contexts = frames.map_slices(
        texts,
        count_contexts,
        "unit long, home long, contexts binary",
        LARGE_SLICE_BYTES,
    )
    return (
        contexts.repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(assign_classes, "unit long, home long")
    )


def _add_unit_counts(
    class_bigrams: np.ndarray,
    class_id: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return a copy of ``class_bigrams`` with a unit's counts added to ``class_id``.

    ``self_loops`` is the number of times the unit follows itself.
    """
    class_bigrams = class_bigrams.copy()
    class_bigrams[class_id] += next_counts
    class_bigrams[:, class_id] += prev_counts
    class_bigrams[class_id, class_id] += self_loops
    return class_bigrams


def _find_best_class(
    class_bigrams: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: float,
) -> int:
    """Return the word class with the highest log-likelihood gain for a unit not counted in ``class_bigrams``."""

    def gain(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
        updated = counts + delta
        return updated * np.log(np.maximum(updated, 1)) - counts * np.log(
            np.maximum(counts, 1)
        )

    diag = class_bigrams.diagonal()
    has_next = next_counts > 0
    has_prev = prev_counts > 0
    gains = gain(class_bigrams[:, has_next], next_counts[has_next]).sum(axis=1) + gain(
        class_bigrams[has_prev].T, prev_counts[has_prev]
    ).sum(axis=1)
    gains += (
        gain(diag, next_counts + prev_counts + self_loops)
        - gain(diag, next_counts)
        - gain(diag, prev_counts)
    )
    return int(
        (
            gains
            - 2
            * gain(
                class_bigrams.sum(axis=1) + prev_counts, next_counts.sum() + self_loops
            )
        )[:-1].argmax()
    )
