"""Find documents that leak benchmark items, either verbatim or paraphrased.

Items are split into 16-word probes, and every document passage is compared with every probe by cosine similarity in the
corpus's latent space. A similar passage is only a candidate match. Verbatim excerpts are also candidates and are looked
up by n-gram hash, since a short excerpt may not make its passage similar to any probe. The words around each candidate
are then verified against the full item, using the longest common subsequence and the presence of the item's answer.

The benchmark is sent to the tasks in size-bounded blocks, so passages and vectors are never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    size,
    sort_array,
)

from visitsift.llm import frames
from visitsift.llm.latent import BLOCK_WORDS, LatentSpace, Passages, fit_latent_space
from visitsift.llm.words import (
    lookup_indices,
    extract_normalised_words,
    sequence_hashes,
)

_LEAKS_TYPE = "array<struct<item_id: long, kind: string, overlap: double, answer_found: boolean, cosine: double>>"
_COSINES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying a candidate match as a leak.

    Overlap is the fraction of the item's words in the longest common subsequence, capped at the fraction of the item's
    TF-IDF weight that is present, so that stop words alone cannot cause a match. A ``copy`` needs an overlap of at
    least ``copy_overlap``. A ``paraphrase`` needs at least ``paraphrase_overlap``, plus ``answer_share`` of the
    answer's weight. An ``excerpt`` needs ``excerpt_words`` consecutive matching words. Items with fewer than
    ``min_item_words`` words, including the answer, are skipped because their matches are indistinguishable from chance.
    """

    min_cosine: float = 0.35
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.45
    answer_share: float = 0.6
    excerpt_words: int = 13
    min_item_words: int = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    answer: str | None = None,
    space: LatentSpace | None = None,
    rules: LeakRules = LeakRules(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``leaks``, the best match for each leaked item sorted by ``item_id``, and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text``; ``answer`` names an optional answer column. For items without an
    answer, the last quarter of the words is used instead. ``space`` is fitted on ``docs`` if not provided. The
    documents are scanned once per ``block_bytes`` of benchmark text.

    Null texts, empty texts and an empty benchmark produce no leaks. Benchmark items are deduplicated, duplicate
    documents get identical results, and null ids are preserved.
    """
    space = space or fit_latent_space(docs)

    def with_leaks(df: DataFrame, items: Sequence[Row]) -> DataFrame:
        search = partial(
            _search_leaks,
            index=_ProbeIndex.of(items, space, rules),
            space=space,
            rules=rules,
        )
        return frames.add_columns(df, ["text"], search, f"leaks {_LEAKS_TYPE}")

    # Search the first block inline. For later blocks, materialise only the matches and join them back to the documents.
    join_key, extra_leaks_col = (
        frames.unique_column_name(docs, name) for name in ("key", "more")
    )
    blocks = _iter_item_blocks(benchmark, answer, block_bytes)
    first_block = next(blocks, None)
    result = (
        with_leaks(docs, first_block)
        if first_block
        else docs.withColumn("leaks", array().cast(_LEAKS_TYPE))
    )
    keyed_docs = docs.select("text", frames.document_key().alias(join_key))
    block_leaks = [
        frames.materialise(
            with_leaks(keyed_docs, items).select(join_key, explode("leaks")), "leaks"
        )
        for items in blocks
    ]
    if block_leaks:
        leaks_by_doc = (
            reduce(DataFrame.union, block_leaks)
            .groupBy(join_key)
            .agg(collect_set("col").alias(extra_leaks_col))
        )
        joined = result.withColumn(join_key, frames.document_key()).join(
            leaks_by_doc, join_key, "left"
        )
        result = joined.withColumn(
            "leaks", coalesce(concat("leaks", extra_leaks_col), "leaks")
        ).drop(join_key, extra_leaks_col)
    return result.withColumns(
        {"leaks": sort_array("leaks"), "contaminated": size("leaks") > 0}
    )


def common_subsequence_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the length of the longest common subsequence (LCS).

    Uses a bit-parallel algorithm with one bit per element of ``left`` (Hyyrö, 2004).
    """
    match_masks = {}
    for position, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for match_mask in filter(None, map(match_masks.get, right)):
        matched = row & match_mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(left) - row.bit_count()


class _BenchmarkItem(NamedTuple):
    """An item's word hashes, with the normalised weight of each distinct word in the item and in its answer."""

    item_id: int | None
    words: list[int]
    shares: dict[int, float]
    answer_shares: dict[int, float]
    extent: int


class _ProbeIndex(NamedTuple):
    """Probe embeddings and n-gram hashes for a block of benchmark items.

    Probe ``q`` starts at word ``first_word[q]`` of ``items[item[q]]``; its embedding is column ``q`` of ``vectors``.
    ``excerpts`` has one column per distinct n-gram of each item, sorted by hash. Each column holds the n-gram's hash,
    its start position, and the index of the probe containing its midpoint.
    """

    items: list[_BenchmarkItem]
    item: np.ndarray
    first_word: np.ndarray
    vectors: np.ndarray
    excerpts: np.ndarray

    @staticmethod
    def of(rows: Sequence[Row], space: LatentSpace, rules: LeakRules) -> "_ProbeIndex":
        def compute_weights(hashes: np.ndarray) -> dict[int, float]:
            hashes = np.unique(hashes)
            weights = space.rarity(hashes).astype(float)
            return dict(zip(hashes.tolist(), (weights / (weights.sum() or 1)).tolist()))

        items = []
        probe_locations = []
        probes = [np.zeros(0, np.uint64)]
        excerpts = [np.zeros((3, 0), np.int64)]
        item_ids, texts, answers = zip(*rows)
        for item_id, text, answer in zip(
            item_ids, _hash_words(texts), _hash_words(answers)
        ):
            words = (
                text
                if len(text) >= rules.min_item_words
                else np.concatenate([text, answer])
            )
            if len(words) < max(rules.min_item_words, 1):
                continue
            ngram_hashes, ngram_starts = np.unique(
                _hash_ngrams(words, rules.excerpt_words), return_index=True
            )
            excerpts.append(
                [
                    ngram_hashes,
                    ngram_starts,
                    len(probe_locations)
                    + (ngram_starts + rules.excerpt_words // 2) // BLOCK_WORDS,
                ]
            )
            last_start = max(len(words) - BLOCK_WORDS, 0)
            for start in (*range(0, last_start, BLOCK_WORDS), last_start):
                probe_locations.append((len(items), start))
                probes.append(words[start : start + BLOCK_WORDS])
            answer_words = answer if len(answer) else words[3 * len(words) // 4 :]
            items.append(
                _BenchmarkItem(
                    item_id,
                    words.tolist(),
                    compute_weights(words),
                    compute_weights(answer_words),
                    len(text) + len(answer),
                )
            )
        vectors = space.embed(
            Passages.of(
                np.concatenate(probes), np.array([len(probe) for probe in probes])
            )
        )
        probe_locations = np.array(probe_locations, np.int64).reshape(-1, 2).T
        excerpts = np.hstack(excerpts)
        return _ProbeIndex(
            items,
            *probe_locations,
            np.ascontiguousarray(vectors.T),
            excerpts.take(excerpts[0].argsort(), 1),
        )


def _iter_item_blocks(
    benchmark: DataFrame, answer: str | None, block_bytes: int
) -> Iterator[list[Row]]:
    answer_col = (frames.quoted_column(answer) if answer else lit(None)).cast("string")
    items = benchmark.select(
        col("item_id").cast("long"), "text", answer_col.alias("answer")
    ).distinct()
    block, n_bytes = [], 0
    for row in items.toLocalIterator():
        block.append(row)
        n_bytes += len(f"{row.item_id}{row.text}{row.answer}".encode())
        if n_bytes >= block_bytes:
            yield block
            block, n_bytes = [], 0
    if block:
        yield block


def _hash_words(texts: Sequence[str | None]) -> list[np.ndarray]:
    words = extract_normalised_words(pa.array(texts, pa.string()))
    return np.split(words.hashes(), words.bounds[1:-1])


def _search_leaks(
    texts: pa.Array, index: _ProbeIndex, space: LatentSpace, rules: LeakRules
) -> list[list]:
    words = extract_normalised_words(texts)
    hashes = words.hashes()
    passages = Passages.of(hashes, words.counts)
    vectors = space.embed(passages)
    cosine_candidates = _find_cosine_candidates(
        passages, vectors, index, rules.min_cosine
    )
    ngram_candidates = _find_ngram_candidates(
        hashes, words.bounds, passages, vectors, index, rules.excerpt_words
    )

    # Bucket candidates by start position so that nearby matches for the same item are verified together.
    max_cosine_by_bucket = {}
    for text_idx, item_idx, start, cosine in chain(cosine_candidates, ngram_candidates):
        bucket_size = max(BLOCK_WORDS, index.items[item_idx].extent // 4)
        bucket = (text_idx, item_idx, start // bucket_size * bucket_size, bucket_size)
        max_cosine_by_bucket[bucket] = max(
            cosine, max_cosine_by_bucket.get(bucket, cosine)
        )

    best_leaks = [{} for _ in range(len(texts))]
    for (text_idx, item_idx, start, bucket_size), cosine in sorted(
        max_cosine_by_bucket.items(), key=itemgetter(1), reverse=True
    ):
        item = index.items[item_idx]
        text_hashes = hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        leak = _verify_candidate(
            item,
            text_hashes[
                max(start - bucket_size, 0) : start + item.extent + 3 * bucket_size
            ].tolist(),
            rules,
        )
        if leak and (
            item_idx not in best_leaks[text_idx]
            or leak["overlap"] > best_leaks[text_idx][item_idx]["overlap"]
        ):
            best_leaks[text_idx][item_idx] = leak | {
                "cosine": min(round(cosine, 3), 1.0)
            }
    return [[list(leaks.values()) for leaks in best_leaks]]


def _find_cosine_candidates(
    passages: Passages, vectors: np.ndarray, index: _ProbeIndex, min_cosine: float
) -> Iterator[tuple]:
    """Yield a candidate for every passage-probe pair with a cosine similarity of at least ``min_cosine``.

    Each candidate is ``(text index, item index, estimated word offset of the item in the text, cosine)``.
    """
    n_probes = max(len(index.item), 1)
    batch_size = max(_COSINES_PER_BATCH // n_probes, 1)
    for offset in range(0, len(vectors), batch_size):
        cosines = (vectors[offset : offset + batch_size] @ index.vectors).ravel()
        matches = np.flatnonzero(cosines >= min_cosine)
        passage_indices, probe_indices = (
            offset + matches // n_probes,
            matches % n_probes,
        )
        starts = passages.first_word[passage_indices] - index.first_word[probe_indices]
        yield from zip(
            *(
                column.tolist()
                for column in (
                    passages.text[passage_indices],
                    index.item[probe_indices],
                    starts,
                    cosines[matches],
                )
            )
        )


def _find_ngram_candidates(
    hashes: np.ndarray,
    offsets: np.ndarray,
    passages: Passages,
    vectors: np.ndarray,
    index: _ProbeIndex,
    ngram_size: int,
) -> Iterator[tuple]:
    """Yield a candidate for every n-gram that a text shares with an item, regardless of cosine similarity.

    Candidates have the same format as in ``_find_cosine_candidates``.
    """
    text_ngrams = _hash_ngrams(hashes, ngram_size)
    item_ngrams = index.excerpts[0]
    positions = np.flatnonzero(
        lookup_indices(pa.array(text_ngrams), pa.array(item_ngrams)) >= 0
    )
    positions = positions[
        positions + ngram_size <= offsets[offsets.searchsorted(positions, "right")]
    ]
    text_indices = offsets.searchsorted(positions, "right") - 1
    passage_indices = (offsets[passages.text] + passages.first_word).searchsorted(
        positions, "right"
    ) - 1
    lows, highs = (
        item_ngrams.searchsorted(text_ngrams[positions], side)
        for side in ("left", "right")
    )
    for text_idx, word_offset, passage_idx, low, high in zip(
        text_indices.tolist(),
        positions - offsets[text_indices],
        passage_indices,
        lows,
        highs,
    ):
        _, ngram_starts, probe_indices = index.excerpts[:, low:high]
        columns = (
            index.item[probe_indices],
            word_offset - ngram_starts,
            vectors[passage_idx] @ index.vectors[:, probe_indices],
        )
        yield from (
            (text_idx, *values)
            for values in zip(*(column.tolist() for column in columns))
        )


def _hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sliding window of ``ngram_size`` words."""
    starts = np.arange(len(hashes) - max(ngram_size - 1, 0))
    return sequence_hashes(hashes, starts, starts + ngram_size).view(np.int64)


def _verify_candidate(
    item: _BenchmarkItem, context_words: list[int], rules: LeakRules
) -> dict | None:
    shared_words = item.shares.keys() & context_words
    shared_weight = sum(map(item.shares.get, shared_words))
    if (
        shared_weight < rules.paraphrase_overlap
        and sum(word in shared_words for word in item.words) < rules.excerpt_words
    ):
        return None
    lcs_length = common_subsequence_length(item.words, context_words)
    overlap = round(min(lcs_length / len(item.words), shared_weight), 6)
    answer_found = (
        sum(map(item.answer_shares.get, item.answer_shares.keys() & context_words))
        >= rules.answer_share
    )
    if overlap >= rules.copy_overlap:
        kind = "copy"
    elif overlap >= rules.paraphrase_overlap and answer_found:
        kind = "paraphrase"
    elif lcs_length >= rules.excerpt_words and _distinct_ngrams(
        item.words, rules.excerpt_words
    ) & _distinct_ngrams(context_words, rules.excerpt_words):
        kind = "excerpt"
    else:
        return None
    return {
        "item_id": item.item_id,
        "kind": kind,
        "overlap": overlap,
        "answer_found": answer_found,
    }


def _distinct_ngrams(words: list[int], ngram_size: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[shift:] for shift in range(ngram_size))))
