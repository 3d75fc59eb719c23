"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and meet-in-the-middle matching.

Two fingerprints within Hamming distance ``r`` are both within half of ``r`` of some third value. Each distinct
fingerprint therefore emits all its bit-flip variants within half the radius, a shuffle co-locates equal variants, and
colliding fingerprints are verified and linked. There are no false negatives, and the number of fingerprints per variant
is bounded by the size of the Hamming ball.

Variants are shuffled in buckets (the ``parcel`` column). The shuffle key is the variant XOR-folded to a few bits, and
one row represents all variants of a fingerprint with the same key; the receiving task expands them. At radius 4 this
shuffles about a hundred rows per fingerprint instead of 2,081. The key width grows with the corpus to keep the data per
key small.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    posexplode,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from visitsift.llm import frames
from visitsift.llm.components import EDGES_SCHEMA, connected_components, merge_links
from visitsift.llm.frames import Batches
from visitsift.llm.words import (
    split_on_whitespace,
    counts_to_offsets,
    indices_within_groups,
    to_utf8_buffer,
)
from visitsift.sources import storage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLES_AT_ONCE = 1 << 15
_VARIANTS_PER_KEY = 1 << 16
_VARIANTS_AT_ONCE = 1 << 18
_LEAST_KEY_BITS = 12


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a BIGINT ``fingerprint`` with the bits that are set in more than half of a text's XXH64 shingle hashes.

    Shingles are n-grams of whitespace-separated, ASCII-lowercased words, including duplicates. A text with too few
    words is a single shingle; a null text or one without words has fingerprint zero.
    """
    return frames.add_columns(
        docs,
        ["text"],
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "fingerprint long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates; other columns are ignored.

    Fingerprints that differ in at most ``max_distance`` bits are linked. ``component_id`` is the smallest id in the
    connected component, and is null only if all its ids are null. Texts without words are grouped like any others.
    """
    doc_fingerprints, representatives = _group_by_fingerprint(
        docs, shingle_words, max_distance
    )
    groups = doc_fingerprints.join(representatives, "fingerprint")
    return groups.select(
        "key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group, with all its columns. Ties are broken by content."""
    key = frames.unique_column_name(docs, "key")
    _, representatives = _group_by_fingerprint(docs, shingle_words, max_distance)
    candidates = frames.deduplicate_by_key(
        docs.withColumn(key, frames.document_key()), key, frames.content_hash(docs)
    )
    return candidates.join(
        representatives.select(col("keeper").alias(key)).distinct(), key, "left_semi"
    ).drop(key)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``(node, root)`` edges that form the same components as linking all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and have unique values in its ``fingerprint`` column.
    """
    bit_flips = [
        bits
        for size in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), size)
    ]
    masks = np.array([sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64)
    key_bits = max(
        _LEAST_KEY_BITS,
        (fingerprints.count() * len(masks) // _VARIANTS_PER_KEY).bit_length(),
    )
    folded = np.bitwise_xor.reduce(
        [masks >> shift for shift in range(0, 64, key_bits)]
    ) & ((1 << key_bits) - 1)
    masks = masks[np.argsort(folded)].view(np.int64)
    key_masks, bucket_sizes = np.unique(folded, return_counts=True)
    bucket_offsets = counts_to_offsets(bucket_sizes)
    rows_per_batch = _VARIANTS_AT_ONCE * len(bucket_sizes) // len(masks) + 1

    def find_edges(batches: Batches) -> Batches:
        for batch in _rebatch_on_key_boundaries(batches, rows_per_batch):
            bucket_ids = batch["parcel"].to_numpy()
            sizes = bucket_sizes[bucket_ids]
            originals = np.repeat(batch["fingerprint"].to_numpy(), sizes)
            variants = (
                originals
                ^ masks[
                    np.repeat(bucket_offsets[bucket_ids], sizes)
                    + indices_within_groups(sizes)
                ]
            )
            yield _find_verified_pairs(variants, originals, max_distance)

    buckets = fingerprints.select(
        "fingerprint", _fold_bits(col("fingerprint"), key_bits).alias("own_key")
    ).select("*", posexplode(lit(key_masks.astype(np.int64))).alias("parcel", "change"))
    keyed = buckets.select(
        col("own_key").bitwiseXOR(col("change")).alias("key"), "fingerprint", "parcel"
    )
    shuffled = keyed.repartition("key").sortWithinPartitions("key")
    return shuffled.mapInArrow(
        lambda batches: merge_links(find_edges(batches)), EDGES_SCHEMA
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, fingerprint)`` per row and ``(fingerprint, keeper)`` per distinct fingerprint.

    ``keeper`` is the key of the group's representative, its first document by id.
    """
    keyed = with_fingerprints(
        docs.select("text", frames.document_key().alias("key")), shingle_words
    )
    doc_fingerprints = frames.materialise(keyed.drop("text"), "fingerprints")
    min_key = min_by("key", struct(isnull("key.doc_id"), "key"))
    with storage.temporary_folder(docs.sparkSession, "simhash") as tmp_dir:
        nodes = storage.materialize(
            doc_fingerprints.groupBy("fingerprint").agg(min_key.alias("key")),
            f"{tmp_dir}/values",
        )
        roots = connected_components(link_fingerprints(nodes, max_distance)).toDF(
            "fingerprint", "root"
        )
        members = nodes.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        members = storage.materialize(members, f"{tmp_dir}/members")
        # Spark's skew join optimization only applies to plain inputs, so materialize aggregates before joining.
        representatives = storage.materialize(
            members.groupBy("root").agg(min_key.alias("keeper")), f"{tmp_dir}/firsts"
        )
        return doc_fingerprints, frames.materialise(
            members.join(representatives, "root").select("fingerprint", "keeper"),
            "keepers",
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_on_whitespace(pc.ascii_lower(texts))
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(words.strings(), "", " ")
    )
    normalized = data.tobytes()
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = np.repeat(words.bounds[:-1], n_shingles) + indices_within_groups(
        n_shingles
    )
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(widths, n_shingles)] - 1
    digests = (
        xxh64_intdigest(normalized[start:end], _SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hashes = np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)

    bit_counts = np.zeros((len(texts), 64), np.int64)
    shingle_offsets = counts_to_offsets(n_shingles).tolist()
    for text_idx, (begin, end) in enumerate(zip(shingle_offsets, shingle_offsets[1:])):
        for start in range(begin, end, _SHINGLES_AT_ONCE):
            bits = np.unpackbits(
                hashes[start : min(start + _SHINGLES_AT_ONCE, end)]
            ).reshape(-1, 64)
            bit_counts[text_idx] += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles[:, None]).view("<i8")


def _fold_bits(value: Column, n_bits: int) -> Column:
    folded = value
    for shift in range(n_bits, 64, n_bits):
        folded = folded.bitwiseXOR(shiftrightunsigned(value, shift))
    return folded.bitwiseAND((1 << n_bits) - 1)


def _rebatch_on_key_boundaries(batches: Batches, n_rows: int) -> Batches:
    """Rebatch rows sorted by ``key``, splitting at the first key boundary after every ``n_rows`` rows."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > n_rows:
            keys = buffer["key"].to_numpy()
            split_idx = np.searchsorted(keys, keys[n_rows], "right")
            if split_idx == len(buffer):
                break
            yield buffer[:split_idx]
            buffer = buffer[split_idx:]
    if buffer is not None:
        yield buffer


def _find_verified_pairs(
    variants: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Pair the fingerprints that share a variant with a single hub, avoiding an all-pairs comparison.

    A hub within ``max_distance // 2`` of the variant is within ``max_distance`` of all fingerprints that share it.
    Every true pair shares a variant with such a hub. With an odd radius, other variants can produce false positives,
    which the distance check filters out.
    """
    sorted_variants = np.sort(variants)
    shared_variants = np.unique(
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    has_collision = pc.is_in(variants, pa.array(shared_variants)).to_numpy(
        zero_copy_only=False
    )
    variants = variants[has_collision]
    fingerprints = fingerprints[has_collision]
    order = np.lexsort(
        [
            fingerprints,
            _hamming_distance(fingerprints, variants) > max_distance // 2,
            variants,
        ]
    )
    variants = variants[order]
    fingerprints = fingerprints[order]
    hubs = fingerprints[np.searchsorted(variants, variants)]
    is_match = (fingerprints != hubs) & (
        _hamming_distance(fingerprints, hubs) <= max_distance
    )
    pairs = np.unique(np.stack([fingerprints[is_match], hubs[is_match]]), axis=1)
    return pa.record_batch({"node": pairs[0], "root": pairs[1]})


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
