import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import table
from visitsift.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = words_of(text, lower=True)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_brute_force_pairwise_comparison(spark):
    original = generate_text(0, 300)
    near_duplicates = [
        original.replace(word, "changed", 1) for word in words_of(original)[::12]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original.upper(),
        *near_duplicates,
        generate_text(1, 70_000),
        *(generate_text(n, 50) for n in range(2, 20)),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    expected = find_component_roots(range(len(texts)), similar_pairs)
    assert len(set(fingerprints)) > len(set(expected.values())) + 5

    rows = collect_sorted_by_id(
        simhash.find_near_duplicate_groups(
            with_conflicting_columns(
                documents(spark, texts), "fingerprint", "key", "root"
            )
        )
    )
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert {row["doc_id"]: row["component_id"] for row in rows} == expected


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_linked_components_match_brute_force_within_hamming_radius(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(simhash, "_VARIANTS_AT_ONCE", 2000)
    rng, fingerprints = random.Random(radius), set()
    for _ in range(25):
        fingerprint = rng.getrandbits(64)
        for _ in range(10):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint - 2**63)
    edges = simhash.link_fingerprints(
        table(spark, "fingerprint long", zip(fingerprints)), radius
    ).collect()
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, similar_pairs
    )


def test_keeps_one_complete_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 60) for seed in range(4))
    ids = [None, 7, 7, 9, 7, None, None, 3, 2, 1]
    texts = [a, a, a, a.upper(), b, c, c, d, None, ""]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "key", "place", "fingerprint"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = sorted(
        (
            (row.doc_id, row.text, row.key, row.place)
            for row in deduplicated_df.collect()
        ),
        key=repr,
    )
    expected = [(7, a), (7, b), (None, c), (3, d), (1, "")]
    assert actual == sorted(((*row, "theirs", "theirs") for row in expected), key=repr)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
