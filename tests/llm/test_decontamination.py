import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import table
from visitsift.llm import latent
from visitsift.llm.decontamination import (
    LeakRules,
    common_subsequence_length,
    find_leaks,
)

BENCHMARK_ITEMS = [generate_text(1000 + index, 15 + 5 * index) for index in range(10)]
CLEAN_TEXTS = [generate_text(index, 200) for index in range(80)]


def insert_leak(text: str, leak: str, offset: int = 37) -> str:
    words = words_of(text)
    return " ".join([*words[:offset], leak, *words[offset:]])


def perturb_words(item: str, stride: int, first: int = 0) -> str:
    words = words_of(item)
    return " ".join(
        "ha" + word if index % stride in range(first + 1) else word
        for index, word in enumerate(words)
    )


def get_leak_kinds(rows: list[dict]) -> list[list[tuple]]:
    assert all(row["contaminated"] == bool(row["leaks"]) for row in rows)
    return [[(leak["item_id"], leak["kind"]) for leak in row["leaks"]] for row in rows]


@pytest.fixture(scope="module")
def space(spark) -> latent.LatentSpace:
    return latent.fit_latent_space(documents(spark, CLEAN_TEXTS))


@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=40)
)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    dp = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        dp[i + 1, j + 1] = (
            dp[i, j] + 1 if left[i] == right[j] else max(dp[i, j + 1], dp[i + 1, j])
        )
    assert common_subsequence_length(left, right) == dp[-1, -1]


def test_latent_factors_match_exact_svd_at_sufficient_rank(spark):
    texts = [*CLEAN_TEXTS[:5], *EDGE_CASE_TEXTS]
    space = latent.fit_latent_space(documents(spark, texts), rank=80)
    passages = latent.split_passages(pa.array(texts))
    matrix = np.zeros((len(passages.text), len(space.basis)))
    for row, block in zip(matrix, passages.first_block):
        slots = passages.slots[block : block + 2].ravel()
        np.add.at(row, slots % len(row), space.weights[slots])
    np.testing.assert_allclose(
        space.singular_values, np.linalg.svdvals(matrix), rtol=1e-3
    )
    np.testing.assert_allclose(matrix @ space.basis @ space.basis.T, matrix, atol=0.01)


def test_detects_inserted_items_at_every_offset_without_false_positives(spark):
    contaminated_texts = [
        insert_leak(CLEAN_TEXTS[offset], BENCHMARK_ITEMS[offset % 10], offset)
        for offset in range(80)
    ]
    repetitive_text = insert_leak("again " * 90, BENCHMARK_ITEMS[0])
    long_text = f"{generate_text(5000, 200_000)} {BENCHMARK_ITEMS[0].upper()} {BENCHMARK_ITEMS[9]}"
    texts = [
        *contaminated_texts,
        repetitive_text,
        long_text,
        *CLEAN_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    benchmark = table(spark, "item_id long, text string", enumerate(BENCHMARK_ITEMS))
    expected = [[(offset % 10, "copy")] for offset in range(81)] + [
        [(0, "copy"), (9, "copy")]
    ]
    assert get_leak_kinds(
        collect_sorted_by_id(find_leaks(documents(spark, texts), benchmark))
    ) == expected + [[]] * (len(texts) - 82)


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark, space):
    question = BENCHMARK_ITEMS[9]
    answer = "seventeen kilograms"
    paraphrase = perturb_words(question, 5, first=1)
    excerpt = " ".join(words_of(question)[16:32])
    leaks = [
        perturb_words(question, 8),
        f"{paraphrase} so {answer}",
        paraphrase,
        answer,
        excerpt,
        " ".join(words_of(question)[::-1]),
    ]
    docs = documents(
        spark, [insert_leak(text, leak) for text, leak in zip(CLEAN_TEXTS, leaks)]
    )
    benchmark = table(
        spark, "item_id long, text string, solution string", [(1, question, answer)]
    )
    rows = collect_sorted_by_id(
        find_leaks(docs, benchmark, answer="solution", space=space)
    )
    assert get_leak_kinds(rows) == [
        [(1, "copy")],
        [(1, "paraphrase")],
        [],
        [],
        [(1, "excerpt")],
        [],
    ]


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(min_cosine=2)])
def test_detects_minimum_length_excerpt_from_every_item_offset(spark, space, rules):
    words = words_of(BENCHMARK_ITEMS[9])
    excerpts = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    contaminated_texts = [
        insert_leak(CLEAN_TEXTS[offset], excerpt, offset)
        for excerpt in excerpts
        for offset in range(0, 80, 5)
    ]
    contaminated_texts += [excerpts[9], f"{CLEAN_TEXTS[0]} {excerpts[9]}"]
    too_short = [
        " ".join(words[start : start + 12]) for start in range(0, len(words), 12)
    ]
    docs = (
        documents(spark, contaminated_texts + too_short)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    benchmark = table(
        spark,
        "item_id long, text string",
        enumerate(
            [*BENCHMARK_ITEMS, f"{generate_text(3000, 21)} {BENCHMARK_ITEMS[9]}"]
        ),
    )
    rows = collect_sorted_by_id(find_leaks(docs, benchmark, space=space, rules=rules))
    assert get_leak_kinds(rows) == [[(9, "excerpt"), (10, "excerpt")]] * len(
        contaminated_texts
    ) + [[]] * len(too_short)


def test_cosine_search_reaches_90_percent_recall_against_exhaustive_search(
    spark, space
):
    rng = random.Random(0)
    fillers = words_of(generate_text(2000, 500))

    def apply_random_edits(item: str) -> str:
        edits = [
            [word, "", rng.choice(fillers), f"{word} {rng.choice(fillers)}"]
            for word in words_of(item)
        ]
        return " ".join(
            rng.choices(choices, weights=[7, 1, 1, 1])[0] for choices in edits
        )

    def find_leak_pairs(rules: LeakRules) -> set[tuple[int, int]]:
        rows = collect_sorted_by_id(
            find_leaks(docs, benchmark, space=space, rules=rules)
        )
        return {
            (row["doc_id"], leak["item_id"]) for row in rows for leak in row["leaks"]
        }

    docs = documents(
        spark,
        [
            insert_leak(text, apply_random_edits(BENCHMARK_ITEMS[offset % 10]), offset)
            for offset, text in enumerate(CLEAN_TEXTS)
        ],
    )
    benchmark = table(spark, "item_id long, text string", enumerate(BENCHMARK_ITEMS))
    cosine_pairs = find_leak_pairs(LeakRules())
    exhaustive_pairs = find_leak_pairs(LeakRules(min_cosine=-2))
    assert len(exhaustive_pairs) >= 65
    assert all(doc_id % 10 == item_id for doc_id, item_id in exhaustive_pairs)
    assert cosine_pairs <= exhaustive_pairs
    assert len(cosine_pairs) >= 0.9 * len(exhaustive_pairs)


def test_handles_edge_case_rows_and_multi_block_benchmark(spark, space):
    items = [
        (1, BENCHMARK_ITEMS[1]),
        (1, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (3, None),
        (4, ""),
        (5, "the of and"),
        (6, BENCHMARK_ITEMS[1]),
    ]
    contaminated_text = insert_leak(
        CLEAN_TEXTS[0], f"{BENCHMARK_ITEMS[1]} the of and {BENCHMARK_ITEMS[2]}"
    )
    docs = with_conflicting_columns(
        documents(
            spark,
            [contaminated_text, contaminated_text, contaminated_text],
            [1, 1, None],
        ),
        "leaks",
        "key",
        "more",
        "contaminated",
    )
    rows = collect_sorted_by_id(
        find_leaks(
            docs,
            table(spark, "item_id long, text string", items),
            space=space,
            block_bytes=200,
        )
    )
    assert get_leak_kinds(rows) == [[(None, "copy"), (1, "copy"), (6, "copy")]] * 3
    assert {(row["key"], row["more"]) for row in rows} == {("theirs", "theirs")}


def test_handles_empty_tables_and_corpus_without_words(spark, space):
    benchmark = table(spark, "item_id long, text string", enumerate(BENCHMARK_ITEMS))
    assert find_leaks(documents(spark, []), benchmark).collect() == []
    assert get_leak_kinds(
        collect_sorted_by_id(find_leaks(documents(spark, [None, "..."]), benchmark))
    ) == [[], []]
    assert get_leak_kinds(
        collect_sorted_by_id(
            find_leaks(
                documents(spark, BENCHMARK_ITEMS[:1]), benchmark.limit(0), space=space
            )
        )
    ) == [[]]
