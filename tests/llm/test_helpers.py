"""Tests for vectorized tokenization, batch slicing and connected components against pure Python references."""

import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, words_of
from tests.support import table
from visitsift.llm import frames, words
from visitsift.llm.components import connected_components
from visitsift.llm.pieces import SPLIT_PATTERN, split_independent_pieces

TEXTS_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS)
    | st.text("ab'sé1.! \n\t \u0085\x1c访🙂́", max_size=30),
    max_size=6,
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_whitespace_split_matches_reference_and_word_hashes_do_not_collide(texts):
    tokens = words.split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    strings = tokens.strings().to_pylist()
    assert [
        strings[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])
    ] == list(map(words_of, texts))
    hashes = tokens.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@given(TEXTS_STRATEGY)
@settings(deadline=None, max_examples=300)
def test_pretokenizing_pieces_matches_pretokenizing_full_text(texts):
    pieces = split_independent_pieces(pa.array(texts, pa.string()))
    strings = pieces.strings().to_pylist()
    for text, start, end in zip(texts, pieces.bounds, pieces.bounds[1:]):
        piece_tokens = [
            match
            for piece in strings[start:end]
            for match in regex.findall(SPLIT_PATTERN, piece)
        ]
        assert piece_tokens == regex.findall(SPLIT_PATTERN, text or "")


def test_each_utf8_byte_gets_its_character_class():
    expected = {
        "a": words.LOWER,
        "É": words.UPPER,
        "访": words.UNCASED,
        "7": words.DIGIT,
        "“": words.PUNCTUATION,
    }
    expected |= {
        "🙂": words.SYMBOL,
        "#": words.SYMBOL,
        " ": words.SPACE,
        "\n": words.LINE_END,
        "\0": words.OTHER,
    }
    classes = words.character_classes(words.to_utf8_buffer(pa.array(list(expected)))[0])
    assert classes.tolist() == [
        char_class
        for character, char_class in expected.items()
        for _ in character.encode()
    ]


def test_sequence_hash_is_order_sensitive_and_offset_independent():
    hashes = words.splitmix64_mix(np.array([1, 2, 3, 1, 2, 1]))
    starts = np.array([0, 3, 4])
    original, repeated, swapped = words.sequence_hashes(hashes, starts, starts + 2)
    assert original == repeated != swapped


def test_slice_batches_limits_size_and_preserves_all_rows():
    texts = ["x" * 400] * 50 + ["x" * 50_000, None] + [""] * 100
    batches = [
        batch[0].to_pylist()
        for batch in frames.slice_batches([pa.record_batch({"text": texts})], 0, 4000)
    ]
    assert sum(batches, []) == texts
    assert all(
        len(batch) <= 16 and sum(len(text or "") for text in batch[1:]) <= 4000
        for batch in batches
    )


def test_top_k_words_breaks_ties_alphabetically(spark):
    counts = [(f"w{index:03}", index // 7 + 1) for index in range(200)]
    top_words = frames.top_k_words(
        table(spark, "word string, n long", counts), 100
    ).collect()
    assert top_words == sorted(counts, key=lambda row: (-row[1], row[0]))[:100]


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="too many languages"):
        frames.collect_at_most(spark.range(4), 3, "languages")


def test_connected_components_handles_long_chain_and_skewed_star_across_partitions(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(0).sample(range(-150, 150), 300)
    star = [(5000, leaf) for leaf in range(1000, 3000)]
    edges = table(
        session,
        "a long, b long",
        [*zip(chain, chain[1:]), *star, (9000, 9000), (9002, 9001), (9001, 9002)],
    )
    expected = (
        dict.fromkeys(range(-149, 150), -150)
        | dict.fromkeys([*range(1001, 3000), 5000], 1000)
        | {9002: 9001}
    )
    assert sorted(connected_components(edges).collect()) == sorted(expected.items())
