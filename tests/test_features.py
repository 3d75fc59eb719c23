"""Test feature parsing, label functions and timestamp handling. The invalid values are synthetic."""

import math
import random
import re
from datetime import date, datetime
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.awkward_tables import (
    INVALID_NUMBERS,
    EDGE_CASE_NUMBERS,
    EDGE_CASE_TIMESTAMPS,
    make_edge_case_features,
)
from tests.support import collect_rows, table
from visitsift.functions import features, labels, times
from visitsift.functions.columns import floor_divide
from visitsift.ml import scoring


def parse_in_python(text: str | None) -> list[float] | None:
    tokens = (text or "").split(" ")
    if len(tokens) != 75 or not all(
        re.fullmatch(f"({features.NUMBER_PATTERN})?", token) for token in tokens
    ):
        return None
    values = [float(token or 0) for token in tokens]
    return values if max(map(abs, values)) < 1e38 else None


def make_features_with_token(token: str, token_pos: int) -> str:
    return " ".join(token if pos == token_pos else str(pos) for pos in range(75))


def test_spark_and_arrow_parsers_match_number_grammar(spark):
    short_tokens = [
        "".join(characters)
        for length in range(6)
        for characters in product("9.e+-", repeat=length)
    ]
    rng = random.Random(1)
    texts = [
        make_features_with_token(token, pos)
        for token in [*EDGE_CASE_NUMBERS, *INVALID_NUMBERS, "", "9.99e37"]
        for pos in (0, 9, 74)
    ]
    texts += (
        [make_features_with_token(token, 5) for token in short_tokens]
        + [make_edge_case_features(rng) for _ in range(300)]
        + [" " * 74, " " * 75]
    )
    parsed_df = features.with_vector(table(spark, "features string", zip(texts)))
    rows = collect_rows(
        parsed_df.withColumn("from_arrow", scoring.vector(col("features")))
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row["vector"] == row["from_arrow"] == parse_in_python(row["features"])


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.text(max_size=6) | st.floats().map(repr), st.integers(0, 74)),
        max_size=5,
    )
)
def test_token_parsing_matches_python_reference(tokens):
    texts = [make_features_with_token(token, pos) for token, pos in tokens]
    expected = [parse_in_python(text) for text in texts]
    matrix, valid_mask = scoring.to_feature_matrix(pa.array(texts, pa.string()))
    assert valid_mask.tolist() == [values is not None for values in expected]
    assert matrix.tolist() == [values for values in expected if values is not None]


def test_arrays_with_missing_values_or_wrong_length_are_invalid():
    valid_vector = [1.0] * 75
    _, valid_mask = scoring.to_feature_matrix(
        pa.array(
            [
                valid_vector,
                None,
                valid_vector[1:],
                [None, *valid_vector[1:]],
                [math.nan, *valid_vector[1:]],
                valid_vector,
            ]
        )
    )
    assert valid_mask.tolist() == [True, False, False, False, False, True]


def test_feature_error_reasons_tokenization_and_completeness(spark):
    cases = {
        None: ("missing", False),
        "": ("missing", False),
        "1 2": ("wrong_count", False),
        " " * 73: ("wrong_count", False),
        " " * 74: (None, True),
        make_features_with_token("x", 3): ("bad_token", True),
        make_features_with_token("7 8 9", 74): ("wrong_count", True),
    }
    features_col = col("features")
    result_df = features.with_vector(
        table(spark, "features string", zip(cases))
    ).select(
        features_col,
        features.feature_error_reason(features_col, col("vector")),
        features.is_complete(features_col, lit(-1)),
        features.split_feature_tokens(features_col),
    )
    for original, error_reason, is_complete, tokens in result_df.collect():
        assert (error_reason, is_complete) == cases[original]
        assert len(tokens) == 75
        assert " ".join(token for token in tokens if token is not None) == (
            original or ""
        )


def test_verdict_uses_strict_threshold_and_requires_valid_probability(spark):
    scores = [0.5, np.nextafter(0.5, 1), 0.0, 1.0, None, math.nan, -0.1, 1.1]
    result_df = table(spark, "score double", zip(scores)).select(
        labels.verdict(col("score"))
    )
    assert [verdict for (verdict,) in result_df.collect()] == [
        0,
        1,
        0,
        1,
        None,
        None,
        None,
        None,
    ]


def test_log_loss_is_numerically_stable_for_extreme_logits(spark):
    cases = [
        (5000.0, 0, 5000.0),
        (-5000.0, 1, 5000.0),
        (5000.0, 1, 0.0),
        (50.0, 1, math.exp(-50)),
        (0.0, 0, math.log(2)),
    ]
    df = table(spark, "logit double, label int, expected double", cases)
    for loss, expected in df.select(
        labels.log_loss_from_logit(col("logit"), col("label")), "expected"
    ).collect():
        assert loss == pytest.approx(expected, rel=1e-12, abs=0)


def test_visit_date_is_null_for_malformed_or_invalid_timestamps(spark):
    result_df = table(spark, "time string", zip(EDGE_CASE_TIMESTAMPS)).select(
        times.visit_date(col("time")).alias("day")
    )
    valid_dates = [
        date(2025, 3, 9),
        date(2024, 2, 29),
        date(1, 1, 1),
        date(1582, 10, 10),
        date(9999, 12, 31),
    ]
    assert [row["day"] for row in collect_rows(result_df)] == [None] * (
        len(EDGE_CASE_TIMESTAMPS) - len(valid_dates)
    ) + valid_dates


def test_time_arithmetic_ignores_session_timezone(spark):
    dst_gap_timestamp = times.timestamp(datetime(2025, 3, 9, 2, 30, 0, 7))
    actual = (
        spark.range(1)
        .select(times.epoch_micros(dst_gap_timestamp), floor_divide(lit(-1), 1000))
        .first()
    )
    assert actual == (1_741_487_400_000_007, -1)
