"""Test that approximate queries match the exact values within their error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import column, collect_rows, run_sql
from visitsift.operators import sketches
from visitsift.plans import (
    evaluation,
    evaluation_sql,
    preparation,
    replies,
    scoring,
    shared_sql,
)


@pytest.fixture(params=["large_tables", "odd_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(
    estimate: float, values: np.ndarray, quantile: float, rank_error: float
) -> None:
    matches_estimate = np.isclose(values, estimate, rtol=1e-9, atol=0)
    assert matches_estimate.any()
    assert np.mean((values < estimate) & ~matches_estimate) <= quantile + rank_error
    assert np.mean((values < estimate) | matches_estimate) >= quantile - rank_error


def test_average_precision(spark, data_dir):
    exact = {
        row["run_name"]: row
        for row in run_sql(evaluation_sql.AVERAGE_PRECISION, data_dir)
    }
    estimates = {
        row["run_name"]: row
        for row in collect_rows(evaluation.average_precision_approx(spark, data_dir))
    }
    assert estimates == {
        name: pytest.approx(row, abs=0.005) for name, row in exact.items()
    }


def test_feature_quantiles(spark, data_dir):
    examples = run_sql(f"SELECT label, vector FROM {shared_sql.EXAMPLES}", data_dir)
    labels = column(examples, "label")
    vectors = column(examples, "vector")
    rows = collect_rows(preparation.feature_quantiles_approx(spark, data_dir))
    assert (
        len({(row["label"], row["pos"], row["percent"]) for row in rows})
        == len(rows)
        == len(set(labels)) * 75 * 5
    )
    for row in rows:
        values = vectors[labels == row["label"], row["pos"]]
        assert row["n"] == len(values)
        assert_is_quantile(row["estimate"], values, row["percent"] / 100, 0.005)


def test_score_cutoffs(spark, data_dir):
    scores = column(
        collect_rows(scoring.score_batch(spark, data_dir).dropna(subset="score")),
        "score",
    )
    rows = collect_rows(scoring.score_cutoffs_approx(spark, data_dir))
    assert column(rows, "percent").tolist() == (
        [1, 2, 5, 10, 20] if len(scores) else []
    )
    for row in rows:
        assert row["n"] == len(scores)
        assert_is_quantile(row["cutoff"], scores, 1 - row["percent"] / 100, 0.001)


def test_flagged_reach(spark, data_dir):
    sql = f"""SELECT {shared_sql.valid_date("visit_time")} AS visit_date, count(*) AS n_flagged,
        count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
        FROM {shared_sql.scored(shared_sql.VISITS, "spam_shallow")} WHERE flag = 1 GROUP BY 1"""
    exact = {row.pop("visit_date"): row for row in run_sql(sql, data_dir)}
    estimates = {
        row.pop("visit_date"): row
        for row in collect_rows(scoring.flagged_reach_approx(spark, data_dir))
    }
    assert estimates == {
        day: pytest.approx(row, rel=0.05, abs=2) for day, row in exact.items()
    }
    assert all(estimates[day]["n_flagged"] == exact[day]["n_flagged"] for day in exact)


def test_distinct_counts_are_invariant_to_duplicates_and_partitioning(spark):
    day_expr = (
        "explode(filter(array(100, 1600, 2000, 5000, 20000), size -> id < size)) AS day"
    )
    ids_df = spark.range(20_000, numPartitions=1)
    df = ids_df.selectExpr(
        "string(id) AS user_id", "string(id % 5000) AS item_id", day_expr
    )
    baseline, *variant_results = (
        sorted(
            sketches.approx_distinct_counts(
                variant_df, {"users": "user_id", "items": "item_id"}, ["day"]
            )
            .drop("n")
            .collect()
        )
        for variant_df in (df, df.union(df), df.repartition(3), df.repartition(40))
    )
    assert variant_results == [baseline] * 3
    assert baseline[-1] == pytest.approx((20_000, 20_000, 5000), rel=0.03)


def test_reply_delay_percentiles(spark, data_dir):
    sql = f"""SELECT asked::DATE AS sent_date, floor((epoch_us(answered) - epoch_us(asked)) / 1000) AS delay_ms
        FROM (SELECT uuid, min(sent_at) AS asked FROM {shared_sql.WELL_FORMED_VISIT_MESSAGES} GROUP BY uuid)
        JOIN (SELECT uuid, min(sent_at) AS answered FROM {shared_sql.WELL_FORMED_REPLIES} GROUP BY uuid) USING (uuid)"""
    delays = defaultdict(list)
    for row in run_sql(sql, data_dir):
        delays[row["sent_date"]].append(row["delay_ms"])
    rows = collect_rows(replies.reply_delay_percentiles(spark, data_dir))
    assert sorted((row["sent_date"], row["percent"]) for row in rows) == [
        (day, p) for day in sorted(delays) for p in (50, 95, 99)
    ]
    for row in rows:
        assert row["n"] == len(delays[row["sent_date"]])
        assert_is_quantile(
            row["delay_ms"],
            np.array(delays[row["sent_date"]]),
            row["percent"] / 100,
            0.002,
        )
