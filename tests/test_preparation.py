"""Tests for training data ingestion, splitting and scaling steps that are randomized or write to disk."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, column, collect_rows, run_sql, table
from visitsift.jobs import datasets
from visitsift.operators import scaling, splits
from visitsift.plans import preparation, shared_sql
from visitsift.sources import training_file
from visitsift.sources.tables import table_path

ALL_ONES_FEATURES = " ".join(["1"] * 75)

# Training file contents, keyed by test case. The malformed lines are synthetic.
LINES = {
    "good": f"a,t,u,i,{ALL_ONES_FEATURES},1",
    "blank": "",
    "header": "uuid,visit_time,user_id,item_id,features,label",
    "short": "b,t",
    "surplus": f"c,t,u,i,{ALL_ONES_FEATURES},1,web",
    "open quote": f'"d,t,u,i,{ALL_ONES_FEATURES},1',
    "no label": f",t,u,i,{ALL_ONES_FEATURES},",
    "no features": 'f,t,u,i,"",1',
    "empty token": f"g,t,u,i,{ALL_ONES_FEATURES[1:]},1",
    "bad token": f"h,t,u,i,NaN{ALL_ONES_FEATURES[1:]},1",
    "label 2": f"i,t,u,i,{ALL_ONES_FEATURES},2",
}


@pytest.fixture
def lines(spark, folder):
    Path(folder, "train.csv").write_text("\n".join(LINES.values()))
    return training_file.read_lines(spark, f"{folder}/train.csv")


def read_quarantine_reasons(spark, folder) -> dict[str, str]:
    case_by_line = {line: name for name, line in LINES.items()}
    return {
        case_by_line[row.line]: row.reason
        for row in spark.read.parquet(f"{folder}/quarantine").collect()
    }


def test_scan_quarantines_unparseable_lines(spark, lines, folder):
    assert training_file.scan(lines, f"{folder}/quarantine").count() == 7
    assert read_quarantine_reasons(spark, folder) == {
        "header": "bad_label",
        "surplus": "too_many_fields",
        "open quote": "broken_quoting",
    }


def test_scan_with_defaults_also_quarantines_blank_and_short_lines(
    spark, lines, folder
):
    assert (
        training_file.scan_with_defaults(lines, f"{folder}/quarantine").dropna().count()
        == 6
    )
    assert (
        read_quarantine_reasons(spark, folder).items()
        >= {"blank": "blank", "short": "too_few_fields"}.items()
    )


def test_strict_ingestion_drops_incomplete_lines_and_quarantines_invalid_lines(
    spark, lines, folder
):
    assert training_file.admit_strictly(lines, folder).select(
        "uuid", "label", "features"
    ).collect() == [("a", 1, ALL_ONES_FEATURES)]
    assert read_quarantine_reasons(spark, folder) == {
        "surplus": "malformed",
        "open quote": "malformed",
        "empty token": "bad_features",
        "bad token": "bad_features",
        "label 2": "bad_label",
    }


def test_ingestion_with_defaults_fills_missing_values_and_accounts_for_every_line(
    spark, lines, folder
):
    examples_df = training_file.admit_with_defaults(lines, folder)
    valid_rows = (
        examples_df.orderBy("line_id").select("uuid", "label", "features").collect()
    )
    assert valid_rows == [
        ("a", 1, ALL_ONES_FEATURES),
        ("-1", 0, ALL_ONES_FEATURES),
        ("f", 1, ALL_ONES_FEATURES.replace("1", "0")),
        ("g", 1, ALL_ONES_FEATURES[1:]),
    ]
    assert len(read_quarantine_reasons(spark, folder)) == len(LINES) - len(valid_rows)


def test_scaler_uses_population_stddev_at_any_magnitude(spark):
    vectors = [
        [1.0, 0.1, 1e-200, -9e37, 1e9 + 1],
        [3.0, 0.1, 3e-200, 9e37, 1e9 + 3],
    ] * 3
    scaler = scaling.fit_scaler(table(spark, "vector array<double>", zip(vectors)))
    assert (scaler.mean[1], scaler.scale[1]) == (0.1, 1.0)
    assert scaler.scale == pytest.approx([1, 1, 1e-200, 9e37, 1], rel=1e-6, abs=0)

    holdout_df = table(
        spark, "vector array<double>", [([100.0, 0.1, -1.0, 0.0, 1e9 + 2],), (None,)]
    )
    unclipped, clipped = (
        scaling.standardized(col("vector"), scaler, clip=clip) for clip in (False, True)
    )
    scaled_row, null_row = holdout_df.select(unclipped, clipped).collect()
    assert scaled_row == (pytest.approx([98, 0, -1e200, 0, 0]), [5, 0, -5, 0, 0])
    assert null_row == (None, None)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_prepare_dataset_fits_scaler_on_train_split_only(
    spark, request, tables, folder
):
    data_dir = request.getfixturevalue(tables)
    sql = f"""SELECT line_id, uuid, label, vector FROM {shared_sql.parsed(shared_sql.LINES)}
        WHERE well_formed AND is_strict AND label IS NOT NULL ORDER BY line_id"""
    raw_rows = run_sql(sql, data_dir)
    rows = collect_rows(
        datasets.prepare_dataset(
            spark, table_path(data_dir, "train_lines"), folder
        ).orderBy("line_id")
    )
    for name in ("line_id", "uuid", "label"):
        assert [row[name] for row in rows] == [row[name] for row in raw_rows]
    assert Counter(column(rows, "split")) == splits.split_sizes(len(raw_rows))

    train_vectors = column(raw_rows, "vector")[column(rows, "split") == "train"]
    scale = np.where(np.ptp(train_vectors, axis=0) == 0, 1, train_vectors.std(axis=0))
    expected = np.clip(
        (column(raw_rows, "vector") - train_vectors.mean(axis=0)) / scale, -5, 5
    )
    np.testing.assert_allclose(column(rows, "vector"), expected, atol=1e-9)
    assert spark.read.parquet(f"{folder}/sets/split=test").count() == math.ceil(
        len(raw_rows) / 5
    )
    np.testing.assert_allclose(
        scaling.scaler_from_statistics(spark.read.parquet(f"{folder}/scaler")).scale,
        scale,
    )


def test_vectors_are_null_when_train_split_is_empty(spark, lines, folder):
    prepared_df = datasets.prepare_dataset(
        spark, f"{folder}/train.csv", f"{folder}/dataset"
    )
    assert sorted(prepared_df.select("split", "vector").collect()) == [
        ("test", None),
        ("validation", None),
    ]


def test_empty_file_produces_empty_splits(spark, empty_tables):
    assert preparation.prepare_dataset(spark, empty_tables).count() == 0


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_exact_split_preserves_all_examples(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_rows(preparation.train_val_test_split(spark, data_dir))
    assert Counter(row.pop("split") for row in rows) == Counter(
        splits.split_sizes(len(rows))
    )
    assert_same_rows(
        rows,
        run_sql(f"SELECT uuid, features, label FROM {shared_sql.EXAMPLES}", data_dir),
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_each_epoch_is_an_independent_permutation_of_valid_lines(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    valid_ids = column(
        run_sql(
            f"SELECT line_id FROM {shared_sql.STRICT_LINES} ORDER BY line_id", data_dir
        ),
        "line_id",
    )
    rows = collect_rows(
        preparation.shuffled_epoch_batches(spark, data_dir).orderBy("epoch", "line_id")
    )
    assert column(rows, "line_id").tolist() == valid_ids.tolist() * 3
    assert (column(rows, "batch_no") == np.ceil(column(rows, "slot") / 2048)).all()
    slots = column(rows, "slot").reshape(3, -1)
    assert (np.sort(slots) == np.arange(1, len(valid_ids) + 1)).all()
    assert np.abs(
        np.corrcoef([*slots, np.arange(len(valid_ids))]) - np.eye(4)
    ).max() < 4 / math.sqrt(len(valid_ids))
