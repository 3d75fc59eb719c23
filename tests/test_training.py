"""Tests for distributed training: single-machine parity, reproducibility, resuming and early stopping."""

import pickle
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import array_repeat, col, lit

from tests.support import column, exact_roc_auc, collect_rows, table
from visitsift.ml import shards
from visitsift.ml.recipes import SHALLOW

N_ROWS = 3000
FAST_TRAINING_CONFIG = replace(SHALLOW, batch_size=256, learning_rate=0.01)


@pytest.fixture(scope="module")
def arrays():
    rng = np.random.default_rng(0)
    labels = (rng.random(N_ROWS) < 0.3).astype(int)
    return rng.normal(size=(N_ROWS, 75)) + np.outer(labels, np.arange(75) < 5), labels


@pytest.fixture(scope="module")
def examples(spark, arrays):
    vectors, labels = arrays
    split = np.resize(["train", "train", "train", "validation", "test"], N_ROWS)
    rows = zip(range(N_ROWS), vectors, labels, split, strict=True)
    return table(
        spark, "id bigint, features array<double>, label int, split string", rows
    )


def compute_holdout_auc(model, examples) -> float:
    rows = collect_rows(model.transform(examples.filter("split = 'test'")))
    return exact_roc_auc(column(rows, "label"), column(rows, "score"))


def test_weighted_sum_aggregates_all_partitions(spark):
    partials = spark.sparkContext.parallelize(
        [(shard_id, {"seen": np.eye(40)[shard_id]}) for shard_id in range(40)], 40
    )
    ((_, totals),) = shards.weighted_sum(partials).collect()
    assert totals["seen"].tolist() == [1] * 40


def test_duplicate_rows_are_sharded_evenly_and_task_retries_preserve_totals(spark):
    duplicates_df = spark.range(7000).select(
        col("id").alias("row_id"),
        lit("train").alias("part"),
        array_repeat(lit(0.1), 75).alias("features"),
        lit(1).alias("label"),
    )

    def count_after_one_failure(shard):
        if TaskContext.get().attemptNumber() == 0 and shard.number % 20 == 0:
            raise OSError("this task is lost on purpose")
        return {"rows": np.eye(9 * 8)[shard.number] * len(shard.labels)}

    with shards.dealt(
        duplicates_df, replace(FAST_TRAINING_CONFIG, batch_size=8, shard_rows=100)
    ) as sharded_data:
        sizes = sharded_data.total(count_after_one_failure, ["train"])["rows"]
    assert sizes.sum() == 7000
    assert set(sizes) == {97, 98}
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/shards-*"))
