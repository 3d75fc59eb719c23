"""Helpers for comparing results, and brute-force implementations of the evaluation metrics."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitsift.sources.tables import TABLES, create_local_dataframe


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_dataframe(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in (*TABLES, "model_versions", "model_files"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{Path(data_dir, name)}.parquet'"
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(rows: Iterable[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles to nine significant digits."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(actual_row) == list(expected_row)
        assert _values_match(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def exact_roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    negative_scores = np.sort(scores[labels == 0])
    positive_scores = scores[labels == 1]
    return (
        (
            np.searchsorted(negative_scores, positive_scores, "left")
            + np.searchsorted(negative_scores, positive_scores, "right")
        ).mean()
        / 2
        / len(negative_scores)
    )


def exact_average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        # Compare doubles last so floating-point error cannot reorder rows that differ in other columns.
        return tuple(
            map(
                _sort_key,
                sorted(
                    value.values(), key=lambda field: isinstance(field, float | list)
                ),
            )
        )
    if isinstance(value, list):
        return ("list", tuple(map(_sort_key, value)))
    return (
        type(value).__name__,
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value),
    )
