"""Approximate quantiles and distinct counts using fixed-size sketches.

Each task builds sketches for its own partition. With few groups and many tasks, merging them all in one step would
overload a handful of tasks, so they are merged in two stages: first within salt buckets, then across buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from visitsift.schemas import N_FEATURES

_SALT_BUCKETS = 1024

# A KLL sketch of size k has a rank error below 3 / k with 99% confidence. A 3x safety margin makes the risk of
# exceeding the requested error negligible.
_KLL_SIZE_TIMES_ERROR = 9

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    percents: Sequence[int],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``percent, n, <value_col>``, with an observed value within ``rank_error`` of each percentile."""
    quantiles_df = _multi_column_quantiles(
        df.dropna(subset=value_col),
        [f"double(`{value_col}`)"],
        percents,
        rank_error,
        by,
    )
    return quantiles_df.select(
        *by,
        "percent",
        "n",
        col("estimate").cast(df.schema[value_col].dataType).alias(value_col),
    )


def approx_feature_quantiles(
    examples_df: DataFrame, percents: Sequence[int], rank_error: float
) -> DataFrame:
    """Return ``label, pos, percent, n, estimate``: approximate quantiles per class and ``vector`` position."""
    value_exprs = [f"vector[{pos}]" for pos in range(N_FEATURES)]
    return _multi_column_quantiles(
        examples_df, value_exprs, percents, rank_error, ["label"]
    )


def approx_distinct_counts(
    df: DataFrame, cols_by_alias: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Return the exact row count ``n`` and an approximate distinct non-null count for each ``alias: column`` entry."""

    def build_sketch(column: str) -> Column:
        # Hash the value first because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _HLL_REGISTER_BITS
        )

    def estimate_cardinality(alias: str) -> Column:
        # A sketch's estimate depends on input order until it is unioned with another full sketch, hence the self-union.
        merged = hll_union_agg(alias)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(alias)

    sketches = (
        build_sketch(column).alias(alias) for alias, column in cols_by_alias.items()
    )
    partial_agg_df = _group_with_salt(df, by).agg(count("*").alias("n"), *sketches)
    return partial_agg_df.groupBy(*by).agg(
        F.sum("n").alias("n"), *map(estimate_cardinality, cols_by_alias)
    )


def _multi_column_quantiles(
    df: DataFrame,
    value_exprs: Sequence[str],
    percents: Sequence[int],
    rank_error: float,
    by: Sequence[str],
) -> DataFrame:
    """Estimate quantiles of SQL expressions, indexed by ``pos``. One aggregate each is faster than exploding rows."""
    sketch_size = int(_KLL_SIZE_TIMES_ERROR / rank_error)
    sketches_sql = ", ".join(
        f"kll_sketch_agg_double({expr}, {sketch_size})" for expr in value_exprs
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percent / 100 for percent in percents])
    )
    return (
        _group_with_salt(df, by)
        .agg(count("*").alias("n"), F.expr(f"array({sketches_sql})").alias("sketches"))
        .select(*by, "n", posexplode("sketches").alias("pos", "sketch"))
        .groupBy(*by, "pos")
        .agg(
            F.sum("n").alias("n"),
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .select(*by, "pos", "n", posexplode(estimates).alias("place", "estimate"))
        .select(
            *by,
            "pos",
            lit(list(percents))[col("place")].alias("percent"),
            "n",
            "estimate",
        )
    )


def _group_with_salt(df: DataFrame, by: Sequence[str]) -> GroupedData:
    return df.withColumn("_lane", spark_partition_id() % _SALT_BUCKETS).groupBy(
        *by, "_lane"
    )
