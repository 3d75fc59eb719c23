"""Exact running totals and order statistics that avoid sorting a whole table or group in a single task."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, lit, shiftright

_RANGES_PER_PARTITION = 4
_MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 64
_RADIX_BITS = 12


def with_running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    range_bounds: Sequence[float],
    by: Sequence[str] = (),
    *,
    descending: bool = False,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total ``<c>_through`` and a group total ``<c>_total`` for each ``c`` in ``sum_cols``.

    ``order_col`` must be numeric, and the ``ties`` columns break ties within a ``by`` group. ``range_bounds`` partition
    its values into ranges that are summed by separate tasks; each range starts with an extra offset row holding the
    total of the preceding ranges. The bounds only affect load balancing, never the result.
    """
    direction = desc if descending else asc
    if not range_bounds:
        group_window = Window.partitionBy(*by)
        running_window = group_window.orderBy(direction(order_col), *ties).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {f"{c}_through": F.sum(c).over(running_window) for c in sum_cols}
            | {f"{c}_total": F.sum(c).over(group_window) for c in sum_cols}
        )

    bucketed_df = Bucketizer(
        splits=[-math.inf, *range_bounds, math.inf],
        inputCol=order_col,
        outputCol="_range",
    ).transform(df)
    range_window = Window.partitionBy(*by).orderBy(direction("_range"))
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*by, "_range")
        .agg(*(F.sum(c).alias(c) for c in sum_cols))
        .select(
            *by,
            "_range",
            *(F.sum(c).over(full_window).alias(f"{c}_total") for c in sum_cols),
            *(F.sum(c).over(preceding_window).alias(c) for c in sum_cols),
            lit(True).alias("_carry"),
        )
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(asc_nulls_last("_carry"), direction(order_col), *ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(
            {f"{c}_through": F.sum(c).over(running_window) for c in sum_cols}
            | {f"{c}_total": F.max(f"{c}_total").over(running_window) for c in sum_cols}
        )
        .filter(col("_carry").isNull())
        .drop("_range", "_carry")
    )


def estimate_range_bounds(df: DataFrame, column: str) -> list[float]:
    """Estimate bounds that give each range roughly the same row count, even for skewed values.

    Like Spark's range partitioning, this samples a few values per range in a single scan.
    """
    n_ranges = _range_count(df.sparkSession)
    values_df = df.select(col(column).cast("double"))
    samples_per_partition = math.ceil(
        n_ranges * _SAMPLES_PER_RANGE / max(values_df.rdd.getNumPartitions(), 1)
    )
    sample = values_df.mapInArrow(
        partial(_sample_partition, size=samples_per_partition),
        "value double, weight double",
    ).toArrow()
    if not len(sample):
        return []
    probabilities = np.arange(n_ranges) / n_ranges
    weights = sample["weight"].to_numpy()
    bounds = np.quantile(
        sample["value"].to_numpy(),
        probabilities,
        weights=weights,
        method="inverted_cdf",
    )
    # Adding zero normalizes -0.0 to 0.0, matching groupBy.
    return np.unique(bounds + 0.0).tolist()


def random_key_range_bounds(spark: SparkSession) -> list[float]:
    """Return range bounds for a ``random_key`` column. Its distribution is known, so no scan is needed."""
    n_ranges = _range_count(spark)
    return [(i / n_ranges - 0.5) * 2.0**64 for i in range(1, n_ranges)]


def find_keys_at_ranks(
    df: DataFrame, key_col: str, get_ranks: Callable[[int], Sequence[int]]
) -> list[int]:
    """Return the k-th smallest value of a unique BIGINT column for each 1-based rank in ``get_ranks(row_count)``.

    Uses radix selection: each pass counts the remaining candidate keys by their next 12 bits. It reads only the key
    column, shuffles only counts and collects at most 4,096 of them per rank. Random keys take two passes for up to
    16 million rows and four for up to 10^14. Returns an empty list for empty input.
    """
    shift = 64 - _RADIX_BITS
    counts = _count_prefixes(df, key_col, shift)
    if not counts:
        return []
    targets = [_find_rank(counts, rank) for rank in get_ranks(sum(counts.values()))]
    while shift:
        can_collect_keys = all(
            counts[prefix] <= 1 << _RADIX_BITS for prefix, _ in targets
        )
        bits = shift if can_collect_keys else min(shift, _RADIX_BITS)
        candidates_df = df.filter(
            shiftright(key_col, shift).isin([prefix for prefix, _ in targets])
        )
        shift -= bits
        counts = _count_prefixes(candidates_df, key_col, shift)
        targets = [
            _find_rank(
                {
                    child_prefix: n
                    for child_prefix, n in counts.items()
                    if child_prefix >> bits == prefix
                },
                rank,
            )
            for prefix, rank in targets
        ]
    return [value for value, _ in targets]


def _sample_partition(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Reservoir-sample up to ``size`` values from a partition, weighting each by the number of rows it represents."""
    rng = np.random.default_rng(TaskContext.get().partitionId())
    values = np.empty(0)
    priorities = np.empty(0)
    n_rows = 0
    for batch in batches:
        batch_values = batch[0].drop_null().to_numpy()
        values = np.append(values, batch_values)
        priorities = np.append(priorities, rng.random(len(batch_values)))
        n_rows = n_rows + len(batch_values)
        if len(priorities) > size:
            sample_indices = np.argpartition(priorities, size)[:size]
            values = values[sample_indices]
            priorities = priorities[sample_indices]
    if n_rows:
        yield pa.record_batch(
            {"value": values, "weight": np.full(len(values), n_rows / len(values))}
        )


def _count_prefixes(df: DataFrame, key_col: str, shift: int) -> dict[int, int]:
    return dict(df.groupBy(shiftright(key_col, shift)).count().collect())


def _find_rank(counts: dict[int, int], rank: int) -> tuple[int, int]:
    """Return the prefix containing ``rank`` and the relative rank among keys with that prefix."""
    for prefix in sorted(counts):
        if rank <= counts[prefix]:
            return prefix, rank
        rank -= counts[prefix]
    raise ValueError("a rank exceeds the number of rows")


def _range_count(spark: SparkSession) -> int:
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(n_partitions * _RANGES_PER_PARTITION, _MAX_RANGES)
