"""Assign rows to training batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from visitsift.functions.columns import floor_divide, random_key
from visitsift.operators import ordering
from visitsift.operators.splits import DEFAULT_SEED


def sequential_batches(lines: DataFrame, epochs: int, batch_size: int) -> DataFrame:
    """Summarise the batches of ``(line_id, is_spam)`` rows read in order ``epochs`` times. Batches can span epochs.

    The repeated sequence is never materialized. Each batch looks up its first and last line by rank, and its spam count
    is the difference between two running totals.
    """
    counts_df = lines.select(
        "line_id", lit(1).alias("lines"), col("is_spam").cast("int").alias("spam")
    )
    n_lines, n_spam = counts_df.agg(count("*"), coalesce(F.sum("spam"), lit(0))).first()
    n_entries = n_lines * epochs
    ranked_df = ordering.with_running_totals(
        counts_df,
        "line_id",
        ["lines", "spam"],
        ordering.estimate_range_bounds(lines, "line_id"),
    )

    step, entry = col("step"), col("entry")
    batch_bounds = array(
        (step - 1) * batch_size, least(step * batch_size, lit(n_entries)) - 1
    )
    bounds_df = (
        lines.sparkSession.range(1, -(-n_entries // batch_size) + 1)
        .toDF("step")
        .select(step, posexplode(batch_bounds).alias("end", "entry"))
        .withColumns(
            {
                "passes": floor_divide(entry, max(n_lines, 1)),
                "lines_through": entry % max(n_lines, 1) + 1,
            }
        )
        .join(ranked_df, "lines_through")
    )

    def first(value: Column) -> Column:
        return F.max(when(col("end") == 0, value))

    def last(value: Column) -> Column:
        return F.max(when(col("end") == 1, value))

    epoch = (col("passes") + 1).cast("int")
    cumulative_spam = col("passes") * n_spam + col("spam_through")
    return bounds_df.groupBy("step").agg(
        (last(entry) - first(entry) + 1).alias("n_lines"),
        first(epoch).alias("first_epoch"),
        first(col("line_id")).alias("first_line_id"),
        last(epoch).alias("last_epoch"),
        last(col("line_id")).alias("last_line_id"),
        (last(cumulative_spam) - first(cumulative_spam - col("spam"))).alias("n_spam"),
    )


def shuffled_batches(
    df: DataFrame, id_col: str, epochs: int, batch_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(epoch, <id_col>, slot, batch_no)``, reshuffling each epoch. ``slot`` is the row's 1-based position."""
    keyed_df = df.select(
        id_col, explode(sequence(lit(1), lit(epochs))).alias("epoch")
    ).withColumns({"key": random_key(id_col, seed, col("epoch")), "rows": lit(1)})
    range_bounds = ordering.random_key_range_bounds(df.sparkSession)
    position = col("rows_through")
    ranked_df = ordering.with_running_totals(
        keyed_df, "key", ["rows"], range_bounds, ["epoch"]
    )
    batch_no = floor_divide(position - 1, batch_size) + 1
    return ranked_df.select(
        "epoch", id_col, position.alias("slot"), batch_no.alias("batch_no")
    )
