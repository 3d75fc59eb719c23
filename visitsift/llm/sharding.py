"""Shard a corpus by proportional stratified interleaving, so every shard has the corpus's source distribution.

Rows are ranked within their source in a seeded random order. Row ``r`` of a source with ``n`` rows gets the fractional
rank ``(r + phase) / n``, where the phase is a random per-source offset, so every source is spread evenly between 0 and
1. All rows are then sorted by fractional rank and split into equal parts. Any contiguous range of that order, including
each shard and each shard prefix, has approximately the overall source distribution.

Both rankings use only the keys and run in parallel over many ranges, so no source or shard is sorted by a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, pmod, xxhash64

from visitsift.llm import frames
from visitsift.operators import ordering
from visitsift.sources import storage


def assign_shards(
    docs: DataFrame, n_shards: int, source: str = "source", seed: int = 42
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the row's zero-based, gap-free position within its shard.

    Shard sizes differ by at most one row; with fewer rows than shards, some shards are empty. The result depends on row
    content and the seed, not on row order or file layout. A null source is treated as its own source, and null ids and
    texts need no special handling. Duplicate rows get adjacent ranks within their source, and each gets its own slot.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    docs = docs.drop("shard", "slot")
    key_col = frames.unique_column_name(docs, "key")
    keyed = docs.withColumn(key_col, frames.document_key(frames.content_hash(docs)))
    keys = keyed.select(
        col(key_col).alias("key"), frames.quoted_column(source).alias("source")
    )
    assignments = _compute_shard_slots(keys, n_shards, seed).withColumnRenamed(
        "key", key_col
    )
    # Duplicate rows share a key, so deduplicate first; the join then restores one row per assigned slot.
    return (
        frames.deduplicate_by_key(keyed, key_col, col(key_col))
        .join(assignments, key_col)
        .drop(key_col)
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` partitioned by shard. Reading files in name order gives slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(folder)


def _compute_shard_slots(keys: DataFrame, n_shards: int, seed: int) -> DataFrame:
    spark = keys.sparkSession
    range_bounds = ordering.random_key_range_bounds(spark)
    with storage.temporary_folder(spark, "ranks") as tmp_dir:
        hashed = keys.withColumns({"draw": xxhash64(lit(seed), "key"), "rows": lit(1)})
        hashed = storage.materialize(hashed, f"{tmp_dir}/drawn")
        n_rows = max(hashed.count(), 1)

        phase = (pmod(xxhash64(lit(seed), "source"), lit(1 << 32)) + 0.5) / (1 << 32)
        fraction = (col("rows_through") - 1 + phase) / col("rows_total")
        ranked = ordering.with_running_totals(
            hashed, "draw", ["rows"], range_bounds, by=["source"], ties=["key"]
        )
        ranked = storage.materialize(
            ranked.select("key", "rows", fraction.alias("fraction")),
            f"{tmp_dir}/ranked",
        )

        fraction_bounds = [bound / 2.0**64 + 0.5 for bound in range_bounds]
        position = col("rows_through") - 1
        shard = _integer_divide(position * n_shards, n_rows)
        slot = position - _integer_divide(shard * n_rows + n_shards - 1, n_shards)
        merged = ordering.with_running_totals(
            ranked, "fraction", ["rows"], fraction_bounds, ties=["key"]
        )
        return frames.materialise(
            merged.select("key", shard.cast("int").alias("shard"), slot.alias("slot")),
            "places",
        )


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
