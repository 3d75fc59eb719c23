"""Shared DataFrame helpers for the text operators. Python workers process text in size-bounded slices."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, row_number, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitsift.sources import storage

Arrays = Sequence[pa.Array | np.ndarray | list]
Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20
# Larger slices benefit operators that process each distinct word only once.
LARGE_SLICE_BYTES = 8 << 20

_ROW_BYTES = 256
_CHUNK_CELLS = 4096


def slice_batches(
    batches: Iterable[pa.RecordBatch], column_index: int, slice_bytes: int
) -> Batches:
    """Split batches into slices with at most ``slice_bytes`` of a text or id list column, plus one full row."""
    for batch in filter(len, batches):
        values = batch.column(column_index)
        is_list = pa.types.is_list(values.type)
        lengths = (
            (pc.list_value_length if is_list else pc.binary_length)(values)
            .fill_null(0)
            .to_numpy()
        )
        slice_ids = (
            np.cumsum(lengths.astype(np.int64) * (4 if is_list else 1) + _ROW_BYTES)
            // slice_bytes
        )
        offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise hold on to their peak memory allocation.
    pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    func: Callable[..., Arrays],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the columns of each slice and return its output rows. The text column must come first."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, 0, slice_bytes):
            yield pa.record_batch(list(func(*batch.columns)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def add_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Arrays],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    *,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns that ``func`` computes from ``input_cols``, replacing existing columns of the same name."""
    new_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(new_schema)
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name) for name in input_cols]
    retained_indices = [
        i for i, name in enumerate(names) if name not in (*new_schema.names, *drop)
    ]
    renamed_df = df.toDF(*(f"_{i}" for i in range(len(names))))

    def process_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, input_indices[0], slice_bytes):
            old = batch.select(retained_indices)
            new = pa.record_batch(
                list(func(*batch.select(input_indices).columns)), schema=arrow_schema
            )
            yield pa.record_batch(
                old.columns + new.columns, names=old.schema.names + new.schema.names
            )

    result_df = renamed_df.mapInArrow(
        process_partition,
        StructType([*(renamed_df.schema[i] for i in retained_indices), *new_schema]),
    )
    return result_df.toDF(*(df.columns[i] for i in retained_indices), *new_schema.names)


def sum_over_slices(
    df: DataFrame,
    accumulate: Callable[..., None],
    shape: Sequence[int],
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Aggregate all slices into an array of fixed ``shape`` by calling ``accumulate(array, *columns)`` on each.

    Each task computes a partial sum. These are split into chunks and merged on the executors, so the driver collects
    only one array regardless of the number of tasks.
    """

    def to_batches(chunks: Iterable[tuple[int, np.ndarray]]) -> Batches:
        for start, cells in chunks:
            if cells.any():
                yield pa.record_batch({"start": [start], "cells": [cells.tobytes()]})

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in slice_batches(batches, 0, slice_bytes):
            accumulate(total, *batch.columns)
        cells = total.reshape(-1)
        return to_batches(
            (start, cells[start : start + _CHUNK_CELLS])
            for start in range(0, len(cells), _CHUNK_CELLS)
        )

    def merge_sums(batches: Batches) -> Batches:
        sums = defaultdict(float)
        for batch in batches:
            for start, cells in zip(*batch.columns):
                sums[start.as_py()] += np.frombuffer(cells.as_buffer())
        return to_batches(sums.items())

    schema = "start long, cells binary"
    chunks = (
        df.mapInArrow(sum_partition, schema)
        .repartition("start")
        .mapInArrow(merge_sums, schema)
        .toArrow()
    )
    total = np.zeros(shape)
    for start, cells in zip(chunks["start"].to_pylist(), chunks["cells"]):
        total.reshape(-1)[start : start + _CHUNK_CELLS] = np.frombuffer(
            cells.as_buffer()
        )
    return total


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise the DataFrame to a new table on shared storage, so it is computed once and survives executor loss."""
    return storage.materialize(df, storage.new_scratch_path(df.sparkSession, purpose))


def top_k_words(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent words of a materialised ``(word, n)`` table, breaking ties by ascending word.

    A histogram of the counts' bit lengths prunes the long tail first, so that tasks do not each send ``limit`` rows.
    """
    bit_length = length(F.bin("n"))
    running_total, min_bit_length = 0, 0
    for min_bit_length, n_words in sorted(
        counts_df.groupBy(bit_length).count().collect(), reverse=True
    ):
        running_total += n_words
        if running_total >= limit:
            break
    return (
        counts_df.where(bit_length >= min_bit_length)
        .orderBy(desc("n"), "word")
        .limit(limit)
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small model table to the driver. Raise instead of truncating if it exceeds ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if len(table) > limit:
        raise ValueError(f"too many {description}")
    return table


def document_key(hash_col: Column | None = None) -> Column:
    """Build a key from the id and a hash (of the text by default) to distinguish documents with null or duplicate ids.

    Struct comparison is null-safe, including in joins. The cast matches the key's type when read from Parquet;
    otherwise a join with stored keys would add an implicit cast and reshuffle rows already partitioned by the key.
    """
    hash_col = xxhash64("text") if hash_col is None else hash_col
    return struct("doc_id", hash_col).cast("struct<doc_id: long, text_hash: long>")


def content_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, regardless of their types."""
    columns = [quoted_column(name) for name in df.columns]
    return xxhash64(
        *(
            expr
            for column in columns
            for expr in (column.isNull(), column.cast("string"))
        )
    )


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return the first row for each key. Spark deduplicates per task before the shuffle, so duplicates cause no skew."""
    row_number_col = unique_column_name(df, "place")
    ranked_df = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked_df.where(col(row_number_col) == 1).drop(row_number_col)


def quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
