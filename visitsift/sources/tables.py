"""Batch and streaming readers for the Parquet tables in a data folder."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from visitsift import schemas
from visitsift.sources import storage

TABLES = {
    "labeled_visits": schemas.LABELED_VISIT,
    "predict_visits": schemas.VISIT,
    "train_lines": schemas.LINE,
    "train_files": schemas.DELIVERED_FILE,
    "train_file_lines": schemas.DELIVERED_LINE,
    "visit_messages": schemas.MESSAGE,
    "reply_messages": schemas.MESSAGE,
    "eval_scores": schemas.LOGGED_SCORE,
}

# A task reads at least one whole row group, and Parquet writers produce row groups up to this size.
_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 128 << 10


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read one of ``TABLES``. Set ``spread`` to repartition as needed before parsing or scoring."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name], spread=spread)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read one of ``TABLES`` as a stream, starting from its first file."""
    return stream_parquet(
        spark, table_path(data_dir, name), TABLES[name], spread=spread
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, *, spread: bool = False
) -> DataFrame:
    """Read a Parquet file, or a folder recursively."""
    df = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    return repartition_if_needed(df, path) if spread else df


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    spread: bool = False,
    batch_bytes: int | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Stream Parquet files in micro-batches of up to ``batch_bytes``, which defaults to two row groups per core.

    If ``archive`` is set, Spark moves each file there once the micro-batch that read it is committed.
    """
    batch_bytes = (
        batch_bytes or 2 * _ROW_GROUP_BYTES * spark.sparkContext.defaultParallelism
    )
    archive_opts = (
        {"cleanSource": "archive", "sourceArchiveDir": archive} if archive else {}
    )
    df = (
        file_stream_reader(spark)
        .options(maxBytesPerTrigger=batch_bytes, **archive_opts)
        .schema(schema)
        .parquet(path)
    )
    return repartition_if_needed(df, path) if spread else df


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a recursive stream reader for files of any age. By default Spark skips files over a week old."""
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` only if its source files at ``path`` would leave most cores idle.

    Parsing a visit costs about ten times as much as shuffling it. Inputs with enough files or bytes to saturate the
    cluster are returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    if not storage.exists(spark, path):
        return df
    n_files, total_bytes = storage.get_file_count_and_size(spark, path)
    min_scan_tasks = max(n_files, total_bytes // _ROW_GROUP_BYTES + 1)
    target_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(target_partitions)
        if target_partitions > 3 * min_scan_tasks
        else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python values. Using Arrow embeds them in the plan, so no Spark job is needed."""
    return spark.createDataFrame(
        pa.table({name: [row[name] for row in rows] for name in schema.names}), schema
    )
