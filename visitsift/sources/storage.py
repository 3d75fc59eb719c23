"""Utilities for folders and small files on shared storage, using the same Hadoop file systems as Spark's readers.

Nothing is ever overwritten. Output is written to a hidden staging folder and renamed once complete, so the storage
must support atomic folder renames, as it must for Spark's streaming checkpoints.
"""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves to the same location on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the folder if the path does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_partition_numbers(
    spark: SparkSession, folder: str, partition_col: str
) -> list[int]:
    """Return the values ``N`` of the subfolders named ``<partition_col>=N``, in ascending order."""
    prefix = f"{partition_col}="
    return sorted(
        int(name.removeprefix(prefix))
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    )


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under ``path`` and their total size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file or folder. Fails if ``target`` exists."""
    if exists(spark, target):
        raise FileExistsError(target)
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_small_table(spark: SparkSession, path: str) -> pa.Table:
    """Read a single Parquet file of weights or settings without the overhead of a Spark job."""
    return pq.ParquetFile(pa.BufferReader(read_bytes(spark, path))).read()


def write_small_table(spark: SparkSession, path: str, table: pa.Table) -> None:
    """Write weights or settings as a single Parquet file."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    write_bytes(spark, path, buffer.getvalue().to_pybytes())


def write_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> bool:
    """Write ``folder`` atomically and return whether this call created it.

    ``write_fn`` receives a hidden staging path to write to. If ``folder`` already exists, or a concurrent writer
    commits first, it is left unchanged, which makes job and micro-batch retries idempotent.
    """
    fs, target = _get_fs_and_path(spark, folder)
    if fs.exists(target):
        return False
    staging_name = f"_unfinished-{uuid.uuid4().hex}"
    staging_dir = posixpath.join(posixpath.dirname(folder.rstrip("/")), staging_name)
    # If a concurrent writer creates the target first, the rename moves the staging folder inside it.
    nested_staging_dir = posixpath.join(folder, staging_name)
    try:
        write_fn(staging_dir)
        renamed = fs.rename(_get_fs_and_path(spark, staging_dir)[1], target)
        if not fs.exists(target):
            raise OSError(f"could not rename {staging_dir} to {folder}")
        return renamed and not exists(spark, nested_staging_dir)
    finally:
        _remove_temp_folder(spark, staging_dir)
        _remove_temp_folder(spark, nested_staging_dir)


def get_or_write_text(spark: SparkSession, folder: str, text: str) -> str:
    """Write ``text`` to ``folder`` if the folder does not exist yet, and return the stored text."""
    created = write_once(
        spark,
        folder,
        lambda staging_dir: write_bytes(spark, f"{staging_dir}/text", text.encode()),
    )
    return text if created else recall(spark, folder)


def recall(spark: SparkSession, folder: str) -> str:
    """Read the text stored by ``get_or_write_text``."""
    return read_bytes(spark, f"{folder}/text").decode()


def get_or_create_run_id(spark: SparkSession, folder: str) -> str:
    """Return the random id of the run that uses ``folder``. It is generated once and persists across restarts."""
    return get_or_write_text(spark, f"{folder}/_token", uuid.uuid4().hex)


def reserve(spark: SparkSession, folder: str, purpose: str) -> None:
    """Reserve a folder for one purpose, so a run cannot resume from an unrelated run's state and return its results."""
    existing_purpose = get_or_write_text(spark, f"{folder}/_purpose", purpose)
    if existing_purpose != purpose:
        raise FileExistsError(
            f"{folder} is in use for {existing_purpose}; choose another folder for {purpose}"
        )


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return the path with a digest of its file names, sizes and modification times, to detect changed input."""
    df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    count, digest = df.agg(
        F.count("*"), F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()
    return f"{path} ({count} files, digest {digest})"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, which every executor can reach."""
    return posixpath.join(
        _get_checkpoint_dir(spark), "visitsift", f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a scratch folder path and delete the folder on exit."""
    folder = new_scratch_path(spark, prefix)
    try:
        yield folder
    finally:
        _remove_temp_folder(spark, folder)


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so recomputation after executor loss cannot change its rows."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="visitsift-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a temporary folder. Only for random paths that this module generated in the current call."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
