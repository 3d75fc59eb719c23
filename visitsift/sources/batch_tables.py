"""Parquet tables updated in numbered batches.

Each batch is an immutable ``batch=N`` folder that is committed atomically. Readers therefore always see a consistent
table, a failed write leaves the previous state intact, and commits are idempotent per batch id.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from visitsift.sources import storage


class SnapshotTable:
    """A small table in which each batch is a full snapshot. Earlier batches are retained as history."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.folder = folder
        self._batches = _BatchStore(spark, folder, schema)

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        """Replace the table contents with ``df``. Return False if ``batch_id`` was already committed."""
        return self._batches.write(df, batch_id)

    def read(self) -> DataFrame:
        return self._batches.read(self._batches.numbers()[-1:]).drop("batch")


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batches of upserts.

    A batch stores only its own rows, so write cost scales with the change rather than the table. Every
    ``compact_every`` batches are compacted into a new base, which bounds the cost of a read.

    A table that keeps growing should be partitioned by setting ``sectioned``. Its batches must then include a BIGINT
    partition column ``section``, such as a day, that never changes for a key. Compaction rewrites only the changed
    partitions and references older bases for the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        compact_every: int = 32,
        sectioned: bool = False,
    ):
        self.folder = folder
        self._spark = spark
        self._sections = ["section"] if sectioned else []
        storage_schema = StructType(
            [*schema, *(StructField(name, LongType()) for name in self._sections)]
        )
        self._bases = _BatchStore(spark, f"{folder}/base", storage_schema)
        self._changes = _BatchStore(spark, f"{folder}/changes", storage_schema)
        self._schema = schema
        self._key = list(key)
        self._compact_every = compact_every

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "KeyedTable":
        """Open an existing table from the metadata written by its first commit."""
        metadata = json.loads(storage.recall(spark, f"{folder}/_layout"))
        return cls(
            spark,
            folder,
            **metadata | {"schema": StructType.fromJson(metadata["schema"])},
        )

    def next_number(self) -> int:
        return max(self._bases.numbers() + self._changes.numbers(), default=-1) + 1

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert ``df``, which must have unique keys. Return False if ``batch_id`` was already committed."""
        metadata = {
            "schema": self._schema.jsonValue(),
            "key": self._key,
            "sectioned": bool(self._sections),
        }
        storage.get_or_write_text(
            self._spark, f"{self.folder}/_layout", json.dumps(metadata)
        )
        written = batch_id > max(
            self._bases.numbers(), default=-1
        ) and self._changes.write(df, batch_id)
        base_folders, change_ids = self._in_use()
        if len(change_ids) >= self._compact_every:
            self._compact(base_folders, change_ids)
        return written

    def read(self) -> DataFrame:
        base_folders, change_ids = self._in_use()
        return self._latest(list(base_folders.values()), change_ids).drop(
            *self._sections
        )

    def superseded(self) -> list[str]:
        """List the folders that a retention job may delete. The previous base is retained for in-flight reads."""
        *older_ids, prev_id, _ = [-1, -1, *self._bases.numbers()]
        retained = set(self._base_folders(prev_id).values()) if prev_id >= 0 else set()
        bases = {
            path
            for base_id in older_ids
            if base_id >= 0
            for path in self._base_folders(base_id).values()
        } - retained
        changes = [
            f"changes/batch={batch_id}"
            for batch_id in self._changes.numbers()
            if batch_id <= prev_id
        ]
        paths = (f"{self.folder}/{folder}" for folder in (*sorted(bases), *changes))
        return [path for path in paths if storage.exists(self._spark, path)]

    def _in_use(self) -> tuple[dict[str, str], list[int]]:
        """Return the folders of the latest base, if any, and the ids of the change batches committed after it."""
        base_id = max(self._bases.numbers(), default=-1)
        change_ids = [
            batch_id for batch_id in self._changes.numbers() if batch_id > base_id
        ]
        return self._base_folders(base_id) if base_id >= 0 else {}, change_ids

    def _base_folders(self, base_id: int) -> dict[str, str]:
        """Map each partition to its folder as of the given base, relative to the table root."""
        if not self._sections:
            return {"all": f"base/batch={base_id}"}
        return json.loads(
            storage.read_bytes(
                self._spark, f"{self.folder}/base/batch={base_id}/_sections"
            )
        )

    def _latest(
        self, base_folders: Sequence[str], change_ids: Sequence[int]
    ) -> DataFrame:
        df = self._changes.read(change_ids)
        if base_folders:
            df = df.unionByName(
                self._bases.read_paths(
                    [f"{self.folder}/{folder}" for folder in base_folders]
                )
            )
        if bool(base_folders) + len(change_ids) <= 1:
            return df.drop("batch")
        values = struct(
            *(name for name in self._schema.names if name not in self._key),
            *self._sections,
        )
        latest_df = df.groupBy(*self._key).agg(max_by(values, "batch").alias("_latest"))
        return latest_df.select(*self._key, "_latest.*").select(
            *self._schema.names, *self._sections
        )

    def _compact(
        self, base_folders: Mapping[str, str], change_ids: Sequence[int]
    ) -> None:
        if not self._sections:
            self._bases.write(
                self._latest(list(base_folders.values()), change_ids), change_ids[-1]
            )
            return
        folder = f"base/batch={change_ids[-1]}"
        affected = [
            str(row.section)
            for row in self._changes.read(change_ids)
            .select("section")
            .distinct()
            .collect()
        ]
        merged_df = self._latest(
            [base_folders[section] for section in affected if section in base_folders],
            change_ids,
        )
        manifest = {
            **base_folders,
            **{section: f"{folder}/section={section}" for section in affected},
        }

        def write_base(staging_dir: str) -> None:
            merged_df.hint("rebalance", "section").write.partitionBy("section").parquet(
                staging_dir
            )
            storage.write_bytes(
                self._spark, f"{staging_dir}/_sections", json.dumps(manifest).encode()
            )

        storage.write_once(self._spark, f"{self.folder}/{folder}", write_base)


class _BatchStore:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def numbers(self) -> list[int]:
        return storage.list_partition_numbers(self._spark, self._folder, "batch")

    def write(self, df: DataFrame, batch_id: int) -> bool:
        return storage.write_once(
            self._spark,
            self._path(batch_id),
            df.select(*self._schema.names).write.parquet,
        )

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.read_paths(list(map(self._path, batch_ids)))

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self._schema, StructField("batch", LongType())])
        if not paths:
            return self._spark.createDataFrame([], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._folder)
            .parquet(*paths)
        )

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/batch={batch_id}"
