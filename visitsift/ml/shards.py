"""Serialized, sharded examples for iterative training.

Iterative training reads the same rows many times, so they are parsed once and written to shared storage as one small
Parquet row of raw doubles per example, which tasks stream in Arrow batches. Each pass then needs no parsing or
shuffle, and recovering from a lost executor only requires rereading its files.

For stochastic training the rows are shuffled and sharded. Each *part* (a named split, such as training or validation)
is randomly ordered and divided into *stripes* of whole batches, and each stripe into one *shard* of bounded size per
worker. A shard is a single file that a training task decodes directly, so the task can read its shards in any order.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit

from visitsift.functions import labels
from visitsift.functions.columns import random_key
from visitsift.ml.recipes import TrainingConfig
from visitsift.ml.scoring import to_feature_matrix
from visitsift.operators import ordering
from visitsift.operators.scaling import UPSCALE_FACTOR, Scaler
from visitsift.schemas import N_FEATURES
from visitsift.sources import storage

_CONVERSION_ROWS = 2048
_FULL_SHARDS_PER_PACKING_TASK = 4

# Tree aggregation fan-in: partial results are summed in groups of this size until few enough remain to collect.
_FAN_IN = 32

_ROW_SCHEMA = "inputs binary, label tinyint"
_DEALT_SCHEMA = f"{_ROW_SCHEMA}, part int, number int"
_PARTIAL_SCHEMA = "name string, number int, amounts binary"
_MEMORY_ONLY = StorageLevel(
    useDisk=False, useMemory=True, useOffHeap=False, deserialized=True
)

Batches = Iterator[pa.RecordBatch]
Preprocessor = Callable[[np.ndarray], np.ndarray]
Totals = Mapping[str, np.ndarray]

# Maps each stripe to a worker's shard, given as either a folder on mounted storage or the file's content.
ShardFiles = Mapping[int, str | bytes]


@dataclass(frozen=True)
class Part:
    """Size and shard layout of a split. Stripe sizes differ by at most one batch; only the last has a partial batch."""

    n_rows: int
    batch_size: int
    workers: int
    n_stripes: int

    @classmethod
    def of(cls, n_rows: int, recipe: TrainingConfig) -> "Part":
        return cls(
            n_rows,
            recipe.batch_size,
            recipe.workers,
            -(-n_rows // _max_stripe_rows(recipe)),
        )

    def stripe_rows(self) -> np.ndarray:
        n_batches = -(-self.n_rows // self.batch_size)
        starts = (
            np.arange(self.n_stripes) * n_batches // self.n_stripes * self.batch_size
        )
        return np.diff(starts, append=self.n_rows)


@dataclass(frozen=True, eq=False)
class Shard:
    """A task's unit of work: an input matrix with one row per example, and the matching 0/1 labels."""

    part: str
    number: int
    inputs: np.ndarray
    labels: np.ndarray

    @classmethod
    def load(
        cls,
        part: str,
        number: int,
        source: str | bytes,
        preprocess: Preprocessor,
        buffer: np.ndarray,
    ) -> "Shard":
        """Load a shard from a ``ShardFiles`` entry, writing ``preprocess(vectors)`` to the start of ``buffer``."""
        targets, end = np.empty(len(buffer), np.int8), 0
        for start, batch in _decode_shard(source):
            chunk = _unpack_shard(part, number, batch)
            end = start + len(batch)
            if end > len(buffer):
                raise ValueError(
                    f"shard {number} has an unexpected size; are the row ids unique?"
                )
            buffer[start:end], targets[start:end] = (
                preprocess(chunk.inputs),
                chunk.labels,
            )
        return cls(part, number, buffer[:end], targets[:end])

    @classmethod
    def pick(
        cls, part: str, number: int, source: str | bytes, rows: np.ndarray
    ) -> "Shard":
        """Load only the given row indices from a ``ShardFiles`` entry. ``rows`` must not be empty."""
        indices, inverse = np.unique(rows, return_inverse=True)
        selected = [
            batch.take(
                indices[(indices >= start) & (indices < start + len(batch))] - start
            )
            for start, batch in _decode_shard(source)
        ]
        return _unpack_shard(part, number, pa.concat_batches(selected).take(inverse))


class ShardedDataset:
    """Sharded examples for repeated passes. Shard ``number`` belongs to worker ``number % workers`` in its stripe."""

    def __init__(self, spark: SparkSession, folder: str, parts: Mapping[str, Part]):
        self.spark = spark
        self.parts = parts
        self._folder = folder
        self._read_before: dict[tuple[str, ...], DataFrame] = {}

    def map(
        self,
        func: Callable[[Shard], Iterable[pa.RecordBatch]],
        schema: str,
        parts: Sequence[str],
    ) -> DataFrame:
        """Apply ``func`` to each shard of the given splits and return the rows it yields."""
        part_names = list(self.parts)

        def map_shards(batches: Batches) -> Batches:
            for (part, number), chunks in groupby(
                _split_batches_by_shard(batches), itemgetter(0)
            ):
                yield from func(
                    _unpack_shard(
                        part_names[part],
                        number,
                        pa.concat_batches([rows for _, rows in chunks]),
                    )
                )

        return self._read(parts).mapInArrow(map_shards, schema)

    def total(self, func: Callable[[Shard], Totals], parts: Sequence[str]) -> Totals:
        """Apply ``func`` to each shard and sum the resulting vectors by name.

        Vectors are summed in shard order, so the result does not depend on task completion order or retries.
        """
        n_shards = max(
            self.parts[name].workers * self.parts[name].n_stripes for name in parts
        )

        def compute_partials(shard: Shard) -> list[pa.RecordBatch]:
            return [
                _encode_partial_sum(name, shard.number, amounts)
                for name, amounts in func(shard).items()
            ]

        return _tree_sum_partials(
            self.map(compute_partials, _PARTIAL_SCHEMA, parts), n_shards
        )

    def by_worker(self, part: str, stripes: Iterable[int]) -> RDD:
        """Return an RDD of ``(worker, ShardFiles)`` with one partition per worker that has rows in the stripes.

        Tasks read mounted storage directly. For any other storage, Spark loads the whole files and passes their bytes.
        """
        sc = self.spark.sparkContext
        workers = self.parts[part].workers
        stripe_sizes = self.parts[part].stripe_rows()
        base_path = self._path(part, self._mounted_folder)
        folders = {}
        for stripe in stripes:
            for worker in range(min(workers, stripe_sizes[stripe])):
                folders.setdefault(worker, {})[
                    stripe
                ] = f"{base_path}/stripe={stripe}/number={stripe * workers + worker}"
        if self._mounted_folder:
            return sc.parallelize(list(folders.items()), len(folders))

        def key_by_stripe(
            worker: int, files: Iterable[tuple[str, bytes]]
        ) -> list[tuple[int, ShardFiles]]:
            return [
                (
                    worker,
                    {
                        int(path.split("/")[-3].removeprefix("stripe=")): content
                        for path, content in files
                    },
                )
            ]

        file_rdds = [
            sc.binaryFiles(",".join(paths.values())).coalesce(1)
            for paths in folders.values()
        ]
        return sc.union(file_rdds).mapPartitionsWithIndex(key_by_stripe)

    def scaler(self, part: str) -> Scaler:
        """Fit each feature's mean and population standard deviation. Constant features get an exact mean and scale 1."""
        # Shift by one row to avoid catastrophic cancellation. The deviations are all zero only for a constant feature.
        shift = np.frombuffer(
            self._scan([f"{self._path(part)}/stripe=0/number=0"]).first().inputs
        )

        def sum_moments(shard: Shard) -> Totals:
            deviations = (shard.inputs - shift) * UPSCALE_FACTOR
            return {
                "first": deviations.sum(axis=0),
                "second": np.square(deviations).sum(axis=0),
            }

        totals = self.total(sum_moments, [part])
        first_moment, second_moment = (
            totals[name] / self.parts[part].n_rows for name in ("first", "second")
        )
        std = np.maximum(
            np.sqrt(np.maximum(second_moment - first_moment**2, 0)) / UPSCALE_FACTOR,
            sys.float_info.min,
        )
        return Scaler(
            shift + first_moment / UPSCALE_FACTOR, np.where(second_moment > 0, std, 1.0)
        )

    def close(self) -> None:
        for df in self._read_before.values():
            df.unpersist()

    @cached_property
    def _mounted_folder(self) -> str | None:
        uri = urlsplit(storage.qualify_path(self.spark, self._folder))
        return unquote(uri.path) if uri.scheme == "file" else None

    def _read(self, parts: Sequence[str]) -> DataFrame:
        """Read the given splits. If they are requested again, cache as much as fits in memory."""
        df = self._read_before.get(tuple(parts))
        if df is None:
            df = self._read_before[tuple(parts)] = self._scan(
                list(map(self._path, parts))
            )
        elif not df.is_cached:
            df.persist(_MEMORY_ONLY)
        return df

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{_DEALT_SCHEMA}, stripe int").option(
            "basePath", self._folder
        )
        return reader.parquet(*paths).drop("stripe")

    def _path(self, part: str, folder: str | None = None) -> str:
        return f"{folder or self._folder}/part={list(self.parts).index(part)}"


class PackedRows:
    """Unordered serialized examples, for aggregations that do not depend on row order."""

    def __init__(self, rows: DataFrame):
        self.n_rows = rows.count()
        self._n_tasks = rows.rdd.getNumPartitions()
        self._rows = rows.persist(_MEMORY_ONLY)

    def total(self, func: Callable[[Shard], Totals]) -> Totals:
        """Apply ``func`` to each batch and sum the resulting vectors by name, pre-aggregating within each partition."""

        def sum_partition(batches: Batches) -> Batches:
            partition_id = TaskContext.get().partitionId()
            sums = {}
            for batch in filter(len, batches):
                for name, amounts in func(
                    _unpack_shard("", partition_id, batch)
                ).items():
                    sums[name] = sums.get(name, 0.0) + amounts
            return (
                _encode_partial_sum(name, partition_id, amounts)
                for name, amounts in sums.items()
            )

        return _tree_sum_partials(
            self._rows.mapInArrow(sum_partition, _PARTIAL_SCHEMA), self._n_tasks
        )

    def close(self) -> None:
        self._rows.unpersist()


@contextmanager
def dealt(examples: DataFrame, recipe: TrainingConfig) -> Iterator[ShardedDataset]:
    """Randomly shard ``(row_id, part, features, label)`` rows across the configured workers in a single shuffle.

    Rows are assigned by their unique ``row_id``, so each shard is an unbiased sample of its split and duplicate examples
    are spread like any others. The result is reusable for any config with the same workers whose batch size divides this one's.
    """
    spark = examples.sparkSession
    keyed_df = examples.withColumn("key", random_key("row_id", "deal", recipe.seed))
    parts, lower_bounds = _plan_shards(keyed_df, recipe)
    part_names = pa.array(list(parts), pa.string())

    def pack(batches: Batches) -> Batches:
        for rows in _slice_batches(batches):
            vectors, is_valid = to_feature_matrix(rows["features"])
            if not is_valid.all():
                raise ValueError("some examples have unreadable features")
            part_ids = pc.index_in(rows["part"], part_names).to_numpy()
            keys = rows["key"].to_numpy()
            shard_ids = np.empty(len(rows), np.int32)
            for part_id in np.unique(part_ids):
                shard_ids[part_ids == part_id] = (
                    np.searchsorted(
                        lower_bounds[part_id], keys[part_ids == part_id], "right"
                    )
                    - 1
                )
            yield pa.record_batch(
                _pack_examples(vectors, rows["label"])
                | {"part": part_ids, "number": shard_ids, "key": keys}
            )

    with storage.temporary_folder(spark, "shards") as folder:
        if parts:
            n_rows = sum(part.n_rows for part in parts.values())
            n_tasks = n_rows // (recipe.shard_rows * _FULL_SHARDS_PER_PACKING_TASK)
            n_tasks = min(
                max(n_tasks, spark.sparkContext.defaultParallelism),
                sum(map(len, lower_bounds)),
            )
            sharded_df = (
                keyed_df.select("features", "label", "part", "key")
                .mapInArrow(pack, f"{_DEALT_SCHEMA}, key long")
                .withColumn("stripe", floor(col("number") / recipe.workers))
                .repartitionById(n_tasks, col("part") * recipe.workers + col("number"))
                .sortWithinPartitions("part", "stripe", "number", "key")
            )
            # Write a single row group per file so that a shard is never split across tasks.
            row_group_bytes = 2 * 8 * N_FEATURES * _max_stripe_rows(
                recipe
            ) // recipe.workers + (1 << 20)
            options = {
                "parquet.enable.dictionary": False,
                "parquet.block.size": row_group_bytes,
                "maxRecordsPerFile": 0,
            }
            sharded_df.write.partitionBy("part", "stripe", "number").options(
                **options
            ).parquet(folder, compression="lz4_raw")
        with closing(ShardedDataset(spark, folder, parts)) as dataset:
            yield dataset


@contextmanager
def packed(examples: DataFrame, preprocess: Preprocessor) -> Iterator[PackedRows]:
    """Store ``preprocess(vectors)`` for the ``(features, label)`` rows with valid features, without a shuffle."""

    def pack(batches: Batches) -> Batches:
        for rows in _slice_batches(batches):
            vectors, is_valid = to_feature_matrix(rows["features"])
            yield pa.record_batch(
                _pack_examples(preprocess(vectors), rows["label"].filter(is_valid))
            )

    spark = examples.sparkSession
    packed_df = examples.select("features", "label").mapInArrow(pack, _ROW_SCHEMA)
    with storage.temporary_folder(spark, "shards") as folder:
        packed_df.write.options(
            **{"parquet.enable.dictionary": False, "parquet.block.size": 16 << 20}
        ).parquet(folder)
        with closing(
            PackedRows(spark.read.schema(_ROW_SCHEMA).parquet(folder))
        ) as dataset:
            yield dataset


def weighted_sum(partials: RDD, weights: np.ndarray | None = None) -> RDD:
    """Reduce ``(number, Totals)`` pairs, keyed by partition index, to a single pair holding their weighted sum.

    Pairs are summed in key order, so the result does not depend on task completion order or retries.
    """
    n_partitions = partials.getNumPartitions()
    weights = np.ones(n_partitions) if weights is None else weights

    def sum_branch(
        branch: int, pairs: Iterable[tuple[int, Totals]]
    ) -> list[tuple[int, Totals]]:
        totals = {}
        for number, partial in sorted(pairs, key=itemgetter(0)):
            for name, amounts in partial.items():
                totals[name] = totals.get(name, 0.0) + amounts * weights[number]
        return [(branch, totals)]

    branches = partials.partitionBy(
        -(-n_partitions // _FAN_IN), lambda number: number // _FAN_IN
    )
    sums = branches.mapPartitionsWithIndex(sum_branch)
    return weighted_sum(sums) if n_partitions > _FAN_IN else sums


def _max_stripe_rows(recipe: TrainingConfig) -> int:
    return (
        max(recipe.workers * recipe.shard_rows // recipe.batch_size, 1)
        * recipe.batch_size
    )


def _plan_shards(
    keyed_df: DataFrame, recipe: TrainingConfig
) -> tuple[dict[str, Part], list[np.ndarray]]:
    """Compute each split's layout and the minimum key of each of its shards, from an exact ranking of the keys only."""
    batch_size = recipe.batch_size
    workers = recipe.workers
    max_rows = _max_stripe_rows(recipe)
    keys_df = keyed_df.select(
        "part",
        "key",
        labels.is_binary_label(col("label")).alias("labelled"),
        lit(1).alias("rows"),
    )
    ranked_df = ordering.with_running_totals(
        keys_df,
        "key",
        ["rows"],
        ordering.random_key_range_bounds(keyed_df.sparkSession),
        ["part"],
    )
    assigned_df = ranked_df.selectExpr(
        "*",
        f"(rows_total + {batch_size - 1}) div {batch_size} AS n_batches",
        f"(rows_total + {max_rows - 1}) div {max_rows} AS n_stripes",
        f"(((rows_through - 1) div {batch_size} + 1) * n_stripes - 1) div n_batches AS stripe",
        f"stripe * n_batches div n_stripes * {batch_size} AS stripe_start",
        f"least((stripe + 1) * n_batches div n_stripes * {batch_size}, rows_total) - stripe_start AS stripe_rows",
        "rows_through - 1 - stripe_start AS place",
        # The first ``stripe_rows % workers`` shards of a stripe get one extra row.
        f"place div (stripe_rows div {workers} + 1) AS if_longer",
        f"(place - stripe_rows % {workers}) div greatest(stripe_rows div {workers}, 1) AS if_shorter",
        f"stripe * {workers} + greatest(if_longer, if_shorter) AS number",
    )
    agg_exprs = (
        F.min("key").alias("first_key"),
        count("*").alias("n_rows"),
        count_if("labelled").alias("labelled"),
    )
    shard_stats = (
        assigned_df.groupBy("part", "number")
        .agg(*agg_exprs)
        .toArrow()
        .to_pandas()
        .sort_values("number")
    )
    if n_invalid := shard_stats["n_rows"].sum() - shard_stats["labelled"].sum():
        raise ValueError(f"{n_invalid} examples have a label other than 0 or 1")
    stats_by_part = list(shard_stats.groupby("part"))
    parts = {
        name: Part.of(int(stats["n_rows"].sum()), recipe)
        for name, stats in stats_by_part
    }
    return parts, [stats["first_key"].to_numpy() for _, stats in stats_by_part]


def _slice_batches(batches: Batches) -> Batches:
    """Split batches into small slices so that intermediate conversion results stay in the CPU cache."""
    for batch in batches:
        yield from (
            batch.slice(start, _CONVERSION_ROWS)
            for start in range(0, len(batch), _CONVERSION_ROWS)
        )


def _decode_shard(source: str | bytes) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Read a shard in batches, yielding each batch with its starting row offset."""
    (location,) = (
        Path(source).glob("part-*.parquet")
        if isinstance(source, str)
        else [pa.BufferReader(source)]
    )
    with pq.ParquetFile(
        location, buffer_size=1 << 20, page_checksum_verification=True
    ) as file:
        start = 0
        for batch in file.iter_batches(
            _CONVERSION_ROWS, columns=["inputs", "label"], use_threads=False
        ):
            yield start, batch
            start += len(batch)


def _split_batches_by_shard(
    batches: Batches,
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        shard_keys = np.column_stack([batch["part"], batch["number"]])
        boundaries = np.flatnonzero(np.diff(shard_keys, axis=0).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tuple(shard_keys[start].tolist()), batch.slice(start, end - start)


def _pack_examples(inputs: np.ndarray, targets: pa.Array) -> dict[str, pa.Array]:
    row_type = pa.binary(8 * inputs.shape[1])
    content = pa.py_buffer(np.ascontiguousarray(inputs, np.float64).ravel())
    rows = pa.FixedSizeBinaryArray.from_buffers(row_type, len(inputs), [None, content])
    return {"inputs": rows.cast(pa.binary()), "label": targets.cast(pa.int8())}


def _unpack_shard(part: str, number: int, rows: pa.RecordBatch) -> Shard:
    column = rows["inputs"]
    _, offsets, content = column.buffers()
    start, end = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_binary(column.type) else np.int32
    )[[0, len(rows)]]
    return Shard(
        part,
        number,
        np.frombuffer(content[start:end]).reshape(len(rows), -1),
        rows["label"].to_numpy(),
    )


def _encode_partial_sum(name: str, number: int, amounts: np.ndarray) -> pa.RecordBatch:
    content = np.asarray(amounts, np.float64).tobytes()
    return pa.record_batch(
        {"name": [name], "number": pa.array([number], pa.int32()), "amounts": [content]}
    )


def _tree_sum_partials(partials: DataFrame, n_partials: int) -> Totals:
    """Tree-aggregate partial sums numbered below ``n_partials``, with one shuffle per level."""
    while n_partials > _FAN_IN:
        branches_df = partials.withColumn("branch", floor(col("number") / _FAN_IN))
        partials = branches_df.groupBy("name", "branch").applyInArrow(
            _merge_branch, _PARTIAL_SCHEMA
        )
        n_partials = -(-n_partials // _FAN_IN)
    return _sum_partials_locally(partials.toArrow())


def _merge_branch(partials: pa.Table) -> pa.Table:
    ((name, amounts),) = _sum_partials_locally(partials).items()
    return pa.Table.from_batches(
        [_encode_partial_sum(name, partials["branch"][0].as_py(), amounts)]
    )


def _sum_partials_locally(partials: pa.Table) -> dict[str, np.ndarray]:
    totals = {}
    ordered = partials.sort_by("number")
    for name, amounts in zip(
        ordered["name"].to_pylist(), ordered["amounts"], strict=True
    ):
        totals[name] = totals.get(name, 0.0) + np.frombuffer(amounts.as_buffer())
    return totals
