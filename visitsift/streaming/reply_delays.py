"""Measure reply latency from the visit and reply streams.

A stream-stream join would pair every duplicate of a visit with every duplicate of its reply, drop late data behind the
watermark, and withhold the last unmatched visits until more input arrives. Instead, both streams are appended to a
narrow event log. Each micro-batch is matched against logged events with the same uuids and nearby timestamps, and only
visits that are new or whose delay changed are upserted. A visit appears immediately, with a null delay until its reply
is seen, and arrival order does not matter. The output is partitioned by day, so old days are never rewritten.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.types import LongType, StringType, StructType

from visitsift import schemas
from visitsift.functions import times
from visitsift.functions.columns import floor_divide
from visitsift.operators import replies
from visitsift.sources import storage
from visitsift.sources.batch_tables import KeyedTable
from visitsift.streaming.live_tables import LiveTable
from visitsift.streaming.runs import MicroBatch, StreamRun

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_MAX_TIME_RANGES = 16

_DELAY_SCHEMA = schemas.struct(
    message_id=LongType(), uuid=StringType(), delay_ms=LongType()
)

TimeRange = tuple[int, int]


def track_reply_delays(
    visit_messages: DataFrame,
    reply_messages: DataFrame,
    folder: str,
    run: StreamRun,
    max_delay_seconds: int = 60,
) -> LiveTable:
    """Maintain a ``(message_id, uuid, delay_ms)`` row per visit message: time to the first reply within the limit."""
    spark = visit_messages.sparkSession
    max_delay_micros = max_delay_seconds * _MICROS_PER_SECOND
    log_dir = f"{folder}/events"
    table = KeyedTable(spark, folder, _DELAY_SCHEMA, ["message_id"], sectioned=True)
    visits = replies.decode_with_uuid(visit_messages, schemas.VISIT)
    combined_df = replies.exchange(
        visits, replies.decode_with_uuid(reply_messages, schemas.REPLY)
    )
    events = combined_df.select(
        "message_id",
        "uuid",
        times.epoch_micros(col("sent_at")).alias("micros"),
        "is_reply",
    )

    def upsert_delays(batch: MicroBatch) -> None:
        batch_df = batch.rows.withColumn("batch", lit(batch.number).cast("bigint"))
        time_ranges = _append_to_log(batch_df, log_dir)
        if not time_ranges:
            return
        log_df = _read_log(
            spark,
            log_dir,
            batch_df.schema,
            [
                (start - max_delay_micros, end + max_delay_micros)
                for start, end in time_ranges
            ],
        )
        new_df = log_df.filter(col("batch") == batch.number)
        prior_df = _filter_nearby_events(
            log_df.filter(col("batch") < batch.number), new_df, max_delay_micros
        ).persist()
        try:
            table.commit(
                _changed_delays(prior_df, new_df, max_delay_micros), batch.number
            )
        finally:
            prior_df.unpersist()

    run.reserve(spark, folder)
    return LiveTable(table, run.for_each_batch(events, upsert_delays))


def _filter_nearby_events(
    events: DataFrame, reference_events: DataFrame, max_delay_micros: int
) -> DataFrame:
    """Keep events that share a uuid with a reference event in the same or an adjacent time bucket."""
    bucket = floor_divide(col("micros"), max_delay_micros)
    join_keys = reference_events.select(
        "uuid", explode(sequence(bucket - 1, bucket + 1)).alias("cell")
    )
    return (
        events.withColumn("cell", bucket)
        .join(join_keys, ["uuid", "cell"], "left_semi")
        .select(events.columns)
    )


def _changed_delays(
    prior_df: DataFrame, new_df: DataFrame, max_delay_micros: int
) -> DataFrame:
    """Return delays for new visits and for prior visits whose earliest reply is in the new batch."""

    def compute_delays(events: DataFrame) -> DataFrame:
        day = floor_divide(col("micros"), _MICROS_PER_DAY)
        return replies.next_reply_delays(events, max_delay_micros).select(
            *_DELAY_SCHEMA.names, day.alias("section")
        )

    # A replayed micro-batch has logged its events twice. Deduplicating without ``micros`` does not rely on the
    # partitioning of the preceding join, which leaves Spark free to split that join's skewed partitions.
    return (
        compute_delays(new_df).distinct()
        if prior_df.isEmpty()
        else compute_delays(new_df.union(prior_df)).subtract(compute_delays(prior_df))
    )


def _append_to_log(events: DataFrame, log_dir: str) -> list[TimeRange]:
    """Append events to the log, partitioned by day, and return a bounded list of time ranges covering them."""
    dated_df = events.withColumn(
        "day", floor_divide(col("micros"), _MICROS_PER_DAY)
    ).persist()
    try:
        sorted_df = dated_df.hint("rebalance", "day").sortWithinPartitions(
            "day", "micros"
        )
        sorted_df.write.mode("append").partitionBy("day").parquet(log_dir)
        hour = floor_divide(col("micros"), _MICROS_PER_HOUR)
        hourly_bounds = sorted(
            dated_df.groupBy(hour).agg(F.min("micros"), F.max("micros")).collect()
        )
    finally:
        dated_df.unpersist()
    return _merge_time_ranges([(start, end) for _, start, end in hourly_bounds])


def _merge_time_ranges(time_ranges: Sequence[TimeRange]) -> list[TimeRange]:
    """Merge sorted time ranges across all but the largest gaps, leaving at most ``_MAX_TIME_RANGES``."""
    if len(time_ranges) <= _MAX_TIME_RANGES:
        return list(time_ranges)
    indices_by_gap = sorted(
        range(1, len(time_ranges)),
        key=lambda i: time_ranges[i - 1][1] - time_ranges[i][0],
    )
    starts = [0, *sorted(indices_by_gap[: _MAX_TIME_RANGES - 1])]
    ends = [*starts[1:], len(time_ranges)]
    return [
        (time_ranges[start][0], time_ranges[end - 1][1])
        for start, end in zip(starts, ends, strict=True)
    ]


def _read_log(
    spark: SparkSession,
    log_dir: str,
    schema: StructType,
    time_ranges: Sequence[TimeRange],
) -> DataFrame:
    """Read logged events in the time ranges, pruning partitions by day and files by Parquet footer statistics."""
    partition_paths = [
        f"{log_dir}/day={day}"
        for day in storage.list_partition_numbers(spark, log_dir, "day")
        if any(
            start // _MICROS_PER_DAY <= day <= end // _MICROS_PER_DAY
            for start, end in time_ranges
        )
    ]
    return (
        spark.read.schema(schema)
        .parquet(*partition_paths)
        .filter(_in_time_ranges(time_ranges))
    )


def _in_time_ranges(time_ranges: Sequence[TimeRange]) -> Column:
    return reduce(
        or_, (col("micros").between(start, end) for start, end in time_ranges)
    )
