"""Scorer I/O: publish visit messages, encode and read replies, and write the replies to a CSV sink."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from visitsift import schemas
from visitsift.functions import features, labels, records
from visitsift.sources import csv_files, storage
from visitsift.sources.topics import Topic
from visitsift.streaming.runs import MicroBatch, StreamRun


def publish_visits(
    spark: SparkSession,
    path: str,
    topic: Topic,
    delivery_id: str | None = None,
    *,
    multiline: bool = False,
) -> None:
    """Publish one message per record of a five-column CSV file of visits."""
    topic.publish(
        csv_files.read_payloads(spark, path, schemas.VISIT, multiline=multiline),
        delivery_id,
    )


def register_visit_stream(spark: SparkSession, topic: Topic, view_name: str) -> None:
    """Register the topic as a streaming temp view of messages with ``well_formed`` and the five string fields."""
    records.decode(topic.stream(spark), schemas.VISIT).createOrReplaceTempView(
        view_name
    )


def audit_visits(visit_messages: DataFrame) -> DataFrame:
    """Count messages by day and ``outcome``, which is ``scored`` or the reason the reply has no verdict."""
    parsed_df = features.with_vector(
        records.with_fields(visit_messages, "payload", schemas.VISIT.names)
    )
    feature_error = features.feature_error_reason(col("features"), col("vector"))
    outcome = coalesce(
        records.malformed_record_reason(schemas.VISIT), feature_error, lit("scored")
    )
    return parsed_df.groupBy(
        col("sent_at").cast("date").alias("sent_date"), outcome.alias("outcome")
    ).agg(
        count("*").alias("n_messages"), F.min("message_id").alias("lowest_message_id")
    )


def to_reply_messages(scores: DataFrame, *headers: str | Column) -> DataFrame:
    """Encode ``(uuid, score)`` rows as ``uuid,verdict`` messages. An invalid probability gives an empty verdict."""
    return scores.withColumn("data", labels.verdict(col("score"))).select(
        records.encode(schemas.REPLY).alias("payload"), *headers
    )


def read_replies(spark: SparkSession, topic: Topic, **headers: DataType) -> DataFrame:
    """Read a topic's replies as ``uuid`` and ``data``, plus any headers given as ``name=type``."""
    return records.decode(
        topic.read(spark, schemas.struct(**headers)), schemas.REPLY
    ).select("uuid", "data", *headers)


def collect_replies(
    spark: SparkSession,
    topic: Topic,
    results_dir: str,
    quarantine_dir: str,
    run: StreamRun,
) -> StreamingQuery:
    """Append well-formed replies to ``results_dir`` as CSV, and the rest, with a reason, to ``quarantine_dir``."""

    def write_batch(batch: MicroBatch) -> None:
        messages = batch.rows.persist()
        try:
            valid_df = messages.filter(col("reason").isNull()).select(
                *schemas.REPLY.names
            )
            invalid_df = messages.filter(col("reason").isNotNull()).select(
                *schemas.MESSAGE.names, "reason"
            )
            storage.write_once(
                spark,
                f"{results_dir}/{batch.name}",
                lambda path: csv_files.write_csv(valid_df, path),
            )
            storage.write_once(
                spark, f"{quarantine_dir}/{batch.name}", invalid_df.write.parquet
            )
        finally:
            messages.unpersist()

    storage.ensure_folder(spark, results_dir)
    decoded_df = records.with_fields(
        topic.stream(spark), "payload", schemas.REPLY.names
    )
    return run.for_each_batch(
        decoded_df.withColumn("reason", records.malformed_record_reason(schemas.REPLY)),
        write_batch,
    )


def read_results(spark: SparkSession, results_dir: str) -> DataFrame:
    """Read ``(uuid, data)`` rows from a directory written by ``collect_replies``."""
    return csv_files.read_csv(spark, results_dir, schemas.REPLY)
