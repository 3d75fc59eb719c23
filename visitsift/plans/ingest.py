"""Queries that read and write files and topics."""

from pyspark.sql import DataFrame, SparkSession

from visitsift.sources import csv_files, storage, training_file
from visitsift.sources.tables import read_parquet, read_table, stream_table, table_path
from visitsift.sources.topics import FolderTopic
from visitsift.streaming import messages
from visitsift.streaming.runs import StreamRun


def csv_scan_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training file into six typed columns, leaving missing values null. Malformed lines are quarantined."""
    lines_df = training_file.read_lines(spark, table_path(data_dir, "train_lines"))
    return training_file.scan(lines_df, storage.new_scratch_path(spark, "quarantine"))


def csv_scan_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training file with the deep trainer's defaults for missing values. Malformed lines are quarantined."""
    lines_df = training_file.read_lines(spark, table_path(data_dir, "train_lines"))
    return training_file.scan_with_defaults(
        lines_df, storage.new_scratch_path(spark, "quarantine")
    )


def training_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each trainer would accept, impute or reject, as a check before an expensive training run."""
    return training_file.audit(read_table(spark, data_dir, "train_lines", spread=True))


def visit_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why visit messages go unscored, by day. The scorer skips them, so a faulty producer only shows up here."""
    return messages.audit_visits(
        read_table(spark, data_dir, "visit_messages", spread=True)
    )


def publish_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export visits to CSV, publish them to a new topic, and return the topic's payloads."""
    scratch_dir = storage.new_scratch_path(spark, "publish")
    topic = FolderTopic(f"{scratch_dir}/topic")
    csv_files.write_csv(
        read_table(spark, data_dir, "predict_visits", spread=True),
        f"{scratch_dir}/visits",
    )
    messages.publish_visits(spark, f"{scratch_dir}/visits", topic, multiline=True)
    return topic.read(spark).select("payload")


def collect_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the reply topic into a CSV results directory and return the written records."""
    scratch_dir = storage.new_scratch_path(spark, "collect")
    topic = FolderTopic(table_path(data_dir, "reply_messages"))
    run = StreamRun(f"{scratch_dir}/checkpoint")
    messages.collect_replies(
        spark, topic, f"{scratch_dir}/results", f"{scratch_dir}/quarantine", run
    ).awaitTermination()
    return messages.read_results(spark, f"{scratch_dir}/results")


def stream_source_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the decoded visit topic as the streaming view ``visit_stream`` and return all of its rows."""
    scratch_dir = storage.new_scratch_path(spark, "visit-stream")
    messages.register_visit_stream(
        spark, FolderTopic(table_path(data_dir, "visit_messages")), "visit_stream"
    )
    visits_df = spark.sql(
        "SELECT message_id, well_formed, uuid, visit_time, user_id, item_id, features FROM visit_stream"
    )
    StreamRun(f"{scratch_dir}/checkpoint").append(
        visits_df, f"{scratch_dir}/visits"
    ).awaitTermination()
    return read_parquet(spark, f"{scratch_dir}/visits", visits_df.schema)


def stream_sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the score log to a topic as ``uuid,verdict`` messages and return the topic's payloads."""
    scratch_dir = storage.new_scratch_path(spark, "reply-stream")
    topic = FolderTopic.create(spark, f"{scratch_dir}/topic")
    replies_df = messages.to_reply_messages(
        stream_table(spark, data_dir, "eval_scores")
    )
    StreamRun(f"{scratch_dir}/checkpoint").publish(replies_df, topic).awaitTermination()
    return topic.read(spark).select("payload")
