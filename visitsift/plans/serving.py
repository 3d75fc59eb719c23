"""Streaming jobs that process all available input and return their final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StringType

from visitsift.jobs import replay, serving
from visitsift.ml.recipes import model_name
from visitsift.ml.registry import ModelRegistry
from visitsift.plans.inputs import load_latest_model
from visitsift.sources import csv_files, storage
from visitsift.sources.tables import read_table, stream_table, table_path
from visitsift.sources.topics import FolderTopic
from visitsift.streaming import live_tables, messages, reply_delays, scorers
from visitsift.streaming.runs import StreamRun


def train_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: train on the labelled file, register the model and score every visit message."""
    work_dir = storage.new_scratch_path(spark, "train-and-serve")
    reply_topic = FolderTopic.create(spark, f"{work_dir}/replies")
    train_path = table_path(data_dir, "train_lines")
    visits_path = table_path(data_dir, "visit_messages")
    serving.train_and_serve(
        spark, train_path, f"{work_dir}/registry", visits_path, reply_topic.path
    ).awaitTermination()
    return messages.read_replies(spark, reply_topic, score=DoubleType()).select(
        "uuid", "score", "data"
    )


def replay_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and score all visit messages, incrementally training a new shallow model as each labelled file arrives."""
    lines = read_table(spark, data_dir, "train_lines").join(
        read_table(spark, data_dir, "train_file_lines"), "line_id"
    )
    train_files = read_table(spark, data_dir, "train_files")
    visit_messages = read_table(spark, data_dir, "visit_messages")
    return replay.replay_history(
        lines,
        train_files,
        visit_messages,
        model_name("shallow"),
        storage.new_scratch_path(spark, "replay"),
    )


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply to every visit message using the latest deep model, including malformed and duplicate messages."""
    visit_topic, reply_topic, run = _create_topics_and_run(spark, data_dir)
    model = load_latest_model(spark, data_dir, "deep")
    scorers.score_every_message(
        spark, visit_topic, reply_topic, model, run
    ).awaitTermination()
    return messages.read_replies(spark, reply_topic)


def score_stream_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each visit message with the latest shallow model version as of its send time."""
    visit_topic, reply_topic, run = _create_topics_and_run(spark, data_dir)
    registry = ModelRegistry(spark, data_dir)
    scorers.score_with_current_version(
        visit_topic, reply_topic, registry, model_name("shallow"), run
    ).awaitTermination()
    replies = messages.read_replies(
        spark, reply_topic, request_id=LongType(), version_id=LongType()
    )
    return replies.select(
        col("request_id").alias("message_id"), "uuid", "version_id", "data"
    )


def stream_score_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate visit messages and score each distinct visit once with the latest shallow model."""
    visit_topic, reply_topic, run = _create_topics_and_run(spark, data_dir)
    model = load_latest_model(spark, data_dir, "shallow")
    scorers.score_each_visit_once(
        spark, visit_topic, reply_topic, model, run
    ).awaitTermination()
    header_types = dict.fromkeys(("visit_time", "user_id", "item_id"), StringType())
    return messages.read_replies(spark, reply_topic, **header_types).select(
        "uuid", *header_types, "data"
    )


def score_file_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export visits to CSV, score the file with the latest deep model and return the output records."""
    work_dir = storage.new_scratch_path(spark, "score-file")
    csv_files.write_csv(
        read_table(spark, data_dir, "predict_visits", spread=True), f"{work_dir}/visits"
    )
    return serving.score_file(
        spark,
        f"{work_dir}/visits",
        load_latest_model(spark, data_dir, "deep"),
        work_dir,
        multiline=True,
    )


def stream_hourly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running visit and spam counts per hour of visit time."""
    visits = stream_table(spark, data_dir, "visit_messages", spread=True)
    return live_tables.hourly_flags(
        visits,
        load_latest_model(spark, data_dir, "shallow"),
        *_create_output_and_run(spark),
    ).final()


def stream_user_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's running spam count and latest prediction."""
    visits = stream_table(spark, data_dir, "visit_messages", spread=True)
    return live_tables.user_verdicts(
        visits,
        load_latest_model(spark, data_dir, "shallow"),
        *_create_output_and_run(spark),
    ).final()


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the served model's precision and recall at five thresholds as labels arrive."""
    labeled_visits = stream_table(spark, data_dir, "labeled_visits", spread=True)
    return live_tables.running_sweep(
        labeled_visits,
        load_latest_model(spark, data_dir, "shallow"),
        *_create_output_and_run(spark),
    ).final()


def stream_fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler incrementally as training lines arrive, without reprocessing earlier lines."""
    lines = stream_table(spark, data_dir, "train_lines", spread=True)
    return live_tables.running_scaler(lines, *_create_output_and_run(spark)).final()


def stream_reply_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit message's reply latency, or null if there is no reply within one minute."""
    visits = stream_table(spark, data_dir, "visit_messages")
    replies = stream_table(spark, data_dir, "reply_messages")
    return reply_delays.track_reply_delays(
        visits, replies, *_create_output_and_run(spark)
    ).final()


def _create_output_and_run(spark: SparkSession) -> tuple[str, StreamRun]:
    work_dir = storage.new_scratch_path(spark, "stream")
    return f"{work_dir}/output", StreamRun(f"{work_dir}/checkpoint")


def _create_topics_and_run(
    spark: SparkSession, data_dir: str
) -> tuple[FolderTopic, FolderTopic, StreamRun]:
    output_path, run = _create_output_and_run(spark)
    return (
        FolderTopic(table_path(data_dir, "visit_messages")),
        FolderTopic.create(spark, output_path),
        run,
    )
