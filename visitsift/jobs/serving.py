"""Model serving jobs that produce predictions."""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visitsift.jobs.training import train_from_file
from visitsift.ml.model import SpamModel
from visitsift.ml.recipes import PRESETS, model_name
from visitsift.ml.registry import ModelRegistry
from visitsift.sources import storage
from visitsift.sources.topics import FolderTopic, open_topic
from visitsift.streaming import messages, scorers
from visitsift.streaming.runs import StreamRun


def train_and_serve(
    spark: SparkSession,
    train_path: str,
    model_folder: str,
    input_topic: str,
    output_topic: str,
    servers: str | None = None,
    *,
    preset: str = "shallow",
    every: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Train on the labelled file, register the model, then start scoring the input topic from the beginning.

    The topics are Kafka topics if ``servers`` is set, and folders otherwise. The stream uses the trigger interval
    ``every``, or runs until the input is drained if unset. A restart with the same arguments recovers its state from
    ``model_folder/runs``: it finishes interrupted training, reuses a registered version and resumes the stream. If the
    training file has changed, it trains a new version and resumes the stream with it. ``kafka_options``, such as
    credentials or a consumer group, are passed to the connector for both topics.
    """
    visits, replies = (
        open_topic(address, servers, kafka_options)
        for address in (input_topic, output_topic)
    )
    training_dir = _get_run_folder(
        model_folder, "training", preset, storage.fingerprint_path(spark, train_path)
    )
    checkpoint_dir = _get_run_folder(model_folder, "scoring", input_topic, output_topic)
    registry = ModelRegistry(spark, model_folder)
    name = model_name(preset)
    version = (
        registry.published(name, storage.get_or_create_run_id(spark, training_dir))
        or train_from_file(
            train_path, registry, name, PRESETS[preset], training_dir
        ).version
    )
    model = registry.load(name, version.version_id)
    return scorers.score_every_message(
        spark, visits, replies, model, StreamRun(checkpoint_dir, every)
    )


def score_file(
    spark: SparkSession,
    visits_path: str,
    model: SpamModel,
    folder: str,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Run a CSV file of visits through the full serving pipeline, and return ``(uuid, data)`` from ``folder/results``.

    ``folder`` is reserved for this run and contains its input and output topics, which isolates its messages from
    other runs. The job blocks until every visit has a result, and resumes if rerun.
    """
    storage.reserve(
        spark, folder, f"scoring {storage.fingerprint_path(spark, visits_path)}"
    )
    visits = FolderTopic.create(spark, f"{folder}/input")
    replies = FolderTopic.create(spark, f"{folder}/output")
    results_dir = f"{folder}/results"
    quarantine_dir = f"{folder}/quarantine"
    messages.publish_visits(spark, visits_path, visits, "visits", multiline=multiline)
    scorers.score_every_message(
        spark, visits, replies, model, StreamRun(f"{folder}/scoring")
    ).awaitTermination()
    messages.collect_replies(
        spark, replies, results_dir, quarantine_dir, StreamRun(f"{folder}/collecting")
    ).awaitTermination()
    return messages.read_results(spark, results_dir)


def _get_run_folder(model_folder: str, run_type: str, *key_parts: str) -> str:
    return f"{model_folder}/runs/{run_type}-{hashlib.sha256(repr(key_parts).encode()).hexdigest()[:16]}"
