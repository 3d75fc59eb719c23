"""Evaluate, reconcile and update the replies a scorer has already sent."""

from pyspark.sql import DataFrame, SparkSession

from visitsift import schemas
from visitsift.jobs import rescoring
from visitsift.ml.recipes import model_name
from visitsift.ml.registry import ModelRegistry
from visitsift.operators import replies, sketches
from visitsift.sources import storage
from visitsift.sources.tables import read_table


def grade_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest prediction for each uuid against its label and return one row of metrics."""
    return replies.evaluate_replies(
        _read_replies(spark, data_dir), read_table(spark, data_dir, "labeled_visits")
    )


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uuids whose message and reply counts differ, indicating missed or duplicate processing."""
    return replies.reconcile(
        _read_visits(spark, data_dir), _read_replies(spark, data_dir)
    )


def reply_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the scorer's daily p50, p95 and p99 reply latency."""
    delays = replies.first_reply_delays(
        _read_visits(spark, data_dir), _read_replies(spark, data_dir)
    )
    return sketches.approx_quantiles(
        delays, "delay_ms", (50, 95, 99), rank_error=0.002, by=["sent_date"]
    )


def rescore_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore historical visits with the latest deep model, upsert the predictions and report the changes."""
    registry = ModelRegistry(spark, data_dir)
    name = model_name("deep")
    version_id = registry.newest(name).version_id
    prediction_table = rescoring.VerdictTable(
        spark, storage.new_scratch_path(spark, "verdicts")
    )
    prediction_table.start_from(read_table(spark, data_dir, "reply_messages"))
    visit_messages = read_table(spark, data_dir, "visit_messages", spread=True)
    prediction_table.merge(
        rescoring.rescore(visit_messages, registry.load(name, version_id)), version_id
    )
    return prediction_table.effect_of(version_id)


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.decode_with_uuid(
        read_table(spark, data_dir, "visit_messages"), schemas.VISIT
    )


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.decode_with_uuid(
        read_table(spark, data_dir, "reply_messages"), schemas.REPLY
    )
