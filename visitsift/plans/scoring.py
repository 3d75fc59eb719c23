"""Batch scoring with registered models, and reports on their predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from visitsift.functions import labels
from visitsift.ml import inspection
from visitsift.ml.recipes import model_name
from visitsift.ml.registry import ModelRegistry
from visitsift.ml.scoring import register_prediction_udf
from visitsift.operators import examples, reports
from visitsift.plans.inputs import load_latest_model, copy_registry
from visitsift.sources.tables import read_table


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each visit's spam probability and label with the latest deep model. Both are null for invalid features."""
    return _score_visits(spark, data_dir, "deep").select("uuid", "score", "pred_label")


def score_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the latest compact model as the SQL UDF ``spam_verdict`` and apply it to every visit."""
    register_prediction_udf(
        spark, "spam_verdict", load_latest_model(spark, data_dir, "compact").network
    )
    return spark.sql(
        "SELECT uuid, spam_verdict(uuid, features) AS data FROM {visits}",
        visits=_read_visits(spark, data_dir),
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the shallow model by republishing its first version, then score every visit with the new version."""
    registry = copy_registry(spark, data_dir)
    name = model_name("shallow")
    version_id = registry.republish(name, registry.oldest(name).version_id).version_id
    predictions = registry.load(name, version_id).transform(
        _read_visits(spark, data_dir)
    )
    return predictions.select(
        "uuid",
        lit(version_id).cast("bigint").alias("version_id"),
        "score",
        "pred_label",
    )


def softmax_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest deep model's unclamped mean log loss on all examples, comparable to the training loss."""
    predictions = load_latest_model(spark, data_dir, "deep").score_readable(
        examples.filter_valid_labels(_read_labeled_visits(spark, data_dir))
    )
    loss = labels.log_loss_from_logit(col("logit"), col("label"))
    return predictions.agg(count("*").alias("n"), avg(loss).alias("log_loss"))


def evaluate_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered model version in a single pass over the labelled visits."""
    version_metrics = inspection.evaluate_versions(
        ModelRegistry(spark, data_dir), _read_labeled_visits(spark, data_dir)
    )
    return version_metrics.select(
        "version_id",
        "model_name",
        "tp",
        "fp",
        "tn",
        "fn",
        "precision",
        "recall",
        "log_loss",
        "roc_auc",
    )


def version_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prediction changes between consecutive model versions. Needs no labels, so it can run on release day."""
    return inspection.compare_releases(
        ModelRegistry(spark, data_dir), _read_visits(spark, data_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latest shallow model's loss and prediction changes when each feature is replaced by its mean."""
    network = load_latest_model(spark, data_dir, "shallow").network
    return inspection.masking_importance(network, _read_labeled_visits(spark, data_dir))


def explain_flagged_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each visit flagged by the latest shallow model."""
    return inspection.explain_flags(
        load_latest_model(spark, data_dir, "shallow").network,
        _read_visits(spark, data_dir),
    )


def item_spam_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest shallow model's spam predictions by item."""
    return reports.spam_by_item(_score_visits(spark, data_dir, "shallow"))


def top_flagged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by number of visits flagged by the latest shallow model."""
    return reports.most_flagged_users(
        _score_visits(spark, data_dir, "shallow"), places=100
    )


def flagged_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct user and item counts for visits flagged by the latest shallow model."""
    return reports.daily_flagged_counts(_score_visits(spark, data_dir, "shallow"))


def score_cutoffs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deep model's score cutoffs that flag 1 to 20 percent of visits, to fit a manual review budget."""
    return reports.estimate_score_cutoffs(
        _score_visits(spark, data_dir, "deep"), (1, 2, 5, 10, 20), rank_error=0.001
    )


def _score_visits(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    return load_latest_model(spark, data_dir, preset).transform(
        _read_visits(spark, data_dir)
    )


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predict_visits", spread=True)


def _read_labeled_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_visits", spread=True)
