"""Evaluate the trials in the score log. Unless noted, rows without a 0/1 label or a valid score are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitsift.functions import labels, times
from visitsift.operators import metrics, ranking
from visitsift.sources.tables import read_table

_TRIAL = ["run_name"]


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 prediction for every logged score regardless of label, or null if it is not a valid probability."""
    scores_df = read_table(spark, data_dir, "eval_scores")
    return scores_df.select(
        "uuid", "run_name", labels.verdict(col("score")).alias("pred_label")
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts per trial."""
    return metrics.evaluate_predictions(
        _read_valid_scores(spark, data_dir), _TRIAL
    ).select("run_name", "tp", "fp", "tn", "fn")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision and recall per trial."""
    metrics_df = metrics.evaluate_predictions(
        _read_valid_scores(spark, data_dir), _TRIAL
    )
    return metrics_df.select("run_name", "n", "accuracy", "precision", "recall")


def binary_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean binary cross-entropy per trial."""
    return metrics.evaluate_predictions(
        _read_valid_scores(spark, data_dir), _TRIAL
    ).select("run_name", "n", "log_loss")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per trial over 200 thresholds, as reported during training."""
    return metrics.summary(_read_valid_scores(spark, data_dir), _TRIAL).select(
        "run_name", "n", "roc_auc"
    )


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PR AUC per trial over 200 thresholds, the metric used for early stopping."""
    return metrics.summary(_read_valid_scores(spark, data_dir), _TRIAL).select(
        "run_name", "positives", "pr_auc"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flagged counts, precision and recall per trial at thresholds from 0.5 to 0.9."""
    return metrics.threshold_sweep(_read_valid_scores(spark, data_dir), _TRIAL).drop(
        "n", "positives"
    )


def metrics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per trial and visit date to track model decay. Invalid times get a null date."""
    scores_df = _read_valid_scores(spark, data_dir).withColumn(
        "visit_date", times.visit_date(col("visit_time"))
    )
    return metrics.threshold_sweep(
        scores_df, [*_TRIAL, "visit_date"], [labels.SPAM_THRESHOLD]
    ).drop("threshold")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trial's mean score with the observed spam rate in ten bins. They match for calibrated scores."""
    return metrics.calibration(_read_valid_scores(spark, data_dir), _TRIAL)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision per trial."""
    return ranking.average_precision(_read_valid_scores(spark, data_dir), _TRIAL)


def average_precision_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision per trial to within 0.005, for frequent checks on logs too large to sort each time."""
    return ranking.estimate_average_precision(
        _read_valid_scores(spark, data_dir), _TRIAL
    )


def average_precision_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision per trial and item to identify items with poor ranking quality."""
    return ranking.average_precision(
        _read_valid_scores(spark, data_dir), [*_TRIAL, "item_id"]
    )


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC per trial, for scores too tightly clustered for 200 thresholds to separate."""
    return ranking.roc_auc(_read_valid_scores(spark, data_dir), _TRIAL)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each distinct score per trial."""
    return ranking.precision_recall_curve(_read_valid_scores(spark, data_dir), _TRIAL)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cutoff that maximizes F1 for each trial."""
    return ranking.best_f1_cutoff(_read_valid_scores(spark, data_dir), _TRIAL)


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance, average precision and a one-vs-rest threshold sweep per trial and class."""
    return ranking.per_class_report(_read_valid_scores(spark, data_dir), _TRIAL)


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.usable(read_table(spark, data_dir, "eval_scores"))
