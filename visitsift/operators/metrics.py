"""Classification metrics at fixed thresholds.

The operators take ``(label, score)`` rows filtered by ``usable`` and return results per ``by`` group. Each task
pre-aggregates to at most 199 rows per group before the shuffle, so skewed groups add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from visitsift.functions import labels
from visitsift.schemas import CLASSES

# Default decision thresholds for a threshold sweep.
SWEEP_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)

# AUCs are computed over the 200 thresholds i / 199, with the endpoints moved just outside [0, 1]. A score's bucket is
# the highest i whose threshold is strictly below it. The multiplication only finds the nearest threshold, and a direct
# comparison then picks the bucket, so floating-point error never misplaces a score that equals a threshold.
_THRESHOLD_BUCKET = (
    "int(greatest(rint(score * 199) - if(score > rint(score * 199) / 199, 0, 1), 0))"
)

# A bucket's unnormalized contribution to each AUC, from its own counts and the cumulative counts of higher buckets.
_ROC_SEGMENT_AREA = "(size - spam) * (spam_above + spam / 2)"
_LOG_COUNT_RATIO = "if(size_above > 0, log1p(size / size_above), 0)"
_PR_SEGMENT_AREA = f"spam / size * (spam + (spam_above - spam / size * size_above) * {_LOG_COUNT_RATIO})"


def usable(scores: DataFrame) -> DataFrame:
    """Keep rows whose label is 0 or 1 and whose score is a valid probability."""
    return scores.filter(
        labels.is_binary_label(col("label")) & labels.is_probability(col("score"))
    )


def class_balance(df: DataFrame) -> DataFrame:
    """Return the one-vs-rest positive and negative ``label`` counts for each class, and their ratio."""
    per_class = (
        struct(lit(c).alias("class_id"), count_if(col("label") == c).alias("positives"))
        for c in CLASSES
    )
    counts_df = df.agg(count("*").alias("total"), array(*per_class).alias("classes"))
    return counts_df.select("total", inline("classes")).select(
        "class_id", *balance_columns()
    )


def balance_columns() -> list[Column]:
    """Return the columns ``total, positives, negatives, ratio``, derived from ``total`` and ``positives``."""
    total = col("total")
    positives = col("positives")
    negatives = total - positives
    return [
        total,
        positives,
        negatives.alias("negatives"),
        try_divide(positives, negatives).alias("ratio"),
    ]


def confusion_columns(is_flagged: Column, is_spam: Column) -> list[Column]:
    """Return the confusion matrix aggregates ``tp, fp, tn, fn``. Rows where either condition is null are ignored."""
    return [
        count_if(is_flagged & is_spam).alias("tp"),
        count_if(is_flagged & ~is_spam).alias("fp"),
        count_if(~is_flagged & ~is_spam).alias("tn"),
        count_if(~is_flagged & is_spam).alias("fn"),
    ]


def with_classification_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add ``n, accuracy, precision, recall, f1`` to confusion counts. A metric with a zero denominator is 0."""
    return confusion_df.selectExpr(
        "*",
        "tp + fp + tn + fn AS n",
        "coalesce(try_divide(tp + tn, tp + fp + tn + fn), 0) AS accuracy",
        "coalesce(try_divide(tp, tp + fp), 0) AS precision",
        "coalesce(try_divide(tp, tp + fn), 0) AS recall",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
    )


def evaluate_predictions(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and classification metrics at the spam threshold, plus the mean ``log_loss``."""
    return with_classification_metrics(
        scores.groupBy(*by).agg(
            *_score_confusion_columns(), avg(_log_loss()).alias("log_loss")
        )
    )


def summary(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all ``evaluate_predictions`` metrics, plus ``positives``, ``roc_auc`` and ``pr_auc``, in one pass.

    ROC AUC uses the trapezoidal rule over the 200 thresholds. Precision-recall AUC interpolates true positives
    rather than precision between thresholds (Davis and Goadrich, 2006). An undefined AUC is reported as 0.
    """
    higher_buckets = (
        Window.partitionBy(*by)
        .orderBy(desc("cell"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets_df = (
        scores.groupBy(*by, expr(_THRESHOLD_BUCKET).alias("cell"))
        .agg(
            *_score_confusion_columns(),
            F.sum(_log_loss()).alias("loss"),
            F.sum("label").alias("spam"),
            count("*").alias("size"),
        )
        .withColumns(
            {
                f"{column}_above": zeroifnull(F.sum(column).over(higher_buckets))
                for column in ("spam", "size")
            }
        )
    )
    agg_exprs = (
        *(f"sum({column}) AS {column}" for column in ("tp", "fp", "tn", "fn")),
        "sum(spam) AS positives",
        "sum(loss) / sum(size) AS log_loss",
        f"coalesce(try_divide(sum({_ROC_SEGMENT_AREA}), double(sum(spam)) * sum(size - spam)), 0) AS roc_auc",
        f"coalesce(try_divide(sum({_PR_SEGMENT_AREA}), sum(spam)), 0) AS pr_auc",
    )
    return with_classification_metrics(
        buckets_df.groupBy(*by).agg(*map(expr, agg_exprs))
    )


def threshold_sweep(
    scores: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Return ``threshold, n, positives, flagged, tp, precision, recall`` per threshold, for batch or streaming input.

    A metric with a zero denominator is null.
    """
    is_spam = col("label") == 1
    counts_df = scores.groupBy(*by).agg(
        count("*").alias("n"),
        count_if(is_spam).alias("positives"),
        sweep_counts(lit(1), is_spam.cast("int"), thresholds),
    )
    sweep_df = explode_sweep(counts_df.filter(col("n") > 0))
    return sweep_df.select(
        *by, "threshold", "n", "positives", "flagged", "tp", "precision", "recall"
    )


def sweep_counts(
    row_count: Column,
    spam_count: Column,
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> Column:
    """Build the ``sweep`` aggregate, which sums ``row_count`` and ``spam_count`` for scores above each threshold."""

    def sum_above(threshold: float, value: Column) -> Column:
        return coalesce(
            F.sum(when(labels.is_flagged(col("score"), threshold), value)), lit(0)
        )

    entries = (
        struct(
            lit(t).alias("threshold"),
            sum_above(t, row_count).alias("flagged"),
            sum_above(t, spam_count).alias("tp"),
        )
        for t in thresholds
    )
    return array(*entries).alias("sweep")


def explode_sweep(counts_df: DataFrame) -> DataFrame:
    """Explode ``sweep`` into one row per threshold and add precision and recall. Requires a ``positives`` column."""
    metric_cols = {
        "precision": try_divide("tp", "flagged"),
        "recall": try_divide("tp", "positives"),
    }
    return counts_df.select("*", inline("sweep")).drop("sweep").withColumns(metric_cols)


def calibration(
    scores: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed spam rate in equal-width score bins."""
    bin_index = least(floor(col("score") * n_bins), lit(n_bins - 1)).cast("int")
    return scores.groupBy(*by, bin_index.alias("band")).agg(
        count("*").alias("n"),
        avg("score").alias("mean_score"),
        avg("label").alias("spam_rate"),
    )


def _score_confusion_columns() -> list[Column]:
    return confusion_columns(labels.is_flagged(col("score")), col("label") == 1)


def _log_loss() -> Column:
    return labels.log_loss_from_probability(col("score"), col("label"))
