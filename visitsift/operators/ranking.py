"""Ranking metrics for spam scores, with exact handling of ties.

The operators take ``(label, score)`` rows filtered by ``metrics.usable`` and return results per ``by`` group. Equal
scores are aggregated before the first shuffle and then range-partitioned for ranking, so neither a large group nor a
heavily tied score ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    floor,
    log,
    log1p,
    posexplode,
    struct,
    try_divide,
    when,
)

from visitsift.operators import metrics, ordering
from visitsift.sources import storage

# Bins per logit unit in the single-pass estimate. Doubles in (0, 1) span under 800 units, which bounds the bin count.
_BINS_PER_LOGIT = 256

# Broadcast up to this many group keys. A shuffle join on so few keys would send a whole group to a single task.
_FEW_GROUPS_THRESHOLD = 10_000


def cumulative_counts_by_score(
    scores_df: DataFrame, by: Sequence[str] = (), *, small_groups: bool = False
) -> DataFrame:
    """Count ``spam`` and ``rows`` per distinct score, with group totals and running totals by descending score.

    Set ``small_groups`` only if every group fits in a single task; it saves a scan and a shuffle.
    """
    counts_df = scores_df.groupBy(*by, "score").agg(
        count_if(col("label") == 1).alias("spam"), count("*").alias("rows")
    )
    range_bounds = (
        [] if small_groups else ordering.estimate_range_bounds(scores_df, "score")
    )
    return ordering.with_running_totals(
        counts_df, "score", ["spam", "rows"], range_bounds, by, descending=True
    )


def precision_recall_curve(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``cutoff, tp, fp, precision, recall``, using each distinct score as an inclusive cutoff."""
    return cumulative_counts_by_score(scores_df, by).select(
        *by,
        col("score").alias("cutoff"),
        col("spam_through").alias("tp"),
        (col("rows_through") - col("spam_through")).alias("fp"),
        _precision().alias("precision"),
        try_divide("spam_through", "spam_total").alias("recall"),
    )


def average_precision(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n, positives, average_precision``: the mean precision at each spam row's score, or null if no spam."""
    return (
        cumulative_counts_by_score(scores_df, by)
        .groupBy(*by)
        .agg(
            F.sum("rows").alias("n"),
            F.sum("spam").alias("positives"),
            _spam_weighted_mean(_precision()).alias("average_precision"),
        )
    )


def roc_auc(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``positives, negatives, roc_auc``: the probability a positive outranks a negative, ties counting half."""
    positives = col("spam")
    negatives = col("rows") - col("spam")
    u_statistic = F.sum(negatives * (col("spam_through") - positives / 2))
    return (
        cumulative_counts_by_score(scores_df, by)
        .groupBy(*by)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
        )
    )


def best_f1_cutoff(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``cutoff, flagged, tp, f1`` at the highest cutoff that maximizes F1. Groups without spam are omitted."""
    tp = col("spam_through")
    flagged = col("rows_through")
    f1 = 2 * tp / (flagged + col("spam_total"))
    candidate = struct(
        f1.alias("f1"),
        col("score").alias("cutoff"),
        flagged.alias("flagged"),
        tp.alias("tp"),
    )
    # Lowering the cutoff to a score without spam can only lower F1.
    best_df = (
        cumulative_counts_by_score(scores_df, by)
        .filter(col("spam") > 0)
        .groupBy(*by)
        .agg(F.max(candidate).alias("best"))
    )
    return best_df.select(*by, "best.cutoff", "best.flagged", "best.tp", "best.f1")


def per_class_report(
    scores_df: DataFrame, by: Sequence[str] = (), *, small_groups: bool = False
) -> DataFrame:
    """Report one-vs-rest class balance, average precision, precision and recall per class and sweep threshold."""
    per_class_df = scores_df.select(
        *by,
        "label",
        posexplode(array(1 - col("score"), col("score"))).alias("class_id", "score"),
    ).withColumn("label", (col("label") == col("class_id")).cast("int"))
    group_cols = [*by, "class_id"]
    counts_df = (
        cumulative_counts_by_score(per_class_df, group_cols, small_groups=small_groups)
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("total"),
            F.sum("spam").alias("positives"),
            _spam_weighted_mean(_precision()).alias("average_precision"),
            metrics.sweep_counts(col("rows"), col("spam")),
        )
    )
    return metrics.explode_sweep(counts_df).select(
        *group_cols,
        "threshold",
        *metrics.balance_columns(),
        "average_precision",
        "precision",
        "recall",
    )


def estimate_average_precision(
    scores_df: DataFrame, by: Sequence[str] = (), tolerance: float = 0.005
) -> DataFrame:
    """Estimate ``average_precision`` with an error of at most ``tolerance``, usually in one histogram pass.

    Bins are evenly spaced in logit space to keep resolution near 0 and 1. The best- and worst-case row orderings within
    each bin bound the true value. Groups whose bounds are too far apart fall back to the exact computation.
    """
    score = col("score")
    n_spam = col("spam")
    n_rows = col("rows")
    logit = (
        when(score == 0, -1000.0)
        .when(score == 1, 1000.0)
        .otherwise(log(score) - log1p(-score))
    )
    histogram_df = scores_df.groupBy(
        *by, floor(logit * _BINS_PER_LOGIT).alias("cell")
    ).agg(
        count_if(col("label") == 1).alias("spam"),
        count("*").alias("rows"),
        (F.min(score) == F.max(score)).alias("one_score"),
    )
    spam_above = col("spam_through") - n_spam
    rows_above = col("rows_through") - n_rows
    upper_bound = when(col("one_score"), _precision()).otherwise(
        try_divide(spam_above + n_spam, rows_above + n_spam)
    )
    lower_bound = when(col("one_score"), _precision()).otherwise(
        (spam_above + 1) / (rows_above + n_rows - n_spam + 1)
    )
    estimates_df = storage.materialize(
        ordering.with_running_totals(
            histogram_df, "cell", ["spam", "rows"], [], by, descending=True
        )
        .groupBy(*by)
        .agg(
            F.sum(n_rows).alias("n"),
            F.sum(n_spam).alias("positives"),
            _spam_weighted_mean((upper_bound + lower_bound) / 2).alias(
                "average_precision"
            ),
            (_spam_weighted_mean((upper_bound - lower_bound) / 2) > tolerance)
            .eqNullSafe(True)
            .alias("unsure"),
        ),
        storage.new_scratch_path(scores_df.sparkSession, "average-precision"),
    )
    within_tolerance_df = estimates_df.filter(~col("unsure")).drop("unsure")
    fallback_keys_df = estimates_df.filter("unsure").select(*by)
    n_fallback = fallback_keys_df.count()
    if n_fallback == 0:
        return within_tolerance_df
    if by:
        join_condition = [
            scores_df[name].eqNullSafe(fallback_keys_df[name]) for name in by
        ]
        scores_df = scores_df.join(
            (
                broadcast(fallback_keys_df)
                if n_fallback <= _FEW_GROUPS_THRESHOLD
                else fallback_keys_df
            ),
            join_condition,
            "left_semi",
        )
    return within_tolerance_df.unionByName(average_precision(scores_df, by))


def _precision() -> Column:
    return col("spam_through") / col("rows_through")


def _spam_weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of ``value``, weighted by spam count."""
    return try_divide(F.sum(col("spam") * value), F.sum("spam"))
