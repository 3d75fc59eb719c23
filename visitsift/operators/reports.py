"""Spam reports over visits with a ``score`` column, which is null when the features cannot be parsed.

Distinct counts pre-aggregate by both columns to avoid skew, so a popular item or highly active user is spread over many
tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    row_number,
    struct,
    try_divide,
    when,
)

from visitsift.functions import labels, times
from visitsift.operators import sketches


def spam_by_item(scored_df: DataFrame) -> DataFrame:
    """Return total, scored and flagged visit counts, distinct flagged users and mean score per item."""
    return _aggregate_spam_by(scored_df, "item_id", "user_id").select(
        "item_id",
        "n_visits",
        "n_scored",
        "n_flagged",
        col("partners").alias("flagged_users"),
        "mean_score",
    )


def most_flagged_users(scored_df: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` users by flagged visits, then ``user_id``, with their distinct flagged item counts."""
    sort_order = [desc("n_flagged"), asc("user_id")]
    users_df = _aggregate_spam_by(
        scored_df.filter(col("user_id").isNotNull()), "user_id", "item_id"
    )
    top_users_df = (
        users_df.filter(col("n_flagged") > 0).orderBy(*sort_order).limit(places)
    )
    return top_users_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"),
        "user_id",
        "n_scored",
        "n_flagged",
        col("partners").alias("flagged_items"),
    )


def daily_flagged_counts(scored_df: DataFrame) -> DataFrame:
    """Count flagged visits per day and estimate their distinct users and items. Invalid times get a null date."""
    flagged_df = scored_df.filter(_is_flagged()).withColumn(
        "visit_date", times.visit_date(col("visit_time"))
    )
    counts_df = sketches.approx_distinct_counts(
        flagged_df, {"n_users": "user_id", "n_items": "item_id"}, ["visit_date"]
    )
    return counts_df.withColumnRenamed("n", "n_flagged")


def estimate_score_cutoffs(
    scored_df: DataFrame, percents: Sequence[int], rank_error: float
) -> DataFrame:
    """Return ``percent, n, cutoff``: the approximate score exceeded by each percentage of the ``n`` scored visits."""
    quantiles_df = sketches.approx_quantiles(
        scored_df, "score", [100 - percent for percent in percents], rank_error
    )
    return quantiles_df.selectExpr("100 - percent AS percent", "n", "score AS cutoff")


def spam_by_hour(scored_df: DataFrame) -> DataFrame:
    """Count total, scored and flagged visits per hour, skipping invalid ``visit_time`` values. Supports streaming."""
    visit_date = times.visit_date(col("visit_time"))
    return (
        scored_df.filter(visit_date.isNotNull())
        .groupBy(
            visit_date.alias("visit_date"),
            times.visit_hour(col("visit_time")).alias("visit_hour"),
        )
        .agg(*_count_columns())
    )


def summarize_user_predictions(scored_messages_df: DataFrame) -> DataFrame:
    """Return scored and flagged message counts and the latest message's prediction per user. Supports streaming."""
    message = struct(
        "sent_at", "message_id", labels.verdict(col("score")).alias("verdict")
    )
    return (
        scored_messages_df.filter(col("user_id").isNotNull() & col("score").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("n_scored"),
            count_if(_is_flagged()).alias("n_flagged"),
            F.max(message).alias("last"),
        )
        .select(
            "user_id",
            "n_scored",
            "n_flagged",
            col("last.message_id").alias("last_message_id"),
            col("last.verdict").cast("string").alias("last_data"),
        )
    )


def _aggregate_spam_by(
    scored_df: DataFrame, group_col: str, distinct_col: str
) -> DataFrame:
    pair_counts_df = scored_df.groupBy(
        group_col, when(_is_flagged(), col(distinct_col)).alias("partner")
    ).agg(*_count_columns(), F.sum("score").alias("score_sum"))
    return pair_counts_df.groupBy(group_col).agg(
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("n_visits", "n_scored", "n_flagged")
        ),
        count("partner").alias("partners"),
        try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("mean_score"),
    )


def _count_columns() -> list[Column]:
    return [
        count("*").alias("n_visits"),
        count("score").alias("n_scored"),
        count_if(_is_flagged()).alias("n_flagged"),
    ]


def _is_flagged() -> Column:
    return labels.is_flagged(col("score"))
