"""Match the scorer's replies to their visits.

Either side may contain any number of duplicate uuids. To avoid many-to-many joins, each side is reduced per uuid before
the shuffle, in a single aggregation over their union.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from visitsift.functions import labels, records, times
from visitsift.functions.columns import floor_divide
from visitsift.operators import metrics

_MICROS_PER_MILLI = 1000


def decode_with_uuid(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Decode well-formed messages and keep those with a non-null uuid."""
    return records.decode_well_formed(messages_df, schema).filter(
        col("uuid").isNotNull()
    )


def latest_by_sent_at(value_col: str) -> Column:
    """Return an aggregate for ``value_col`` of the latest message by ``sent_at``, then highest ``message_id``."""
    return max_by(value_col, struct("sent_at", "message_id")).alias(value_col)


def get_latest_predictions(replies_df: DataFrame) -> DataFrame:
    """Return ``(uuid, data)`` for each uuid's latest reply containing a 0/1 prediction."""
    return (
        replies_df.filter(col("data").isin("0", "1"))
        .groupBy("uuid")
        .agg(latest_by_sent_at("data"))
    )


def evaluate_replies(replies_df: DataFrame, labeled_visits_df: DataFrame) -> DataFrame:
    """Return one row of metrics comparing each uuid's latest prediction to its label. Spam labels take precedence."""
    labels_df = (
        labeled_visits_df.filter(labels.is_binary_label(col("label")))
        .groupBy("uuid")
        .agg(F.max("label").alias("label"))
    )
    counts_df = (
        get_latest_predictions(replies_df)
        .join(labels_df, "uuid", "left")
        .agg(
            *metrics.confusion_columns(col("data") == "1", col("label") == 1),
            count_if(col("label").isNull()).alias("unreviewed"),
        )
    )
    return metrics.with_classification_metrics(counts_df).select(
        *counts_df.columns, "precision", "recall", "f1"
    )


def reconcile(visits_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Return ``(uuid, n_sent, n_replies, status)`` for uuids whose visit and reply counts differ."""
    n_sent = col("n_sent")
    n_replies = col("n_replies")
    status = (
        when(n_replies == 0, "unanswered")
        .when(n_sent == 0, "unknown")
        .when(n_replies < n_sent, "too_few")
        .otherwise("too_many")
    )
    return (
        exchange(visits_df, replies_df)
        .groupBy("uuid")
        .agg(
            count_if(~col("is_reply")).alias("n_sent"),
            count_if("is_reply").alias("n_replies"),
        )
        .filter(n_sent != n_replies)
        .withColumn("status", status)
    )


def first_reply_delays(visits_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Return ``(uuid, sent_date, delay_ms)`` from a uuid's first visit to its first reply. Delays may be negative."""
    first_sent_at = col("asked")
    first_reply_at = col("answered")
    return (
        exchange(visits_df, replies_df)
        .groupBy("uuid")
        .agg(
            F.min(when(~col("is_reply"), col("sent_at"))).alias("asked"),
            F.min(when(col("is_reply"), col("sent_at"))).alias("answered"),
        )
        .filter(first_sent_at.isNotNull() & first_reply_at.isNotNull())
        .select(
            "uuid",
            first_sent_at.cast("date").alias("sent_date"),
            floor_divide(
                times.epoch_micros(first_reply_at) - times.epoch_micros(first_sent_at),
                _MICROS_PER_MILLI,
            ).alias("delay_ms"),
        )
    )


def exchange(visits_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Union visits and replies into one batch or streaming DataFrame of ``(message_id, uuid, sent_at, is_reply)``."""
    columns = ("message_id", "uuid", "sent_at")
    return visits_df.select(*columns, lit(False).alias("is_reply")).unionByName(
        replies_df.select(*columns, lit(True).alias("is_reply"))
    )


def next_reply_delays(events_df: DataFrame, timeout_micros: int) -> DataFrame:
    """Return each visit in ``(message_id, uuid, micros, is_reply)`` events with the ``delay_ms`` to its next reply.

    The delay is null if no reply with the same uuid follows within the timeout. Time buckets are as wide as the
    timeout, so a matching reply falls in the visit's bucket or the next, and one descending window pass per uuid and
    bucket finds it. Timestamps are deduplicated first, so the window sees each once however many messages share it.
    """
    micros = col("micros")
    is_reply = col("is_reply")
    bucket = floor_divide(micros, timeout_micros)
    target_buckets = when(is_reply, array(bucket - 1, bucket)).otherwise(array(bucket))
    timestamps_df = (
        events_df.select(
            "uuid", micros, is_reply, explode(target_buckets).alias("cell")
        )
        .groupBy("uuid", "cell", "micros")
        .agg(
            bool_or(is_reply).alias("has_reply"), bool_or(~is_reply).alias("has_visit")
        )
    )
    lookahead_window = (
        Window.partitionBy("uuid", "cell")
        .orderBy(micros.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    delays_df = (
        timestamps_df.withColumn(
            "wait",
            F.min(when(col("has_reply"), micros)).over(lookahead_window) - micros,
        )
        .filter(col("has_visit") & (col("wait") <= timeout_micros))
        .select(
            "uuid",
            micros,
            floor_divide(col("wait"), _MICROS_PER_MILLI).alias("delay_ms"),
        )
    )
    return (
        events_df.filter(~is_reply)
        .drop("is_reply")
        .join(delays_df, ["uuid", "micros"], "left")
    )
