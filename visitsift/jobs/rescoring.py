"""Maintain a table of the current prediction for each uuid, and update it after a model release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import LongType, StringType

from visitsift import schemas
from visitsift.functions import labels
from visitsift.ml.model import SpamModel
from visitsift.operators import replies
from visitsift.sources.batch_tables import KeyedTable

_VERDICTS_SCHEMA = schemas.struct(
    uuid=StringType(), data=StringType(), version_id=LongType(), replaced=StringType()
)


def rescore(messages_df: DataFrame, model: SpamModel) -> DataFrame:
    """Return ``(uuid, data)`` with the model's prediction for each uuid's latest message with readable features."""
    # Score before deduplicating, so the shuffle moves predictions rather than feature strings.
    scored_df = model.score_readable(
        replies.decode_with_uuid(messages_df, schemas.VISIT)
    )
    latest_df = (
        scored_df.withColumn("data", labels.verdict(col("score")))
        .groupBy("uuid")
        .agg(replies.latest_by_sent_at("data"))
    )
    return latest_df.withColumn("data", col("data").cast("string"))


class VerdictTable:
    """Table of each uuid's current prediction, the model version that produced it, and the prediction it replaced."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, _VERDICTS_SCHEMA, ["uuid"])

    def read(self) -> DataFrame:
        return self._table.read()

    def start_from(self, replies_df: DataFrame) -> None:
        """Initialise a new table with the latest prediction sent for each uuid. No-op if the table already exists."""
        predictions_df = replies.get_latest_predictions(
            replies.decode_with_uuid(replies_df, schemas.REPLY)
        )
        self._table.commit(predictions_df.to(_VERDICTS_SCHEMA), 0)

    def merge(self, predictions_df: DataFrame, version_id: int) -> None:
        """Upsert one model version's ``(uuid, data)`` rows. The merge is atomic and idempotent."""
        commit_number = self._table.next_number()
        is_same_version = col("version_id").eqNullSafe(version_id)
        existing_df = self.read().select(
            "uuid",
            when(is_same_version, col("data")).alias("merged_before"),
            when(is_same_version, col("replaced"))
            .otherwise(col("data"))
            .alias("replaced"),
        )
        changes_df = predictions_df.join(existing_df, "uuid", "left").filter(
            ~col("data").eqNullSafe(col("merged_before"))
        )
        if not self._table.commit(
            changes_df.withColumn("version_id", lit(version_id).cast("bigint")),
            commit_number,
        ):
            raise RuntimeError(
                f"another job changed {self._table.folder} during the merge; nothing was merged"
            )

    def effect_of(self, version_id: int) -> DataFrame:
        """Return ``(uuid, data, status)``: whether the version inserted, confirmed, changed or kept each prediction."""
        status = (
            when(~col("version_id").eqNullSafe(version_id), "kept")
            .when(col("replaced").isNull(), "inserted")
            .when(col("replaced") == col("data"), "confirmed")
            .otherwise("changed")
        )
        return self.read().select("uuid", "data", status.alias("status"))
