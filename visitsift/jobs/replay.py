"""Replay recorded arrivals of labelled files, interleaved with visit messages, through a running trainer and scorer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size
from pyspark.sql.types import LongType

from visitsift.functions import times
from visitsift.ml.recipes import SHALLOW, TrainingConfig
from visitsift.ml.registry import ModelRegistry
from visitsift.sources import storage
from visitsift.sources.topics import FolderTopic
from visitsift.streaming import messages, retraining

_TRIGGER_INTERVAL = "0.25 seconds"


def replay_history(
    lines_df: DataFrame,
    files_df: DataFrame,
    messages_df: DataFrame,
    model_name: str,
    folder: str,
    config: TrainingConfig = SHALLOW,
    max_files: int = 1000,
) -> DataFrame:
    """Return the ``(uuid, version_id, data)`` reply each message would have received with retraining on file arrival.

    ``lines_df`` has ``(file_id, line)``, ``files_df`` has ``(file_id, arrived_at)`` and ``messages_df`` has
    ``(sent_at, payload)``. Files with the same arrival time produce one version, unless they have no valid lines.
    Lines from files missing from ``files_df`` are ignored. Training is treated as instantaneous, and messages sent
    before the first version wait for it. ``folder`` must not exist yet, and stores the registry, topics and quarantine.
    Raises if no file is usable, or if there are more than ``max_files`` files.
    """
    spark = lines_df.sparkSession
    landing_dir = f"{folder}/inbox"
    if storage.exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists; a replay starts from an empty registry and empty topics"
        )
    with storage.temporary_folder(spark, "periods") as staging_dir:
        _partition_by_arrival_period(
            lines_df, files_df, messages_df, staging_dir, max_files
        )
        line_periods, message_periods = (
            storage.list_partition_numbers(spark, f"{staging_dir}/{k}", "period")
            for k in ("lines", "sent")
        )

        storage.ensure_folder(spark, landing_dir)
        visits = FolderTopic.create(spark, f"{folder}/visits")
        replies = FolderTopic.create(spark, f"{folder}/replies")
        registry = ModelRegistry(spark, f"{folder}/registry")
        with retraining.retrain_while_scoring(
            landing_dir,
            visits,
            replies,
            registry,
            model_name,
            folder,
            _TRIGGER_INTERVAL,
            config,
        ) as job:
            for period in sorted({*line_periods, *message_periods}):
                if period in line_periods:
                    period_lines_df = spark.read.text(
                        f"{staging_dir}/lines/period={period}"
                    )
                    storage.write_once(
                        spark, f"{landing_dir}/{period}", period_lines_df.write.text
                    )
                    job.trainer.processAllAvailable()
                if period in message_periods:
                    visits.publish(
                        spark.read.schema("payload string").parquet(
                            f"{staging_dir}/sent/period={period}"
                        )
                    )
            job.catch_up()
    return messages.read_replies(spark, replies, version_id=LongType()).select(
        "uuid", "version_id", "data"
    )


def _partition_by_arrival_period(
    lines_df: DataFrame,
    files_df: DataFrame,
    messages_df: DataFrame,
    folder: str,
    max_files: int,
) -> None:
    """Write lines and messages partitioned by period, so that each table is scanned once.

    A row's period is the number of distinct file arrival times at or before its own timestamp.
    """
    arrivals = (
        files_df.select(times.epoch_micros(col("arrived_at")))
        .limit(max_files + 1)
        .collect()
    )
    if len(arrivals) > max_files:
        raise ValueError(
            f"more than {max_files} files were delivered, and each may cost a fit"
        )
    arrival_times = lit(sorted({ts for (ts,) in arrivals})).cast("array<bigint>")

    def get_period(time_col: str) -> Column:
        return size(
            F.filter(arrival_times, lambda ts: ts <= times.epoch_micros(col(time_col)))
        ).alias("period")

    joined_df = lines_df.join(
        broadcast(files_df.select("file_id", get_period("arrived_at"))), "file_id"
    )
    joined_df.select("period", "line").write.partitionBy("period").text(
        f"{folder}/lines"
    )
    messages_df.select(get_period("sent_at"), "payload").write.partitionBy(
        "period"
    ).parquet(f"{folder}/sent")
