"""Tables maintained by streaming queries.

Each uses a built-in streaming aggregation with partial aggregation before the shuffle, so a hot key reaches the state
store as one row per task. None uses a watermark: late messages are always counted, and a timestamp far in the future
cannot cause other messages to be dropped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from visitsift import schemas
from visitsift.functions import records
from visitsift.ml.model import SpamModel
from visitsift.operators import examples, metrics, reports, scaling
from visitsift.sources import training_file
from visitsift.sources.batch_tables import KeyedTable, SnapshotTable
from visitsift.streaming.runs import StreamRun, state_on_disk


@dataclass(frozen=True)
class LiveTable:
    """A table that can be read at any time, and the streaming query that updates it."""

    table: KeyedTable | SnapshotTable
    query: StreamingQuery

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return the table contents."""
        self.query.awaitTermination()
        return self.table.read()


def hourly_flags(
    messages: DataFrame, model: SpamModel, folder: str, run: StreamRun
) -> LiveTable:
    """Maintain visit and spam counts per hour of visit time. The state is one row per hour."""
    return _start_keyed_table(
        reports.spam_by_hour(_score_messages(messages, model)),
        ["visit_date", "visit_hour"],
        folder,
        run,
    )


def user_verdicts(
    messages: DataFrame, model: SpamModel, folder: str, run: StreamRun
) -> LiveTable:
    """Maintain each user's spam count and latest prediction. The state is one row per user."""
    with state_on_disk(messages.sparkSession):
        return _start_keyed_table(
            reports.summarize_user_predictions(_score_messages(messages, model)),
            ["user_id"],
            folder,
            run,
        )


def running_sweep(
    labeled_visits: DataFrame, model: SpamModel, folder: str, run: StreamRun
) -> LiveTable:
    """Maintain the model's cumulative precision and recall on labelled visits at each sweep threshold."""
    return _start_snapshot_table(
        metrics.threshold_sweep(
            model.score_readable(examples.filter_valid_labels(labeled_visits))
        ),
        folder,
        run,
    )


def running_scaler(lines: DataFrame, folder: str, run: StreamRun) -> LiveTable:
    """Maintain scaler statistics over all strictly parsed training lines. The state is a few moments per feature."""
    return _start_snapshot_table(
        scaling.feature_statistics(training_file.parse_strict_examples(lines)),
        folder,
        run,
    )


def _score_messages(messages: DataFrame, model: SpamModel) -> DataFrame:
    return model.transform(records.decode_well_formed(messages, schemas.VISIT))


def _start_keyed_table(
    agg_df: DataFrame, key_cols: list[str], folder: str, run: StreamRun
) -> LiveTable:
    table = KeyedTable(agg_df.sparkSession, folder, agg_df.schema, key_cols)
    return LiveTable(table, run.maintain(agg_df, table))


def _start_snapshot_table(agg_df: DataFrame, folder: str, run: StreamRun) -> LiveTable:
    table = SnapshotTable(agg_df.sparkSession, folder, agg_df.schema)
    return LiveTable(table, run.maintain(agg_df, table))
