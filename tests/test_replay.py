"""Tests for replaying recorded file arrivals and visit messages against a running trainer and scorer."""

import pytest

from tests.support import assert_same_rows, collect_rows, run_sql, table
from visitsift.jobs import replay
from visitsift.ml.registry import UnknownModelError
from visitsift.plans import serving, shared_sql
from visitsift.sources.tables import read_table

VERSION_BY_SEND_TIME_SQL = f"""
WITH useful AS (
    SELECT DISTINCT arrived_at FROM train_files JOIN train_file_lines USING (file_id)
    WHERE line_id IN (SELECT line_id FROM {shared_sql.STRICT_LINES})
)
SELECT uuid, greatest(1, (SELECT count(*) FROM useful WHERE arrived_at <= sent_at)) AS version_id,
    vector IS NOT NULL AS scored
FROM {shared_sql.parsed(shared_sql.ALL_VISIT_MESSAGES)}
"""


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_each_message_is_scored_by_version_trained_on_earlier_files(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(VERSION_BY_SEND_TIME_SQL, data_dir)
    assert len({row["version_id"] for row in expected}) > 1
    replies_df = serving.replay_retraining(spark, data_dir)
    assert_same_rows(
        collect_rows(
            replies_df.selectExpr("uuid", "version_id", "data IS NOT NULL AS scored")
        ),
        expected,
    )
    assert not spark.streams.active


def test_replay_without_valid_training_lines_raises(spark, empty_tables):
    with pytest.raises(UnknownModelError, match="usable line"):
        serving.replay_retraining(spark, empty_tables)
    assert not spark.streams.active


def test_replay_rejects_existing_directory_and_too_many_files(
    spark, odd_tables, folder
):
    lines_df = table(spark, "file_id long, line string", [])
    files_df = read_table(spark, odd_tables, "train_files")
    messages_df = read_table(spark, odd_tables, "visit_messages")
    with pytest.raises(FileExistsError):
        replay.replay_history(lines_df, files_df, messages_df, "model", folder)
    with pytest.raises(ValueError, match="more than 3 files"):
        replay.replay_history(
            lines_df, files_df, messages_df, "model", f"{folder}/new", max_files=3
        )
