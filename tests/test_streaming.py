"""Tests that streaming results do not depend on micro-batch boundaries, input order or restarts."""

import os
import random
import shutil
import threading
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from tests.awkward_tables import make_valid_features
from tests.support import assert_same_rows, collect_rows, run_sql, table
from visitsift import schemas
from visitsift.ml import scoring
from visitsift.ml.network import Network
from visitsift.ml.registry import ModelRegistry
from visitsift.plans import ingest_sql, scoring_sql, serving_sql
from visitsift.sources.tables import read_parquet, stream_table, table_path
from visitsift.sources.topics import FolderTopic
from visitsift.streaming import live_tables, messages, reply_delays, retraining, scorers
from visitsift.streaming.runs import StreamRun

VISIT_RECORD = f"v,t,u,i,{' '.join(['1'] * 75)}"


class StreamRestartHarness:
    """Feeds tables to a streaming job in three shuffled chunks, restarting it for each and simulating one crash."""

    def __init__(self, spark, source: str, folder: str):
        self.data_dir = f"{folder}/data"
        self.output = f"{folder}/output"
        self.run = StreamRun(f"{folder}/checkpoint")
        self.registry = ModelRegistry(spark, source)
        self._source = source

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(table_path(self.data_dir, name))

    def play(
        self, table_names: list[str], start_query: Callable[[], StreamingQuery]
    ) -> None:
        for chunk_index in range(3):
            for seed, name in enumerate(table_names):
                source_table = pq.read_table(table_path(self._source, name))
                target_dir = Path(table_path(self.data_dir, name))
                target_dir.mkdir(parents=True, exist_ok=True)
                row_indices = np.random.default_rng(seed).permutation(
                    len(source_table)
                )[chunk_index::3]
                pq.write_table(
                    source_table.take(row_indices),
                    target_dir / f"{chunk_index}.parquet",
                )
                if chunk_index == 2:
                    # Simulate a file moved into the directory, which keeps its old modification time.
                    os.utime(target_dir / f"{chunk_index}.parquet", (0, 0))
            start_query().awaitTermination()
            if chunk_index == 1:
                delete_checkpoint_commit(self.run, 1)
                start_query().awaitTermination()

    def check(self, actual_df, sql: str) -> None:
        assert_same_rows(collect_rows(actual_df), run_sql(sql, self._source))


def delete_checkpoint_commit(run: StreamRun, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between writing its output and committing it."""
    for file in Path(run.checkpoint, "commits").glob(f"*{batch_id}*"):
        file.unlink()


def make_labelled_csv(seed: int) -> str:
    rng = random.Random(seed)
    return "\n".join(
        f"v,t,u,i,{make_valid_features(rng, i % 2)},{i % 2}" for i in range(50)
    )


def make_constant_network(prediction: int) -> Network:
    return Network.from_layers([(np.zeros((75, 1)), np.array([prediction - 0.5]))])


@pytest.fixture
def feed(spark, odd_tables, folder) -> StreamRestartHarness:
    return StreamRestartHarness(spark, odd_tables, folder)


def test_scores_every_message(spark, feed):
    visit_topic = feed.topic("visit_messages")
    reply_topic = FolderTopic(feed.output)
    model = feed.registry.load("spam_deep")
    feed.play(
        ["visit_messages"],
        lambda: scorers.score_every_message(
            spark, visit_topic, reply_topic, model, feed.run
        ),
    )
    feed.check(messages.read_replies(spark, reply_topic), serving_sql.SCORE_STREAM)


def test_scores_each_visit_once(spark, feed):
    visit_topic = feed.topic("visit_messages")
    reply_topic = FolderTopic(feed.output)
    model = feed.registry.load("spam_shallow")
    feed.play(
        ["visit_messages"],
        lambda: scorers.score_each_visit_once(
            spark, visit_topic, reply_topic, model, feed.run
        ),
    )
    assert list(Path(feed.run.checkpoint).glob("state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    headers = dict.fromkeys(("visit_time", "user_id", "item_id"), StringType())
    feed.check(
        messages.read_replies(spark, reply_topic, **headers).select(
            "uuid", *headers, "data"
        ),
        serving_sql.STREAM_SCORE_ONCE,
    )


@pytest.mark.parametrize("few_versions", [1, 100])
def test_scores_with_model_version_as_of_send_time(
    spark, feed, monkeypatch, few_versions
):
    monkeypatch.setattr(scorers, "_FEW_VERSIONS", few_versions)
    visit_topic = feed.topic("visit_messages")
    reply_topic = FolderTopic(feed.output)
    feed.play(
        ["visit_messages"],
        lambda: scorers.score_with_current_version(
            visit_topic, reply_topic, feed.registry, "spam_shallow", feed.run
        ),
    )
    replies_df = messages.read_replies(
        spark, reply_topic, request_id=LongType(), version_id=LongType()
    )
    replies_df = replies_df.select(
        col("request_id").alias("message_id"), "uuid", "version_id", "data"
    )
    feed.check(replies_df, serving_sql.SCORE_STREAM_LATEST_MODEL)


def test_reads_visit_stream_from_registered_view(spark, feed):
    visit_topic = feed.topic("visit_messages")

    def start_query() -> StreamingQuery:
        messages.register_visit_stream(spark, visit_topic, "incoming")
        return feed.run.append(
            spark.sql("SELECT * EXCEPT (sent_at) FROM incoming"), feed.output
        )

    feed.play(["visit_messages"], start_query)
    feed.check(
        spark.read.parquet(feed.output, recursiveFileLookup=True),
        ingest_sql.STREAM_SOURCE_CSV,
    )


def test_publishes_predictions(spark, feed):
    topic = FolderTopic(feed.output)
    feed.play(
        ["eval_scores"],
        lambda: feed.run.publish(
            messages.to_reply_messages(
                stream_table(spark, feed.data_dir, "eval_scores")
            ),
            topic,
        ),
    )
    feed.check(topic.read(spark).select("payload"), ingest_sql.STREAM_SINK_CSV)


def test_collects_replies_and_quarantines_malformed_messages(spark, feed, folder):
    topic = feed.topic("reply_messages")
    quarantine_path = f"{folder}/quarantine"
    feed.play(
        ["reply_messages"],
        lambda: messages.collect_replies(
            spark, topic, feed.output, quarantine_path, feed.run
        ),
    )
    results_df = messages.read_results(spark, feed.output)
    quarantined_df = spark.read.parquet(quarantine_path, recursiveFileLookup=True)
    feed.check(results_df, ingest_sql.COLLECT_RESULTS)
    assert (
        len(results_df.collect()) + quarantined_df.count() == topic.read(spark).count()
    )
    assert {row.reason for row in quarantined_df.collect()} == {
        "blank",
        "broken_quoting",
        "too_few_fields",
        "too_many_fields",
    }


@pytest.mark.parametrize(
    ("job", "names", "needs_model", "sql"),
    [
        (
            live_tables.hourly_flags,
            ["visit_messages"],
            True,
            serving_sql.STREAM_HOURLY_FLAGS,
        ),
        (
            live_tables.user_verdicts,
            ["visit_messages"],
            True,
            serving_sql.STREAM_USER_VERDICTS,
        ),
        (
            live_tables.running_sweep,
            ["labeled_visits"],
            True,
            serving_sql.STREAM_RUNNING_METRICS,
        ),
        (
            live_tables.running_scaler,
            ["train_lines"],
            False,
            serving_sql.STREAM_FIT_SCALER,
        ),
        (
            reply_delays.track_reply_delays,
            ["visit_messages", "reply_messages"],
            False,
            serving_sql.STREAM_REPLY_DELAY,
        ),
    ],
    ids=["hours", "users", "sweep", "scaler", "delays"],
)
def test_live_tables_match_reference_sql(spark, feed, job, names, needs_model, sql):
    models = [feed.registry.load("spam_shallow")] if needs_model else []
    started_jobs = []

    def start_query() -> StreamingQuery:
        started_jobs.append(
            job(
                *(stream_table(spark, feed.data_dir, name) for name in names),
                *models,
                feed.output,
                feed.run,
            )
        )
        return started_jobs[-1].query

    feed.play(names, start_query)
    feed.check(started_jobs[-1].table.read(), sql)


def test_live_table_rejects_stream_with_different_checkpoint(
    spark, empty_tables, folder
):
    lines_df = stream_table(spark, empty_tables, "train_lines")
    live_tables.running_scaler(
        lines_df, f"{folder}/table", StreamRun(f"{folder}/first")
    ).final()
    with pytest.raises(FileExistsError, match="in use for the stream"):
        live_tables.running_scaler(
            lines_df, f"{folder}/table", StreamRun(f"{folder}/second")
        )


def test_replies_are_matched_across_midnight_and_over_many_days(spark, folder):
    visit_times = np.datetime64("1969-12-20T23:59:30") + np.arange(
        25
    ) ** 2 * np.timedelta64(1, "D")
    delays = np.resize([0, 45_000_999, 60_000_000, 60_000_001, -1], 25).astype(
        "timedelta64[us]"
    )
    messages_by_table = {
        "visit_messages": [
            (message_id, sent_at.item(), VISIT_RECORD)
            for message_id, sent_at in enumerate(visit_times)
        ],
        "reply_messages": [
            (message_id, sent_at.item(), "v,1")
            for message_id, sent_at in enumerate(visit_times + delays)
        ],
    }
    for name in messages_by_table:
        Path(table_path(folder, name)).mkdir()
    for name, expected in zip(
        messages_by_table,
        ([None] * 25, [0, 45_000, 60_000, None, None] * 5),
        strict=True,
    ):
        table(spark, schemas.MESSAGE, messages_by_table[name]).write.mode(
            "append"
        ).parquet(table_path(folder, name))
        streams = [
            stream_table(spark, folder, table_name) for table_name in messages_by_table
        ]
        delays_df = reply_delays.track_reply_delays(
            *streams, f"{folder}/out", StreamRun(f"{folder}/checkpoint")
        ).final()
        assert [row.delay_ms for row in sorted(delays_df.collect())] == expected


def test_reply_batch_writes_only_changed_delays(spark, folder):
    def send_messages(name: str, events: list[tuple[int, str]]) -> list[tuple]:
        """Append ``(second, payload)`` messages to a table and return the rows written by the resulting micro-batch."""
        rows = [
            (second, (np.datetime64("2025-03-01T00:00:00") + second).item(), payload)
            for second, payload in events
        ]
        table(spark, schemas.MESSAGE, rows).write.mode("append").parquet(
            table_path(folder, name)
        )
        streams = [
            stream_table(spark, folder, table_name) for table_name in table_names
        ]
        reply_delays.track_reply_delays(
            *streams, f"{folder}/out", StreamRun(f"{folder}/checkpoint")
        ).final()
        changes_df = spark.read.parquet(
            str(max(Path(folder).glob("out/changes/batch=*")))
        )
        return sorted(changes_df.select("message_id", "delay_ms").collect())

    for table_name in (table_names := ["visit_messages", "reply_messages"]):
        Path(table_path(folder, table_name)).mkdir()
    assert (
        len(
            send_messages(
                "visit_messages",
                [(second, VISIT_RECORD) for second in range(0, 86_400, 50)],
            )
        )
        == 1728
    )
    assert (
        send_messages("reply_messages", [(1, "stranger,1"), (86_399, "other,0")]) == []
    )
    assert send_messages("reply_messages", [(155, "v,1")]) == [
        (100, 55_000),
        (150, 5000),
    ]
    assert send_messages("reply_messages", [(158, "v,1"), (120, "v,0")]) == [
        (100, 20_000)
    ]
    assert send_messages("visit_messages", [(156, VISIT_RECORD)]) == [(156, 2000)]


def test_topic_archives_only_files_committed_by_consumer(spark, folder):
    visit_topic = FolderTopic(
        f"{folder}/visits", batch_bytes=1, archive=f"{folder}/archive"
    )
    for _ in range(3):
        visit_topic.publish(
            table(spark, "payload string", [(VISIT_RECORD,)]).coalesce(1)
        )
    query = StreamRun(f"{folder}/run").for_each_batch(
        visit_topic.stream(spark), lambda batch: 1 / (2 - batch.number)
    )
    with pytest.raises(Exception, match="division by zero"):
        query.awaitTermination()
    assert [
        FolderTopic(path).read(spark).count()
        for path in (visit_topic.archive, visit_topic.path)
    ] in ([1, 2], [2, 1])


def test_prediction_udf_supports_streams_and_literals(spark, odd_tables, folder):
    scoring.register_prediction_udf(
        spark, "is_spam", ModelRegistry(spark, odd_tables).load("spam_compact").network
    )
    visits_df = stream_table(spark, odd_tables, "predict_visits")
    predictions_df = spark.sql(
        "SELECT uuid, is_spam(uuid, features) AS data FROM {visits}", visits=visits_df
    )
    StreamRun(f"{folder}/checkpoint").append(
        predictions_df, f"{folder}/out"
    ).awaitTermination()
    actual_df = read_parquet(spark, f"{folder}/out", schemas.REPLY)
    assert_same_rows(
        collect_rows(actual_df), run_sql(scoring_sql.SCORE_SQL_FUNCTION, odd_tables)
    )
    assert spark.sql("SELECT is_spam(NULL, NULL), is_spam(NULL, 'junk')").first() == (
        None,
        None,
    )


def test_backlog_is_processed_in_bounded_batches(spark, folder):
    visit_topic = FolderTopic(f"{folder}/visits", batch_bytes=1)
    reply_topic = FolderTopic(f"{folder}/replies")
    for _ in range(3):
        visit_topic.publish(table(spark, "payload string", [(VISIT_RECORD,)]))
    query = StreamRun(f"{folder}/checkpoint").publish(
        visit_topic.stream(spark).select("payload"), reply_topic
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]


def test_running_scorer_picks_up_releases_and_rollbacks(spark, folder, monkeypatch):
    monkeypatch.setattr(scorers, "_FEW_VERSIONS", 2)
    registry = ModelRegistry(spark, f"{folder}/registry")
    visit_topic = FolderTopic.create(spark, f"{folder}/visits")
    reply_topic = FolderTopic(f"{folder}/replies")
    message_df = table(spark, "payload string", [(VISIT_RECORD,)])
    visit_topic.publish(message_df)
    registry.publish("model", make_constant_network(0))
    query = scorers.score_with_current_version(
        visit_topic,
        reply_topic,
        registry,
        "model",
        StreamRun(f"{folder}/run", "0.1 seconds"),
    )
    try:
        query.processAllAvailable()
        for publish_version in (
            lambda: registry.publish("model", make_constant_network(1)),
            lambda: registry.republish("model", 1),
        ):
            publish_version()
            visit_topic.publish(message_df)
            query.processAllAvailable()
    finally:
        query.stop()
    replies_df = messages.read_replies(
        spark, reply_topic, version_id=LongType()
    ).select("version_id", "data")
    assert sorted(replies_df.collect()) == [(1, "0"), (2, "1"), (3, "0")]


def test_replayed_message_uses_original_model_version(spark, folder):
    registry = ModelRegistry(spark, f"{folder}/registry")
    run = StreamRun(f"{folder}/run")
    visit_topic = FolderTopic(f"{folder}/visits")
    reply_topic = FolderTopic(f"{folder}/replies")
    # Simulate producer clock skew: based on its future timestamp alone, the message would use any later version.
    table(
        spark,
        schemas.MESSAGE,
        [(1, np.datetime64("2999-01-01T00:00").item(), VISIT_RECORD)],
    ).write.parquet(visit_topic.path)
    registry.publish("model", make_constant_network(0))
    scorers.score_with_current_version(
        visit_topic, reply_topic, registry, "model", run
    ).awaitTermination()

    delete_checkpoint_commit(run, 0)
    shutil.rmtree(reply_topic.path)
    registry.publish("model", make_constant_network(1))
    scorers.score_with_current_version(
        visit_topic, reply_topic, registry, "model", run
    ).awaitTermination()
    assert messages.read_replies(
        spark, reply_topic, version_id=LongType()
    ).collect() == [("v", "0", 1)]


def test_each_batch_with_valid_lines_publishes_one_version(spark, folder):
    registry = ModelRegistry(spark, f"{folder}/registry")
    run = StreamRun(f"{folder}/run")
    input_dir = Path(folder, "inbox")
    input_dir.mkdir()

    def train_and_count_versions() -> int:
        retraining.train_on_arrival(
            str(input_dir), registry, "model", f"{folder}/intake", run
        ).awaitTermination()
        return len(registry.versions())

    (input_dir / "monday.csv").write_text(make_labelled_csv(0))
    assert train_and_count_versions() == 1
    delete_checkpoint_commit(run, 0)
    assert train_and_count_versions() == 1
    (input_dir / "tuesday.csv").write_text("nothing,usable")
    assert train_and_count_versions() == 1
    (input_dir / "wednesday.csv").write_text(make_labelled_csv(1))
    assert train_and_count_versions() == 2
    v1_network, v2_network = (
        registry.load("model", version_id).network for version_id in (1, 2)
    )
    assert v2_network.scaler.mean.tolist() == v1_network.scaler.mean.tolist()
    assert 0 < np.abs(v2_network.parameters - v1_network.parameters).max() < 0.01
