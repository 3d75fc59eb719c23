"""Tests for write-once directories, batch tables and topics."""

import shutil
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import DoubleType, StringType

from tests.support import assert_same_rows, collect_rows, table
from visitsift import schemas
from visitsift.jobs.rescoring import VerdictTable
from visitsift.sources import storage, topics
from visitsift.sources.batch_tables import KeyedTable


def note(spark, text: str):
    return lambda staging_dir: storage.write_bytes(
        spark, f"{staging_dir}/note", text.encode()
    )


def test_write_once_keeps_first_commit_when_writers_race(spark, folder):
    def write_with_competing_commit(staging_dir: str) -> None:
        note(spark, "slow")(staging_dir)
        assert storage.write_once(spark, f"{folder}/out", note(spark, "fast"))

    assert not storage.write_once(spark, f"{folder}/out", write_with_competing_commit)
    assert not storage.write_once(spark, f"{folder}/out", note(spark, "late"))
    assert storage.read_bytes(spark, f"{folder}/out/note") == b"fast"
    assert (
        storage.list_names(spark, folder),
        storage.list_names(spark, f"{folder}/out"),
    ) == (["out"], ["note"])


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert Path(storage.new_scratch_path(spark, "x")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(cluster_session, "x")


def test_keyed_table_keeps_latest_value_across_compactions(spark, folder):
    keyed_table = KeyedTable(spark, folder, schemas.REPLY, ["uuid"], compact_every=3)
    expected = {}
    assert keyed_table.read().count() == 0
    for batch_id in range(7):
        changes = {
            "often": str(batch_id),
            f"once {batch_id}": "x",
            [None, ""][batch_id % 2]: None if batch_id > 4 else "y",
        }
        assert keyed_table.commit(
            table(spark, schemas.REPLY, changes.items()), keyed_table.next_number()
        )
        expected |= changes
        assert dict(keyed_table.read().collect()) == expected
    assert not keyed_table.commit(table(spark, schemas.REPLY, [("often", "again")]), 6)
    assert {Path(file).parent.name for file in keyed_table.read().inputFiles()} == {
        "batch=5",
        "batch=6",
    }


def test_keyed_table_handles_skipped_batches(spark, folder):
    keyed_table = KeyedTable(spark, folder, schemas.REPLY, ["uuid"], compact_every=2)
    for batch_id in (2, 4):
        keyed_table.commit(
            table(spark, schemas.REPLY, [("a", str(batch_id))]), batch_id
        )
    reopened_df = KeyedTable.open(spark, folder).read()
    assert reopened_df.collect() == [("a", "4")]
    assert all("/base/" in file for file in reopened_df.inputFiles())


@pytest.mark.parametrize("sectioned", [False, True])
def test_compaction_skips_unchanged_partitions_and_superseded_paths_are_safe_to_delete(
    spark, folder, sectioned
):
    keyed_table = KeyedTable(
        spark, folder, schemas.REPLY, ["uuid"], compact_every=2, sectioned=sectioned
    )
    batches = [
        [("old", "0", -1), ("new", "0", 5)],
        *([("new", str(batch_id), 5)] for batch_id in range(1, 7)),
    ]
    batches = [
        table(spark, "uuid string, data string, section long", rows) for rows in batches
    ]
    assert keyed_table.superseded() == []
    for batch_id, batch_df in enumerate(batches):
        keyed_table.commit(batch_df, batch_id)
    if sectioned:
        assert [
            path.parent.name for path in Path(folder).glob("base/*/section=-1")
        ] == ["batch=1"]

    superseded_paths = [
        "base/batch=1" + "/section=5" * sectioned,
        *(f"changes/batch={batch_id}" for batch_id in range(4)),
    ]
    assert keyed_table.superseded() == [f"{folder}/{path}" for path in superseded_paths]
    for path in superseded_paths:
        shutil.rmtree(f"{folder}/{path}")
    assert not keyed_table.commit(batches[2], 2)
    assert sorted(KeyedTable.open(spark, folder).read().collect()) == [
        ("new", "6"),
        ("old", "0"),
    ]
    assert keyed_table.superseded() == []


def test_merge_is_idempotent_and_atomic(spark, folder):
    verdict_table = VerdictTable(spark, folder)
    sent_at = datetime(2025, 3, 1)
    messages = [
        (2, sent_at, "a,0"),
        (1, sent_at, "a,1"),
        (3, sent_at, "b,1"),
        (4, sent_at, "c,1"),
        (5, sent_at, "c,maybe"),
    ]
    verdict_table.start_from(table(spark, schemas.MESSAGE, messages))
    initial_rows = collect_rows(verdict_table.read())
    updates_df = table(spark, schemas.REPLY, [("a", "1"), ("b", "1"), ("d", "0")])

    failing_df = updates_df.withColumn(
        "data", when(col("uuid") == "d", raise_error("lost")).otherwise(col("data"))
    )
    with pytest.raises(Exception, match="lost"):
        verdict_table.merge(failing_df, 7)
    assert_same_rows(collect_rows(verdict_table.read()), initial_rows)

    for _ in range(2):
        verdict_table.merge(updates_df, 7)
        expected = [
            ("a", "1", "changed"),
            ("b", "1", "confirmed"),
            ("c", "1", "kept"),
            ("d", "0", "inserted"),
        ]
        assert sorted(verdict_table.effect_of(7).collect()) == expected


def test_folder_topic_publish_is_idempotent_per_delivery_id(spark, folder):
    topic = topics.open_topic(folder)
    messages_df = table(
        spark, "payload string, score double", [("a,1", 0.9), ("a,1", 0.9)]
    )
    for delivery_id in ("monday", "monday", "tuesday"):
        topic.publish(messages_df, delivery_id)
    published_df = topic.read(spark, schemas.struct(score=DoubleType()))
    assert published_df.select("payload", "score").collect() == [("a,1", 0.9)] * 4
    assert published_df.dropna().select("message_id").distinct().count() == 4


def test_messages_round_trip_through_kafka_records(spark):
    header_schema = schemas.struct(score=DoubleType(), user_id=StringType())
    sent_df = table(
        spark,
        "payload string, score double, user_id string",
        [("é,1", 0.1 + 0.2, None), (None, None, "访客")],
    )
    broker_metadata = {
        "partition": lit(3),
        "offset": lit(5),
        "timestamp": lit(datetime(2025, 3, 9, 2, 30, tzinfo=UTC)),
    }
    kafka_df = topics.to_kafka_records(sent_df).withColumns(
        {"value": col("value").cast("binary"), **broker_metadata}
    )
    received_df = topics.from_kafka_records(kafka_df, header_schema)
    assert received_df.schema.names == [*schemas.MESSAGE.names, *header_schema.names]
    assert received_df.collect() == [
        ((3 << 48) + 5, datetime(2025, 3, 9, 2, 30), *row) for row in sent_df.collect()
    ]
    assert topics.to_kafka_records(sent_df.select("payload")).first().headers == []
    assert topics.open_topic("visits", "a:9092,b:9092") == topics.KafkaTopic(
        "visits", "a:9092,b:9092"
    )
