"""Tests for data skew: work stays balanced across tasks when a third or more of the rows share a key."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, spark_partition_id

from tests.support import get_physical_plan
from visitsift.ml.model import SpamModel
from visitsift.ml.recipes import SHALLOW
from visitsift.operators import ranking, replies, splits
from visitsift.sources.topics import FolderTopic
from visitsift.streaming import scorers
from visitsift.streaming.runs import StreamRun

N_ROWS = 90_000

# Make adaptive query execution (AQE) treat this small dataset as if it were gigabytes in size.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def rows(spark) -> DataFrame:
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session.range(N_ROWS, numPartitions=16).withColumn("hot", col("id") % 3 == 0)


def test_ranking_single_group_with_tied_scores_is_distributed_across_tasks(rows):
    scores_df = rows.selectExpr(
        "'only' AS run",
        "int(id % 2) AS label",
        "if(hot, 0.5D, 0.5D + id * 1e-15) AS score",
    )
    partition_counts_df = (
        ranking.cumulative_counts_by_score(scores_df, ["run"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < N_ROWS / 20


def test_reply_matching_uses_skew_join_for_hot_key(rows):
    events_df = rows.selectExpr(
        "xxhash64(id) AS message_id",
        "if(hot, 'hot', string(id)) AS uuid",
        "if(hot, 0, id) AS micros",
        "explode(array(false, true)) AS is_reply",
    )
    delays_df = (
        replies.next_reply_delays(events_df, 60_000_000).drop("micros").distinct()
    )
    assert "skew=true" in get_physical_plan(delays_df)
    assert delays_df.groupBy("delay_ms").count().collect() == [(0, N_ROWS)]


def test_row_id_assignment_distributes_duplicates_across_tasks(rows, folder):
    indexed_df = splits.with_row_ids(
        rows.selectExpr("if(hot, 'hot', string(id)) AS uuid"), f"{folder}/rows"
    )
    assert indexed_df.select("row_id").distinct().count() == N_ROWS
    counts_by_file_df = (
        indexed_df.filter("uuid = 'hot'").groupBy(input_file_name()).count()
    )
    assert counts_by_file_df.agg(
        F.sum("count"), F.max("count") < N_ROWS / 4
    ).first() == (N_ROWS // 3, True)


def test_messages_are_deduplicated_before_reaching_state_store(spark, folder):
    visit_topic = FolderTopic(f"{folder}/visits")
    reply_topic = FolderTopic(f"{folder}/replies")
    visit_topic.publish(
        spark.range(N_ROWS, numPartitions=4).select(lit("v,t,u,i,f").alias("payload"))
    )
    model = SpamModel(SHALLOW.new_network())
    run = StreamRun(f"{folder}/run")
    query = scorers.score_each_visit_once(spark, visit_topic, reply_topic, model, run)
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < N_ROWS / 1000
    )
    assert reply_topic.read(spark).count() == 1
