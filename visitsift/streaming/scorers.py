"""Score visit messages and publish the verdicts as replies."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    lit,
    sha2,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from visitsift import schemas
from visitsift.functions import labels, records, times
from visitsift.ml import scoring
from visitsift.ml.model import SpamModel
from visitsift.ml.network import Network
from visitsift.ml.registry import ModelRegistry, ModelVersion
from visitsift.sources import storage
from visitsift.sources.topics import Topic
from visitsift.streaming.messages import to_reply_messages
from visitsift.streaming.runs import MicroBatch, StreamRun, state_on_disk

# Above this many versions, an extra pass to find the ones a batch needs is cheaper than broadcasting them all.
_FEW_VERSIONS = 8


def score_every_message(
    spark: SparkSession, visits: Topic, replies: Topic, model: SpamModel, run: StreamRun
) -> StreamingQuery:
    """Publish exactly one reply per message, with the ``score`` as a header. The query is stateless.

    A message that cannot be decoded or scored gets a reply without a verdict, and never fails the query.
    """
    decoded_df = records.decode(visits.stream(spark, spread=True), schemas.VISIT)
    return run.publish(to_reply_messages(model.transform(decoded_df), "score"), replies)


def score_each_visit_once(
    spark: SparkSession, visits: Topic, replies: Topic, model: SpamModel, run: StreamRun
) -> StreamingQuery:
    """Publish one reply per well-formed visit, deduplicating on all five fields with no watermark.

    The headers ``visit_time``, ``user_id`` and ``item_id`` distinguish visits that share a uuid. The state store
    retains a 32-byte digest for each distinct visit indefinitely.
    """
    decoded_df = records.decode_well_formed(
        visits.stream(spark, spread=True), schemas.VISIT
    )
    digest = unhex(sha2(records.encode(schemas.VISIT), 256)).alias("digest")
    replies_df = to_reply_messages(
        model.transform(decoded_df), "visit_time", "user_id", "item_id", digest
    )
    deduplicated_df = replies_df.mapInArrow(
        _deduplicate_within_batches, replies_df.schema
    ).dropDuplicates(["digest"])
    with state_on_disk(spark):
        return run.publish(deduplicated_df.drop("digest"), replies)


def score_with_current_version(
    visits: Topic,
    replies: Topic,
    registry: ModelRegistry,
    name: str,
    run: StreamRun,
    wait_seconds: float = 0,
) -> StreamingQuery:
    """Score each message with the latest model version as of its send time, picking up newly registered versions.

    Messages that predate the model use its first version; startup waits up to ``wait_seconds`` for that version.
    The reply headers ``request_id`` and ``version_id`` identify the source message and the version used.
    """
    spark = registry.spark
    network_cache: dict[str, Network] = {}

    def score_batch(batch: MicroBatch) -> None:
        nonlocal network_cache
        versions = _versions_for_batch(
            registry, name, f"{run.checkpoint}/versions/{batch.number}"
        )
        if len(versions) > _FEW_VERSIONS:
            versions = _get_effective_versions(versions, batch.rows)
        network_cache |= registry.networks(
            version for version in versions if version.model_path not in network_cache
        )
        network_cache = {
            version.model_path: network_cache[version.model_path]
            for version in versions
        }
        scored_df = _score_by_send_time(batch.rows, versions, network_cache)
        replies.publish(
            to_reply_messages(
                scored_df, col("message_id").alias("request_id"), "version_id"
            ),
            batch.name,
        )

    registry.await_model(name, wait_seconds)
    decoded_df = records.decode(visits.stream(spark, spread=True), schemas.VISIT)
    return run.for_each_batch(
        decoded_df.select("message_id", "sent_at", "uuid", "features"), score_batch
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch. Streaming deduplication alone would shuffle all of a key's rows to one task."""
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["digest"]), batch["digest"]))


def _versions_for_batch(
    registry: ModelRegistry, name: str, marker_path: str
) -> list[ModelVersion]:
    """Return the model versions visible to this micro-batch's first attempt, so that replays are deterministic."""
    versions = registry.versions(name)
    max_version_id = int(
        storage.get_or_write_text(
            registry.spark, marker_path, str(versions[-1].version_id)
        )
    )
    return [version for version in versions if version.version_id <= max_version_id]


def _get_effective_versions(
    versions: Sequence[ModelVersion], messages: DataFrame
) -> list[ModelVersion]:
    """Return the version in effect at the earliest ``sent_at``, then higher versions registered up to the latest."""
    min_sent_at, max_sent_at = messages.agg(F.min("sent_at"), F.max("sent_at")).first()
    if min_sent_at is None:
        return [versions[-1]]
    initial = max(
        (version for version in versions if version.registered_at <= min_sent_at),
        default=versions[0],
    )
    return [
        initial,
        *(
            version
            for version in versions
            if version > initial and version.registered_at <= max_sent_at
        ),
    ]


def _version_at(sent_at: Column, versions: Sequence[ModelVersion]) -> Column:
    initial, *later = versions
    eligible_ids = (
        when(sent_at >= times.timestamp(version.registered_at), version.version_id)
        for version in later
    )
    return array_max(array(lit(initial.version_id), *eligible_ids)).cast("bigint")


def _score_by_send_time(
    visits: DataFrame, versions: Sequence[ModelVersion], networks: Mapping[str, Network]
) -> DataFrame:
    versioned_df = visits.withColumn(
        "version_id", _version_at(col("sent_at"), versions)
    )

    def score_chunk(chunk: Sequence[ModelVersion]) -> DataFrame:
        version_ids = [version.version_id for version in chunk]
        network_index = array_position(lit(version_ids), col("version_id")) - 1
        logit = scoring.predict_selected_logit(
            [networks[version.model_path] for version in chunk],
            network_index,
            col("features"),
        )
        return versioned_df.filter(col("version_id").isin(version_ids)).withColumn(
            "score", labels.sigmoid(logit)
        )

    chunks = scoring.chunk_by_broadcast_size(
        versions, lambda version: [networks[version.model_path]]
    )
    return reduce(DataFrame.unionByName, map(score_chunk, chunks))
