"""Message topics backed by Kafka or by a folder.

Both are read as ``(message_id, sent_at, payload)`` and publish rows with a ``payload`` column. Any other columns are
sent as message headers.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftleft,
    struct,
    try_element_at,
)
from pyspark.sql.types import StructType

from visitsift import schemas
from visitsift.functions import times
from visitsift.functions.columns import random_key
from visitsift.sources import storage, tables

NO_HEADERS = StructType()

_OFFSET_BITS = 48
_KAFKA_MESSAGES_PER_CORE = 1_000_000


class Topic(Protocol):
    def stream(self, spark: SparkSession, *, spread: bool = False) -> DataFrame:
        """Stream from the earliest message. Set ``spread`` to use all cores on a topic with few partitions."""

    def read(
        self, spark: SparkSession, header_schema: StructType = NO_HEADERS
    ) -> DataFrame:
        """Read the messages currently in the topic, with the headers in ``header_schema`` as extra columns."""

    def publish(self, df: DataFrame, delivery_id: str | None = None) -> bool:
        """Append one message per row. Return False if the topic skips the write as a duplicate ``delivery_id``."""


def open_topic(
    address: str,
    servers: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> Topic:
    """Return the Kafka topic named ``address`` if ``servers`` is set, otherwise the folder topic at that path."""
    if kafka_options and not servers:
        raise ValueError("Kafka options need Kafka servers")
    return (
        KafkaTopic(address, servers, kafka_options or {})
        if servers
        else FolderTopic(address)
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each delivery is written atomically and exactly once to its own subfolder.

    A stream lists all files in the topic on every trigger. If it is the topic's only consumer, set ``archive`` so
    that committed files are moved to that folder. Unread files are always retained, regardless of age.
    """

    path: str
    batch_bytes: int | None = None
    archive: str | None = None

    def stream(self, spark: SparkSession, *, spread: bool = False) -> DataFrame:
        return tables.stream_parquet(
            spark,
            self.path,
            schemas.MESSAGE,
            spread=spread,
            batch_bytes=self.batch_bytes,
            archive=self.archive,
        )

    def read(
        self, spark: SparkSession, header_schema: StructType = NO_HEADERS
    ) -> DataFrame:
        return tables.read_parquet(
            spark, self.path, StructType([*schemas.MESSAGE, *header_schema])
        )

    def publish(self, df: DataFrame, delivery_id: str | None = None) -> bool:
        delivery_id = delivery_id or uuid.uuid4().hex
        metadata = {
            "message_id": random_key(monotonically_increasing_id(), delivery_id),
            "sent_at": times.timestamp(times.utc_now()),
        }
        return storage.write_once(
            df.sparkSession,
            f"{self.path}/{delivery_id}",
            df.withColumns(metadata).write.parquet,
        )

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "FolderTopic":
        """Create the topic's folder so that it can be read before anything is published."""
        storage.ensure_folder(spark, path)
        return cls(path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's Kafka connector, with at-least-once delivery.

    ``options`` are passed to the connector unchanged, for example ``{"kafka.linger.ms": "1"}`` for low latency.
    """

    name: str
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, *, spread: bool = False) -> DataFrame:
        cores = spark.sparkContext.defaultParallelism
        limits = {
            "maxOffsetsPerTrigger": cores * _KAFKA_MESSAGES_PER_CORE,
            "minPartitions": cores if spread else 1,
        }
        options = self._options(
            subscribe=self.name, startingOffsets="earliest", **limits
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read(
        self, spark: SparkSession, header_schema: StructType = NO_HEADERS
    ) -> DataFrame:
        options = self._options(
            subscribe=self.name, startingOffsets="earliest", includeHeaders=True
        )
        return from_kafka_records(
            spark.read.format("kafka").options(**options).load(), header_schema
        )

    def publish(self, df: DataFrame, delivery_id: str | None = None) -> bool:
        to_kafka_records(df).write.format("kafka").options(
            **self._options(topic=self.name)
        ).mode("append").save()
        return True

    def _options(self, **defaults: object) -> dict[str, object]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def from_kafka_records(
    kafka_records: DataFrame, header_schema: StructType = NO_HEADERS
) -> DataFrame:
    """Convert Kafka source rows to messages, deriving the message id from the partition and offset."""

    def get_header(name: str) -> Column:
        return try_element_at(
            F.filter("headers", lambda entry: entry["key"] == name), lit(-1)
        )["value"]

    since_epoch = expr("unix_micros(timestamp) * INTERVAL '0.000001' SECOND")
    return kafka_records.select(
        (
            shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col("offset")
        ).alias("message_id"),
        (expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).alias("sent_at"),
        make_valid_utf8(F.col("value").cast("string")).alias("payload"),
        *(
            get_header(col.name).cast("string").try_cast(col.dataType).alias(col.name)
            for col in header_schema
        ),
    )


def to_kafka_records(df: DataFrame) -> DataFrame:
    """Convert rows to the Kafka sink schema. Records have no key, so a hot uuid cannot cause partition skew."""
    headers = [
        struct(
            lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in df.columns
        if name != "payload"
    ]
    return df.select(
        F.col("payload").alias("value"),
        array(*headers)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )
