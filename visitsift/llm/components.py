"""Connected components for graphs of any size, using contraction within partitions and pointer jumping across them."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
)

from visitsift.llm.frames import Batches, materialise
from visitsift.sources import storage

EDGES_SCHEMA = "node long, root long"

_EDGES_PER_BATCH = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``edges`` has two BIGINT columns. Edges always point to the smaller node and are partitioned by the larger, so the
    root of a huge component is a shuffle key in only one join, where Spark can split skewed partitions. Each iteration
    merges the targets of each node and redirects every edge to its target's target, until all components are stars.
    """
    edges = edges.toDF("a", "b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    with storage.temporary_folder(edges.sparkSession, "links") as temp_dir:
        for iteration in count():
            repartitioned = (
                edges.distinct().repartition("node").sortWithinPartitions("node")
            )
            edges = storage.materialize(
                repartitioned.mapInArrow(merge_links, EDGES_SCHEMA),
                f"{temp_dir}/links-{iteration}",
            )
            unconverged = storage.materialize(
                _find_unconverged_nodes(edges), f"{temp_dir}/moves-{iteration}"
            )
            if unconverged.isEmpty():
                return materialise(edges.distinct(), "components")
            edges = edges.join(unconverged, "root", "left").select(
                "node", coalesce("target", "root").alias("root")
            )


def merge_links(batches: Batches) -> Batches:
    """Contract edges into stars with the same connectivity, processing a bounded number of edges at a time."""
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(chunk.shape[1] for chunk in buffer) >= _EDGES_PER_BATCH:
            yield _contract_to_stars(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return each unconverged node and its smallest target as ``(root, target)``.

    A node is unconverged if it has multiple targets, or has both incoming and outgoing edges.
    """
    outgoing = struct(col("node").alias("root"), col("root").alias("target"))
    incoming = struct("root", lit(None).cast("long").alias("target"))
    is_unconverged = (F.min("target") != F.max("target")) | bool_or(isnull("target"))
    return (
        edges.select(inline(array(outgoing, incoming)))
        .groupBy("root")
        .agg(F.min("target").alias("target"), is_unconverged.alias("unsettled"))
        .filter(col("unsettled") & isnotnull("target"))
        .drop("unsettled")
    )
