"""Training metrics, computed with the same operators that evaluate trained models."""

import logging
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from visitsift.ml.network import Network, cross_entropy, sigmoid
from visitsift.ml.progress import Measurement
from visitsift.ml.scoring import check_broadcast_size
from visitsift.ml.shards import Shard, ShardedDataset
from visitsift.operators import metrics, ranking
from visitsift.schemas import struct

logger = logging.getLogger(__name__)

HISTORY_SCHEMA = struct(
    epoch=IntegerType(),
    split=StringType(),
    n_rows=LongType(),
    loss=DoubleType(),
    **dict.fromkeys(("tp", "fp", "tn", "fn"), LongType()),
    **dict.fromkeys(
        ("accuracy", "precision", "recall", "roc_auc", "pr_auc"), DoubleType()
    ),
)

BATCH_REPORT_SCHEMA = struct(
    step=LongType(),
    loss=DoubleType(),
    class_id=IntegerType(),
    threshold=DoubleType(),
    **dict.fromkeys(("total", "positives", "negatives"), LongType()),
    **dict.fromkeys(
        ("ratio", "average_precision", "precision", "recall"), DoubleType()
    ),
)


def evaluate_epochs(
    dataset: ShardedDataset, networks: Mapping[int, Network], splits: Sequence[str]
) -> list[Measurement]:
    """Evaluate each epoch's network on all rows of ``splits`` in a single pass. Return ``HISTORY_SCHEMA`` rows."""
    check_broadcast_size(networks.values())

    def score_shard(shard: Shard) -> Iterator[pa.RecordBatch]:
        n_rows = len(shard.labels)
        for epoch, network in networks.items():
            yield pa.record_batch(
                {
                    "epoch": np.full(n_rows, epoch, np.int32),
                    "split": pa.repeat(shard.part, n_rows),
                    "label": shard.labels,
                    "score": sigmoid(network.logits(network.inputs(shard.inputs))),
                }
            )

    scores_df = dataset.map(
        score_shard, "epoch int, split string, label tinyint, score double", splits
    )
    metrics_df = metrics.summary(scores_df, ["epoch", "split"]).withColumnsRenamed(
        {"n": "n_rows", "log_loss": "loss"}
    )
    history = _collect_measurements(metrics_df.select(HISTORY_SCHEMA.names))
    for row in history:
        logger.info("%s", _format_measurement(row))
    return history


def report_batches(
    spark: SparkSession, batches: Mapping[int, np.ndarray]
) -> list[Measurement]:
    """Compute ``BATCH_REPORT_SCHEMA`` rows from each step's ``(label, logit)`` matrix in a single query."""
    steps = np.repeat(list(batches), list(map(len, batches.values())))
    labels, logits = np.concatenate(list(batches.values())).T
    scores = pa.table(
        {"step": steps, "label": labels.astype(np.int32), "score": sigmoid(logits)}
    )
    metrics_df = ranking.per_class_report(
        spark.createDataFrame(scores).coalesce(1), ["step"], small_groups=True
    )
    losses = {
        step: float(cross_entropy(batch[:, 1], batch[:, 0]).mean())
        for step, batch in batches.items()
    }
    reports = [
        row | {"loss": losses[row["step"]]} for row in _collect_measurements(metrics_df)
    ]
    for row in reports:
        logger.info("%s", _format_measurement(row))
    return reports


def _collect_measurements(metrics_df: DataFrame) -> list[Measurement]:
    return [row.asDict() for row in sorted(metrics_df.collect())]


def _format_measurement(row: Measurement) -> str:
    return " ".join(
        f"{name}={value:.4f}" if isinstance(value, float) else f"{name}={value}"
        for name, value in row.items()
    )
