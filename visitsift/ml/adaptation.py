"""Adapt a trained network to new labels. Each function takes examples with ``features`` and a 0/1 ``label``."""

import sys
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DoubleType, LongType

from visitsift.ml import shards
from visitsift.ml.network import Adam, Network, cross_entropy, sigmoid
from visitsift.ml.progress import Progress
from visitsift.ml.recipes import TrainingConfig
from visitsift.ml.scoring import check_broadcast_size, chunk_by_broadcast_size
from visitsift.ml.shards import PackedRows, Shard, ShardedDataset, Totals
from visitsift.ml.trainer import Trainer
from visitsift.operators import splits
from visitsift.schemas import struct
from visitsift.sources import storage
from visitsift.sources.tables import create_local_dataframe

_GRADIENT_ROWS = 512
_MAX_NEWTON_PASSES = 200
_NEVER = sys.maxsize

# Once a Newton step's predicted improvement is below this, the next step would be lost in floating-point noise.
_CONVERGENCE_TOLERANCE = 1e-13

_BACKTEST_SCHEMA = struct(
    visit_date=DateType(),
    n=LongType(),
    positives=LongType(),
    frozen_loss=DoubleType(),
    retrained_loss=DoubleType(),
)


@dataclass(frozen=True, eq=False)
class FineTuningResult:
    """The fine-tuned network, the example count, and the mean loss before training and after each step."""

    network: Network
    n_rows: int
    losses: list[float]


def finetune(
    examples: DataFrame, network: Network, steps: int, lr: float, epsilon: float
) -> FineTuningResult | None:
    """Fine-tune with full-batch Adam, using one pass over the data per step. Return None if there are no examples.

    Rows with invalid features are skipped. Training is deterministic, so the result does not depend on row order or
    cluster size.
    """
    check_broadcast_size([network])
    with shards.packed(examples, network.inputs) as packed_rows:
        if not packed_rows.n_rows:
            return None
        n_rows = packed_rows.n_rows
        adam = Adam.start(network)
        losses = []
        for _ in range(steps):
            totals = packed_rows.total(partial(_loss_and_gradient, network))
            losses.append(totals["loss"].item() / n_rows)
            network = adam.step(network, totals["gradient"] / n_rows, lr, epsilon)
        losses.append(
            packed_rows.total(partial(_loss, network))["loss"].item() / n_rows
        )
    return FineTuningResult(network, n_rows, losses)


def refit_output_layer(
    examples: DataFrame, network: Network, l2: float
) -> Network | None:
    """Freeze the scaler and hidden layers, and fit a sigmoid output to convergence. Return None if there are no examples.

    With a penalty of ``l2`` times half the squared weights and bias, this is a strictly convex logistic regression on
    the last hidden layer. Its activations are computed once, and Newton's method then needs only a few passes.
    """

    def build_design_matrix(features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [network.last_hidden(network.inputs(features)), np.ones(len(features))]
        )

    check_broadcast_size([network])
    with shards.packed(examples, build_design_matrix) as packed_rows:
        if not packed_rows.n_rows:
            return None
        solution = _minimise_logistic_loss(packed_rows, network.widths[-2] + 1, l2)
    return Network.from_layers(
        [*network.layers()[:-1], (solution[:-1, None], solution[-1:])], network.scaler
    )


def run_daily_backtest(
    examples: DataFrame, network: Network, recipe: TrainingConfig
) -> DataFrame:
    """Compare, per ``visit_date``, the loss of the frozen network and a copy trained incrementally on earlier dates.

    Shards are partitioned by date, so each day's training reads only that day's rows.
    """
    spark, rows = examples.sparkSession, []
    daily_df = examples.select(
        col("visit_date").cast("string").alias("part"), "features", "label"
    )
    with (
        storage.temporary_folder(spark, "numbered") as folder,
        shards.dealt(splits.with_row_ids(daily_df, folder), recipe) as dataset,
    ):
        retrained = _train_walk_forward(dataset, network, recipe)
        for chunk in chunk_by_broadcast_size(retrained, lambda day: [retrained[day]]):
            rows += _compare_daily_losses(
                dataset, network, {day: retrained[day] for day in chunk}
            )
    return create_local_dataframe(spark, rows, _BACKTEST_SCHEMA)


def _train_walk_forward(
    dataset: ShardedDataset, network: Network, recipe: TrainingConfig
) -> dict[str, Network]:
    """Map each day to the network trained incrementally on all strictly earlier days."""
    progress = Progress.start(network)
    networks = {}
    previous_day = None
    for day_index, day in enumerate(sorted(dataset.parts)):
        if previous_day:
            daily_recipe = replace(
                recipe, seed=recipe.seed + day_index, save_every=_NEVER
            )
            trainer = Trainer(dataset, daily_recipe, part=previous_day)
            progress = trainer.finish(Progress(progress.network, progress.adam))
        networks[day], previous_day = progress.network, day
    return networks


def _compare_daily_losses(
    dataset: ShardedDataset, frozen: Network, retrained: Mapping[str, Network]
) -> list[dict[str, object]]:
    """Compute the backtest rows for the days in ``retrained`` in a single pass."""

    def aggregate_shard(shard: Shard) -> Totals:
        scaled = replace(shard, inputs=frozen.inputs(shard.inputs))
        losses = (
            _loss(network, scaled)["loss"]
            for network in (frozen, retrained[shard.part])
        )
        return {shard.part: [len(shard.labels), shard.labels.sum(), *losses]}

    return [
        {
            "visit_date": date.fromisoformat(day),
            "n": int(n_rows),
            "positives": int(positives),
            "frozen_loss": frozen_sum / n_rows,
            "retrained_loss": retrained_sum / n_rows,
        }
        for day, (n_rows, positives, frozen_sum, retrained_sum) in sorted(
            dataset.total(aggregate_shard, list(retrained)).items()
        )
    ]


def _loss(network: Network, shard: Shard) -> Totals:
    return {"loss": cross_entropy(network.logits(shard.inputs), shard.labels).sum()}


def _loss_and_gradient(network: Network, shard: Shard) -> Totals:
    slices = (
        slice(start, start + _GRADIENT_ROWS)
        for start in range(0, len(shard.labels), _GRADIENT_ROWS)
    )
    gradient = sum(
        network.gradient(shard.inputs[rows], shard.labels[rows]) for rows in slices
    )
    return {**_loss(network, shard), "gradient": gradient}


def _logistic_terms(weights: np.ndarray, shard: Shard) -> Totals:
    logits = shard.inputs @ weights
    scores = sigmoid(logits)
    return {
        "loss": cross_entropy(logits, shard.labels).sum(),
        "gradient": shard.inputs.T @ (scores - shard.labels),
        "hessian": (shard.inputs.T * (scores * (1 - scores))) @ shard.inputs,
    }


def _minimise_logistic_loss(
    packed_rows: PackedRows, size: int, l2: float
) -> np.ndarray:
    """Run Newton's method from zero weights, halving any step that increases the L2-regularised mean loss."""
    n_rows = packed_rows.n_rows
    weights = np.zeros(size)
    step = np.zeros(size)
    best_objective = np.inf
    for _ in range(_MAX_NEWTON_PASSES):
        candidate = weights - step
        totals = packed_rows.total(partial(_logistic_terms, candidate))
        objective = totals["loss"].item() / n_rows + l2 / 2 * candidate @ candidate
        if objective > best_objective + _CONVERGENCE_TOLERANCE:
            step /= 2
            continue
        weights, best_objective = candidate, objective
        gradient = totals["gradient"] / n_rows + l2 * weights
        step = np.linalg.solve(
            totals["hessian"].reshape(size, size) / n_rows + l2 * np.eye(size), gradient
        )
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            return weights - step
    raise ArithmeticError(
        f"the output layer did not converge in {_MAX_NEWTON_PASSES} passes"
    )
