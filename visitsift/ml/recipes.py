"""Training configuration and the three standard network presets."""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from visitsift.ml.network import Network
from visitsift.operators.scaling import Scaler
from visitsift.operators.splits import DEFAULT_SEED
from visitsift.schemas import N_FEATURES


def _glorot_uniform(rng: np.random.Generator, n_in: int, n_out: int) -> np.ndarray:
    return rng.uniform(-1, 1, (n_in, n_out)) * np.sqrt(6 / (n_in + n_out))


def _he_normal(rng: np.random.Generator, n_in: int, n_out: int) -> np.ndarray:
    return rng.normal(0, np.sqrt(2 / n_in), (n_in, n_out))


def _truncated_normal(rng: np.random.Generator, n_in: int, n_out: int) -> np.ndarray:
    weights = rng.normal(size=(n_in, n_out))
    while (out_of_range := np.abs(weights) > 2).any():
        weights[out_of_range] = rng.normal(size=out_of_range.sum())
    return weights


_INITIALIZERS = {
    "glorot_uniform": _glorot_uniform,
    "he_normal": _he_normal,
    "truncated_normal": _truncated_normal,
}


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for one training run. Customise a preset with ``dataclasses.replace``.

    Attributes:
        hidden: Width of each ReLU layer.
        keep: Dropout keep probability for each hidden layer during training. Empty for no dropout.
        outputs: 1 for a sigmoid output, 2 for a two-class softmax.
        standardize: Fit a scaler on the training rows and store it in the model.
        learning_rate, epsilon: Adam's step size and the constant in its denominator.
        batch_size: Rows per step, regardless of dataset size.
        workers: Number of tasks each batch is split across. For more throughput, raise this and ``batch_size`` together.
        epochs: Number of passes over the training rows, which are reshuffled every epoch.
        batches_cross_epochs: Fill an epoch's last batch from the next epoch instead of using a partial batch.
        initializer: ``glorot_uniform``, ``he_normal``, or ``truncated_normal`` with unit standard deviation.
        output_bias: Initial bias of the logit, usually the log odds of spam.
        l2: L2 regularisation strength. The penalty is ``l2`` times half the sum of squared parameters.
        patience: Stop early after this many epochs with no improvement in validation PR AUC, and keep the best network.
        measure_train_rows: After each epoch, evaluate on the training set as well as the validation set.
        report_every: Steps between metric reports on the current training batch. The last step is reported too.
        save_every: Steps between checkpoints, or None for one per epoch. The final state is always saved.
        shard_rows: Maximum rows a worker holds at a time, unless its share of one batch is larger.
        seed: Random seed for weight initialisation, row shuffling and dropout.
    """

    hidden: tuple[int, ...]
    keep: tuple[float, ...] = ()
    outputs: int = 1
    standardize: bool = False
    learning_rate: float = 0.001
    epsilon: float = 1e-7
    batch_size: int = 2048
    workers: int = 8
    epochs: int = 3
    batches_cross_epochs: bool = False
    initializer: str = "glorot_uniform"
    output_bias: float = 0.0
    l2: float = 0.0
    patience: int | None = None
    measure_train_rows: bool = False
    report_every: int | None = None
    save_every: int | None = None
    shard_rows: int = 1 << 16
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.keep and (
            len(self.keep) != len(self.hidden)
            or not all(0 < prob <= 1 for prob in self.keep)
        ):
            raise ValueError("keep needs one chance in (0, 1] per hidden layer")
        if self.outputs not in (1, 2):
            raise ValueError("outputs must be 1 or 2")
        if self.initializer not in _INITIALIZERS:
            raise ValueError(f"initializer must be one of {sorted(_INITIALIZERS)}")
        intervals = (
            count
            for count in (self.patience, self.report_every, self.save_every)
            if count is not None
        )
        if (
            min(
                *self.hidden,
                self.batch_size,
                self.workers,
                self.epochs,
                self.shard_rows,
                *intervals,
            )
            < 1
        ):
            raise ValueError("widths, sizes and intervals must be at least 1")

    def new_network(self, scaler: Scaler | None = None) -> Network:
        """Initialise an untrained network with the configured architecture."""
        rng = np.random.default_rng(self.seed)
        init_weights = _INITIALIZERS[self.initializer]
        shapes = pairwise((N_FEATURES, *self.hidden, self.outputs))
        layers = [
            (init_weights(rng, n_in, n_out), np.zeros(n_out)) for n_in, n_out in shapes
        ]
        _, last_bias = layers[-1]
        last_bias[-1] = self.output_bias
        return Network.from_layers(layers, scaler)


# The three standard networks and their training settings.
SHALLOW = TrainingConfig(hidden=(16,), keep=(0.5,), standardize=True)
DEEP = TrainingConfig(
    hidden=(32, 64, 128, 256, 128, 64, 32, 16),
    keep=(0.7, 0.7, 0.5, 0.5, 0.5, 0.7, 0.7, 0.7),
    outputs=2,
    learning_rate=0.0005,
    epsilon=1e-8,
    epochs=100,
    batches_cross_epochs=True,
    report_every=500,
    save_every=10_000,
)
COMPACT = replace(DEEP, hidden=(16, 64, 16), keep=(), batch_size=4096)

PRESETS = {"shallow": SHALLOW, "compact": COMPACT, "deep": DEEP}


def model_name(preset: str) -> str:
    """Return the registered model name for a preset."""
    return f"spam_{preset}"
