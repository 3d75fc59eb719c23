"""Training state and checkpointing, so that an interrupted run can resume."""

import json
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import SparkSession

from visitsift.ml import network_files
from visitsift.ml.network import Adam, Network
from visitsift.ml.recipes import TrainingConfig
from visitsift.operators.splits import VALIDATION
from visitsift.sources import storage

Measurement = dict[str, object]


@dataclass(frozen=True, eq=False)
class Progress:
    """The state needed to resume training. Randomness is derived from the seed and step, so no RNG state is stored.

    ``best`` is the network after ``best_epoch``. ``n_rows`` is the training row count, set after the first step.
    """

    network: Network
    adam: Adam
    step: int = 0
    n_rows: int | None = None
    best: Network | None = None
    history: tuple[Measurement, ...] = ()
    batch_reports: tuple[Measurement, ...] = ()

    @classmethod
    def start(cls, network: Network) -> "Progress":
        return cls(network, Adam.start(network))

    @property
    def best_epoch(self) -> int | None:
        """The earliest epoch with the highest validation PR AUC."""
        candidates = [
            (-row["pr_auc"], row["epoch"])
            for row in self.history
            if row["split"] == VALIDATION
        ]
        return min(candidates)[1] if candidates else None


class CheckpointStore:
    """Stores each checkpoint in a ``step=N`` folder. Writes are atomic, so partial checkpoints are never visible."""

    def __init__(self, spark: SparkSession, folder: str, recipe: TrainingConfig):
        self._spark = spark
        self._folder = folder
        # A run may resume with more epochs than originally configured. All other settings must match.
        self._settings = json.dumps(
            {name: value for name, value in asdict(recipe).items() if name != "epochs"}
        )

    def steps(self) -> list[int]:
        return storage.list_partition_numbers(self._spark, self._folder, "step")

    def save(self, progress: Progress) -> None:
        metadata = {
            "settings": self._settings,
            "adam_steps": progress.adam.steps,
            "n_rows": progress.n_rows,
            "history": progress.history,
            "batch_reports": progress.batch_reports,
        }
        moments = pa.table(
            {"first": progress.adam.first, "second": progress.adam.second}
        )
        networks = (
            [progress.network, progress.best] if progress.best else [progress.network]
        )

        def write_checkpoint(staging_path: str) -> None:
            network_files.write_networks(
                self._spark, f"{staging_path}/networks.parquet", networks
            )
            storage.write_small_table(
                self._spark, f"{staging_path}/adam.parquet", moments
            )
            storage.write_bytes(
                self._spark,
                f"{staging_path}/progress.json",
                json.dumps(metadata).encode(),
            )

        storage.write_once(
            self._spark, f"{self._folder}/step={progress.step}", write_checkpoint
        )

    def latest(self) -> Progress | None:
        """Load the latest complete checkpoint, or return None if there is none."""
        steps = self.steps()
        if not steps:
            return None
        folder = f"{self._folder}/step={steps[-1]}"
        metadata = json.loads(
            storage.read_bytes(self._spark, f"{folder}/progress.json")
        )
        if metadata["settings"] != self._settings:
            raise ValueError(
                f"{folder} was saved by a fit with other settings: {metadata['settings']}"
            )
        network, *best = network_files.read_networks(
            self._spark, f"{folder}/networks.parquet"
        )
        moments = storage.read_small_table(self._spark, f"{folder}/adam.parquet")
        return Progress(
            network=network,
            adam=Adam(
                moments["first"].to_numpy(),
                moments["second"].to_numpy(),
                metadata["adam_steps"],
            ),
            step=steps[-1],
            n_rows=metadata["n_rows"],
            best=best[0] if best else None,
            history=tuple(metadata["history"]),
            batch_reports=tuple(metadata["batch_reports"]),
        )
