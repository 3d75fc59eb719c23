"""A ``pyspark.ml`` model that wraps a fitted network."""

import json
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import shared
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from visitsift.functions import labels
from visitsift.functions.columns import with_column_evaluated_once
from visitsift.ml import network_files, scoring
from visitsift.ml.network import Network
from visitsift.sources import storage

_METADATA_FILE = "metadata/model.json"
_NETWORK_FILE = "network.parquet"


@dataclass(frozen=True)
class TrainingSummary:
    """Metrics recorded during training.

    Attributes:
        history: Loss and evaluation metrics per epoch and split, if there were validation rows.
        batch_reports: Loss and per-class metrics for the batch at each reported step.
        best_epoch: The earliest epoch with the highest validation PR AUC.
    """

    history: DataFrame
    batch_reports: DataFrame
    best_epoch: int | None


class SpamModel(
    Model,
    shared.HasFeaturesCol,
    shared.HasRawPredictionCol,
    shared.HasProbabilityCol,
    shared.HasPredictionCol,
    shared.HasThreshold,
    MLReadable,
    MLWritable,
):
    """Adds ``logit``, ``score`` and ``pred_label`` to a batch or streaming DataFrame, without a shuffle.

    The features column may hold feature text, an array or an ML vector; the model applies its own scaler. Rows with
    invalid features are kept, with nulls in all three output columns. ``save`` writes a self-contained model folder.
    """

    def __init__(
        self, network: Network, summary: TrainingSummary | None = None, **params: object
    ):
        super().__init__()
        self.network = network
        self.summary = summary
        self._setDefault(
            rawPredictionCol="logit", probabilityCol="score", predictionCol="pred_label"
        )
        self._setDefault(threshold=labels.SPAM_THRESHOLD)
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        logit = scoring.logit(
            self.network, features_column(dataset, self.getFeaturesCol())
        )
        score = labels.sigmoid(col(self.getRawPredictionCol()))
        return with_column_evaluated_once(
            dataset, self.getRawPredictionCol(), logit
        ).withColumns(
            {
                self.getProbabilityCol(): score,
                self.getPredictionCol(): labels.verdict(score, self.getThreshold()),
            }
        )

    def score_readable(self, visits: DataFrame) -> DataFrame:
        """Apply ``transform`` and drop rows with invalid features."""
        return self.transform(visits).filter(
            col(self.getRawPredictionCol()).isNotNull()
        )

    def write(self) -> MLWriter:
        return _SpamModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _SpamModelReader()


def features_column(dataset: DataFrame, name: str) -> Column:
    """Return the named column, converting ML vectors to arrays."""
    return (
        vector_to_array(col(name))
        if isinstance(dataset.schema[name].dataType, VectorUDT)
        else col(name)
    )


class _SpamModelWriter(MLWriter):
    def __init__(self, model: SpamModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        model, spark = self._model, self.sparkSession
        # pyspark.ml requires the first five keys for a stage in a saved PipelineModel.
        metadata = {
            "class": f"{SpamModel.__module__}.{SpamModel.__name__}",
            "sparkVersion": spark.version,
            "uid": model.uid,
            "paramMap": {
                param.name: value for param, value in model.extractParamMap().items()
            },
            "defaultParamMap": {},
            "input_names": [model.getFeaturesCol()],
            "output_names": [
                model.getRawPredictionCol(),
                model.getProbabilityCol(),
                model.getPredictionCol(),
            ],
            "widths": model.network.widths,
        }
        storage.write_bytes(
            spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata).encode()
        )
        network_files.write_networks(spark, f"{path}/{_NETWORK_FILE}", [model.network])


class _SpamModelReader(MLReader):
    def load(self, path: str) -> SpamModel:
        metadata = json.loads(
            storage.read_bytes(self.sparkSession, f"{path}/{_METADATA_FILE}")
        )
        (network,) = network_files.read_networks(
            self.sparkSession, f"{path}/{_NETWORK_FILE}"
        )
        return SpamModel(network, **metadata["paramMap"])._resetUid(metadata["uid"])
