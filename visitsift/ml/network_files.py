"""Read and write networks in a portable format: Parquet rows that follow ``schemas.NETWORK``."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from visitsift import schemas
from visitsift.ml.network import Network
from visitsift.operators.scaling import Scaler
from visitsift.sources import storage


def write_networks(spark: SparkSession, path: str, networks: Sequence[Network]) -> None:
    rows = [
        {
            "feature_mean": network.scaler and network.scaler.mean,
            "feature_scale": network.scaler and network.scaler.scale,
            "layers": [
                {"weights": list(weights), "bias": bias}
                for weights, bias in network.layers()
            ],
        }
        for network in networks
    ]
    storage.write_small_table(
        spark, path, pa.Table.from_pylist(rows, to_arrow_schema(schemas.NETWORK))
    )


def read_networks(spark: SparkSession, path: str) -> list[Network]:
    return networks_from_table(storage.read_small_table(spark, path))


def networks_from_table(table: pa.Table) -> list[Network]:
    """Deserialise one network from each row."""
    return list(
        map(
            _build_network,
            table["feature_mean"],
            table["feature_scale"],
            table["layers"],
        )
    )


def _build_network(
    mean: pa.ListScalar, scale: pa.ListScalar, layers: pa.ListScalar
) -> Network:
    scaler = (
        Scaler(mean.values.to_numpy(), scale.values.to_numpy())
        if mean.is_valid
        else None
    )
    layer_arrays = [
        (_to_matrix(layer["weights"].values), layer["bias"].values.to_numpy())
        for layer in layers
    ]
    return Network.from_layers(layer_arrays, scaler)


def _to_matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)
