"""Network inference as column expressions, implemented with Arrow UDFs.

Spark's built-in functions cannot multiply matrices efficiently, so rows are passed to NumPy in Arrow batches.
Feature text is sent unparsed: it is smaller than its 75 doubles, and converting it with Arrow is three times faster
than parsing first and sending the result.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from visitsift.functions.features import MAX_MAGNITUDE, NUMBER_PATTERN
from visitsift.functions.labels import SPAM_THRESHOLD
from visitsift.ml.network import Network, sigmoid
from visitsift.schemas import N_FEATURES

# Maximum total size of the weights that one expression may send to every executor.
MAX_SHIPMENT_BYTES = 64 << 20

_READABLE_TOKENS = (
    rf"\A(?:{NUMBER_PATTERN})?(?: (?:{NUMBER_PATTERN})?){{{N_FEATURES - 1}}}\z"
)


def to_feature_matrix(features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Parse a batch of feature text or numeric arrays. Return a matrix of the valid rows and a mask of those rows."""
    if pa.types.is_list(features.type) or pa.types.is_large_list(features.type):
        well_formed = pc.equal(pc.list_value_length(features), N_FEATURES).fill_null(
            False
        )
        values = features.filter(well_formed).flatten()
    else:
        text = features.cast(pa.string())
        well_formed = pc.match_substring_regex(text, _READABLE_TOKENS).fill_null(False)
        values = pc.ascii_lpad(
            pc.split_pattern(text.filter(well_formed), " ").flatten(), 1, "0"
        )
    matrix = (
        values.cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)
    )
    in_range = (np.abs(matrix) < MAX_MAGNITUDE).all(axis=1)
    is_valid = well_formed.to_numpy(zero_copy_only=False, writable=True)
    is_valid[is_valid] = in_range
    return (matrix if in_range.all() else matrix[in_range]), is_valid


def vector(features: Column) -> Column:
    """Parse feature text or a numeric array into the 75 values passed to a network, or null if it is invalid."""

    @arrow_udf("array<double>")
    def feature_vector(batch: pa.Array) -> pa.Array:
        return _to_list_array(*to_feature_matrix(batch))

    return feature_vector(features)


def logit(network: Network, features: Column) -> Column:
    """Return the network's logit, or null for invalid features."""
    return predict_selected_logit([network], lit(0), features)


def predict_selected_logit(
    networks: Sequence[Network], network_index: Column, features: Column
) -> Column:
    """Return the logit of ``networks[network_index]`` for each row, or null for invalid features."""
    check_broadcast_size(networks)

    @arrow_udf("double")
    def spam_logit(network_indices: pa.Array, batch: pa.Array) -> pa.Array:
        vectors, is_valid = to_feature_matrix(batch)
        row_indices = np.flatnonzero(is_valid)
        valid_network_indices = network_indices.to_numpy()[is_valid]
        logits = np.zeros(len(batch))
        for index in np.unique(valid_network_indices):
            network = networks[index]
            row_mask = valid_network_indices == index
            logits[row_indices[row_mask]] = network.logits(
                network.inputs(vectors[row_mask])
            )
        return pa.array(logits, mask=~is_valid)

    return spam_logit(network_index, features)


def predict_all_logits(networks: Sequence[Network], features: Column) -> Column:
    """Return an array of every network's logit, or null for invalid features. Features are parsed only once."""
    check_broadcast_size(networks)

    @arrow_udf("array<double>")
    def spam_logits(batch: pa.Array) -> pa.Array:
        vectors, is_valid = to_feature_matrix(batch)
        return _to_list_array(
            np.column_stack(
                [network.logits(network.inputs(vectors)) for network in networks]
            ),
            is_valid,
        )

    return spam_logits(features)


def register_prediction_udf(spark: SparkSession, name: str, network: Network) -> None:
    """Register ``name(uuid, features)`` as a SQL UDF for batch and streaming queries.

    The UDF returns ``'1'`` for spam, ``'0'`` for a clean visit and null for invalid features. The uuid only identifies
    the visit and does not affect the prediction.
    """
    check_broadcast_size([network])

    @arrow_udf("string")
    def spam_prediction(uuids: pa.Array, batch: pa.Array) -> pa.Array:
        vectors, is_valid = to_feature_matrix(batch)
        predictions = np.zeros(len(batch), np.int8)
        predictions[is_valid] = (
            sigmoid(network.logits(network.inputs(vectors))) > SPAM_THRESHOLD
        )
        return pa.array(predictions, mask=~is_valid).cast(pa.string())

    spark.udf.register(name, spam_prediction)


def check_broadcast_size(networks: Iterable[Network]) -> None:
    """Raise ``ValueError`` if the weights to send to the executors exceed ``MAX_SHIPMENT_BYTES``."""
    total_bytes = _total_weight_bytes(networks)
    if total_bytes > MAX_SHIPMENT_BYTES:
        raise ValueError(
            f"{total_bytes} bytes of weights exceed the limit of {MAX_SHIPMENT_BYTES}"
        )


def chunk_by_broadcast_size[Item](
    items: Iterable[Item], get_networks: Callable[[Item], Iterable[Network]]
) -> Iterator[list[Item]]:
    """Split items into chunks whose networks fit in ``MAX_SHIPMENT_BYTES``. Each chunk needs one pass over the data."""
    chunk, chunk_bytes = [], 0
    for item in items:
        item_bytes = _total_weight_bytes(get_networks(item))
        if chunk and chunk_bytes + item_bytes > MAX_SHIPMENT_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(item)
        chunk_bytes += item_bytes
    if chunk:
        yield chunk


def _to_list_array(matrix: np.ndarray, is_valid: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array, inserting nulls where ``is_valid`` is false."""
    offsets = np.concatenate([[0], np.cumsum(is_valid) * matrix.shape[1]])
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~is_valid))


def _total_weight_bytes(networks: Iterable[Network]) -> int:
    return sum(network.parameters.nbytes for network in networks)
