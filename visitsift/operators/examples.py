"""Build training examples from labelled visits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from visitsift.functions import features, labels


def complete(visits: DataFrame) -> DataFrame:
    """Keep visits with no missing label or features. The values themselves are not validated."""
    return visits.filter(features.is_complete(col("features"), col("label")))


def assemble_strict_examples(visits: DataFrame) -> DataFrame:
    """Keep visits with any non-null label and valid features without empty tokens, and add ``vector``."""
    candidates_df = visits.filter(
        col("label").isNotNull() & ~features.has_empty_token(col("features"))
    )
    return filter_valid_features(candidates_df)


def filter_valid_features(visits: DataFrame) -> DataFrame:
    """Keep visits with valid features and add ``vector``."""
    return features.with_vector(visits).filter(col("vector").isNotNull())


def filter_valid_labels(visits: DataFrame) -> DataFrame:
    """Keep visits labelled 0 or 1."""
    return visits.filter(labels.is_binary_label(col("label")))


def filter_trainable(visits: DataFrame) -> DataFrame:
    """Keep visits with valid features and a label of 0 or 1, and add ``vector``."""
    return filter_valid_features(filter_valid_labels(visits))
