"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from visitsift.ml.model import SpamModel
from visitsift.ml.recipes import model_name
from visitsift.ml.registry import ModelRegistry
from visitsift.operators import examples
from visitsift.sources import storage
from visitsift.sources.tables import read_table


def read_labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labelled visits with valid features and a 0 or 1 label, adding the parsed ``vector`` column."""
    return examples.filter_trainable(
        read_table(spark, data_dir, "labeled_visits", spread=True)
    )


def load_latest_model(spark: SparkSession, data_dir: str, preset: str) -> SpamModel:
    """Load the latest registered model version for a preset."""
    return ModelRegistry(spark, data_dir).load(model_name(preset))


def copy_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Copy the model registry to a scratch path so a query can publish without modifying the original."""
    return ModelRegistry(spark, data_dir).copy_to(
        storage.new_scratch_path(spark, "registry")
    )
