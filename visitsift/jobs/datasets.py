"""Convert the raw training file into model-ready datasets that other tools can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitsift.operators import scaling, splits
from visitsift.sources import storage, training_file


def prepare_dataset(
    spark: SparkSession, train_path: str, folder: str, seed: int = splits.DEFAULT_SEED
) -> DataFrame:
    """Validate strictly, split 64/16/20, standardise using train statistics only, clip, and return the written rows.

    Writes ``sets/split=train``, ``sets/split=validation``, ``sets/split=test``, ``scaler`` and ``quarantine`` under
    ``folder``. If the train split is empty, there is no scaler and every vector is null.
    """
    storage.reserve(
        spark,
        folder,
        f"preparing {storage.fingerprint_path(spark, train_path)} with seed {seed}",
    )
    lines_df = training_file.read_lines(spark, train_path, spread=True)
    examples_df = training_file.admit_strictly(
        lines_df, folder, any_label=True, form="vector"
    )
    split_df = splits.split_exactly(examples_df, "line_id", seed)

    stats_df = scaling.feature_statistics(split_df.filter(col("split") == splits.TRAIN))
    storage.write_once(spark, f"{folder}/scaler", stats_df.write.parquet)
    scaler = scaling.scaler_from_statistics(
        spark.read.schema(stats_df.schema).parquet(f"{folder}/scaler")
    )

    vector = scaling.standardized(col("vector"), scaler, clip=True)
    prepared_df = split_df.select(
        "line_id", "uuid", "label", "split", vector.alias("vector")
    )
    storage.write_once(
        spark, f"{folder}/sets", prepared_df.write.partitionBy("split").parquet
    )
    return (
        spark.read.schema(prepared_df.schema)
        .parquet(f"{folder}/sets")
        .select(prepared_df.columns)
    )
