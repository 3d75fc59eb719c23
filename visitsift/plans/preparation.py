"""Training data preparation: feature parsing, cleaning, splitting, scaling and batching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitsift import schemas
from visitsift.functions import features, labels
from visitsift.jobs import datasets
from visitsift.ml.recipes import DEEP, SHALLOW
from visitsift.operators import batching, examples, metrics, scaling, sketches, splits
from visitsift.plans.inputs import read_labeled_examples, load_latest_model
from visitsift.sources import storage, training_file
from visitsift.sources.tables import read_table, table_path


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each labelled visit's feature string into 75 unvalidated tokens, for debugging parse failures."""
    visits = read_table(spark, data_dir, "labeled_visits", spread=True)
    return visits.select(
        "uuid", features.split_feature_tokens(col("features")).alias("tokens")
    )


def parse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each visit's feature string into a 75-element vector, or report why parsing failed."""
    visits = features.with_vector(
        read_table(spark, data_dir, "predict_visits", spread=True)
    )
    error_reason = features.feature_error_reason(col("features"), col("vector"))
    return visits.select("uuid", "vector", error_reason.alias("problem"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop labelled visits that are missing the label or any of the 75 feature tokens."""
    return examples.complete(read_table(spark, data_dir, "labeled_visits"))


def assemble_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and label for each labelled visit whose 75 tokens are all numeric."""
    visits = read_table(spark, data_dir, "labeled_visits", spread=True)
    return examples.assemble_strict_examples(visits).select("uuid", "vector", "label")


def one_hot_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label with its one-hot encoding, defaulting null labels to 0."""
    visits = read_table(spark, data_dir, "labeled_visits")
    label = labels.label_or_default(col("label"))
    return visits.select(
        "uuid", label.alias("label"), labels.one_hot(label).alias("one_hot")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of labelled visits, defaulting null labels to 0."""
    visits = read_table(spark, data_dir, "labeled_visits")
    return metrics.class_balance(
        visits.select(labels.label_or_default(col("label")).alias("label"))
    )


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split examples into train, validation and test sets of exactly 64, 16 and 20 percent."""
    examples_df = read_labeled_examples(spark, data_dir).select(
        "uuid", "features", "label"
    )
    indexed_df = splits.with_row_ids(
        examples_df, storage.new_scratch_path(spark, "split")
    )
    return splits.split_exactly(indexed_df, "row_id").drop("row_id")


def split_by_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split examples by uuid hash so each visit's assignment is stable across runs."""
    return splits.split_by_hash(read_labeled_examples(spark, data_dir)).select(
        "uuid", "label", "split"
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and scale of each feature over all examples."""
    return scaling.feature_statistics(read_labeled_examples(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise inference features, without clipping, using a scaler fitted only on the labelled examples."""
    scaler = scaling.fit_scaler(read_labeled_examples(spark, data_dir))
    visits = features.with_vector(
        read_table(spark, data_dir, "predict_visits", spread=True)
    )
    return visits.select(
        "uuid", scaling.standardized(col("vector"), scaler).alias("vector")
    )


def clip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and clip each visit's features using the latest shallow model's scaler."""
    scaler = load_latest_model(spark, data_dir, "shallow").network.scaler
    visits = features.with_vector(
        read_table(spark, data_dir, "predict_visits", spread=True)
    )
    return visits.select(
        "uuid", scaling.standardized(col("vector"), scaler, clip=True).alias("vector")
    )


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training file as standardised, clipped train, validation and test sets, along with their scaler."""
    output_dir = storage.new_scratch_path(spark, "dataset")
    return datasets.prepare_dataset(
        spark, table_path(data_dir, "train_lines"), output_dir
    )


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's boundaries and spam count for 100 unshuffled epochs over the raw training file."""
    lines = training_file.decode_lines(read_table(spark, data_dir, "train_lines"))
    is_spam = (col("n_fields") == len(schemas.LABELED_VISIT)) & (col("label") == 1)
    spam_flags = lines.select("line_id", is_spam.eqNullSafe(True).alias("is_spam"))
    materialized_flags = storage.materialize(
        spam_flags, storage.new_scratch_path(spark, "spam-lines")
    )
    return batching.sequential_batches(materialized_flags, DEEP.epochs, DEEP.batch_size)


def shuffled_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid training line a position and batch in three independently shuffled epochs."""
    valid_examples = training_file.parse_strict_examples(
        read_table(spark, data_dir, "train_lines", spread=True)
    )
    line_ids = storage.materialize(
        valid_examples.select("line_id"), storage.new_scratch_path(spark, "kept-lines")
    )
    return batching.shuffled_batches(
        line_ids, "line_id", SHALLOW.epochs, SHALLOW.batch_size
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift in the inference data against a scaler fitted on the training file."""
    scaler = scaling.fit_scaler(
        training_file.parse_strict_examples(
            read_table(spark, data_dir, "train_lines", spread=True)
        )
    )
    return scaling.compute_drift(
        scaler,
        examples.filter_valid_features(
            read_table(spark, data_dir, "predict_visits", spread=True)
        ),
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's p1, p25, p50, p75 and p99 per class, to assess the effect of scaling and clipping."""
    return sketches.approx_feature_quantiles(
        read_labeled_examples(spark, data_dir), (1, 25, 50, 75, 99), rank_error=0.005
    )
