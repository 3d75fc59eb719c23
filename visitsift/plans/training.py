"""Model training, fine-tuning and selection."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, transform, when

from visitsift.functions import labels, times
from visitsift.jobs import training
from visitsift.ml import adaptation, cross_validation, scoring, shards
from visitsift.ml.classifier import fit_dealt
from visitsift.ml.recipes import PRESETS, SHALLOW, model_name
from visitsift.ml.registry import ModelRegistry
from visitsift.operators import metrics, ranking, splits
from visitsift.plans.inputs import read_labeled_examples, copy_registry
from visitsift.sources import storage
from visitsift.sources.tables import read_table, table_path


def train_shallow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the shallow network. Return each valid example with its split and score."""
    trained = _train(spark, data_dir, "shallow")
    return trained.model.transform(trained.examples).select(
        "uuid", "label", "split", "score"
    )


def train_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the eight-layer network. Return each valid example with its score and predicted label."""
    trained = _train(spark, data_dir, "deep")
    return trained.model.transform(trained.examples).select(
        "uuid", "label", "score", "pred_label"
    )


def train_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the three-layer network. Return each valid example with its score and predicted label."""
    trained = _train(spark, data_dir, "compact")
    return trained.model.transform(trained.examples).select(
        "uuid", "label", "score", "pred_label"
    )


def train_from_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start shallow training from the latest model version. Return each valid example's old and new score."""
    registry = copy_registry(spark, data_dir)
    name = model_name("shallow")
    start_id = registry.newest(name).version_id
    folder = storage.new_scratch_path(spark, "training")
    trained = training.train_from_file(
        table_path(data_dir, "train_lines"), registry, name, SHALLOW, folder, start_id
    )
    logits = scoring.predict_all_logits(
        [registry.load(name, start_id).network, trained.model.network], col("features")
    )
    return trained.examples.withColumn(
        "scores", transform(logits, labels.sigmoid)
    ).select(
        "line_id",
        "uuid",
        "label",
        "split",
        lit(trained.version.version_id).cast("bigint").alias("version_id"),
        col("scores")[0].alias("start_score"),
        col("scores")[1].alias("score"),
    )


def cross_validate_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the shallow network on five folds grouped by user. Return folds and out-of-fold scores."""
    examples = read_labeled_examples(spark, data_dir).select(
        "uuid", "user_id", "label", "features"
    )
    return cross_validation.held_out_scores(examples, SHALLOW)


def training_step_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the deep network and return batch metrics for every 500th step and the final step.

    There is one row per step, class and sweep threshold, with the batch's loss, class balance and average precision.
    """
    return _train(spark, data_dir, "deep").model.summary.batch_reports


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the shallow network and return per-class metrics on the 20% holdout set."""
    trained = _train(spark, data_dir, "shallow")
    scored_df = trained.model.transform(
        trained.examples.filter(col("split") == splits.TEST)
    )
    stored_df = storage.materialize(
        scored_df.select("label", "score"),
        storage.new_scratch_path(spark, "test-scores"),
    )
    return ranking.per_class_report(stored_df)


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shallow network's loss and nine metrics per epoch, on the full train and validation sets."""
    with _split_and_shard(spark, data_dir) as (_, dataset):
        return fit_dealt(
            dataset, replace(SHALLOW, measure_train_rows=True)
        ).summary.history


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the shallow network until validation PR AUC has not improved for ten epochs, and register the best epoch.

    There is one row for each of the 100 allowed epochs; PR AUC is null for epochs that did not run. On the best
    epoch's row, ``restored_pr_auc`` is recomputed with the registered model.
    """
    recipe = replace(SHALLOW, epochs=100, patience=10)
    name = model_name("shallow")
    registry = ModelRegistry(spark, storage.new_scratch_path(spark, "registry"))
    with _split_and_shard(spark, data_dir) as (examples, dataset):
        model = fit_dealt(dataset, recipe)
        registry.publish(name, model.network)
        validation_df = registry.load(name).transform(
            examples.filter(col("split") == splits.VALIDATION)
        )
        restored_pr_auc = metrics.summary(validation_df, ["split"]).first().pr_auc
    is_best = col("epoch") == model.summary.best_epoch
    epochs_df = spark.range(1, recipe.epochs + 1, numPartitions=1).select(
        col("id").cast("int").alias("epoch")
    )
    return epochs_df.join(model.summary.history, "epoch", "left").select(
        "epoch",
        col("pr_auc").alias("val_pr_auc"),
        is_best.alias("is_best"),
        when(is_best, restored_pr_auc).alias("restored_pr_auc"),
    )


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-epoch validation loss of an uninterrupted run and one resumed from a checkpoint after epoch 1."""
    checkpoint_dir = storage.new_scratch_path(spark, "saves")
    with _split_and_shard(spark, data_dir) as (_, dataset):
        uninterrupted_df = fit_dealt(dataset, SHALLOW).summary.history
        fit_dealt(dataset, replace(SHALLOW, epochs=1), checkpoint_dir)
        resumed_df = fit_dealt(dataset, SHALLOW, checkpoint_dir).summary.history
        n_train = dataset.parts[splits.TRAIN].n_rows
    return uninterrupted_df.join(resumed_df, "epoch").select(
        "epoch",
        lit(n_train).cast("bigint").alias("n_train"),
        (col("epoch") > 1).alias("after_restart"),
        uninterrupted_df["loss"].alias("unbroken_loss"),
        resumed_df["loss"].alias("resumed_loss"),
    )


def select_model_preset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all three presets on the same split and register the one that performs best on the validation set."""
    registry = ModelRegistry(spark, storage.new_scratch_path(spark, "registry"))
    return training.select_preset(read_labeled_examples(spark, data_dir), registry)


def finetune_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the latest compact model for twenty full-batch gradient steps. Return the loss per step."""
    visits = read_table(spark, data_dir, "labeled_visits", spread=True)
    return training.finetune_newest(
        visits, copy_registry(spark, data_dir), model_name("compact")
    )


def refit_output_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit only the output layer of the latest shallow model. Return its 16 weights and its bias."""
    visits = read_table(spark, data_dir, "labeled_visits", spread=True)
    return training.refit_newest(
        visits, copy_registry(spark, data_dir), model_name("shallow")
    )


def daily_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining by comparing the oldest shallow model's daily loss with and without it."""
    registry = ModelRegistry(spark, data_dir)
    name = model_name("shallow")
    baseline = registry.load(name, registry.oldest(name).version_id)
    examples = read_labeled_examples(spark, data_dir).withColumn(
        "visit_date", times.visit_date(col("visit_time"))
    )
    return adaptation.run_daily_backtest(
        examples.filter(col("visit_date").isNotNull()), baseline.network, SHALLOW
    )


def _train(spark: SparkSession, data_dir: str, preset: str) -> training.Trained:
    folder = storage.new_scratch_path(spark, "training")
    train_path = table_path(data_dir, "train_lines")
    registry = ModelRegistry(spark, f"{folder}/registry")
    return training.train_from_file(
        train_path, registry, model_name(preset), PRESETS[preset], folder
    )


@contextmanager
def _split_and_shard(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[DataFrame, shards.ShardedDataset]]:
    """Yield the examples with their split, and the train and validation rows sharded for the shallow network."""
    with splits.temporary_split(read_labeled_examples(spark, data_dir)) as examples:
        train_val_df = examples.filter(col("split") != splits.TEST).withColumnRenamed(
            "split", "part"
        )
        with shards.dealt(train_val_df, SHALLOW) as dataset:
            yield examples, dataset
