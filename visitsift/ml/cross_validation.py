"""Grouped k-fold cross-validation: score each example with a network that was not trained on that user's rows."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from visitsift.functions import labels
from visitsift.ml import scoring, shards
from visitsift.ml.classifier import fit_dealt
from visitsift.ml.recipes import TrainingConfig
from visitsift.operators import metrics, ranking, splits
from visitsift.sources import storage

logger = logging.getLogger(__name__)


def held_out_scores(
    examples: DataFrame,
    recipe: TrainingConfig,
    group_col: str = "user_id",
    n_folds: int = 5,
) -> DataFrame:
    """Replace ``features`` with a 1-based ``fold`` and the ``score`` from a network fitted on all other folds.

    Folds are assigned by hashing ``group_col`` with the recipe's seed, so rows with the same key, including null,
    share a fold. The score is null if the other folds are empty. Logs ``compute_fold_metrics`` for each fold.
    """
    spark = examples.sparkSession
    fold = (pmod(xxhash64(lit(recipe.seed), group_col), lit(n_folds)) + 1).cast("int")
    with storage.temporary_folder(spark, "folds") as folder:
        df = splits.with_row_ids(examples, folder).withColumn("fold", fold)
        folds = sorted(row.fold for row in df.select("fold").distinct().collect())
        score = lit(None).cast("double")
        if len(folds) > 1:
            other_fold = explode(
                array_remove(lit(folds), col("fold")).cast("array<string>")
            )
            with shards.dealt(
                df.select("row_id", "features", "label", other_fold.alias("part")),
                recipe,
            ) as dataset:
                networks = [
                    fit_dealt(dataset, recipe, part=str(fold_id)).network
                    for fold_id in folds
                ]
            network_index = array_position(lit(folds), col("fold")) - 1
            score = labels.sigmoid(
                scoring.predict_selected_logit(networks, network_index, col("features"))
            )
        scored_df = df.withColumn("score", score).drop("features", "row_id")
        scored_df = storage.materialize(
            scored_df, storage.new_scratch_path(spark, "held-out-scores")
        )
    if logger.isEnabledFor(logging.INFO):
        for fold_metrics in sorted(compute_fold_metrics(scored_df).collect()):
            logger.info("%s", fold_metrics)
    return scored_df


def compute_fold_metrics(scored_df: DataFrame) -> DataFrame:
    """Return ``(fold, n, log_loss, roc_auc, average_precision)`` for each fold that has held-out scores."""
    scored_df = scored_df.filter(isnotnull("score"))
    precision_df = ranking.average_precision(scored_df, ["fold"]).select(
        "fold", "average_precision"
    )
    return (
        metrics.summary(scored_df, ["fold"])
        .select("fold", "n", "log_loss", "roc_auc")
        .join(precision_df, "fold")
    )
