"""Expressions for labels, scores, predictions and per-row loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from visitsift.schemas import CLASSES

SPAM_THRESHOLD = 0.5

# Probabilities are clamped to [epsilon, 1 - epsilon] before taking the logarithm.
PROBABILITY_EPSILON = 1e-7


def is_binary_label(label: Column) -> Column:
    """Check whether the label is 0 or 1."""
    return label.isin(*CLASSES)


def label_or_default(label: Column) -> Column:
    """Return the label, defaulting to 0 (not spam) if it is null."""
    return coalesce(label, lit(0))


def one_hot(label: Column, n_classes: int = len(CLASSES)) -> Column:
    """One-hot encode the label. An unknown label is encoded as all zeros."""
    return array(
        *(label.eqNullSafe(class_id).cast("double") for class_id in range(n_classes))
    )


def is_probability(score: Column) -> Column:
    """Check whether the score is in [0, 1]. False for NaN, which Spark orders above every number."""
    return score.between(0.0, 1.0)


def is_flagged(score: Column, threshold: float = SPAM_THRESHOLD) -> Column:
    """Check whether a probability is strictly above the threshold."""
    return score > threshold


def verdict(score: Column, threshold: float = SPAM_THRESHOLD) -> Column:
    """Return the predicted label: 1 above the threshold, otherwise 0. Null if the score is not a valid probability."""
    return when(is_probability(score), is_flagged(score, threshold).cast("int"))


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1.0 / (1.0 + exp(-logit))


def log_loss_from_probability(score: Column, label: Column) -> Column:
    """Compute cross-entropy from a probability, clamped to keep the loss finite for scores of exactly 0 and 1."""
    clamped = least(
        greatest(score, lit(PROBABILITY_EPSILON)), lit(1 - PROBABILITY_EPSILON)
    )
    return -log(when(label == 1, clamped).otherwise(1 - clamped))


def log_loss_from_logit(logit: Column, label: Column) -> Column:
    """Compute unclamped cross-entropy from a logit. Numerically stable at any magnitude.

    A two-class softmax depends only on the difference of its logits, so this also gives its loss.
    """
    wrong_class_logit = when(label == 1, -logit).otherwise(logit)
    return greatest(wrong_class_logit, lit(0.0)) + log1p(exp(-F.abs(logit)))
