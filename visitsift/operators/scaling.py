"""Fit and apply per-feature standardization."""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    stddev_pop,
    transform,
    when,
)

from visitsift.schemas import N_FEATURES

CLIP_BOUND = 5.0

# Deviations below 1e-154 underflow a double when squared. Scaling by a power of two is lossless, lowers that limit to
# 1e-259, and still allows summing the squares of the largest valid values without overflow.
UPSCALE_FACTOR = 2.0**350


@dataclass(frozen=True, eq=False)
class Scaler:
    """The mean and scale of each feature."""

    mean: np.ndarray
    scale: np.ndarray


def standardized(
    vector: Column, scaler: Scaler | None, *, clip: bool = False
) -> Column:
    """Apply ``(x - mean) / scale`` element-wise, optionally clipping to [-5, 5]. Null without a vector or scaler."""
    if scaler is None:
        return lit(None).cast("array<double>")
    mean = lit(scaler.mean)
    scale = lit(scaler.scale)

    def standardize_element(value: Column, pos: Column) -> Column:
        scaled = (value - mean[pos]) / scale[pos]
        return (
            least(greatest(scaled, lit(-CLIP_BOUND)), lit(CLIP_BOUND))
            if clip
            else scaled
        )

    return transform(vector, standardize_element)


def feature_statistics(df: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Compute ``(pos, n, mean, scale)`` per feature for a batch or streaming DataFrame.

    The scale is the population standard deviation. A constant feature gets its exact value as the mean and scale 1.
    """
    value = col("value")
    stddev = greatest(
        stddev_pop(value * UPSCALE_FACTOR) / UPSCALE_FACTOR, lit(sys.float_info.min)
    )
    scale = when(F.min(value) == F.max(value), 1.0).otherwise(stddev)
    return _group_by_position(df, vector_col).agg(
        count("*").alias("n"), _stable_mean(value).alias("mean"), scale.alias("scale")
    )


def fit_scaler(df: DataFrame, vector_col: str = "vector") -> Scaler | None:
    """Fit a scaler, or return None for empty input."""
    return scaler_from_statistics(feature_statistics(df, vector_col))


def scaler_from_statistics(stats_df: DataFrame) -> Scaler | None:
    """Build a scaler from the output of ``feature_statistics``, which has one row per feature."""
    stats = sorted(stats_df.select("pos", "mean", "scale").collect())
    if not stats:
        return None
    return Scaler(
        np.array([row.mean for row in stats]), np.array([row.scale for row in stats])
    )


def compute_drift(
    scaler: Scaler | None, df: DataFrame, vector_col: str = "vector"
) -> DataFrame:
    """Compute each feature's standardized mean shift from the scaler and the number of values it would clip.

    The result is empty if the scaler is None or the input is empty.
    """
    if scaler is None:
        return compute_drift(
            Scaler(np.zeros(N_FEATURES), np.ones(N_FEATURES)),
            df.filter(lit(False)),
            vector_col,
        )
    value = col("value")
    mean = lit(scaler.mean)[col("pos")]
    scale = lit(scaler.scale)[col("pos")]
    return (
        _group_by_position(df, vector_col)
        .agg(
            _stable_mean(value).alias("serve_mean"),
            count_if(F.abs(value - mean) > CLIP_BOUND * scale).alias("n_clipped"),
        )
        .select(
            "pos",
            mean.alias("train_mean"),
            scale.alias("train_scale"),
            "serve_mean",
            ((col("serve_mean") - mean) / scale).alias("shift"),
            "n_clipped",
        )
    )


def _group_by_position(df: DataFrame, vector_col: str) -> GroupedData:
    return df.select(posexplode(vector_col).alias("pos", "value")).groupBy("pos")


def _stable_mean(value: Column) -> Column:
    """Return the mean, avoiding floating-point summation error when all values are equal."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))
