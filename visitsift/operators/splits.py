"""Split rows into train, validation and test sets. Both methods add a ``split`` column without shuffling rows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    md5,
    sequence,
    substring,
    when,
    xxhash64,
)

from visitsift.functions.columns import random_key
from visitsift.operators import ordering
from visitsift.schemas import MISSING_ID
from visitsift.sources import storage

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
DEFAULT_SEED = 42

_COPIES_PER_CHUNK = 1024


def split_sizes(n_rows: int) -> dict[str, int]:
    """Return row counts per split: 20% for test, then 20% of the remainder for validation, both rounded up."""
    n_test = -(-n_rows // 5)
    n_validation = -(-(n_rows - n_test) // 5)
    return {
        TRAIN: n_rows - n_test - n_validation,
        VALIDATION: n_validation,
        TEST: n_test,
    }


def with_row_ids(df: DataFrame, folder: str) -> DataFrame:
    """Assign a unique ``row_id`` to every row, including duplicates, and materialize the result in ``folder``.

    The id hashes the row's content and duplicate index, so it is independent of file layout, parallelism and row order.
    To avoid skew, duplicates are counted before the shuffle and very frequent rows are re-expanded across many tasks.
    """
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    chunks_df = counts_df.withColumn(
        "_first", explode(expr(f"sequence(0, _copies - 1, {_COPIES_PER_CHUNK})"))
    )
    is_frequent = col("_copies") > _COPIES_PER_CHUNK
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    rebalanced_df = chunks_df.filter(~is_frequent).union(
        chunks_df.filter(is_frequent).repartition(n_partitions, "_first", *df.columns)
    )
    last_index = least(col("_first") + _COPIES_PER_CHUNK, "_copies") - 1
    exploded_df = rebalanced_df.withColumn(
        "_copy", explode(sequence("_first", last_index))
    )
    row_id = xxhash64(*df.columns, *map(isnull, df.columns), "_copy")
    return storage.materialize(
        exploded_df.select(*df.columns, row_id.alias("row_id")), folder
    )


@contextmanager
def temporary_split(examples_df: DataFrame) -> Iterator[DataFrame]:
    """Yield an exact ``(features, label, row_id, split)`` split of examples without ids, valid only in the context."""
    with storage.temporary_folder(examples_df.sparkSession, "split") as folder:
        yield split_exactly(
            with_row_ids(examples_df.select("features", "label"), folder), "row_id"
        )


def split_exactly(df: DataFrame, id_col: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Randomly split rows into sets of exactly ``split_sizes``. ``id_col`` must be a unique BIGINT column.

    Each row gets a random key, and two exact quantiles of those keys define the split boundaries.
    """

    def get_boundary_ranks(n_rows: int) -> list[int]:
        sizes = split_sizes(n_rows)
        return [sizes[TEST], sizes[TEST] + sizes[VALIDATION]]

    key = random_key(id_col, "split", seed)
    bounds = ordering.find_keys_at_ranks(
        df.select(key.alias("key")), "key", get_boundary_ranks
    )
    max_test_key, max_validation_key = bounds or (0, 0)
    split = (
        when(key <= max_test_key, TEST)
        .when(key <= max_validation_key, VALIDATION)
        .otherwise(TRAIN)
    )
    return df.withColumn("split", split)


def split_by_hash(
    df: DataFrame, key_col: str = "uuid", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split rows roughly 64/16/20 by key hash, so assignments are reproducible in any tool and stable as data grows.

    The first eight hexadecimal digits of ``md5("<seed>:<key>")``, modulo 100, determine the split.
    """
    digest = md5(concat(lit(f"{seed}:"), coalesce(key_col, lit(MISSING_ID))))
    bucket = conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return df.withColumn(
        "split", when(bucket < 64, TRAIN).when(bucket < 80, VALIDATION).otherwise(TEST)
    )
