"""Column helpers shared by the other expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    pmod,
    xxhash64,
)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, without re-evaluating an expensive expression in downstream filters.

    Spark inlines a projected expression into every predicate that references it. The output of a one-element
    ``explode`` is never inlined, while filters on the other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(value)))


def random_key(row_id: Column | str, *seed: Column | int | str) -> Column:
    """Return a deterministic pseudorandom BIGINT per row, uniformly distributed over the 64-bit range.

    xxHash64 maps 64-bit inputs one to one, so the keys of distinct BIGINT ids never collide.
    """
    row_id = col(row_id) if isinstance(row_id, str) else row_id
    return xxhash64(*map(lit, seed), row_id.cast("bigint"))


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform exact BIGINT division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
