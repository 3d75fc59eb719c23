"""Parse a visit's feature string: 75 tokens separated by single spaces.

A *number* is an ASCII decimal with an optional sign and exponent, below 1e38 in magnitude. The string is *readable* if
it has 75 tokens, each a number or empty (parsed as 0), and *strict* if it is readable and no token is empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_repeat,
    array_size,
    col,
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

from visitsift.functions.columns import with_column_evaluated_once
from visitsift.schemas import N_FEATURES

NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
MAX_MAGNITUDE = 1e38

# Spark's cast also accepts NaN, 1d, 0x1p3 and padding. Restricted to these characters, it accepts exactly
# NUMBER_PATTERN, and checking the characters is several times cheaper than matching NUMBER_PATTERN 75 times.
_NUMERIC_CHARACTERS_PATTERN = r"\A[0123456789eE.+ -]*\z"
_EMPTY_TOKEN_PATTERN = r"(?<![^ ])(?![^ ])"


def token_count(features: Column) -> Column:
    """Count the tokens without splitting the string."""
    return octet_length(features) - octet_length(replace(features, lit(" "))) + 1


def has_empty_token(features: Column) -> Column:
    """Check whether the string has consecutive, leading or trailing spaces."""
    return features.contains("  ") | features.startswith(" ") | features.endswith(" ")


def split_feature_tokens(features: Column) -> Column:
    """Split into exactly 75 strings, padding short input with nulls and leaving extra tokens in the last element."""
    padding = array_repeat(lit(None).cast("string"), N_FEATURES)
    padded = F.slice(concat(split(features, " ", N_FEATURES), padding), 1, N_FEATURES)
    return when(features != "", padded).otherwise(padding)


def is_complete(features: Column, label: Column) -> Column:
    """Check whether the label and all 75 tokens are present, without validating their values. Never returns null."""
    before_last_token = substring_index(features, " ", N_FEATURES - 1)
    return label.isNotNull() & ~before_last_token.eqNullSafe(features)


def with_vector(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Add a ``vector`` column with the 75 parsed values, or null if the feature string is not readable."""
    text = col(features_col)
    values = col("vector")
    filled = when(
        has_empty_token(text), regexp_replace(text, _EMPTY_TOKEN_PATTERN, "0")
    ).otherwise(text)
    parsed = when(
        text.rlike(_NUMERIC_CHARACTERS_PATTERN),
        split(filled, " ").try_cast("array<double>"),
    )
    # NaN cannot occur here, so array_contains returns null exactly when a token failed to cast.
    all_parsed = array_contains(values, float("nan")).isNotNull()
    in_range = (array_max(values) < MAX_MAGNITUDE) & (
        array_min(values) > -MAX_MAGNITUDE
    )
    validated = when((array_size(values) == N_FEATURES) & all_parsed & in_range, values)
    return with_column_evaluated_once(
        with_column_evaluated_once(df, "vector", parsed), "vector", validated
    )


def feature_error_reason(features: Column, vector: Column) -> Column:
    """Return why ``with_vector`` failed to parse: ``missing``, ``wrong_count`` or ``bad_token``. Null on success."""
    return (
        when(vector.isNotNull(), None)
        .when(features.isNull() | (features == ""), "missing")
        .when(token_count(features) != N_FEATURES, "wrong_count")
        .otherwise("bad_token")
    )
