"""Encode and decode single CSV records.

Commas separate fields. A field enclosed in double quotes may contain commas, line breaks and ``""`` as an escaped
quote; any other quote is invalid. Nothing is trimmed, backslash is not an escape character, and empty fields are null.

``from_csv`` silently repairs invalid quoting and ``to_csv`` adds unnecessary quotes, so neither is used.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import StructType

from visitsift.functions.columns import with_column_evaluated_once

_SPECIAL_CHARACTERS = ',"\r\n'

# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,9}\z"


def encode(schema: StructType, also_quote: str = "") -> Column:
    """Encode the columns in ``schema`` as one CSV record.

    A value is quoted only if it contains a comma, a quote, a line break or one of the characters in ``also_quote``.
    """
    special_chars = _SPECIAL_CHARACTERS + also_quote
    return concat_ws(
        ",",
        *(
            _quote_field(col(name).cast("string"), special_chars)
            for name in schema.names
        ),
    )


def parse_integer(field: Column) -> Column:
    """Parse an optional sign followed by one to nine digits as an integer. Return null for any other input."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("int"))


def with_fields(
    df: DataFrame, record_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Add the leading fields of ``record_col`` as string columns, and its total field count as ``n_fields``.

    Missing fields are null. If the record is null or has invalid quoting, all fields and ``n_fields`` are null.
    """
    columns = {
        name: _unquote_field(f"get(_fields, {index})")
        for index, name in enumerate(field_names)
    }
    return (
        with_column_evaluated_once(df, "_fields", _split_raw_fields(col(record_col)))
        .withColumns({"n_fields": array_size("_fields"), **columns})
        .drop("_fields")
    )


def decode(df: DataFrame, schema: StructType, record_col: str = "payload") -> DataFrame:
    """Replace ``record_col`` with ``well_formed`` and the fields of ``schema`` as strings, keeping every row.

    A record is well formed if its quoting is valid and its field count matches the schema. All fields of a
    malformed record are null, since they may be misaligned.
    """
    well_formed = col("n_fields").eqNullSafe(len(schema))
    return with_fields(df, record_col, schema.names).select(
        *(name for name in df.columns if name != record_col),
        well_formed.alias("well_formed"),
        *(when(well_formed, col(name)).alias(name) for name in schema.names),
    )


def decode_well_formed(
    df: DataFrame, schema: StructType, record_col: str = "payload"
) -> DataFrame:
    """Replace ``record_col`` with the fields of ``schema`` as strings, dropping malformed records."""
    return (
        with_fields(df, record_col, schema.names)
        .filter(col("n_fields") == len(schema))
        .drop("n_fields", record_col)
    )


def malformed_record_reason(schema: StructType, record_col: str = "payload") -> Column:
    """Return the reason a record parsed by ``with_fields`` is malformed, or null if it is well formed."""
    n_fields = col("n_fields")
    return (
        when(coalesce(record_col, lit("")) == "", "blank")
        .when(n_fields.isNull(), "broken_quoting")
        .when(n_fields > len(schema), "too_many_fields")
        .when(n_fields < len(schema), "too_few_fields")
    )


def _split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Most records contain no quotes and skip the regex."""
    with_quotes = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_VALID_QUOTING_PATTERN), with_quotes
    )


def _unquote_field(field: str) -> Column:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(
        f"""if({field} IN ('', '""'), NULL, if(startswith({field}, '"'), {unquoted}, {field}))"""
    )


def _quote_field(value: Column, special_chars: str) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(value, quote, lit('""')), quote)
    return (
        when(value.isNull(), "")
        .when(reduce(or_, map(value.contains, special_chars)), quoted)
        .otherwise(value)
    )
