"""The labelled training file: headerless CSV of ``uuid, visit_time, user_id, item_id, features, label``.

There are two ways to treat a line with gaps. The *strict* reading, used with the shallow network, drops it. The
*defaulting* reading, used with the deep and compact networks, fills the gaps in. Lines that a reading refuses go to a
quarantine folder as ``(line_id, line, reason)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)

from visitsift import schemas
from visitsift.functions import features, labels, records
from visitsift.functions.columns import with_column_evaluated_once
from visitsift.sources import storage, tables

_ID_FIELDS = ("uuid", "visit_time", "user_id", "item_id")
_ZERO_FEATURES = " ".join(["0"] * schemas.N_FEATURES)
_EXAMPLE_COLUMNS = ("line_id", "uuid", "label")


def read_lines(spark: SparkSession, path: str, *, spread: bool = False) -> DataFrame:
    """Read ``(line_id, line)`` from text files, or from a Parquet table of lines if the path ends in ``.parquet``."""
    if path.rstrip("/").endswith(".parquet"):
        return tables.read_parquet(spark, path, schemas.LINE, spread=spread)
    lines = with_line_ids(spark.read.text(path, recursiveFileLookup=True))
    return tables.repartition_if_needed(lines, path) if spread else lines


def with_line_ids(text_df: DataFrame) -> DataFrame:
    """Assign each row of Spark's text source a unique ``line_id`` that increases within a file."""
    return text_df.select(
        monotonically_increasing_id().alias("line_id"), col("value").alias("line")
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add the six fields, ``n_fields`` and ``label_text``. ``label`` is null unless its text is an integer."""
    parsed_df = records.with_fields(lines, "line", schemas.LABELED_VISIT.names)
    return parsed_df.withColumns(
        {"label_text": col("label"), "label": records.parse_integer(col("label"))}
    )


def scan(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Parse lines into six typed columns, leaving missing fields null. Pad short lines and skip blank ones."""
    malformed_reason = nullif(
        records.malformed_record_reason(schemas.LABELED_VISIT, "line"),
        lit("too_few_fields"),
    )
    return _scan(lines.filter(col("line") != ""), malformed_reason, quarantine_dir)


def scan_with_defaults(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Parse well-formed lines into six typed columns, filling missing fields with defaults."""
    return _with_defaults(
        _scan(
            lines,
            records.malformed_record_reason(schemas.LABELED_VISIT, "line"),
            quarantine_dir,
        )
    )


def parse_strict_examples(lines: DataFrame) -> DataFrame:
    """Return ``(line_id, uuid, label, vector)`` for the lines that are valid in strict mode. Also works on a stream."""
    return (
        _with_vectors(lines)
        .filter(_strict_outcome() == "kept")
        .select(*_EXAMPLE_COLUMNS, "vector")
    )


def admit_strictly(
    lines: DataFrame, folder: str, *, any_label: bool = False, form: str = "features"
) -> DataFrame:
    """Parse the lines once in strict mode, materialize the result in ``folder`` and return the valid examples.

    The output has ``line_id, uuid, label`` and the column named by ``form``: the more compact ``features`` string, or
    ``vector``. Blank and incomplete lines are dropped; invalid ones go to ``folder/quarantine``. With ``any_label``,
    every integer is a valid label.
    """
    validated_df = with_column_evaluated_once(
        _with_vectors(lines), "outcome", _strict_outcome(any_label)
    )
    return _select_valid_examples(
        validated_df.filter(~col("outcome").isin("blank", "incomplete")), form, folder
    )


def admit_with_defaults(lines: DataFrame, folder: str) -> DataFrame:
    """Like ``admit_strictly``, but in lenient mode. Every line that is not returned is quarantined."""
    validated_df = with_column_evaluated_once(
        _with_vectors(lines), "outcome", _outcome_with_defaults()
    )
    return _select_valid_examples(_with_defaults(validated_df), "features", folder)


def audit(lines: DataFrame) -> DataFrame:
    """Count lines by their validation outcome in both parsing modes, with the first line id of each group."""
    return (
        _with_vectors(lines)
        .groupBy(
            _strict_outcome().alias("shallow_outcome"),
            _outcome_with_defaults().alias("deep_outcome"),
        )
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def _with_vectors(lines: DataFrame) -> DataFrame:
    return features.with_vector(decode_lines(lines))


def _strict_outcome(any_label: bool = False) -> Column:
    features_text = col("features")
    label = col("label")
    n_fields = col("n_fields")
    return (
        when(col("line") == "", "blank")
        .when(n_fields.isNull() | (n_fields > len(schemas.LABELED_VISIT)), "malformed")
        .when(~features.is_complete(features_text, col("label_text")), "incomplete")
        .when(
            col("vector").isNull() | features.has_empty_token(features_text),
            "bad_features",
        )
        .when(label.isNotNull() if any_label else labels.is_binary_label(label), "kept")
        .otherwise("bad_label")
    )


def _outcome_with_defaults() -> Column:
    has_features = col("features").isNotNull()
    has_label = col("label_text").isNotNull()
    return (
        when(col("line") == "", "blank")
        .when(~col("n_fields").eqNullSafe(len(schemas.LABELED_VISIT)), "malformed")
        .when(has_features & col("vector").isNull(), "bad_features")
        .when(
            has_label & ~labels.is_binary_label(col("label")).eqNullSafe(True),
            "bad_label",
        )
        .when(has_features & has_label, "kept")
        .otherwise("defaulted")
    )


def _with_defaults(visits: DataFrame) -> DataFrame:
    defaults = dict.fromkeys(_ID_FIELDS, schemas.MISSING_ID) | {
        "features": _ZERO_FEATURES
    }
    return visits.fillna(defaults).withColumn(
        "label", labels.label_or_default(col("label"))
    )


def _scan(lines: DataFrame, malformed_reason: Column, quarantine_dir: str) -> DataFrame:
    bad_label = when(col("label_text").isNotNull() & col("label").isNull(), "bad_label")
    validated_df = decode_lines(lines).withColumn(
        "reason", coalesce(malformed_reason, bad_label)
    )
    return _quarantine_invalid_rows(validated_df, quarantine_dir).select(
        *schemas.LABELED_VISIT.names
    )


def _select_valid_examples(
    validated_df: DataFrame, form: str, folder: str
) -> DataFrame:
    spark = validated_df.sparkSession
    is_valid = col("outcome").isin("kept", "defaulted")
    parsed_df = validated_df.select(
        *_EXAMPLE_COLUMNS,
        when(is_valid, col(form)).alias(form),
        when(~is_valid, col("line")).alias("line"),
        when(~is_valid, col("outcome")).alias("reason"),
    )
    storage.write_once(spark, f"{folder}/lines", parsed_df.write.parquet)
    stored_df = spark.read.schema(parsed_df.schema).parquet(f"{folder}/lines")
    return _quarantine_invalid_rows(stored_df, f"{folder}/quarantine").select(
        *_EXAMPLE_COLUMNS, form
    )


def _quarantine_invalid_rows(validated_df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine the rows with a non-null ``reason`` and return the valid rows."""
    invalid_df = validated_df.filter(col("reason").isNotNull()).select(
        "line_id", "line", "reason"
    )
    storage.write_once(
        validated_df.sparkSession,
        quarantine_dir,
        invalid_df.hint("rebalance").write.parquet,
    )
    return validated_df.filter(col("reason").isNull())
