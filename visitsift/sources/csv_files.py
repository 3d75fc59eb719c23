"""Read and write headerless CSV files of visits and results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StringType, StructField, StructType

from visitsift.functions import records

_UNPARSED = "_unparsed"


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder, using the same CSV encoding as message payloads."""
    # Quote byte order marks, because readers strip an unquoted one at the start of a file.
    df.select(records.encode(df.schema, also_quote="\ufeff")).write.text(folder)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, or a folder recursively, allowing line breaks in quoted values.

    Multiline CSV files are not splittable. This is fine for ``write_csv`` output, which has one file per task.
    """
    # If unset, charToEscapeQuoteEscaping is NUL, so a NUL before a quote would be dropped.
    quote_options = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
    options = quote_options | {
        "multiLine": True,
        "lineSep": "\n",
        "columnNameOfCorruptRecord": _UNPARSED,
    }
    return spark.read.schema(schema).csv(path, recursiveFileLookup=True, **options)


def read_payloads(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read each CSV record as a message ``payload``. Records that do not match the schema pass through unchanged.

    Unless ``multiline`` is set, every non-blank line is a record, and a file of any size is read in parallel.
    """
    if multiline:
        df = read_csv(
            spark, path, StructType([*schema, StructField(_UNPARSED, StringType())])
        )
    else:
        lines = spark.read.text(path, recursiveFileLookup=True).filter(
            col("value") != ""
        )
        corrupt_record = when(
            records.malformed_record_reason(schema, "value").isNotNull(), col("value")
        )
        df = records.with_fields(lines, "value", schema.names).withColumn(
            _UNPARSED, corrupt_record
        )
    return df.select(coalesce(_UNPARSED, records.encode(schema)).alias("payload"))
