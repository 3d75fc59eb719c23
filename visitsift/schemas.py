"""Explicit schemas for every file, message and table. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

N_FEATURES = 75
CLASSES = (0, 1)

# Sentinel value for a missing id or timestamp.
MISSING_ID = "-1"

_TEXT = StringType()
_VECTOR = ArrayType(DoubleType())


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


VISIT = struct(
    uuid=_TEXT, visit_time=_TEXT, user_id=_TEXT, item_id=_TEXT, features=_TEXT
)
LABELED_VISIT = StructType([*VISIT, StructField("label", IntegerType())])
REPLY = struct(uuid=_TEXT, data=_TEXT)

LINE = struct(line_id=LongType(), line=_TEXT)
DELIVERED_FILE = struct(file_id=LongType(), arrived_at=TimestampNTZType())
DELIVERED_LINE = struct(line_id=LongType(), file_id=LongType())
MESSAGE = struct(message_id=LongType(), sent_at=TimestampNTZType(), payload=_TEXT)
LOGGED_SCORE = struct(
    uuid=_TEXT,
    run_name=_TEXT,
    visit_time=_TEXT,
    item_id=_TEXT,
    label=IntegerType(),
    score=DoubleType(),
)

MODEL_VERSION = struct(
    version_id=LongType(),
    model_name=_TEXT,
    model_path=_TEXT,
    registered_at=TimestampNTZType(),
)
NETWORK = struct(
    feature_mean=_VECTOR,
    feature_scale=_VECTOR,
    layers=ArrayType(struct(weights=ArrayType(_VECTOR), bias=_VECTOR)),
)
MODEL_FILE = StructType([StructField("model_path", _TEXT), *NETWORK])
