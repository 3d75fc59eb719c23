"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

Each turn is rendered as ``<turn>role<text>text</turn>`` followed by a newline. In roles and texts, backslashes are
doubled and control strings are escaped with a backslash after the ``<``. The content therefore never contains a control
string, and the escaping is reversible.
"""

import hashlib
import sys
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitsift.functions.columns import floor_divide
from visitsift.llm.chat_layouts import ASSISTANT
from visitsift.llm.frames import SLICE_BYTES, Batches, slice_batches

TURN, TEXT, END = "<turn>", "<text>", "</turn>"

_CONTROL_START_PATTERN = (
    "<(?=" + "|".join(control[1:] for control in (TURN, TEXT, END)) + ")"
)
_DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns: DataFrame, segment_chars: int = 1 << 20, segment_positions: int = 4096
) -> DataFrame:
    """Render the turns from ``normalise_turns`` as ``(conv_id, segment, formatted, loss_spans)``.

    ``loss_spans`` holds the zero-based, end-exclusive code point ranges of the assistant's text.
    Each conversation is one row unless it exceeds ``segment_chars`` or crosses a multiple of ``segment_positions``. It
    is then split at turn boundaries into rows ordered by ``segment``, so it need not fit in memory or in a single task.

    Null ids form one conversation, null positions go in a final segment, ties are ordered by role and text, and null
    roles and texts become empty strings. Other columns are ignored.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    escaped_turns = turns.select(
        "conv_id",
        "position",
        "index",
        coalesce(
            floor_divide(col("position"), segment_positions), lit(sys.maxsize)
        ).alias("stretch"),
        concat(lit(TURN), escape(role), lit(TEXT)).alias("head"),
        escape(text).alias("body"),
        role.alias("role"),
    )
    turn_suffix = f"{END}\n"
    turn_window = Window.partitionBy("conv_id", "stretch").orderBy(
        "position", "index", "role", "body"
    )
    turn_length = length("head") + length("body") + len(turn_suffix)
    offset = (
        F.sum(turn_length).over(
            turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - turn_length
    )
    segments = (
        escaped_turns.withColumn("offset", offset)
        .groupBy(
            "conv_id", "stretch", floor(col("offset") / segment_chars).alias("piece")
        )
        .agg(
            sort_array(collect_list(struct("offset", "head", "body", "role"))).alias(
                "turns"
            )
        )
    )

    def to_loss_span(turn: Column) -> Column:
        start = turn.offset - col("turns")[0].offset + length(turn.head)
        return struct(
            start.cast("int").alias("start"),
            (start + length(turn.body)).cast("int").alias("end"),
        )

    rendered = transform(
        "turns", lambda turn: concat(turn.head, turn.body, lit(turn_suffix))
    )
    loss_spans = transform(
        F.filter("turns", lambda turn: turn.role == ASSISTANT), to_loss_span
    )
    segment = struct("stretch", "piece").alias("segment")
    formatted = array_join(rendered, "").alias("formatted")
    return segments.select(
        "conv_id", segment, formatted, loss_spans.alias("loss_spans")
    )


def escape(text: Column) -> Column:
    return regexp_replace(
        replace(text, lit("\\"), lit("\\\\")), _CONTROL_START_PATTERN, r"<\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of unescaped ``(role, text)`` turns."""

    def parse_turn(rendered: Column) -> Column:
        role, text = (
            substring_index(substr(rendered, lit(len(TURN) + 1)), TEXT, side)
            for side in (1, -1)
        )
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, f"{END}\n"), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by the loss mask."""
    span_texts = transform(
        loss_spans,
        lambda span: substring(formatted, span.start + 1, span.end - span.start),
    )
    return unescape(array_join(span_texts, ""))


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Compute counts and checksums per conversation, to compare formatted output with its source or another run.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the text in the loss spans. The segments of a conversation are hashed incrementally, in order.
    """
    turns = parse_turns(col("formatted"))
    contents = segments.select(
        array_join(
            transform(
                turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
            ),
            "",
        ),
        extract_loss_text(col("formatted"), col("loss_spans")),
        size(turns),
        length("formatted"),
        "conv_id",
        "segment",
    ).toDF("transcript", "loss", "n_turns", "n_chars", "conv_id", "segment")
    schema = StructType(
        [contents.schema["conv_id"], *StructType.fromDDL(_DIGESTS_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in slice_batches(batches, 0, SLICE_BYTES)
            for row in batch.to_pylist()
        )
        digests = (
            (conv_id, *_digest(conv_segments))
            for conv_id, conv_segments in groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, 10_000):
            yield pa.record_batch(
                list(map(list, zip(*digest_batch))), schema=arrow_schema
            )

    return (
        contents.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(digest_partition, schema)
    )


def _digest(segments: Iterator[dict]) -> tuple[int, str, int, str, int]:
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = 0
    for segment in segments:
        transcript_hash.update(segment["transcript"].encode())
        loss_hash.update(segment["loss"].encode())
        n_turns += segment["n_turns"]
        loss_chars += len(segment["loss"])
        n_chars += segment["n_chars"]
    return (
        n_turns,
        transcript_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
    )
