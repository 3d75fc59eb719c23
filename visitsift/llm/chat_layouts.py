"""Normalise chat records with different layouts into canonical turns, choosing the layout by schema fingerprint.

A record is a JSON string. Its fingerprint is a hash of its sorted field paths, such as ``messages[].role``. Each
distinct fingerprint is matched once against the declared layouts, and each layout compiles to native column
expressions. To support another dataset, declare a new ``Layout``.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from visitsift.functions.columns import with_column_evaluated_once
from visitsift.llm import frames

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

_TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FieldMapping:
    """Maps the field at ``path`` to a turn with a fixed role. Any ``appended`` fields follow after a blank line."""

    role: str
    path: str
    appended: Sequence[str] = ()

    def paths(self) -> list[str]:
        return [self.path]

    def turns(self, record: Column) -> Column:
        parts = (
            nullif(_extract_string(record, path), lit(""))
            for path in (self.path, *self.appended)
        )
        return array(struct(lit(self.role), concat_ws("\n\n", *parts)))


@dataclass(frozen=True)
class MessageMapping:
    """Maps each element of the list at ``path``, or the record itself, to a turn. ``roles`` renames source roles."""

    path: str | None
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [
            f"{self.path}[].{name}" if self.path else name
            for name in (self.role, self.text)
        ]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _extract_string(message, self.role)
            role_cases = (
                when(role == source_role, target_role)
                for source_role, target_role in self.roles.items()
            )
            return struct(
                coalesce(*role_cases, role), _extract_string(message, self.text)
            )

        return transform(
            _extract_list(record, self.path) if self.path else array(record), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """The mappings for one record format, in turn order. A mapping whose required fields are missing is skipped."""

    name: str
    parts: Sequence[FieldMapping | MessageMapping]


_SYSTEM_FIELD = FieldMapping(SYSTEM, "system")

# Field and role names commonly used in public chat and instruction datasets.
LAYOUTS = (
    Layout(
        "content_parts",
        [_SYSTEM_FIELD, MessageMapping("messages", "role", "content[].text")],
    ),
    Layout("messages", [_SYSTEM_FIELD, MessageMapping("messages", "role", "content")]),
    Layout(
        "speakers",
        [
            _SYSTEM_FIELD,
            MessageMapping(
                "conversations", "from", "value", {"human": USER, "gpt": ASSISTANT}
            ),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_FIELD,
            FieldMapping(USER, "instruction", ["input"]),
            FieldMapping(ASSISTANT, "output"),
        ],
    ),
    Layout(
        "completion",
        [
            _SYSTEM_FIELD,
            FieldMapping(USER, "prompt"),
            FieldMapping(ASSISTANT, "completion"),
        ],
    ),
    Layout(
        "response",
        [
            _SYSTEM_FIELD,
            FieldMapping(USER, "prompt"),
            FieldMapping(ASSISTANT, "response"),
        ],
    ),
    Layout("single_turn", [MessageMapping(None, "role", "text")]),
)


def with_schema_fingerprints(records: DataFrame) -> DataFrame:
    """Add each ``record``'s sorted leaf ``paths`` and their ``fingerprint``. Null or malformed JSON has no paths."""
    with_paths = frames.add_columns(
        records, ["record"], _extract_leaf_paths, "paths array<string>"
    )
    return with_paths.withColumn("fingerprint", xxhash64("paths"))


def build_schema_catalog(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``(fingerprint, paths, n_records, layout)`` for each distinct schema.

    ``layout`` is the layout that matches the most paths, or null if none matches. Ties go to the first one listed.
    """
    schemas = with_schema_fingerprints(records.select("record")).groupBy(
        "fingerprint", "paths"
    )
    layout_scores = [
        struct(
            reduce(
                add,
                (
                    _has_required_paths(mapping).cast("int") * len(mapping.paths())
                    for mapping in layout.parts
                ),
            ).alias("n_paths"),
            lit(-i).alias("precedence"),
            lit(layout.name).alias("layout"),
        )
        for i, layout in enumerate(layouts)
    ]
    best_match = array_max(array(*layout_scores))
    return schemas.agg(count("*").alias("n_records")).withColumn(
        "layout", when(best_match.n_paths > 0, best_match.layout)
    )


def normalise_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> tuple[DataFrame, DataFrame]:
    """Return the turns ``(conv_id, position, index, role, text, layout)`` and the records that produced no turns.

    ``records`` must have ``conv_id``, ``record`` and ``position``; other columns are ignored. ``position`` orders the
    records within a conversation, and ``index`` orders the turns within a record. Null roles and texts become empty
    strings, null ids and positions are preserved, and duplicate records produce duplicate turns. Null, malformed and
    unrecognised records are returned in the second DataFrame.
    """
    records = records.select("conv_id", "position", "record")
    catalog = frames.materialise(
        build_schema_catalog(records, layouts).select("fingerprint", "layout"),
        "schemas",
    )
    matched = with_schema_fingerprints(records).join(catalog, "fingerprint")

    def extract_turns(layout: Layout) -> Column:
        turn_arrays = (
            when(
                _has_required_paths(mapping),
                mapping.turns(col("parsed")).cast(_TURNS_TYPE),
            )
            for mapping in layout.parts
        )
        return when(
            col("layout") == layout.name, flatten(array_compact(array(*turn_arrays)))
        )

    parsed = with_column_evaluated_once(matched, "parsed", try_parse_json("record"))
    converted = with_column_evaluated_once(
        parsed, "turns", coalesce(*map(extract_turns, layouts))
    )
    exploded = converted.select(
        "conv_id", "position", "layout", posexplode("turns").alias("index", "turn")
    )
    role, text = (
        coalesce(f"turn.{name}", lit("")).alias(name) for name in ("role", "text")
    )
    rejected = converted.filter(zeroifnull(array_size("turns")) == 0).select(
        *records.columns, "fingerprint"
    )
    return (
        exploded.select("conv_id", "position", "index", role, text, "layout"),
        rejected,
    )


def _has_required_paths(mapping: FieldMapping | MessageMapping) -> Column:
    return size(array_except(lit(mapping.paths()), "paths")) == 0


def _extract_list(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _extract_string(value: Column, path: str) -> Column:
    """Extract the string at ``path``, concatenating across lists. A plain string is accepted in place of a list."""
    outer_path, list_separator, inner_path = path.partition("[].")
    plain_text = try_variant_get(value, f"$.{outer_path}", "string")
    if not list_separator:
        return plain_text
    parts = transform(
        _extract_list(value, outer_path),
        lambda element: _extract_string(element, inner_path),
    )
    return coalesce(array_join(parts, ""), plain_text)


def _extract_leaf_paths(records: pa.Array) -> frames.Arrays:
    def extract_paths(record: str | None) -> list[str]:
        try:
            stack = [("", json.loads(record or "null"))]
        except (ValueError, RecursionError):
            return []
        leaf_paths = set()
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict) and value:
                stack += (
                    (f"{path}.{name}" if path else name, child)
                    for name, child in value.items()
                )
            elif isinstance(value, list) and value:
                stack += ((f"{path}[]", child) for child in value)
            elif path:
                leaf_paths.add(path.encode(errors="replace").decode())
        return sorted(leaf_paths)

    return [[extract_paths(record) for record in records.to_pylist()]]
