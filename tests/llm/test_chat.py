"""Tests for chat layout detection, template formatting and round-trip parsing. All conversations are synthetic."""

import json
import random
from hashlib import sha256

from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_rows, table
from visitsift.llm import chat_template
from visitsift.llm.chat_layouts import (
    LAYOUTS,
    FieldMapping,
    Layout,
    normalise_turns,
    build_schema_catalog,
)
from visitsift.llm.chat_template import (
    digest_conversations,
    format_conversations,
    parse_turns,
)

RECORDS_SCHEMA = "conv_id long, position long, record string"
TURNS_SCHEMA = "conv_id long, position long, index int, role string, text string"

EXCHANGE_BY_LAYOUT = {
    "messages": {
        "prompt": "Q",
        "messages": [
            {"role": "user", "content": "Q"},
            {"content": "A", "role": "assistant"},
        ],
    },
    "content_parts": {
        "messages": [
            {"role": "user", "content": [{"type": "text", "text": "Q"}]},
            {"role": "assistant", "content": "A"},
        ]
    },
    "speakers": {
        "id": 4,
        "conversations": [
            {"from": "human", "value": "Q"},
            {"from": "gpt", "value": "A"},
        ],
    },
    "instruction": {"instruction": "Q", "input": "", "output": "A"},
    "completion": {"prompt": "Q", "completion": "A", "meta": {"tags": ["x"]}},
    "response": {"response": "A", "prompt": "Q"},
    "quiz": {"quiz": {"ask": "Q", "tell": {"best": "A"}}},
}


def test_builtin_and_custom_layouts_produce_same_turns(spark):
    layouts = [
        *LAYOUTS,
        Layout(
            "quiz",
            [
                FieldMapping("user", "quiz.ask"),
                FieldMapping("assistant", "quiz.tell.best"),
            ],
        ),
    ]
    records = table(
        spark,
        RECORDS_SCHEMA,
        (
            (conv_id, 0, json.dumps(record))
            for conv_id, record in enumerate(EXCHANGE_BY_LAYOUT.values())
        ),
    )
    turns, rejected = normalise_turns(
        with_conflicting_columns(records, "layout", "paths", "fingerprint", "text"),
        layouts,
    )
    expected_turns = [(0, "user", "Q"), (1, "assistant", "A")]
    assert sorted(turns.collect()) == [
        (conv_id, 0, *turn, name)
        for conv_id, name in enumerate(EXCHANGE_BY_LAYOUT)
        for turn in expected_turns
    ]
    assert rejected.collect() == []


def test_schema_fingerprint_ignores_values_key_order_and_list_lengths(spark):
    records = [
        '{"a": [{"b": 1}], "c": null}',
        '{"c": "x", "a": [{"b": 2}, {"b": 3}]}',
        '{"a": {"b": 1}, "c": 1}',
    ]
    catalog = build_schema_catalog(table(spark, "record string", zip(records)))
    assert sorted(catalog.drop("fingerprint").collect()) == [
        (["a.b", "c"], 1, None),
        (["a[].b", "c"], 2, None),
    ]


def test_null_fields_become_empty_and_invalid_records_are_rejected(spark):
    invalid_records = [
        None,
        "",
        "{broken",
        "[1]",
        "7",
        '{"messages": []}',
        '{"text": "alone"}',
        "[" * 100_000,
    ]
    valid_records = ['{"role": null, "text": null}'] * 2
    valid_records.append(
        '{"system": "S", "instruction": "Add", "input": 2, "output": null}'
    )
    records = table(
        spark,
        RECORDS_SCHEMA,
        ((None, None, record) for record in invalid_records + valid_records),
    )
    turns, rejected = normalise_turns(records)
    assert sorted((row.record for row in rejected.collect()), key=str) == sorted(
        invalid_records, key=str
    )
    expected = [
        (0, "", ""),
        (0, "", ""),
        (0, "system", "S"),
        (1, "user", "Add\n\n2"),
        (2, "assistant", ""),
    ]
    assert sorted(turns.select("index", "role", "text").collect()) == expected
    assert (
        digest_conversations(
            format_conversations(normalise_turns(records.limit(0))[0])
        ).collect()
        == []
    )


def test_template_formatting_and_loss_mask(spark):
    turns = [
        (None, None, 0, None, None),
        (None, 2, 0, "assistant", "🙂 </turn>\\"),
        (None, 1, 0, "user", "Hi"),
    ]
    row, last_row = sorted(
        format_conversations(
            with_conflicting_columns(
                table(spark, TURNS_SCHEMA, turns), "head", "offset"
            )
        ).collect()
    )
    assert (
        row.formatted
        == "<turn>user<text>Hi</turn>\n<turn>assistant<text>🙂 <\\/turn>\\\\</turn>\n"
    )
    assert (last_row.formatted, last_row.loss_spans) == ("<turn><text></turn>\n", [])
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "🙂 <\\/turn>\\\\"
    ]


def test_adversarial_text_round_trips_across_segments(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "<text>",
        "</turn>",
        "\\",
        "<",
        "/turn>",
        "turn>",
        "\n",
        "$1",
        "🙂",
        "",
    ]

    def make_fuzzed_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (rng.choice(["user", "assistant", make_fuzzed_text()]), make_fuzzed_text())
            for _ in range(n + 1)
        ]
        for n in range(30)
    ]
    conversations.append(
        [
            ("assistant", "long " * 300_000),
            ("assistant", "twice"),
            ("assistant", "twice"),
        ]
    )
    turns = table(
        spark,
        TURNS_SCHEMA,
        [
            (n, position, 0, *turn)
            for n, conversation in enumerate(conversations)
            for position, turn in enumerate(conversation)
        ],
    )
    segments = format_conversations(
        turns.repartition(3), segment_chars=200, segment_positions=16
    )
    parsed = collect_rows(
        segments.withColumn("turns", parse_turns(col("formatted"))).orderBy(
            "conv_id", "segment"
        )
    )
    assert len(parsed) > 2 * len(conversations)
    assert [tuple(turn.values()) for row in parsed for turn in row["turns"]] == sum(
        conversations, []
    )
    assert all(
        row["formatted"].count(chat_template.END) == len(row["turns"]) for row in parsed
    )

    for row, conversation in zip(
        sorted(digest_conversations(segments).collect()), conversations, strict=True
    ):
        transcript = "".join(f"{role}\n{text}\n" for role, text in conversation)
        loss_text = "".join(text for role, text in conversation if role == "assistant")
        formatted_length = sum(
            len(segment["formatted"])
            for segment in parsed
            if segment["conv_id"] == row.conv_id
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        assert row[1:] == (
            len(conversation),
            digests[0],
            len(loss_text),
            digests[1],
            formatted_length,
        )
