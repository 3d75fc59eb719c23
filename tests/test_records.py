"""Tests for the CSV codec. The malformed records are synthetic."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.awkward_tables import EDGE_CASE_STRINGS, encode_csv_record
from tests.support import assert_same_rows, collect_rows, table
from visitsift import schemas
from visitsift.functions import records
from visitsift.sources import csv_files


def parse_csv_reference(record: str) -> list[str | None] | None:
    """Parse a CSV record into fields, or return None if its quoting is invalid."""
    fields, state = [""], "start"
    for char in record:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else [field or None for field in fields]


def test_decode_matches_reference_parser_for_all_short_records(spark):
    payloads = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\\\n', repeat=length)
    ]
    decoded_df = records.decode(
        table(spark, "text string, payload string", zip(payloads, payloads)),
        schemas.REPLY,
    )
    for row in collect_rows(decoded_df):
        fields = parse_csv_reference(row["text"])
        well_formed = fields is not None and len(fields) == 2
        assert row["well_formed"] == well_formed
        assert [row["uuid"], row["data"]] == (fields if well_formed else [None, None])


def test_null_record_is_retained_and_marked_malformed(spark):
    decoded_df = records.decode(
        table(spark, "payload string", [(None,)]), schemas.REPLY
    )
    assert collect_rows(decoded_df) == [
        {"well_formed": False, "uuid": None, "data": None}
    ]


def test_record_with_a_million_quotes_does_not_overflow_stack(spark):
    decoded_df = records.decode(
        table(spark, "payload string", [(encode_csv_record(['"x' * 500_000, "1"]),)]),
        schemas.REPLY,
    )
    assert decoded_df.select(F.length("uuid"), "data").first() == (1_000_000, "1")


def test_edge_case_strings_round_trip_through_messages_and_files(spark, folder):
    pairs = list(product([*EDGE_CASE_STRINGS, 'a\0"b', '"\0', "\0\0,"], repeat=2))
    expected = [{"uuid": uuid or None, "data": data or None} for uuid, data in pairs]
    replies_df = table(spark, schemas.REPLY, pairs)

    payloads_df = replies_df.select(records.encode(schemas.REPLY).alias("payload"))
    assert [row["payload"] for row in collect_rows(payloads_df)] == [
        encode_csv_record(pair) for pair in pairs
    ]
    assert_same_rows(
        collect_rows(records.decode_well_formed(payloads_df, schemas.REPLY)), expected
    )

    # Write many files so that each kind of value appears at the start of a file.
    csv_files.write_csv(
        replies_df.repartition(4 * len(EDGE_CASE_STRINGS), "uuid"), f"{folder}/csv"
    )
    assert_same_rows(
        collect_rows(csv_files.read_csv(spark, f"{folder}/csv", schemas.REPLY)),
        expected,
    )


@pytest.mark.parametrize(
    ("line_end", "multiline"), [("\n", False), ("\r\n", False), ("\n", True)]
)
def test_lines_not_matching_schema_pass_through_unchanged(
    spark, folder, line_end, multiline
):
    lines = ['"a",t,u,i,1 2', "short,line", "", "a,b,c,d,e,surplus", ""]
    Path(folder, "visits.csv").write_text(line_end.join(lines), newline="")
    payloads_df = csv_files.read_payloads(
        spark, f"{folder}/visits.csv", schemas.VISIT, multiline=multiline
    )
    assert [row.payload for row in payloads_df.collect()] == [
        "a,t,u,i,1 2",
        "short,line",
        "a,b,c,d,e,surplus",
    ]


def test_parse_integer_accepts_optional_sign_and_up_to_nine_digits(spark):
    expected = {"1": 1, "+01": 1, "-0": 0, "-999999999": -999999999}
    expected |= dict.fromkeys(["1234567890", "1.0", " 1", "1\n", "１", "-", "one"])
    actual_df = table(spark, "text string", zip(expected)).select(
        "text", records.parse_integer(col("text"))
    )
    assert dict(actual_df.collect()) == expected
