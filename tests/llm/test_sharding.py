import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    with_conflicting_columns,
)
from tests.support import collect_rows, table
from visitsift.llm import queries
from visitsift.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES = {"hot": 1500, "middle": 700, None: 280, "small": 23}


def assert_balanced_contiguous_shards(rows: list[dict], n_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


@pytest.fixture(scope="module")
def docs(spark):
    return table(
        spark,
        SCHEMA,
        (
            (n, f"text {n % 5}", source)
            for n, source in enumerate(Counter(SOURCE_SIZES).elements())
        ),
    )


@pytest.fixture(scope="module")
def assigned(docs):
    return assign_shards(docs, 7)


def test_shards_and_their_prefixes_preserve_source_distribution(assigned):
    rows = collect_rows(assigned)
    assert_balanced_contiguous_shards(rows, 7)
    for shard in range(7):
        for prefix_length in (50, 400):
            source_counts = Counter(
                row["source"]
                for row in rows
                if row["shard"] == shard and row["slot"] < prefix_length
            )
            assert all(
                abs(source_counts[source] - size * source_counts.total() / len(rows))
                < 2.5
                for source, size in SOURCE_SIZES.items()
            )


def test_assignment_depends_on_seed_but_not_partitioning(docs, assigned):
    rows = collect_sorted_by_id(assigned)
    assert collect_sorted_by_id(assign_shards(docs.repartition(5), 7)) == rows
    assert (
        sum(
            a["shard"] == b["shard"]
            for a, b in zip(rows, collect_sorted_by_id(assign_shards(docs, 7, seed=1)))
        )
        < len(rows) / 5
    )
    assert len({row["shard"] for row in rows[:50]}) == 7


def test_shard_files_are_sorted_by_slot(assigned, folder):
    write_shards(assigned, f"{folder}/out")
    files = sorted(Path(folder, "out", "shard=3").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(assigned.filter("shard = 3").count()))


def test_duplicate_and_null_rows_each_get_a_slot(spark):
    input_rows = (
        [(1, "a", "x")] * 3
        + [(None, None, None)] * 2
        + [(1, "b", "x"), (2, None, "y"), (2, "y", None)]
    )
    rows = collect_rows(
        assign_shards(
            with_conflicting_columns(
                table(spark, SCHEMA, input_rows), "key", "shard", "rows", "place"
            ),
            11,
        )
    )
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in rows
    ) == Counter(input_rows)
    assert {(row["key"], row["rows"], row["place"]) for row in rows} == {
        ("theirs",) * 3
    }
    assert_balanced_contiguous_shards(rows, 11)
    assert assign_shards(table(spark, SCHEMA, []), 3).collect() == []


def test_shard_query_reports_text_size_and_checksum(spark, folder):
    texts = [*EDGE_CASE_TEXTS * 5, "long " * 300_000]
    docs = table(spark, SCHEMA, ((n, text, "only") for n, text in enumerate(texts)))
    docs.write.parquet(f"{folder}/documents.parquet")
    rows = collect_sorted_by_id(queries.compute_shard_assignments(spark, folder))
    encoded_texts = [(text or "").encode() for text in texts]
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(encoded) + 8, zlib.crc32(encoded)) for encoded in encoded_texts
    ]
    assert_balanced_contiguous_shards(rows, 24)
