import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    collect_sorted_by_id,
    labelled,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table
from visitsift.llm import bpe, queries

ITEM = generate_text(900, 30)
PASSAGE = generate_text(901, 56)


@pytest.fixture
def run(spark, folder):
    def run_pipeline(rows):
        docs = labelled(spark, rows).withColumn("n_chars", length("text").cast("long"))
        docs = with_conflicting_columns(
            docs.union(docs.filter("doc_id = 3")),
            "score",
            "rejected",
            "key",
            "removed",
            "leaks",
            "ids",
        )
        docs.write.parquet(f"{folder}/documents.parquet")
        benchmark = table(spark, "item_id long, text string", [(1, ITEM), (None, None)])
        benchmark.write.parquet(f"{folder}/benchmark.parquet")
        return corpus_pipeline.run(spark, folder)

    return run_pipeline


def test_pipeline_applies_every_stage_and_preserves_columns(run, monkeypatch):
    clean_texts = [generate_text(seed, 96) for seed in range(30)] + [
        f"{generate_text(30, 48)} {PASSAGE}",
        generate_text(31, 30_000),
        "the end",
    ]
    rejected_texts = [
        None,
        "",
        "1234 5678",
        "Αυτή η γλώσσα λείπει εντελώς από τα δείγματα μας",
    ]
    unique_prefix = generate_text(40, 48)
    concatenated_duplicates = f"{clean_texts[1]} {clean_texts[2]}"
    dirty_texts = [
        clean_texts[0].upper(),
        f"{unique_prefix} {PASSAGE}",
        concatenated_duplicates,
        f"{generate_text(41, 45)} {ITEM} {generate_text(42, 20)}",
    ]
    stage_inputs = []

    def capture_inputs(stage):
        return lambda spark, docs, folder: stage_inputs.append(
            collect_sorted_by_id(docs)
        ) or stage(spark, docs, folder)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result = run(
        [
            *((text, "northern") for text in clean_texts + dirty_texts),
            *((text, None) for text in rejected_texts),
        ]
    )

    ids_by_stage = [[row["doc_id"] for row in rows] for rows in stage_inputs]
    assert ids_by_stage[1] == sorted([*range(37), 3])
    assert ids_by_stage[2:] == [
        [*range(33), 34, 35, 36],
        [*range(33), 34, 36],
        [*range(33), 34],
    ]
    assert stage_inputs[-1][:33] == [
        row for index, row in enumerate(stage_inputs[0][:34]) if index != 3
    ]
    assert stage_inputs[-1][-1]["n_chars"] == len(unique_prefix) + 1

    rows = collect_sorted_by_id(
        bpe.decode(
            result,
            bpe.Vocabulary.load(queries.get_tokenizer_path("byte_bpe_50k.tiktoken")),
        )
    )
    assert [row["decoded"].decode() for row in rows if row["round_trip"]] == [
        *clean_texts,
        f"{unique_prefix} ",
    ]


def test_pipeline_handles_empty_input(run):
    assert run([]).collect() == []


def test_language_filter_keeps_all_texts_with_letters_when_unlabeled(spark):
    filtered_docs = corpus_pipeline.filter_languages(
        spark, labelled(spark, [("text", None), ("42", None), (None, None)]), ""
    )
    assert filtered_docs.collect() == [(0, "text", None)]
