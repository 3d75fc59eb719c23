"""Check shuffle counts in physical plans. Text dominates the data volume, so operators must avoid extra shuffles."""

import pytest

from tests.llm.corpus import labelled, generate_text
from visitsift.llm import (
    decontamination,
    language_id,
    quality,
    sentence_spans,
    sharding,
    simhash,
)

OPERATORS = {
    "languages": (
        lambda docs: language_id.identify_languages(
            docs, language_id.fit_language_model(docs)
        ),
        0,
    ),
    "quality": (
        lambda docs: quality.evaluate_quality(
            docs, quality.fit_reference_distributions(docs)
        ),
        0,
    ),
    "leaks": (
        lambda docs: decontamination.find_leaks(
            docs, docs.withColumnRenamed("doc_id", "item_id")
        ),
        0,
    ),
    # A single join needs two shuffles: one for the texts and one for the key table.
    "near duplicates": (simhash.drop_near_duplicates, 2),
    "repeats": (sentence_spans.remove_repeated_spans, 2),
    "shards": (lambda docs: sharding.assign_shards(docs, 2, source="lang"), 2),
}


@pytest.mark.parametrize(("operator", "n_shuffles"), OPERATORS.values(), ids=OPERATORS)
def test_plan_has_expected_shuffle_count_after_fitting(
    spark, folder, operator, n_shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    labelled(spark, [(generate_text(0, 40), "northern")] * 2).coalesce(1).write.parquet(
        f"{folder}/docs"
    )
    plan = (
        operator(session.read.parquet(f"{folder}/docs"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == n_shuffles
