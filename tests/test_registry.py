"""Tests for exporting, registering and loading models."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_same_rows, collect_rows, run_sql
from visitsift.ml import network_files, scoring
from visitsift.ml.model import SpamModel
from visitsift.ml.recipes import COMPACT, DEEP
from visitsift.ml.registry import ModelRegistry, UnknownModelError
from visitsift.plans import scoring as scoring_plans
from visitsift.plans import scoring_sql, serving, serving_sql
from visitsift.sources.tables import read_table


@pytest.mark.parametrize("name", ["spam_shallow", "spam_deep"])
def test_saved_model_is_self_contained_and_scores_identically(
    spark, odd_tables, folder, name
):
    model = SpamModel(
        ModelRegistry(spark, odd_tables).load(name).network,
        threshold=0.8,
        probabilityCol="p",
    )
    model.save(f"{folder}/model")
    metadata = json.loads(Path(folder, "model/metadata/model.json").read_text())
    assert (metadata["input_names"], metadata["output_names"]) == (
        ["features"],
        ["logit", "p", "pred_label"],
    )
    visits_df = read_table(spark, odd_tables, "predict_visits")
    assert collect_rows(
        SpamModel.load(f"{folder}/model").transform(visits_df)
    ) == collect_rows(model.transform(visits_df))


def test_version_ids_increase_across_models_and_paths_are_unique(spark, folder):
    registry = ModelRegistry(spark, f"{folder}/first")
    network = COMPACT.new_network()
    published = [
        registry.publish("a", network),
        registry.publish("b", network),
        registry.republish("a", 1),
    ]
    assert [version.version_id for version in published] == [1, 2, 3]
    assert len({version.model_path for version in published}) == 3
    assert (registry.oldest("a"), registry.newest("a")) == (published[0], published[2])

    registry_copy = registry.copy_to(f"{folder}/second")
    assert registry_copy.republish("b", 2).version_id == 4
    assert registry.versions() == published


def test_concurrent_publishers_get_distinct_ids(spark, folder):
    registry = ModelRegistry(spark, folder)
    with ThreadPoolExecutor(4) as pool:
        published = list(
            pool.map(
                lambda name: registry.publish(name, COMPACT.new_network()), "abcdefgh"
            )
        )
    assert sorted(published) == registry.versions()
    assert [version.version_id for version in registry.versions()] == list(range(1, 9))


def test_failed_export_leaves_no_version_or_files(spark, folder, monkeypatch):
    monkeypatch.setattr(network_files, "write_networks", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        ModelRegistry(spark, folder).publish("a", COMPACT.new_network())
    assert [path for path in Path(folder).rglob("*") if path.is_file()] == []


def test_unknown_models_and_versions_are_named_in_the_error(spark, odd_tables):
    registry = ModelRegistry(spark, odd_tables)
    with pytest.raises(
        UnknownModelError,
        match=r"'spam_deep' has no version 5; its versions are \[41\]",
    ):
        registry.load("spam_deep", 5)
    with pytest.raises(UnknownModelError, match="no model named 'ham'"):
        registry.load("ham")
    with pytest.raises(UnknownModelError, match="within 0 seconds"):
        registry.await_model("ham", 0)


def test_weights_over_size_limit_are_not_sent_to_executors(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(scoring, "MAX_SHIPMENT_BYTES", 1000)
    with pytest.raises(ValueError, match="exceed the limit"):
        SpamModel(DEEP.new_network()).transform(
            read_table(spark, odd_tables, "predict_visits")
        )


@pytest.mark.parametrize(
    ("query", "sql", "limit"),
    [
        (
            scoring_plans.evaluate_model_versions,
            scoring_sql.EVALUATE_MODEL_VERSIONS,
            720_000,
        ),
        (scoring_plans.version_disagreement, scoring_sql.VERSION_DISAGREEMENT, 20_000),
        (
            serving.score_stream_latest_model,
            serving_sql.SCORE_STREAM_LATEST_MODEL,
            20_000,
        ),
    ],
    ids=["evaluation", "disagreement", "stream"],
)
def test_scoring_uses_multiple_passes_when_versions_exceed_size_limit(
    spark, odd_tables, monkeypatch, query, sql, limit
):
    monkeypatch.setattr(scoring, "MAX_SHIPMENT_BYTES", limit)
    assert_same_rows(collect_rows(query(spark, odd_tables)), run_sql(sql, odd_tables))
