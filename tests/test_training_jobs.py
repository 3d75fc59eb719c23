"""End-to-end tests for the training queries: output rows and model quality on held-out data."""

from collections import Counter
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    column,
    exact_average_precision,
    exact_roc_auc,
    collect_rows,
    run_sql,
)
from visitsift.ml import cross_validation, shards
from visitsift.ml.recipes import SHALLOW
from visitsift.operators import examples, splits
from visitsift.plans import preparation, serving, shared_sql, training
from visitsift.sources.tables import read_table, table_path

DEFAULTED_LINES_SQL = f"""SELECT coalesce(uuid, '-1') AS uuid, coalesce(label, 0) AS label
    FROM {shared_sql.parsed(shared_sql.LINES)}
    WHERE well_formed AND (features IS NULL OR vector IS NOT NULL) AND (label_text IS NULL OR label IN (0, 1))"""


def compute_auc_on_labeled_visits(spark, model, data_dir: str) -> float:
    scored_df = model.score_readable(
        examples.filter_valid_labels(read_table(spark, data_dir, "labeled_visits"))
    )
    rows = collect_rows(scored_df.select("label", "score"))
    return exact_roc_auc(column(rows, "label"), column(rows, "score"))


@pytest.mark.parametrize("query", [training.train_deep, training.train_compact])
def test_softmax_jobs_score_every_valid_line_after_filling_defaults(
    spark, odd_tables, query
):
    rows = collect_rows(query(spark, odd_tables))
    assert len({row["score"] for row in rows if row["uuid"] == "hot"}) == 1
    for row in rows:
        score = row.pop("score")
        prediction = row.pop("pred_label")
        assert 0 <= score <= 1
        assert prediction == int(score > 0.5)
    assert_same_rows(rows, run_sql(DEFAULTED_LINES_SQL, odd_tables))


def test_train_shallow_splits_and_scores_every_strict_line(spark, odd_tables):
    rows = collect_rows(training.train_shallow(spark, odd_tables))
    assert Counter(row.pop("split") for row in rows) == splits.split_sizes(len(rows))
    assert all(0 <= row.pop("score") <= 1 for row in rows)
    assert_same_rows(
        rows, run_sql(f"SELECT uuid, label FROM {shared_sql.STRICT_LINES}", odd_tables)
    )


def test_holdout_report_evaluates_shallow_model_on_test_split(spark, odd_tables):
    test_rows = collect_rows(
        training.train_shallow(spark, odd_tables).filter("split = 'test'")
    )
    labels = column(test_rows, "label")
    scores = column(test_rows, "score")
    report = (
        training.holdout_report(spark, odd_tables)
        .filter("class_id = 1 AND threshold = 0.5")
        .first()
    )
    assert (report.total, report.positives) == (len(test_rows), labels.sum())
    assert report.average_precision == pytest.approx(
        exact_average_precision(labels, scores)
    )
    assert report.recall == pytest.approx((scores[labels == 1] > 0.5).mean())


def test_train_then_score_replies_to_every_message(spark, odd_tables):
    rows = collect_rows(serving.train_then_score(spark, odd_tables))
    for row in rows:
        score, data = row.pop("score"), row.pop("data")
        assert data == (None if score is None else str(int(score > 0.5)))
        row["scored"] = score is not None
    sql = f"SELECT uuid, vector IS NOT NULL AS scored FROM {shared_sql.parsed(shared_sql.ALL_VISIT_MESSAGES)}"
    assert_same_rows(rows, run_sql(sql, odd_tables))


def test_train_then_score_meets_auc_threshold_on_unseen_visits(
    spark, large_tables, folder
):
    lines_df = read_table(spark, large_tables, "train_lines").selectExpr(
        "*", "explode(sequence(0, 8)) AS copy"
    )
    lines_df.selectExpr("9 * line_id + copy AS line_id", "line").write.parquet(
        table_path(folder, "train_lines")
    )
    read_table(spark, large_tables, "visit_messages").write.parquet(
        table_path(folder, "visit_messages")
    )
    assert (
        9 * len(run_sql(f"SELECT line_id FROM {shared_sql.STRICT_LINES}", large_tables))
        >= 150_000
    )
    labels_df = examples.filter_valid_labels(
        read_table(spark, large_tables, "labeled_visits")
    ).select("uuid", "label")
    rows = collect_rows(
        serving.train_then_score(spark, folder).dropna().join(labels_df, "uuid")
    )
    assert exact_roc_auc(column(rows, "label"), column(rows, "score")) > 0.75


def test_warm_start_reduces_loss_and_increments_version_id(spark, small_tables):
    rows = collect_rows(training.train_from_version(spark, small_tables))
    train, test = (
        [row for row in rows if row["split"] == split] for split in ("train", "test")
    )
    is_negative = 1 - column(train, "label")
    loss_before, loss_after = (
        -np.log(abs(is_negative - column(train, name)))
        for name in ("start_score", "score")
    )
    assert loss_after.mean() < loss_before.mean()
    assert exact_roc_auc(column(test, "label"), column(test, "score")) > 0.8
    assert Counter(row.pop("split") for row in rows) == splits.split_sizes(len(rows))
    assert all(0 <= row.pop("score") <= 1 for row in rows)
    sql = f"""SELECT line_id, uuid, label, (SELECT max(version_id) + 1 FROM model_versions) AS version_id,
        score AS start_score FROM {shared_sql.scored(shared_sql.STRICT_LINES, "spam_shallow")}"""
    assert_same_rows(rows, run_sql(sql, small_tables))


def test_cross_validation_scores_every_example_and_groups_folds_by_user(
    spark, odd_tables, caplog
):
    with caplog.at_level("INFO", "visitsift"):
        rows = collect_rows(training.cross_validate_by_user(spark, odd_tables))
    folds = {(row["user_id"], row.pop("fold")) for row in rows}
    assert len(folds) == len(dict(folds))
    assert (
        sum("average_precision=" in line for line in caplog.messages)
        == len(set(dict(folds).values()))
        == 5
    )
    assert all(0 <= row.pop("score") <= 1 for row in rows)
    assert_same_rows(
        rows,
        run_sql(f"SELECT uuid, user_id, label FROM {shared_sql.EXAMPLES}", odd_tables),
    )


def test_held_out_fold_does_not_leak_into_training(spark):
    config = replace(SHALLOW, learning_rate=1.0)
    visits_df = spark.range(40).selectExpr(
        "string(id) AS user_id", "array_repeat(0D, 75) AS features", "0 AS label"
    )
    folds_df = cross_validation.held_out_scores(visits_df, config, n_folds=2).select(
        "user_id", "fold"
    )
    # With spam in only one fold, a model trained on just the other fold misclassifies every row.
    visits_df = visits_df.join(folds_df, "user_id").selectExpr(
        "user_id", "features", "fold - 1 AS label"
    )
    rows = cross_validation.held_out_scores(visits_df, config, n_folds=2).collect()
    assert all(abs(row.score - row.label) > 0.9 for row in rows)
    assert (
        cross_validation.held_out_scores(visits_df.filter("user_id = '0'"), config)
        .first()
        .score
        is None
    )


def test_step_report_covers_both_classes_of_last_batch(spark, odd_tables):
    n_lines = len(run_sql(DEFAULTED_LINES_SQL, odd_tables))
    rows = collect_rows(training.training_step_report(spark, odd_tables))
    assert {row["step"] for row in rows} == {-(-100 * n_lines // 2048)}
    assert [(row["class_id"], row["threshold"]) for row in rows] == [
        (c, t / 10) for c in (0, 1) for t in range(5, 10)
    ]
    assert rows[0]["positives"] == rows[-1]["negatives"]


def test_training_loss_decreases_every_epoch(spark, large_tables):
    (count_row,) = run_sql(
        f"SELECT count(*) AS n FROM {shared_sql.EXAMPLES}", large_tables
    )
    rows = collect_rows(training.training_history(spark, large_tables))
    assert [(row["epoch"], row["split"]) for row in rows] == [
        (e, s) for e in (1, 2, 3) for s in ("train", "validation")
    ]
    for row in rows:
        assert row["n_rows"] == row["tp"] + row["fp"] + row["tn"] + row["fn"]
        assert row["n_rows"] == splits.split_sizes(count_row["n"])[row["split"]]
    assert (np.diff(column(rows[::2], "loss")) < 0).all()


def test_splits_and_history_are_independent_of_input_partitioning(
    spark, odd_tables, folder
):
    read_table(spark, odd_tables, "labeled_visits").repartition(2).write.parquet(
        table_path(folder, "labeled_visits")
    )
    for query in (preparation.train_val_test_split, training.training_history):
        assert_same_rows(
            collect_rows(query(spark, folder)), collect_rows(query(spark, odd_tables))
        )


@pytest.mark.parametrize("tables", ["large_tables", "odd_tables"])
def test_early_stopping_restores_best_epoch(spark, request, tables):
    rows = collect_rows(
        training.early_stopping(spark, request.getfixturevalue(tables)).orderBy("epoch")
    )
    assert column(rows, "epoch").tolist() == list(range(1, 101))
    pr_aucs = [row["val_pr_auc"] for row in rows if row["val_pr_auc"] is not None]
    (best,) = [row for row in rows if row["is_best"]]
    assert [row for row in rows if row["restored_pr_auc"] is not None] == [best]
    assert best["epoch"] == np.argmax(pr_aucs) + 1
    assert len(pr_aucs) == min(best["epoch"] + 10, 100)
    assert best["restored_pr_auc"] == best["val_pr_auc"] >= 0.6


def test_resumed_run_matches_uninterrupted_losses_and_shards_once(spark, odd_tables):
    with mock.patch.object(shards, "dealt", wraps=shards.dealt) as sharding_spy:
        rows = collect_rows(
            training.resume_training(spark, odd_tables).orderBy("epoch")
        )
    assert sharding_spy.call_count == 1
    history = collect_rows(
        training.training_history(spark, odd_tables).filter("split = 'validation'")
    )
    assert column(rows, "resumed_loss") == pytest.approx(
        column(history, "loss"), rel=1e-12
    )
    assert column(rows, "after_restart").tolist() == [False, True, True]
    assert column(rows, "resumed_loss") == pytest.approx(
        column(rows, "unbroken_loss"), rel=1e-12
    )
    assert len(set(column(rows, "unbroken_loss"))) == 3
