"""Test the physical plan properties that determine query scalability."""

import re

import pytest

from tests.support import get_physical_plan
from visitsift import schemas
from visitsift.plans import evaluation, preparation, replies, scoring
from visitsift.sources import tables


@pytest.mark.parametrize(
    "query",
    [scoring.score_batch, scoring.score_sql_function, preparation.parse_features],
)
def test_row_wise_queries_prune_columns_and_avoid_shuffles(spark, small_tables, query):
    plan = get_physical_plan(query(spark, small_tables))
    assert "ReadSchema: struct<uuid:string,features:string>" in plan
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "query",
    [
        scoring.softmax_log_loss,
        scoring.flagged_reach_approx,
        scoring.evaluate_model_versions,
        scoring.version_disagreement,
    ],
)
def test_each_visit_is_read_and_scored_once(spark, small_tables, query):
    plan = get_physical_plan(query(spark, small_tables))
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)


def test_features_are_parsed_once_with_codegen_and_predicate_pushdown(
    spark, small_tables
):
    plan = get_physical_plan(preparation.split_by_uuid(spark, small_tables))
    assert plan.count("split(") == 1
    assert "PushedFilters: [In(label, [0,1])]" in plan
    assert all(
        "*(1)" in line for line in plan.strip().splitlines() if "FileScan" not in line
    )


def test_non_score_filters_are_pushed_down_past_scoring_udf(spark, small_tables):
    plan = get_physical_plan(scoring.top_flagged_users(spark, small_tables))
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query",
    [
        evaluation.average_precision,
        evaluation.average_precision_by_item,
        evaluation.roc_auc_exact,
        evaluation.best_threshold,
        evaluation.precision_recall_curve,
        evaluation.per_class_report,
    ],
)
def test_exact_ranking_scans_once_and_sorts_scores_only_within_ranges(
    spark, small_tables, query
):
    plan = get_physical_plan(query(spark, small_tables))
    assert plan.count("FileScan") == 1
    score_sort_keys = re.findall(r"Sort \[(.*score#.*)\]", plan)
    assert score_sort_keys
    assert all("_range#" in keys for keys in score_sort_keys)


@pytest.mark.parametrize(
    "query",
    [
        replies.reconcile_results,
        evaluation.threshold_sweep,
        evaluation.confusion_counts,
    ],
)
def test_counts_use_partial_aggregation_and_one_shuffle(spark, small_tables, query):
    plan = get_physical_plan(query(spark, small_tables))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert "Join" not in plan


def test_repartitions_only_inputs_with_too_few_files(spark, large_tables, folder):
    single_file_df = tables.read_table(
        spark, large_tables, "predict_visits", spread=True
    )
    single_file_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{folder}/visits"
    )
    multi_file_df = tables.read_parquet(
        spark, f"{folder}/visits", schemas.VISIT, spread=True
    )
    assert "Exchange" not in get_physical_plan(multi_file_df)
    assert ("Exchange" in get_physical_plan(single_file_df)) == (
        spark.sparkContext.defaultParallelism > 3
    )
