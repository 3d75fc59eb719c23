"""Test fine-tuning, refitting and the daily backtest against NumPy reference implementations on the same rows."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import column, collect_rows, run_sql, table
from visitsift.ml import adaptation
from visitsift.ml.recipes import SHALLOW
from visitsift.plans import shared_sql, training
from visitsift.sources.tables import read_table


@pytest.fixture(params=["small_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_stored_model(data_dir: str, model_name: str, version_agg: str = "max") -> dict:
    sql = f"""SELECT * FROM model_files WHERE model_path =
        (SELECT arg_{version_agg}(model_path, version_id) FROM model_versions WHERE model_name = '{model_name}')"""
    (model,) = run_sql(sql, data_dir)
    return model | {
        "arrays": [
            np.array(layer[field])
            for layer in model["layers"]
            for field in ("weights", "bias")
        ]
    }


def load_examples(data_dir: str) -> list[dict]:
    return run_sql(
        f"SELECT vector, label, {shared_sql.valid_date('visit_time')} AS day FROM {shared_sql.EXAMPLES}",
        data_dir,
    )


def compute_hidden_activations(model: dict, examples: list[dict]) -> np.ndarray:
    inputs = np.clip(
        (column(examples, "vector") - model["feature_mean"]) / model["feature_scale"],
        -5,
        5,
    )
    return np.maximum(inputs @ model["arrays"][0] + model["arrays"][1], 0)


def softmax_loss_and_gradients(
    parameters: list[np.ndarray], vectors: np.ndarray, labels: np.ndarray
):
    activations = [vectors]
    for weights, bias in zip(parameters[:-2:2], parameters[1:-2:2], strict=True):
        activations.append(np.maximum(activations[-1] @ weights + bias, 0))
    logits = activations[-1] @ parameters[-2] + parameters[-1]
    log_probabilities = logits - np.logaddexp(logits[:, :1], logits[:, 1:])
    delta = (np.exp(log_probabilities) - np.eye(2)[labels]) / len(labels)
    gradients = []
    for activation, weights in zip(activations[::-1], parameters[-2::-2], strict=True):
        gradients = [activation.T @ delta, delta.sum(axis=0), *gradients]
        delta = delta @ weights.T * (activation > 0)
    return -log_probabilities[np.arange(len(labels)), labels].mean(), gradients


def test_finetuning_matches_full_batch_adam(spark, data_dir):
    examples = load_examples(data_dir)
    parameters = load_stored_model(data_dir, "spam_compact")["arrays"]
    first_moment = [0] * len(parameters)
    second_moment = [0] * len(parameters)
    losses = []
    for step in range(1, 22):
        loss, gradients = softmax_loss_and_gradients(
            parameters, column(examples, "vector"), column(examples, "label")
        )
        losses.append(loss)
        for i, gradient in enumerate(gradients):
            first_moment[i], second_moment[i] = (
                0.9 * first_moment[i] + 0.1 * gradient,
                0.999 * second_moment[i] + 0.001 * gradient**2,
            )
            parameters[i] -= (
                0.0005
                * first_moment[i]
                / (1 - 0.9**step)
                / (np.sqrt(second_moment[i] / (1 - 0.999**step)) + 1e-8)
            )
    expected = [
        (step, len(examples), pytest.approx(loss, rel=1e-9))
        for step, loss in enumerate(losses)
    ]
    assert training.finetune_saved_model(spark, data_dir).collect() == expected


def test_refitted_output_layer_has_zero_gradient(spark, data_dir):
    examples = load_examples(data_dir)
    inputs = np.column_stack(
        [
            np.ones(len(examples)),
            compute_hidden_activations(
                load_stored_model(data_dir, "spam_shallow"), examples
            ),
        ]
    )
    rows = collect_rows(training.refit_output_layer(spark, data_dir))
    assert column(rows, "unit").tolist() == list(range(-1, 16))
    weights = column(rows, "weight")
    residuals = 1 / (1 + np.exp(-inputs @ weights)) - column(examples, "label")
    assert np.abs(inputs.T @ residuals / len(examples) + 0.01 * weights).max() < 1e-11
    assert not weights[~inputs.any(axis=0)].any()


@pytest.mark.parametrize(
    "query",
    [
        training.finetune_saved_model,
        training.refit_output_layer,
        training.daily_retrain_backtest,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).count() == 0


@pytest.mark.parametrize("tables", ["large_tables", "odd_tables"])
def test_daily_retraining_outperforms_frozen_model(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    model = load_stored_model(data_dir, "spam_shallow", "min")
    examples = [row for row in load_examples(data_dir) if row["day"]]
    logits = (
        compute_hidden_activations(model, examples) @ model["arrays"][2]
        + model["arrays"][3]
    ).ravel()
    labels = column(examples, "label")
    days = column(examples, "day")
    losses = np.logaddexp(0, logits) - labels * logits

    rows = collect_rows(training.daily_retrain_backtest(spark, data_dir))
    assert [tuple(row.values())[:4] for row in rows] == [
        (
            day,
            (days == day).sum(),
            labels[days == day].sum(),
            pytest.approx(losses[days == day].mean(), rel=1e-9),
        )
        for day in sorted(set(days))
    ]
    assert rows[0]["retrained_loss"] == rows[0]["frozen_loss"]
    assert column(rows, "n") @ column(rows, "retrained_loss") < column(
        rows, "n"
    ) @ column(rows, "frozen_loss")


def test_daily_backtest_has_no_label_leakage(spark):
    vectors = np.random.default_rng(0).normal(size=(40, 75))
    rows = [(date(2025, 3, day), vector) for day in (3, 1, 2) for vector in vectors]
    visits_df = table(spark, "visit_date date, features array<double>", rows)
    config = replace(SHALLOW, learning_rate=0.1)
    # The first two days contain no spam, so a low loss on the third day would indicate label leakage.
    result_df = adaptation.run_daily_backtest(
        visits_df.withColumn("label", (F.day("visit_date") == 3).cast("int")),
        config.new_network(),
        config,
    )
    _, second_day, third_day = result_df.collect()
    assert second_day.retrained_loss < second_day.frozen_loss / 10
    assert third_day.retrained_loss > third_day.frozen_loss * 5
