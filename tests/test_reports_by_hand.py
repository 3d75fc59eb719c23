"""Tests for reports on small inputs with hand-calculated results. All visits and messages are synthetic."""

from datetime import datetime
from math import exp, log

import numpy as np
import pytest

from tests.support import table
from visitsift.ml.network import Network
from visitsift.ml.registry import ModelRegistry
from visitsift.operators.scaling import Scaler
from visitsift.plans import evaluation, ingest, preparation, replies, scoring
from visitsift.sources.tables import TABLES, table_path

MONDAY = datetime(2025, 3, 3, 12)
TUESDAY = datetime(2025, 3, 4, 12)


def features(*leading_values: object) -> str:
    return " ".join(map(str, [*leading_values, *[0] * (75 - len(leading_values))]))


def network(*weights: float) -> Network:
    """Build a network whose logit is ReLU(weighted sum of the leading features) - 1."""
    hidden_weights = np.array([*weights, *[0] * (75 - len(weights))], float)[:, None]
    layers = [(hidden_weights, np.zeros(1)), (np.ones((1, 1)), -np.ones(1))]
    return Network.from_layers(layers, Scaler(np.zeros(75), np.ones(75)))


def score(logit: float) -> float:
    return 1 / (1 + exp(-logit))


INPUT_ROWS = {
    # Logits are 2, 1, 1, -1, 1, null for the latest model version and 0, 1, -1, 2, 1, null for the previous one.
    "predict_visits": [
        ("a", "t", "ann", "hat", features(1, 1)),
        ("b", "t", "ann", "hat", features(2, 0)),
        ("c", "t", "bob", "hat", features(0, 1)),
        ("d", "t", "bob", "mug", features(3, -2)),
        ("e", "t", None, "mug", features(2, 0)),
        ("f", "t", "cy", None, "unreadable"),
    ],
    "labeled_visits": [
        ("a", "t", "u", "i", features(1, 1), 1),
        ("a", "t", "u", "i", None, 0),
        ("b", "t", "u", "i", features(2, 0), 0),
        ("c", "t", "u", "i", None, 1),
        ("d", "t", "u", "i", None, 1),
        ("e", "t", "u", "i", features(), 2),
    ],
    "visit_messages": [
        (1, MONDAY, f"a,t,u,i,{features()}"),
        (2, MONDAY, f"b,t,u,i,{features()}"),
        (3, MONDAY, f"b,t,u,i,{features()}"),
        (4, MONDAY, "cut,short"),
        (5, TUESDAY, f"c,t,u,i,{features()}"),
        (6, TUESDAY, f"z,t,u,i,{features()}"),
        (7, TUESDAY, 'bro"ken,t,u,i,f'),
    ],
    "reply_messages": [
        (1, TUESDAY, "a,1"),
        (2, MONDAY, "a,0"),
        (3, MONDAY, "b,1"),
        (4, MONDAY, "c,0"),
        (5, MONDAY, "d,0"),
        (6, MONDAY, "e,1"),
    ],
    "train_lines": [
        (1, f"v,t,u,i,{features(1)},1"),
        (2, f"v,t,u,i,{features(1.5)},0"),
        (3, ""),
        (4, f"v,t,u,i,{features()},"),
        (5, f"v,t,u,i,{features('')},1"),
        (6, f"v,t,u,i,{features()},7"),
        (7, "too,short"),
    ],
    "eval_scores": [
        {"run_name": "r", "visit_time": visit_time, "label": label, "score": value}
        for visit_time, label, value in [
            (str(MONDAY), 1, 0.95),
            (str(MONDAY), 0, 1.0),
            (str(MONDAY), 1, 0.5),
            (str(MONDAY), 1, 0.05),
            ("never", 0, 0.01),
            (str(TUESDAY), 1, 7.0),
        ]
    ],
}

EXPECTED_LOSS = (-log(score(2)) - log(score(-1))) / 2
EXPECTED = {
    replies.grade_results: [(1, 1, 0, 2, 1, 1 / 2, 1 / 3, 2 / 5)],
    replies.reconcile_results: [
        ("a", 1, 2, "too_many"),
        ("b", 2, 1, "too_few"),
        ("d", 0, 1, "unknown"),
        ("e", 0, 1, "unknown"),
        ("z", 1, 0, "unanswered"),
    ],
    scoring.item_spam_report: [
        ("hat", 3, 3, 3, 2, (score(2) + 2 * score(1)) / 3),
        ("mug", 2, 2, 1, 0, 0.5),
        (None, 1, 0, 0, 0, None),
    ],
    scoring.top_flagged_users: [(1, "ann", 2, 2, 1), (2, "bob", 2, 1, 1)],
    scoring.version_disagreement: [
        (
            2,
            "spam_shallow",
            1,
            5,
            2,
            2,
            1,
            (score(2) - 0.5 + score(1) - score(-1) + score(2) - score(-1)) / 5,
        )
    ],
    scoring.feature_importance: [
        (0, EXPECTED_LOSS, -log(score(1)), 1),
        (1, EXPECTED_LOSS, (log(2) - log(score(-1))) / 2, 1),
        *((pos, EXPECTED_LOSS, EXPECTED_LOSS, 0) for pos in range(2, 75)),
    ],
    scoring.explain_flagged_visits: [
        (uuid, score(logit), rank, *attribution)
        for uuid, logit, attributions in [
            ("a", 2, [(1, 1, 2), (0, 1, 1), (2, 0, 0)]),
            ("b", 1, [(0, 2, 2), (1, 0, 0), (2, 0, 0)]),
            ("c", 1, [(1, 1, 2), (0, 0, 0), (2, 0, 0)]),
            ("e", 1, [(0, 2, 2), (1, 0, 0), (2, 0, 0)]),
        ]
        for rank, attribution in enumerate(attributions, 1)
    ],
    preparation.feature_drift: [
        (0, 1.25, 0.25, 1.6, 1.4, 1),
        *((pos, 0, 1, 0, 0, 0) for pos in range(1, 75)),
    ],
    evaluation.score_calibration: [
        ("r", 0, 2, 0.03, 0.5),
        ("r", 5, 1, 0.5, 1),
        ("r", 9, 2, 0.975, 0.5),
    ],
    evaluation.metrics_by_day: [
        ("r", MONDAY.date(), 4, 3, 2, 1, 1 / 2, 1 / 3),
        ("r", None, 1, 0, 0, 0, None, None),
    ],
    ingest.training_file_audit: [
        ("kept", "kept", 2, 1),
        ("blank", "blank", 1, 3),
        ("incomplete", "defaulted", 1, 4),
        ("bad_features", "kept", 1, 5),
        ("bad_label", "bad_label", 1, 6),
        ("incomplete", "malformed", 1, 7),
    ],
    ingest.visit_message_audit: [
        (MONDAY.date(), "scored", 3, 1),
        (MONDAY.date(), "too_few_fields", 1, 4),
        (TUESDAY.date(), "scored", 2, 5),
        (TUESDAY.date(), "broken_quoting", 1, 7),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("by-hand"))
    for name, rows in INPUT_ROWS.items():
        rows = [
            list(map(row.get, TABLES[name].names)) if isinstance(row, dict) else row
            for row in rows
        ]
        table(spark, TABLES[name], rows).coalesce(1).write.parquet(
            table_path(folder, name)
        )
    for weights in ([1], [1, 2]):
        ModelRegistry(spark, folder).publish("spam_shallow", network(*weights))
    return folder


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, query):
    actual = [tuple(row) for row in query(spark, data_dir).collect()]
    assert len(actual) == len(EXPECTED[query])
    for row in EXPECTED[query]:
        assert pytest.approx(row) in actual
