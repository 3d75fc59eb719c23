"""DuckDB SQL equivalents of the ``plans.evaluation`` queries, except ``average_precision_approx``."""

from visitsift.plans.shared_sql import (
    AUC_THRESHOLDS,
    CLAMPED_LOG_LOSS,
    CONFUSION_COLUMNS,
    SWEEP_THRESHOLDS,
    roc_auc_query,
    valid_date,
)

_IS_PROBABILITY = "NOT isnan(score) AND score BETWEEN 0 AND 1"
_VALID_SCORES = (
    f"(SELECT * FROM eval_scores WHERE label IN (0, 1) AND {_IS_PROBABILITY})"
)


def _average_precision(scores_relation: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, count(*) AS n, count(*) FILTER (label = 1) AS positives,
        avg(spam_share) FILTER (label = 1) AS average_precision
    FROM (SELECT *, avg(label) OVER (PARTITION BY {group_keys} ORDER BY score DESC) AS spam_share FROM {scores_relation})
    GROUP BY {group_keys}
    """


THRESHOLD_LABEL = f"""
SELECT uuid, run_name, CASE WHEN {_IS_PROBABILITY} THEN (score > 0.5)::INTEGER END AS pred_label FROM eval_scores
"""

CONFUSION_COUNTS = (
    f"SELECT run_name, {CONFUSION_COLUMNS} FROM {_VALID_SCORES} GROUP BY run_name"
)

CLASSIFICATION_METRICS = f"""
SELECT run_name, tp + fp + tn + fn AS n, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM ({CONFUSION_COUNTS})
"""

BINARY_LOG_LOSS = f"SELECT run_name, count(*) AS n, avg({CLAMPED_LOG_LOSS}) AS log_loss FROM {_VALID_SCORES} GROUP BY run_name"

ROC_AUC = f"SELECT * FROM {roc_auc_query(_VALID_SCORES, 'run_name')}"

PR_AUC = f"""
WITH points AS (
    SELECT run_name, i, count(*) FILTER (label = 1) AS positives, count(*) FILTER (score > t) AS p,
        count(*) FILTER (score > t AND label = 1) AS tp
    FROM {_VALID_SCORES}, {AUC_THRESHOLDS} GROUP BY run_name, i),
slices AS (
    SELECT a.run_name, a.positives, a.tp - b.tp AS d, coalesce((a.tp - b.tp) / nullif(a.p - b.p, 0), 0) AS m,
        b.tp, b.p, CASE WHEN b.p > 0 THEN ln(a.p / b.p) ELSE 0 END AS log_ratio
    FROM points a JOIN points b ON a.run_name = b.run_name AND b.i = a.i + 1)
SELECT run_name, positives, coalesce(sum(m * (d + (tp - m * p) * log_ratio)) / nullif(positives, 0), 0) AS pr_auc
FROM slices GROUP BY run_name, positives
"""

THRESHOLD_SWEEP = f"""
SELECT run_name, threshold, flagged, tp, tp / nullif(flagged, 0) AS "precision", tp / nullif(positives, 0) AS recall
FROM (SELECT run_name, threshold, count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (score > threshold) AS flagged, count(*) FILTER (score > threshold AND label = 1) AS tp
    FROM {_VALID_SCORES}, {SWEEP_THRESHOLDS} GROUP BY run_name, threshold)
"""

METRICS_BY_DAY = f"""
SELECT run_name, visit_date, tp + fp + tn + fn AS n, tp + fn AS positives, tp + fp AS flagged, tp,
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM (SELECT run_name, {valid_date("visit_time")} AS visit_date, {CONFUSION_COLUMNS} FROM {_VALID_SCORES} GROUP BY 1, 2)
"""

SCORE_CALIBRATION = f"""
SELECT run_name, least(floor(score * 10), 9)::INTEGER AS band, count(*) AS n, avg(score) AS mean_score,
    avg(label) AS spam_rate
FROM {_VALID_SCORES} GROUP BY 1, 2
"""

AVERAGE_PRECISION = _average_precision(_VALID_SCORES, "run_name")

AVERAGE_PRECISION_BY_ITEM = _average_precision(_VALID_SCORES, "run_name, item_id")

ROC_AUC_EXACT = f"""
SELECT run_name, positives, negatives,
    (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (SELECT run_name, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        sum(middle_rank) FILTER (label = 1) AS rank_sum
    FROM (SELECT *, rank() OVER (PARTITION BY run_name ORDER BY score)
            + (count(*) OVER (PARTITION BY run_name, score) - 1) / 2 AS middle_rank FROM {_VALID_SCORES})
    GROUP BY run_name)
"""

_CUTOFFS = f"""(
SELECT DISTINCT run_name, score AS cutoff, (sum(label) OVER from_top)::BIGINT AS tp, count(*) OVER from_top AS flagged,
    (sum(label) OVER (PARTITION BY run_name))::BIGINT AS positives
FROM {_VALID_SCORES} WINDOW from_top AS (PARTITION BY run_name ORDER BY score DESC))"""

PRECISION_RECALL_CURVE = f"""
SELECT run_name, cutoff, tp, flagged - tp AS fp, tp / flagged AS "precision", tp / nullif(positives, 0) AS recall
FROM {_CUTOFFS}
"""

BEST_THRESHOLD = f"""
SELECT run_name, cutoff, flagged, tp, 2 * tp / (flagged + positives) AS f1 FROM {_CUTOFFS} WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY f1 DESC, cutoff DESC) = 1
"""

PER_CLASS_REPORT = f"""
WITH per_class AS (
    SELECT run_name, 1 AS class_id, label, score FROM {_VALID_SCORES}
    UNION ALL SELECT run_name, 0, 1 - label, 1 - score FROM {_VALID_SCORES}),
sweep AS (
    SELECT run_name, class_id, threshold, count(*) FILTER (score > threshold) AS flagged,
        count(*) FILTER (score > threshold AND label = 1) AS tp
    FROM per_class, {SWEEP_THRESHOLDS} GROUP BY run_name, class_id, threshold)
SELECT run_name, class_id, threshold, n AS total, positives, n - positives AS negatives,
    positives / nullif(n - positives, 0) AS ratio, average_precision,
    tp / nullif(flagged, 0) AS "precision", tp / nullif(positives, 0) AS recall
FROM sweep JOIN ({_average_precision("per_class", "run_name, class_id")}) USING (run_name, class_id)
"""
