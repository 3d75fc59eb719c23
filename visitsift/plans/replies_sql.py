"""DuckDB reference queries for ``plans.replies``, excluding the approximate query."""

from visitsift.plans.shared_sql import (
    WELL_FORMED_REPLIES,
    WELL_FORMED_VISIT_MESSAGES,
    parsed,
    scored,
)

_LATEST_PREDICTIONS = f"""(SELECT uuid, last(data ORDER BY sent_at, message_id) AS verdict
    FROM {WELL_FORMED_REPLIES} WHERE uuid IS NOT NULL AND data IN ('0', '1') GROUP BY uuid)"""

GRADE_RESULTS = f"""
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT count(*) FILTER (verdict = '1' AND truth = 1) AS tp, count(*) FILTER (verdict = '1' AND truth = 0) AS fp,
        count(*) FILTER (verdict = '0' AND truth = 0) AS tn, count(*) FILTER (verdict = '0' AND truth = 1) AS fn,
        count(*) FILTER (truth IS NULL) AS unreviewed
    FROM {_LATEST_PREDICTIONS}
    LEFT JOIN (SELECT uuid, max(label) AS truth FROM labeled_visits WHERE label IN (0, 1) GROUP BY uuid) USING (uuid))
"""

RECONCILE_RESULTS = f"""
SELECT *, CASE WHEN n_replies = 0 THEN 'unanswered' WHEN n_sent = 0 THEN 'unknown'
    WHEN n_replies < n_sent THEN 'too_few' ELSE 'too_many' END AS status
FROM (SELECT uuid, coalesce(sent, 0) AS n_sent, coalesce(answered, 0) AS n_replies
    FROM (SELECT uuid, count(*) AS sent FROM {WELL_FORMED_VISIT_MESSAGES} GROUP BY uuid)
    FULL JOIN (SELECT uuid, count(*) AS answered FROM {WELL_FORMED_REPLIES} GROUP BY uuid) USING (uuid))
WHERE uuid IS NOT NULL AND n_sent <> n_replies
"""

RESCORE_UPSERT = f"""
SELECT uuid, coalesce(fresh, verdict) AS data,
    CASE WHEN verdict IS NULL THEN 'inserted' WHEN fresh IS NULL THEN 'kept'
        WHEN fresh = verdict THEN 'confirmed' ELSE 'changed' END AS status
FROM {_LATEST_PREDICTIONS}
FULL JOIN (SELECT uuid, last(flag ORDER BY sent_at, message_id)::VARCHAR AS fresh
    FROM {scored(parsed(WELL_FORMED_VISIT_MESSAGES), "spam_deep")} WHERE uuid IS NOT NULL AND score IS NOT NULL GROUP BY uuid)
    USING (uuid)
"""
