"""DuckDB reference queries for the final outputs of ``plans.serving``, excluding model training."""

from visitsift.plans.shared_sql import (
    ALL_VISIT_MESSAGES,
    EXAMPLES,
    WELL_FORMED_REPLIES,
    WELL_FORMED_VISIT_MESSAGES,
    STRICT_LINES,
    SWEEP_THRESHOLDS,
    VISITS,
    parsed,
    scored,
    score_by_model_path,
    feature_statistics,
    valid_date,
)

SCORE_STREAM = f"SELECT uuid, flag::VARCHAR AS data FROM {scored(parsed(ALL_VISIT_MESSAGES), 'spam_deep')}"

_WITH_CURRENT_VERSION = f"""(SELECT * FROM (
    SELECT *, coalesce(
        (SELECT max(version_id) FROM model_versions WHERE model_name = 'spam_shallow' AND registered_at <= sent_at),
        (SELECT min(version_id) FROM model_versions WHERE model_name = 'spam_shallow')) AS version_id
    FROM {parsed(ALL_VISIT_MESSAGES)}) JOIN model_versions USING (version_id))"""

SCORE_STREAM_LATEST_MODEL = f"""
SELECT message_id, uuid, version_id, flag::VARCHAR AS data FROM {score_by_model_path(_WITH_CURRENT_VERSION)}
"""

_DISTINCT_VISITS = f"(SELECT DISTINCT uuid, visit_time, user_id, item_id, features FROM {WELL_FORMED_VISIT_MESSAGES})"

STREAM_SCORE_ONCE = f"""
SELECT uuid, visit_time, user_id, item_id, flag::VARCHAR AS data FROM {scored(parsed(_DISTINCT_VISITS), "spam_shallow")}
"""

SCORE_FILE_TO_RESULTS = f"SELECT nullif(uuid, '') AS uuid, flag::VARCHAR AS data FROM {scored(VISITS, 'spam_deep')}"

_SCORED_MESSAGES = scored(parsed(WELL_FORMED_VISIT_MESSAGES), "spam_shallow")

STREAM_HOURLY_FLAGS = f"""
SELECT visit_date, visit_time[12:13]::INTEGER AS visit_hour, count(*) AS n_visits, count(score) AS n_scored,
    count(*) FILTER (flag = 1) AS n_flagged
FROM (SELECT *, {valid_date("visit_time")} AS visit_date FROM {_SCORED_MESSAGES})
WHERE visit_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_USER_VERDICTS = f"""
SELECT user_id, count(*) AS n_scored, count(*) FILTER (flag = 1) AS n_flagged,
    last(message_id ORDER BY sent_at, message_id) AS last_message_id,
    last(flag ORDER BY sent_at, message_id)::VARCHAR AS last_data
FROM {_SCORED_MESSAGES} WHERE user_id IS NOT NULL AND score IS NOT NULL GROUP BY user_id
"""

STREAM_RUNNING_METRICS = f"""
SELECT *, tp / nullif(flagged, 0) AS "precision", tp / nullif(positives, 0) AS recall
FROM (SELECT threshold, count(*) AS n, count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (score > threshold) AS flagged, count(*) FILTER (score > threshold AND label = 1) AS tp
    FROM {scored(EXAMPLES, "spam_shallow")}, {SWEEP_THRESHOLDS} GROUP BY threshold)
"""

STREAM_FIT_SCALER = f"SELECT * FROM {feature_statistics(STRICT_LINES)}"

STREAM_REPLY_DELAY = f"""
SELECT visit.message_id, visit.uuid, min(epoch_us(reply.sent_at) - epoch_us(visit.sent_at)) // 1000 AS delay_ms
FROM {WELL_FORMED_VISIT_MESSAGES} visit
LEFT JOIN {WELL_FORMED_REPLIES} reply
    ON reply.uuid = visit.uuid AND reply.sent_at BETWEEN visit.sent_at AND visit.sent_at + INTERVAL 60 SECOND
WHERE visit.uuid IS NOT NULL GROUP BY 1, 2
"""
