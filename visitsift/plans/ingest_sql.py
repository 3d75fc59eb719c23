"""DuckDB reference queries for ``plans.ingest``."""

from visitsift.plans.shared_sql import (
    ALL_VISIT_MESSAGES,
    LINES,
    WELL_FORMED_REPLIES,
    VISIT_FIELDS,
    VISIT_MESSAGES,
    encode_csv,
    parsed,
)

CSV_SCAN_LABELED = f"""
SELECT uuid, visit_time, user_id, item_id, features, label FROM {LINES}
WHERE line <> '' AND n_fields <= 6 AND (label_text IS NULL OR label IS NOT NULL)
"""

CSV_SCAN_DEFAULTS = f"""
SELECT coalesce(uuid, '-1') AS uuid, coalesce(visit_time, '-1') AS visit_time, coalesce(user_id, '-1') AS user_id,
    coalesce(item_id, '-1') AS item_id, coalesce(features, '0' || repeat(' 0', 74)) AS features,
    coalesce(label, 0) AS label
FROM {LINES} WHERE well_formed AND (label_text IS NULL OR label IS NOT NULL)
"""

TRAINING_FILE_AUDIT = f"""
SELECT
    CASE WHEN line = '' THEN 'blank'
        WHEN n_fields IS NULL OR n_fields > 6 THEN 'malformed'
        WHEN label_text IS NULL OR features IS NULL OR len(string_split(features, ' ')) < 75 THEN 'incomplete'
        WHEN NOT is_strict THEN 'bad_features'
        WHEN coalesce(label, -1) NOT IN (0, 1) THEN 'bad_label'
        ELSE 'kept' END AS shallow_outcome,
    CASE WHEN line = '' THEN 'blank'
        WHEN NOT well_formed THEN 'malformed'
        WHEN features IS NOT NULL AND vector IS NULL THEN 'bad_features'
        WHEN label_text IS NOT NULL AND coalesce(label, -1) NOT IN (0, 1) THEN 'bad_label'
        WHEN features IS NULL OR label_text IS NULL THEN 'defaulted'
        ELSE 'kept' END AS deep_outcome,
    count(*) AS n_lines, min(line_id) AS first_line_id
FROM {parsed(LINES)} GROUP BY 1, 2
"""

VISIT_MESSAGE_AUDIT = f"""
SELECT sent_at::DATE AS sent_date,
    CASE WHEN coalesce(payload, '') = '' THEN 'blank'
        WHEN n_fields IS NULL THEN 'broken_quoting'
        WHEN n_fields > 5 THEN 'too_many_fields'
        WHEN n_fields < 5 THEN 'too_few_fields'
        WHEN features IS NULL THEN 'missing'
        WHEN len(string_split(features, ' ')) <> 75 THEN 'wrong_count'
        WHEN vector IS NULL THEN 'bad_token'
        ELSE 'scored' END AS outcome,
    count(*) AS n_messages, min(message_id) AS lowest_message_id
FROM {parsed(VISIT_MESSAGES)} GROUP BY 1, 2
"""

PUBLISH_RECORDS = f"SELECT {encode_csv(*VISIT_FIELDS)} AS payload FROM predict_visits"

COLLECT_RESULTS = f"SELECT uuid, data FROM {WELL_FORMED_REPLIES}"

STREAM_SOURCE_CSV = f"SELECT * EXCLUDE (sent_at) FROM {ALL_VISIT_MESSAGES}"

STREAM_SINK_CSV = f"""
SELECT {encode_csv("uuid", "data")} AS payload
FROM (SELECT uuid, CASE WHEN NOT isnan(score) AND score BETWEEN 0 AND 1 THEN (score > 0.5)::INTEGER::VARCHAR END AS data
    FROM eval_scores)
"""
