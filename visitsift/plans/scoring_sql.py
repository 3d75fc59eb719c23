"""DuckDB reference queries for ``plans.scoring``, excluding approximate queries."""

from visitsift.plans.shared_sql import (
    CLAMPED_LOG_LOSS,
    CONFUSION_COLUMNS,
    EXAMPLES,
    VISITS,
    logit_loss,
    newest,
    roc_auc_query,
    scored,
    score_by_model_path,
)

SCORE_BATCH = (
    f"SELECT uuid, score, flag AS pred_label FROM {scored(VISITS, 'spam_deep')}"
)

SCORE_SQL_FUNCTION = (
    f"SELECT uuid, flag::VARCHAR AS data FROM {scored(VISITS, 'spam_compact')}"
)

_WITH_OLDEST_SHALLOW = f"""(SELECT *,
    (SELECT arg_min(model_path, version_id) FROM model_versions WHERE model_name = 'spam_shallow') AS model_path
    FROM {VISITS})"""

SCORE_SAVED_MODEL = f"""
SELECT uuid, (SELECT max(version_id) + 1 FROM model_versions) AS version_id, score, flag AS pred_label
FROM {score_by_model_path(_WITH_OLDEST_SHALLOW)}
"""

SOFTMAX_LOG_LOSS = f"SELECT count(*) AS n, avg({logit_loss('z')}) AS log_loss FROM {scored(EXAMPLES, 'spam_deep')}"

_EXAMPLES_BY_VERSION = f"(SELECT label, vector, version_id, model_name, model_path FROM {EXAMPLES}, model_versions)"

EVALUATE_MODEL_VERSIONS = f"""
WITH scores AS MATERIALIZED (
    SELECT version_id, model_name, label, score FROM {score_by_model_path(_EXAMPLES_BY_VERSION)})
SELECT version_id, model_name, tp, fp, tn, fn, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, log_loss, roc_auc
FROM (SELECT version_id, model_name, {CONFUSION_COLUMNS}, avg({CLAMPED_LOG_LOSS}) AS log_loss FROM scores GROUP BY 1, 2)
JOIN {roc_auc_query("scores", "version_id")} USING (version_id)
"""

_VISITS_BY_VERSION = f"""(SELECT visit_no, vector, version_id, model_path
    FROM (SELECT row_number() OVER () AS visit_no, vector FROM {VISITS} WHERE vector IS NOT NULL), model_versions)"""

VERSION_DISAGREEMENT = f"""
WITH scores AS MATERIALIZED (SELECT visit_no, version_id, score, flag FROM {score_by_model_path(_VISITS_BY_VERSION)}),
releases AS (
    SELECT version_id, model_name, lag(version_id) OVER (PARTITION BY model_name ORDER BY version_id) AS previous_id
    FROM model_versions QUALIFY previous_id IS NOT NULL)
SELECT r.version_id, model_name, previous_id, count(later.visit_no) AS n,
    count(*) FILTER (earlier.flag = 1 AND later.flag = 1) AS both_flagged,
    count(*) FILTER (earlier.flag = 0 AND later.flag = 1) AS newly_flagged,
    count(*) FILTER (earlier.flag = 1 AND later.flag = 0) AS newly_cleared,
    avg(abs(later.score - earlier.score)) AS mean_change
FROM releases r
LEFT JOIN scores later ON later.version_id = r.version_id
LEFT JOIN scores earlier ON earlier.version_id = r.previous_id AND earlier.visit_no = later.visit_no
GROUP BY 1, 2, 3
"""

# Position -1 masks no features and serves as the baseline.
_MASKED_EXAMPLES = f"""(SELECT example_no, label, pos,
        list_transform(vector, lambda x, i: CASE WHEN i = pos + 1 THEN feature_mean[i] ELSE x END) AS vector
    FROM (SELECT row_number() OVER () AS example_no, label, vector FROM {EXAMPLES}), range(-1, 75) positions(pos),
        (SELECT feature_mean FROM model_files JOIN {newest("spam_shallow")} USING (model_path)))"""

FEATURE_IMPORTANCE = f"""
WITH scores AS MATERIALIZED (
    SELECT example_no, pos, flag, {logit_loss("z")} AS loss FROM {scored(_MASKED_EXAMPLES, "spam_shallow")})
SELECT masked.pos::INTEGER AS pos, avg(base.loss) AS base_loss, avg(masked.loss) AS masked_loss,
    count(*) FILTER (masked.flag <> base.flag) AS n_flipped
FROM scores masked JOIN scores base ON base.example_no = masked.example_no
WHERE base.pos = -1 AND masked.pos >= 0 GROUP BY masked.pos
"""

_MASKED_FLAGGED_VISITS = f"""(SELECT visit_no, uuid, own_score, own_z, pos, vector[pos + 1] AS value,
        list_transform(vector, lambda x, i: CASE WHEN i = pos + 1 THEN feature_mean[i] ELSE x END) AS vector
    FROM (SELECT row_number() OVER () AS visit_no, uuid, vector, score AS own_score, z AS own_z
            FROM {scored(VISITS, "spam_shallow")} WHERE flag = 1),
        range(75) positions(pos),
        (SELECT feature_mean FROM model_files JOIN {newest("spam_shallow")} USING (model_path)))"""

EXPLAIN_FLAGGED_VISITS = f"""
SELECT uuid, own_score AS score, (row_number() OVER (PARTITION BY visit_no ORDER BY z - own_z, pos))::INTEGER AS place,
    pos::INTEGER AS pos, value, own_z - z AS effect
FROM {scored(_MASKED_FLAGGED_VISITS, "spam_shallow")} QUALIFY place <= 3
"""

ITEM_SPAM_REPORT = f"""
SELECT item_id, count(*) AS n_visits, count(score) AS n_scored, count(*) FILTER (flag = 1) AS n_flagged,
    count(DISTINCT user_id) FILTER (flag = 1) AS flagged_users, avg(score) AS mean_score
FROM {scored(VISITS, "spam_shallow")} GROUP BY item_id
"""

TOP_FLAGGED_USERS = f"""
SELECT (row_number() OVER (ORDER BY n_flagged DESC, encode(user_id)))::INTEGER AS place, *
FROM (SELECT user_id, count(score) AS n_scored, count(*) FILTER (flag = 1) AS n_flagged,
        count(DISTINCT item_id) FILTER (flag = 1) AS flagged_items
    FROM {scored(VISITS, "spam_shallow")} WHERE user_id IS NOT NULL GROUP BY user_id)
WHERE n_flagged > 0 QUALIFY place <= 100
"""
