"""DuckDB reference queries for ``plans.preparation``, excluding random and approximate queries."""

from visitsift.plans.shared_sql import (
    EXAMPLES,
    LINES,
    STRICT_LINES,
    VISITS,
    network_input,
    newest,
    parsed,
    feature_statistics,
)

SPLIT_FEATURES = """
SELECT uuid, list_transform(range(1, 76), lambda i:
    CASE WHEN i = 75 AND len(pieces) > 75 THEN array_to_string(pieces[75:], ' ') ELSE pieces[i] END) AS tokens
FROM (SELECT uuid, string_split(nullif(features, ''), ' ') AS pieces FROM labeled_visits)
"""

PARSE_FEATURES = f"""
SELECT uuid, vector,
    CASE WHEN coalesce(features, '') = '' THEN 'missing'
        WHEN len(string_split(features, ' ')) <> 75 THEN 'wrong_count'
        WHEN vector IS NULL THEN 'bad_token' END AS problem
FROM {VISITS}
"""

DROP_INCOMPLETE = "SELECT * FROM labeled_visits WHERE label IS NOT NULL AND len(string_split(features, ' ')) >= 75"

ASSEMBLE_EXAMPLES = f"SELECT uuid, vector, label FROM {parsed('labeled_visits')} WHERE is_strict AND label IS NOT NULL"

ONE_HOT_LABEL = """
SELECT uuid, coalesce(label, 0) AS label,
    (CASE coalesce(label, 0) WHEN 0 THEN [1, 0] WHEN 1 THEN [0, 1] ELSE [0, 0] END)::DOUBLE[] AS one_hot
FROM labeled_visits
"""

CLASS_BALANCE = """
SELECT class_id, total, positives, total - positives AS negatives, positives / nullif(total - positives, 0) AS ratio
FROM (SELECT class_id, (SELECT count(*) FROM labeled_visits) AS total,
        (SELECT count(*) FROM labeled_visits WHERE coalesce(label, 0) = class_id) AS positives
    FROM (VALUES (0), (1)) classes(class_id))
"""

SPLIT_BY_UUID = f"""
SELECT uuid, label, CASE WHEN draw < 64 THEN 'train' WHEN draw < 80 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, ('0x' || md5('42:' || coalesce(uuid, '-1'))[1:8])::BIGINT % 100 AS draw FROM {EXAMPLES})
"""

FIT_SCALER = f"SELECT * FROM {feature_statistics(EXAMPLES)}"

STANDARDIZE = f"""
SELECT uuid,
    CASE WHEN means IS NOT NULL THEN list_transform(vector, lambda x, i: (x - means[i]) / scales[i]) END AS vector
FROM {VISITS}, (SELECT list(mean ORDER BY pos) AS means, list(scale ORDER BY pos) AS scales FROM {feature_statistics(EXAMPLES)})
"""

CLIP_FEATURES = f"""
SELECT uuid, {network_input("vector")} AS vector
FROM {VISITS}, (SELECT feature_mean, feature_scale FROM model_files JOIN {newest("spam_shallow")} USING (model_path))
"""

EPOCH_BATCHES = f"""
SELECT entry // 2048 + 1 AS step, count(*) AS n_lines,
    arg_min(epoch, entry)::INTEGER AS first_epoch, arg_min(line_id, entry) AS first_line_id,
    arg_max(epoch, entry)::INTEGER AS last_epoch, arg_max(line_id, entry) AS last_line_id,
    count(*) FILTER (well_formed AND label = 1) AS n_spam
FROM (SELECT epoch, line_id, well_formed, label, row_number() OVER (ORDER BY epoch, line_id) - 1 AS entry
    FROM {LINES}, range(1, 101) epochs(epoch))
GROUP BY 1
"""

FEATURE_DRIFT = f"""
SELECT pos, mean AS train_mean, scale AS train_scale, serve_mean, (serve_mean - mean) / scale AS shift, n_clipped
FROM (SELECT train.pos, mean, scale, CASE WHEN min(x) = max(x) THEN min(x) ELSE avg(x) END AS serve_mean,
        count(*) FILTER (abs(x - mean) > 5 * scale) AS n_clipped
    FROM {feature_statistics(STRICT_LINES)} train
    JOIN (SELECT unnest(vector) AS x, unnest(range(75)) AS pos FROM {VISITS} WHERE vector IS NOT NULL) serve
        ON serve.pos = train.pos
    GROUP BY train.pos, mean, scale)
"""
