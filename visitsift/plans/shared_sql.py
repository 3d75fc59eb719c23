"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries favour clarity over scalability and share no code with the Spark queries they validate.
Each function returns a SQL expression or a parenthesised subquery.
"""

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

VISIT_FIELDS = ("uuid", "visit_time", "user_id", "item_id", "features")
SWEEP_THRESHOLDS = "(SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold)"
AUC_THRESHOLDS = """(SELECT i, CASE i WHEN 0 THEN -1e-7 WHEN 199 THEN 1 + 1e-7 ELSE i / 199 END AS t
    FROM range(200) r(i))"""


def split_csv_fields(record: str) -> str:
    """Split a CSV record into a list of unquoted fields, or null if its quoting is malformed."""
    unquoted = "nullif(CASE WHEN f LIKE '\"%' THEN replace(f[2:-2], '\"\"', '\"') ELSE f END, '')"
    return f"""CASE WHEN regexp_full_match({record}, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*')
        THEN list_transform(regexp_extract_all({record} || ',', '({_FIELD_PATTERN}),', 1), lambda f: {unquoted}) END"""


def encode_csv(*values: str) -> str:
    """Encode the values as a single CSV record."""
    return " || ',' || ".join(
        f"""CASE WHEN regexp_matches({value}, '[,"\\r\\n]') THEN '"' || replace({value}, '"', '""') || '"'
            ELSE coalesce({value}, '') END"""
        for value in values
    )


def decoded(table: str, record: str, field_names: tuple[str, ...]) -> str:
    """Decode a CSV column, adding ``n_fields``, ``well_formed`` and its leading fields as named columns."""
    columns = ", ".join(
        f"parts[{index}] AS {name}" for index, name in enumerate(field_names, 1)
    )
    return f"""(SELECT * EXCLUDE (parts), len(parts) AS n_fields,
        coalesce(len(parts) = {len(field_names)}, false) AS well_formed, {columns}
        FROM (SELECT *, {split_csv_fields(record)} AS parts FROM {table}))"""


def parsed(relation: str) -> str:
    """Parse ``features`` into ``vector`` (null if invalid) and add ``is_strict`` (all 75 tokens are numeric)."""
    is_number = f"regexp_full_match(t, '{_NUMBER_PATTERN}') AND coalesce(abs(TRY_CAST(t AS DOUBLE)) < 1e38, false)"
    return f"""(SELECT * EXCLUDE (tokens, n_numbers), coalesce(len(tokens) = 75 AND n_numbers = 75, false) AS is_strict,
        CASE WHEN len(tokens) = 75 AND n_numbers + len(list_filter(tokens, lambda t: t = '')) = 75
            THEN list_transform(tokens, lambda t: coalesce(TRY_CAST(t AS DOUBLE), 0)) END AS vector
        FROM (SELECT *, len(list_filter(tokens, lambda t: {is_number})) AS n_numbers
            FROM (SELECT *, string_split(features, ' ') AS tokens FROM {relation})))"""


def valid_date(visit_time: str) -> str:
    """Extract the date from a visit timestamp, or null if the timestamp is invalid."""
    return f"""CASE WHEN regexp_full_match({visit_time}, '{_TIMESTAMP_PATTERN}')
        AND {visit_time}[1:4] > '0000' AND {visit_time}[12:13] < '24' AND {visit_time}[15:16] < '60'
        AND {visit_time}[18:19] < '60' THEN TRY_CAST({visit_time}[1:10] AS DATE) END"""


def feature_statistics(relation: str) -> str:
    """Compute ``(pos, n, mean, scale)`` for each feature in ``vector``."""
    return f"""(SELECT pos::INTEGER AS pos, count(*) AS n,
        CASE WHEN min(x) = max(x) THEN min(x) ELSE avg(x) END AS mean,
        CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale
        FROM (SELECT unnest(vector) AS x, unnest(range(75)) AS pos FROM {relation}) GROUP BY pos)"""


def newest(model_name: str) -> str:
    """Select the registry row for a model's latest version."""
    return f"(SELECT * FROM model_versions WHERE model_name = '{model_name}' ORDER BY version_id DESC LIMIT 1)"


def network_input(vector: str) -> str:
    """Standardise and clip the vector using ``feature_mean`` and ``feature_scale``, if the model has a scaler."""
    return f"""CASE WHEN feature_mean IS NULL THEN {vector}
        ELSE list_transform({vector}, lambda x, i:
            least(greatest((x - feature_mean[i]) / feature_scale[i], -5), 5)) END"""


def score_by_model_path(relation: str) -> str:
    """Score each ``vector`` with the model at ``model_path``, adding logit ``z``, ``score`` and prediction ``flag``."""
    return f"""(WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {relation}),
        units AS MATERIALIZED (
            SELECT model_path, depth, depth = n_layers AS is_last, j, layer.bias[j] AS bias,
                list_transform(layer.weights, lambda w: w[j]) AS incoming
            FROM (SELECT *, unnest(range(1, len(layer.bias) + 1)) AS j
                FROM (SELECT model_path, len(layers) AS n_layers, unnest(layers) AS layer,
                    unnest(range(1, len(layers) + 1)) AS depth
                    FROM model_files WHERE model_path IN (SELECT model_path FROM numbered)))),
        pass(row_no, model_path, depth, is_last, outputs) AS (
            SELECT row_no, model_path, 0::BIGINT, false, {network_input("vector")}
            FROM numbered JOIN model_files USING (model_path) WHERE vector IS NOT NULL
            UNION ALL
            SELECT row_no, model_path, depth, is_last, list(CASE WHEN is_last THEN a ELSE greatest(a, 0) END ORDER BY j)
            FROM (SELECT p.row_no, u.model_path, u.depth, u.is_last, u.j,
                    u.bias + list_dot_product(p.outputs, u.incoming) AS a
                FROM pass p JOIN units u ON u.model_path = p.model_path AND u.depth = p.depth + 1)
            GROUP BY row_no, model_path, depth, is_last),
        logits AS (
            SELECT row_no, CASE len(outputs) WHEN 1 THEN outputs[1] ELSE outputs[2] - outputs[1] END AS z
            FROM pass WHERE is_last)
        SELECT * EXCLUDE (row_no), 1 / (1 + exp(-z)) AS score, (1 / (1 + exp(-z)) > 0.5)::INTEGER AS flag
        FROM numbered LEFT JOIN logits USING (row_no))"""


def scored(relation: str, model_name: str) -> str:
    """Score each row's ``vector`` with the latest version of a model."""
    return score_by_model_path(
        f"(SELECT *, (SELECT model_path FROM {newest(model_name)}) AS model_path FROM {relation})"
    )


def logit_loss(logit: str) -> str:
    """Compute the log loss ``ln(1 + exp(logit)) - label * logit`` without overflow."""
    return f"(greatest({logit}, 0) + ln(1 + exp(-abs({logit}))) - label * {logit})"


CLAMPED_LOG_LOSS = """-ln(CASE label WHEN 1 THEN least(greatest(score, 1e-7), 1 - 1e-7)
    ELSE 1 - least(greatest(score, 1e-7), 1 - 1e-7) END)"""

CONFUSION_COLUMNS = """count(*) FILTER (score > 0.5 AND label = 1) AS tp, count(*) FILTER (score > 0.5 AND label = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND label = 0) AS tn, count(*) FILTER (score <= 0.5 AND label = 1) AS fn"""


def roc_auc_query(scores: str, key: str) -> str:
    """Compute ROC AUC per ``key`` over 200 thresholds, as ``(key, n, roc_auc)``."""
    return f"""(WITH points AS (
            SELECT {key}, i, count(*) AS n,
                coalesce(count(*) FILTER (label = 1 AND score > t) / nullif(count(*) FILTER (label = 1), 0), 0) AS tpr,
                coalesce(count(*) FILTER (label = 0 AND score > t) / nullif(count(*) FILTER (label = 0), 0), 0) AS fpr
            FROM {scores}, {AUC_THRESHOLDS} GROUP BY {key}, i)
        SELECT a.{key}, a.n, sum((a.fpr - b.fpr) * (a.tpr + b.tpr) / 2) AS roc_auc
        FROM points a JOIN points b ON a.{key} = b.{key} AND b.i = a.i + 1 GROUP BY a.{key}, a.n)"""


LINES = f"""(SELECT *,
    CASE WHEN regexp_full_match(label_text, '[+-]?[0-9]{{1,9}}') THEN label_text::INTEGER END AS label
    FROM {decoded("train_lines", "line", (*VISIT_FIELDS, "label_text"))})"""
STRICT_LINES = f"(SELECT * FROM {parsed(LINES)} WHERE well_formed AND is_strict AND label IN (0, 1))"
EXAMPLES = f"(SELECT * FROM {parsed('labeled_visits')} WHERE vector IS NOT NULL AND label IN (0, 1))"
VISITS = parsed("predict_visits")
VISIT_MESSAGES = decoded("visit_messages", "payload", VISIT_FIELDS)
WELL_FORMED_VISIT_MESSAGES = f"(SELECT * FROM {VISIT_MESSAGES} WHERE well_formed)"
WELL_FORMED_REPLIES = f"(SELECT * FROM {decoded('reply_messages', 'payload', ('uuid', 'data'))} WHERE well_formed)"
ALL_VISIT_MESSAGES = f"""(SELECT message_id, sent_at, well_formed,
    {", ".join(f"CASE WHEN well_formed THEN {name} END AS {name}" for name in VISIT_FIELDS)} FROM {VISIT_MESSAGES})"""
