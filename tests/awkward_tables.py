"""Generate a complete data directory in which most rows contain an edge case.

All data, including the corrupt records, is synthetic test data.
"""

import random
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from visitsift import schemas
from visitsift.sources.tables import TABLES

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "-1",
        "NULL",
        "007",
        "7",
        " 7",
        "7 ",
        "Ab",
        "ab",
        "#x",
        "\xe9",
        "e\u0301",
        "\uff5e",
        "\U0001f600",
    ),
    *(
        "a,b",
        ",",
        '"',
        '""',
        'a"b',
        '"a"',
        '",',
        ',"',
        "a\\",
        "\\",
        '\\"',
        "\\n",
        "\t",
        "\x00",
        "\ufeffa",
        "x" * 5000,
    ),
    *("a\nb", "\n", "\r", "a\r\nb", "a\r", "a\u2028b", "a\x85"),
]
EDGE_CASE_NUMBERS = [
    "+1",
    ".5",
    "2.",
    "3E-1",
    "1e+0",
    "-0",
    "1e-999",
    "0." + "3" * 60,
    "00012",
    "-250.5",
    "4e3",
]
INVALID_NUMBERS = [
    *(
        "NaN",
        "inf",
        "-Infinity",
        "1d",
        "0.5f",
        "0x1F",
        "0x1p3",
        "1e999",
        "1e38",
        "-1e38",
        "1\t",
        "1\n",
        "\uff11",
        "1,5",
    ),
    *(
        "-",
        "+",
        ".",
        "e",
        "1e",
        "e1",
        "1e+",
        "1.2.3",
        "--1",
        "1-",
        "1e1.5",
        "1_0",
        "null",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "2025-02-30 10:00:00",
        "2025-03-09",
        "2025-03-09T10:00:00Z",
        "0000-01-01 00:00:00",
        "2025-3-9 1:00:00",
    ),
    *(
        "2025-03-09 24:00:00",
        "2025-03-09 23:59:60",
        "2025-03-09 10:00:00 ",
        "2025-03-09 10:00:00\n",
        "1741513205",
    ),
    *(
        "2025-03-09 02:30:00",
        "2024-02-29 00:00:00",
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31 23:59:59",
    ),
]
EDGE_CASE_SCORES = [
    None,
    float("nan"),
    float("inf"),
    -0.1,
    1.1,
    -0.0,
    0.0,
    0.5,
    0.6,
    0.7,
    0.9,
    1.0,
    1e-300,
    1 - 1e-16,
]

# Message timestamps cross into the hour skipped by the North American DST transition.
START_TIME = datetime(2025, 3, 9, 1, 55)


def encode_csv_record(values: list) -> str:
    """Encode values as a CSV record. A minimal reference implementation for testing the library's encoder."""
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"\r\n') else field
        for field in fields
    )


def make_valid_features(rng: random.Random, is_spam: bool = False) -> str:
    """Generate a valid feature string. The first five features have a higher mean for spam; the last is constant."""
    return " ".join(
        [f"{rng.gauss(1.5 if is_spam and pos < 5 else 0, 1):.3f}" for pos in range(74)]
        + ["0.3"]
    )


def make_edge_case_features(rng: random.Random, is_spam: bool = False) -> str | None:
    tokens = make_valid_features(rng, is_spam).split(" ")
    index = rng.choice([0, 30, 73])
    random_draw = rng.random()
    if random_draw < 0.3:
        tokens[index] = rng.choice(
            rng.choice([EDGE_CASE_NUMBERS, INVALID_NUMBERS, [""]])
        )
    elif random_draw < 0.4:
        text = " ".join(tokens)
        return rng.choice(
            [
                None,
                "",
                " ",
                text + " ",
                " " + text,
                text + " 1 2",
                text[:50],
                text.replace(" ", "\t"),
            ]
        )
    return " ".join(tokens)


def visit(rng: random.Random) -> list:
    """Generate a visit with five fields and a label. About a third are duplicates of a single hot-key record."""
    if rng.random() < 1 / 3:
        return [
            "hot",
            "2025-03-10 08:00:00",
            "hot user",
            "hot item",
            make_valid_features(random.Random(0), True),
            1,
        ]

    def make_id(prefix: str, cardinality: int) -> str | None:
        return (
            rng.choice(EDGE_CASE_STRINGS)
            if rng.random() < 0.3
            else f"{prefix}{rng.randrange(cardinality)}"
        )

    is_spam = rng.random() < 0.3
    time = (
        rng.choice(EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.3
        else f"2025-03-{rng.randint(10, 12)} {rng.randint(10, 13)}:00:00"
    )
    label = rng.choice([None, -1, 2]) if rng.random() < 0.1 else int(is_spam)
    return [
        make_id("v", 150),
        time,
        make_id("u", 200),
        make_id("i", 10),
        make_edge_case_features(rng, is_spam),
        label,
    ]


def make_fuzzed_record(rng: random.Random, values: list) -> str:
    """Encode values as a CSV record, randomly adding redundant quoting or corrupting it."""
    record = encode_csv_record(values)
    if rng.random() < 0.75:
        return record
    all_quoted = ",".join(
        '"' + ("" if value is None else str(value)).replace('"', '""') + '"'
        for value in values
    )
    truncated = record[: rng.randrange(len(record) + 1)]
    only_commas = "," * (len(values) - 1)
    return rng.choice(
        [
            all_quoted,
            all_quoted,
            truncated,
            truncated,
            only_commas,
            "",
            " ",
            record + ",",
            '"' + record,
            record + '"',
        ]
    )


def write(folder: Path, n_rows: int = 700) -> str:
    rng = random.Random(7)

    def make_messages(make_values) -> list[tuple]:
        def make_timestamp() -> datetime:
            return START_TIME + timedelta(
                seconds=20 * rng.randrange(30),
                microseconds=rng.choice([0, 0, 1, 999, 1500]),
            )

        ids = rng.sample(range(-n_rows, 10 * n_rows), n_rows)
        return [
            (
                message_id,
                make_timestamp(),
                None if rng.random() < 0.02 else make_fuzzed_record(rng, make_values()),
            )
            for message_id in ids
        ]

    def make_training_line() -> str:
        values = visit(rng)
        if rng.random() < 0.1:
            values[-1] = rng.choice(
                ["spam", "+1", "01", "-0", "1.0", " 1", "1234567890"]
            )
        return make_fuzzed_record(rng, values).replace("\r", "").replace("\n", "")

    def make_score_row() -> tuple:
        uuid, time, _, item, _, label = visit(rng)
        run = rng.choice(
            [
                "spread",
                "spread",
                "tied",
                "bunched",
                "on thresholds",
                "no spam",
                "all spam",
                "unusable",
            ]
        )
        label = {"no spam": 0, "all spam": 1, "unusable": None}.get(run, label)
        score_by_run = {
            "tied": rng.randrange(5) / 4,
            "bunched": 0.7 + rng.random() * 1e-12,
            "on thresholds": rng.randrange(200) / 199,
        }
        score = (
            rng.choice(EDGE_CASE_SCORES)
            if rng.random() < 0.2
            else score_by_run.get(run, rng.random())
        )
        return uuid, run, time, item, label, score

    rows_by_table = {
        "labeled_visits": [visit(rng) for _ in range(n_rows)],
        "predict_visits": [visit(rng)[:5] for _ in range(n_rows)],
        "train_lines": [
            (number**5, make_training_line())
            for number in rng.sample(range(5 * n_rows), n_rows)
        ],
        "visit_messages": make_messages(lambda: visit(rng)[:5]),
        "reply_messages": make_messages(
            lambda: [
                visit(rng)[0],
                rng.choice(["0", "1", "0", "1", None, "0.0", " 1", "a\nb"]),
            ]
        ),
        "eval_scores": [make_score_row() for _ in range(2 * n_rows)],
        **_make_model_registry(),
    }
    # Edge cases: two files share an arrival time, one is empty, one is unlisted, and the last line belongs to no file.
    arrival_minutes = {0: 6, 1: 2, 2: 6, 9: 1}
    rows_by_table["train_files"] = [
        (file_id, START_TIME + timedelta(minutes=minute))
        for file_id, minute in arrival_minutes.items()
    ]
    rows_by_table["train_file_lines"] = [
        (row[0], index % 4)
        for index, row in enumerate(rows_by_table["train_lines"][:-1])
    ]
    table_schemas = TABLES | {
        "model_versions": schemas.MODEL_VERSION,
        "model_files": schemas.MODEL_FILE,
    }
    for name, rows in rows_by_table.items():
        records = [
            dict(zip(table_schemas[name].names, row, strict=True)) for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(table_schemas[name])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _make_model_registry() -> dict[str, list[tuple]]:
    """Build a registry of random networks, including a rollback and version ids registered out of order."""
    rng = np.random.default_rng(3)

    def make_network(path: str, widths: list[int], with_scaler: bool) -> tuple:
        layers = [
            {
                "weights": rng.normal(0, (2 / n_in) ** 0.5, (n_in, n_out)).tolist(),
                "bias": rng.normal(0, 0.1, n_out).tolist(),
            }
            for n_in, n_out in pairwise(widths)
        ]
        scaler = (
            (rng.normal(0, 0.3, 75).tolist(), rng.uniform(0.3, 2, 75).tolist())
            if with_scaler
            else (None, None)
        )
        return path, *scaler, layers

    return {
        "model_files": [
            *(
                make_network(f"shallow/{letter}", [75, 16, 1], True)
                for letter in "abcd"
            ),
            make_network("compact/a", [75, 16, 64, 16, 2], False),
            make_network("deep/a", [75, 32, 64, 128, 256, 128, 64, 32, 16, 2], False),
        ],
        "model_versions": [
            (30, "spam_shallow", "shallow/c", START_TIME + timedelta(minutes=7)),
            (41, "spam_deep", "deep/a", START_TIME),
            (5, "spam_shallow", "shallow/a", START_TIME + timedelta(minutes=1)),
            (9, "spam_shallow", "shallow/b", START_TIME + timedelta(minutes=3)),
            (
                12,
                "spam_shallow",
                "shallow/a",
                START_TIME + timedelta(minutes=5, microseconds=1),
            ),
            (20, "spam_shallow", "shallow/b", START_TIME + timedelta(minutes=8)),
            (2, "spam_compact", "compact/a", START_TIME),
        ],
    }
