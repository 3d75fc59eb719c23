"""Test corpus helpers. All texts, including the languages and the junk inputs, are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import table

# Per language: function words, and the syllables used to generate all other words.
LANGUAGES = {
    "northern": (
        "the of and to in is".split(),
        "th er on an re he in ed nd ha at st".split(),
    ),
    "southern": (
        "la de que el y con".split(),
        "ción ña rr ue os ez do ci ga ll mi bo".split(),
    ),
    "eastern": (
        "и в не на что он".split(),
        "ра то ни ко ст ве ли мо жи ду ча бы".split(),
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS ",
    "İstanbul ẞ ǅ é naïve no break\u0085next \x1c\x00 end",
    "访客来了。他们走了！真的吗？ 🙂🙂 👩‍👧",
    "it's  they'll 'S ''s 12,5% a1b2  \n\n x\t y <|endoftext|> \\n",
    "aaaaaaaaaaa !!!!!!!!! 000000000      \n\n\n\n",
    "12345 ... ---",
    "w" * 3000,
]


def generate_text(seed: int, n_words: int, language: str = "northern") -> str:
    """Generate random text with eight words per sentence and three sentences per line."""
    rng, (function_words, syllables) = random.Random(seed), LANGUAGES[language]
    words = [
        (
            rng.choice(function_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    separators = {7: ". ", 15: ". ", 23: ".\n"}
    return "".join(
        word + separators.get(index % 24, " ") for index, word in enumerate(words)
    ).strip()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. By default, ids are sequential from 0."""
    texts = list(texts)
    return table(
        spark,
        "doc_id long, text string",
        zip(ids or range(len(texts)), texts, strict=True),
    ).repartition(3)


def labelled(
    spark: SparkSession, rows: Iterable[tuple[str | None, str | None]]
) -> DataFrame:
    rows_with_ids = ((doc_id, *row) for doc_id, row in enumerate(rows))
    return table(
        spark, "doc_id long, text string, lang string", rows_with_ids
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named columns with the sentinel ``theirs``, plus a map column and one with a special-character name."""
    edge_case_columns = {"a.b`c": lit(1), "tags": create_map(lit("k"), lit("v"))}
    return docs.withColumns(dict.fromkeys(names, lit("theirs")) | edge_case_columns)


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0),
    )


def words_of(text: str | None, *, lower: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)
