"""From raw documents to token ids: language filter, near duplicates, repeated passages, benchmark leaks, encoding.

A stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it kept. All but the last return the
columns of ``documents``. ``sf_dir`` is the folder that holds ``documents.parquet`` and ``benchmark.parquet``.

Every stage accepts an empty table, nulls in any column, repeated rows and further columns of any name. Null and empty
texts go in the first stage and repeated rows in the second; a stage that is run on its own treats them as it says.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from visitsift.llm import (
    bpe,
    decontamination,
    language_id,
    queries,
    sentence_spans,
    simhash,
)
from visitsift.sources import storage, tables


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the documents' labels and drop texts that have no letters or match no known language.

    If no document is labeled, there are no languages to compare against, so every text containing a letter is kept.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return _apply_with_isolated_columns(
        docs,
        lambda df: language_id.identify_languages(df, model).filter(~col("rejected")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id of each group of near duplicates. Texts without words are one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, recompute ``n_chars``, and drop documents left blank by the removal."""
    has_content = (col("removed_bytes") == 0) | col("text").rlike(r"\S")
    cleaned = _apply_with_isolated_columns(
        docs, lambda df: sentence_spans.remove_repeated_spans(df).filter(has_content)
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a copy, excerpt or paraphrase of a benchmark item. Null and empty texts are kept."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark", "item_id", "text")
    return _apply_with_isolated_columns(
        docs,
        lambda df: decontamination.find_leaks(df, benchmark).filter(
            ~col("contaminated")
        ),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts with BPE and return ``(doc_id, ids, n_tokens, round_trip)``.

    ``round_trip`` indicates whether the token ids decode to the original text. A null text yields no tokens.
    """
    vocabulary = bpe.Vocabulary.load(
        queries.get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    encoded = bpe.encode(docs.select("doc_id", "text"), vocabulary, with_decoded=True)
    round_trip = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded.select("doc_id", "ids", "n_tokens", round_trip.alias("round_trip"))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet on shared storage."""
    scratch_dir = storage.new_scratch_path(spark, "corpus")
    path = tables.table_path(sf_dir, "documents")
    docs = spark.read.parquet(path)
    for name, stage in STAGES:
        result = stage(spark, tables.repartition_if_needed(docs, path), sf_dir)
        path = f"{scratch_dir}/{name}"
        docs = storage.materialize(result, path)
    return docs


def _apply_with_isolated_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` with all columns except ``doc_id`` and ``text`` aliased, so its outputs cannot overwrite them."""
    aliases = [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return step(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
