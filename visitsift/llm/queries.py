"""Queries that run each text operator on the full tables in a data directory. Each takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad, sha2

from visitsift.llm import (
    bpe,
    class_model,
    decontamination,
    language_id,
    quality,
    sentence_spans,
    sharding,
    simhash,
    token_files,
)
from visitsift.sources import storage, tables

END_OF_DOCUMENT = 2
N_SHARDS = 24


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table, repartitioning if it has too few files to use all cores."""
    path = tables.table_path(data_dir, table_name)
    return tables.repartition_if_needed(spark.read.parquet(path).select(*columns), path)


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and the evidence for each leaked item."""
    docs_df = read_table(spark, data_dir, "documents", "doc_id", "text")
    benchmark_df = read_table(spark, data_dir, "benchmark", "item_id", "text")
    return decontamination.find_leaks(docs_df, benchmark_df).select(
        "doc_id", "contaminated", "leaks"
    )


def round_trip_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as seekable token files, read them back, and return each document's offset and checksum."""
    output_dir = storage.new_scratch_path(spark, "tokens")
    docs_df = spark.read.parquet(tables.table_path(data_dir, "documents"))
    token_files.write_token_files(
        docs_df, output_dir, get_tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT
    )
    tokens_df = token_files.read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language's reference distributions, and ``kept`` flag."""
    docs_df = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = quality.evaluate_quality(
        docs_df, quality.fit_reference_distributions(docs_df)
    )
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "reference",
        "char_distance",
        "word_distance",
    )


def find_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal, and the smallest id in its group of near duplicates."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def round_trip_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    docs_df = read_table(spark, data_dir, "documents", "doc_id", "text")
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return bpe.encode(docs_df, vocabulary, packed=True, with_decoded=True).select(
        "doc_id", "n_tokens", *digests
    )


def deduplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report what was removed."""
    return sentence_spans.remove_repeated_spans(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )


def compute_shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards with equal row counts, stratified by source.

    ``size`` is the text size plus eight bytes. ``grown_shard`` is null, as adding a shard moves every shard boundary.
    """
    docs_df = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharding.assign_shards(docs_df, N_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def compute_class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class trigram model trained with one of seven folds held out."""
    docs_df = read_table(spark, data_dir, "documents", "doc_id", "text").withColumn(
        "held_out", _in_fold(2, of=7)
    )
    model = class_model.fit_class_model(docs_df.filter(~col("held_out")))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scores_df = class_model.score_texts(docs_df, model)
    return scores_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a nearest-centroid model trained with one of five folds held out."""
    docs_df = read_table(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    ).withColumn("held_out", _in_fold(0, of=5))
    model = language_id.fit_language_model(docs_df.filter(~col("held_out")))
    return language_id.identify_languages(docs_df.drop("lang"), model).drop("text")


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by the CRC32 of the document id, so any tool can reproduce it. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
