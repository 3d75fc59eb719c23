from collections import Counter
from dataclasses import replace
from functools import cache
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from visitsift.llm import queries
from visitsift.llm.class_model import fit_class_model, score_texts
from visitsift.llm.word_classes import (
    ClusteringConfig,
    WordClasses,
    run_sequential_exchange,
)

END = " "
SMALL_CLUSTERING_CONFIG = ClusteringConfig(
    n_classes=8, n_endings=100, seed_words=20, min_count=4
)
TRAINING_TEXTS = [
    *(
        generate_text(seed, 120, language)
        for seed in range(15)
        for language in LANGUAGES
    ),
    *EDGE_CASE_TEXTS,
]


def tokenize(text: str | None) -> list[str]:
    return [*words_of(text, lower=True), END]


def extract_trigrams(text: str | None) -> list[tuple[str, ...]]:
    tokens = [END, END, *tokenize(text)]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def get_word_classes(
    word_classes: WordClasses, texts: list[str | None]
) -> dict[str, int]:
    words = sorted({word for text in texts for word in words_of(text, lower=True)})
    return dict(
        zip(
            words, word_classes.classes[word_classes.units_of(pa.array(words))].tolist()
        )
    ) | {END: word_classes.n_classes - 1}


def compute_log_likelihood(bigrams: np.ndarray, classes: np.ndarray) -> float:
    one_hot = np.eye(classes.max() + 1)[classes]
    pair_counts = one_hot.T @ bigrams @ one_hot
    ratios = (
        pair_counts
        / np.maximum(np.outer(pair_counts.sum(axis=1), pair_counts.sum(axis=0)), 1)
    )[pair_counts > 0]
    return pair_counts[pair_counts > 0] @ np.log(ratios)


@pytest.fixture(scope="module")
def model(spark):
    return fit_class_model(
        documents(spark, TRAINING_TEXTS), clustering=SMALL_CLUSTERING_CONFIG
    )


def test_exchange_recovers_hidden_classes_and_converges_to_local_optimum():
    rng = np.random.default_rng(0)
    hidden_class = 0
    sequence = [12]
    for _ in range(4000):
        hidden_class = (hidden_class + (rng.random() < 0.9)) % 3
        sequence.append(4 * hidden_class + rng.integers(4))
    bigrams = np.zeros((13, 13))
    np.add.at(bigrams, (sequence, np.roll(sequence, -1)), 1)
    classes = run_sequential_exchange(bigrams, 4, 20)
    assert sorted(tuple(set(group)) for group in classes[:12].reshape(3, 4)) == [
        (0,),
        (1,),
        (2,),
    ]

    classes = run_sequential_exchange(bigrams, 7, 50)
    for unit, candidate_class in np.ndindex(12, 6):
        reassigned = np.where(np.arange(13) == unit, candidate_class, classes)
        assert (
            compute_log_likelihood(bigrams, reassigned)
            <= compute_log_likelihood(bigrams, classes) + 1e-6
        )


def test_distributed_sweep_assigns_best_class_to_each_word_independently(spark, model):
    initial_classes = fit_class_model(
        documents(spark, TRAINING_TEXTS),
        clustering=replace(SMALL_CLUSTERING_CONFIG, sweeps=0),
    ).classes
    before, after = (
        get_word_classes(word_classes, TRAINING_TEXTS)
        for word_classes in (initial_classes, model.classes)
    )
    word_index = {word: index for index, word in enumerate(before)}
    bigrams = np.zeros((len(before),) * 2)
    for _, first, second in (
        trigram for text in TRAINING_TEXTS for trigram in extract_trigrams(text)
    ):
        bigrams[word_index[first], word_index[second]] += 1
    assert before != after
    for word in model.classes.words[SMALL_CLUSTERING_CONFIG.seed_words :].to_pylist()[
        ::20
    ]:
        log_likelihoods = [
            compute_log_likelihood(
                bigrams, np.array(list((before | {word: candidate_class}).values()))
            )
            for candidate_class in range(7)
        ]
        assert log_likelihoods[after[word]] == pytest.approx(
            max(log_likelihoods), abs=1e-6
        )


@pytest.mark.parametrize(("max_words", "sweeps"), [(5, 1), (40, 2)])
def test_scores_are_independent_of_lookup_table_size(spark, max_words, sweeps):
    training_docs = documents(spark, TRAINING_TEXTS + TRAINING_TEXTS[:2])
    config = replace(SMALL_CLUSTERING_CONFIG, sweeps=sweeps)
    full_model = fit_class_model(training_docs, clustering=config)
    bounded_model = fit_class_model(
        training_docs, clustering=replace(config, max_words=max_words)
    )
    assert len(bounded_model.classes.words) <= 40 < len(full_model.classes.words)
    np.testing.assert_array_equal(bounded_model.transitions, full_model.transitions)
    np.testing.assert_array_equal(
        bounded_model.emission_totals, full_model.emission_totals
    )

    docs = with_conflicting_columns(
        documents(spark, [*TRAINING_TEXTS, *EDGE_CASE_TEXTS, generate_text(99, 2000)]),
        "overflow",
        "text_hash",
    )
    for row, expected in zip(
        collect_sorted_by_id(score_texts(docs, bounded_model)),
        collect_sorted_by_id(score_texts(docs, full_model)),
        strict=True,
    ):
        assert row["score"] == pytest.approx(expected["score"], rel=1e-9)
        assert row["overflow"] == row["text_hash"] == "theirs"


@pytest.mark.parametrize("lookup_words", [5, 100_000])
def test_scores_match_reference_model_with_same_classes(spark, model, lookup_words):
    texts = [
        *TRAINING_TEXTS[:3],
        *EDGE_CASE_TEXTS,
        generate_text(99, 60_000),
        "Never SEEN the THE",
        "one",
        "one",
    ]
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    class_by_word = get_word_classes(model.classes, TRAINING_TEXTS + texts)
    total_tokens = counts.total()
    class_trigrams = [
        tuple(map(class_by_word.get, trigram))
        for text in TRAINING_TEXTS
        for trigram in extract_trigrams(text)
    ]
    tokens_per_class = Counter(classes[-1] for classes in class_trigrams)
    types_per_class = Counter(map(class_by_word.get, counts))

    @cache
    def compute_transition_prob(*classes: int) -> float:
        if len(classes) == 1:
            return (tokens_per_class[classes[0]] + 1) / (total_tokens + 8)
        successor_counts = Counter(
            ngram[-1]
            for ngram in class_trigrams
            if ngram[-len(classes) : -1] == classes[:-1]
        )
        n_distinct = max(len(successor_counts), 1)
        return (
            successor_counts[classes[-1]]
            + n_distinct * compute_transition_prob(*classes[1:])
        ) / (successor_counts.total() + n_distinct)

    def compute_token_prob(*trigram: str) -> float:
        token = trigram[-1]
        token_class = class_by_word[trigram[-1]]
        emission = (
            1
            if token == END
            else (counts[token] + 0.5)
            / (tokens_per_class[token_class] + 0.5 * (types_per_class[token_class] + 1))
        )
        return compute_transition_prob(*map(class_by_word.get, trigram)) * emission

    docs = with_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 2), None, None]),
        "score",
        "row",
        "word",
        "n",
    )
    for row, text in zip(
        collect_sorted_by_id(score_texts(docs, model, lookup_words)), texts, strict=True
    ):
        tokens = tokenize(text)
        unigram_score = sum(
            log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
            for token in tokens
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-9)
        assert row["score"] == pytest.approx(
            sum(
                log10(compute_token_prob(*trigram))
                for trigram in extract_trigrams(text)
            ),
            rel=1e-9,
        )
        assert row["row"] == row["word"] == "theirs"
    assert (10**model.transitions).sum(axis=-1) == pytest.approx(1)


def test_model_excludes_held_out_texts_from_training_and_beats_unigram_baseline(
    spark, folder
):
    held_out = [crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(150)]
    texts = [
        generate_text(doc_id, 300, list(LANGUAGES)[doc_id % 3])
        + " secret" * is_held_out
        for doc_id, is_held_out in enumerate(held_out)
    ]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    rows = collect_sorted_by_id(queries.compute_class_model_scores(spark, folder))
    assert (
        [row["held_out"] for row in rows]
        == [row["n_known"] < row["n_tokens"] for row in rows]
        == held_out
    )
    assert {row["train_tokens"] for row in rows} == {301 * held_out.count(False)}
    assert all(row["score"] > row["base_score"] for row in rows)


def test_empty_corpus_produces_uniform_model(spark):
    model = fit_class_model(
        documents(spark, []), clustering=ClusteringConfig(n_classes=10)
    )
    assert score_texts(documents(spark, []), model).collect() == []
    (row,) = collect_sorted_by_id(score_texts(documents(spark, ["two words"]), model))
    assert list(row.values()) == pytest.approx([0, 3, 0, 0, -3, 10])
