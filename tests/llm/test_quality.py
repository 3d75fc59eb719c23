import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    labelled,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from visitsift.llm import quality, queries

CLEAN_DOCS = [
    (generate_text(seed, 150, language), language)
    for seed in range(20)
    for language in LANGUAGES
]


@pytest.fixture(scope="module")
def references(spark) -> quality.ReferenceDistributions:
    noisy_docs = [
        ("#$% " * 500, "northern"),
        (None, "northern"),
        ("too little", "rare"),
        (generate_text(0, 2000), None),
    ]
    return quality.fit_reference_distributions(labelled(spark, CLEAN_DOCS + noisy_docs))


def plain_counts(text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_jensen_shannon_distance_matches_known_values():
    distances = quality.jensen_shannon_distance(
        np.array([[1, 0], [0, 1], [0.5, 0.5]]), np.array([1, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_quality_counts_match_python_reference(spark, references):
    repeated_text = generate_text(1, 15)
    boundary_texts = [
        f"{repeated_text} {generate_text(2, n_filler_words)} {repeated_text}"
        for n_filler_words in (69, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        repeated_text,
        repeated_text,
        "a\n \n \na\na \n\na\r\n#<|>",
        "x " * 9,
        generate_text(3, 200_000),
    ]
    rows = collect_sorted_by_id(
        quality.evaluate_quality(
            with_conflicting_columns(documents(spark, texts), "n_words", "kept"),
            references,
        )
    )
    expected = list(map(plain_counts, texts))
    assert [{name: row[name] for name in expected[0]} for row in rows] == expected
    assert [row["kept"] for row in rows] == [not row["base_failed"] for row in expected]


def test_divergence_filter_rejects_low_quality_and_keeps_clean_text_of_any_length(
    spark, references
):
    # The low-quality texts are synthetic.
    text = generate_text(50, 200)
    function_words = LANGUAGES["northern"][0]
    keywords = " ".join(
        word for word in words_of(text) if word.strip(".") not in function_words
    )
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "$$ "),
        keywords,
        generate_text(50, 200, "southern"),
    ]
    clean_texts = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate([20, 39, 40, 80, 500, 5000], 100)
    ]
    rows = collect_sorted_by_id(
        quality.evaluate_quality(
            labelled(
                spark, [(text, "northern") for text in low_quality_texts + clean_texts]
            ),
            references,
        )
    )
    assert [row["kept"] for row in rows] == [False] * 4 + [True] * 6
    assert not any(row["base_failed"] for row in rows)
    assert [row["word_distance"] is None for row in rows[4:7]] == [True, True, False]

    doc_counts = Counter(word.strip(".") for word in words_of(clean_texts[4]))
    reference_counts = Counter(
        word.strip(".")
        for text, lang in CLEAN_DOCS
        if lang == "northern"
        for word in words_of(text)
    )
    top_words = sorted(
        reference_counts, key=lambda word: (-reference_counts[word], word)
    )[:16]
    frequencies = [
        [counts[word] / counts.total() for word in top_words]
        for counts in (doc_counts, reference_counts)
    ]
    distance = quality.jensen_shannon_distance(
        *(np.append(freqs, 1 - sum(freqs)) for freqs in frequencies)
    )
    assert rows[8]["word_distance"] == pytest.approx(distance)


def test_unknown_language_falls_back_to_nearest_reference(spark, references):
    rows = [
        (generate_text(7, 90, "southern"), None),
        (generate_text(7, 90, "eastern"), "rare"),
        (generate_text(7, 90), "northern"),
    ]
    results = collect_sorted_by_id(
        quality.evaluate_quality(labelled(spark, rows), references)
    )
    assert [row["reference"] for row in results if row["kept"]] == [
        "southern",
        "eastern",
        "northern",
    ]


def test_only_count_filters_apply_without_references(spark, folder):
    empty_references = quality.fit_reference_distributions(labelled(spark, []))
    assert (
        quality.evaluate_quality(labelled(spark, []), empty_references).collect() == []
    )
    labelled(spark, [(generate_text(0, 50).upper(), None), (None, None)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    rows = collect_sorted_by_id(queries.evaluate_document_quality(spark, folder))
    assert [(row["kept"], row["reference"], row["char_distance"]) for row in rows] == [
        (True, None, None),
        (False, None, None),
    ]
