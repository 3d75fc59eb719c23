import random
import re
from itertools import accumulate, pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from visitsift.llm.sentence_spans import SpanRules, remove_repeated_spans

SENTENCE_PATTERN = re.compile(
    r"""(?=\S).*?(?:[.!?]["')\]]?(?:\s+|\Z)|[。！？]\s*|\n\s*|\Z)""",
    re.ASCII | re.DOTALL,
)
WORD_PATTERN = re.compile(r"(?=\S)\S*?(?:[。！？]\s*|\s+|\Z)", re.ASCII)


def split_clauses(sentence: str, rules: SpanRules) -> list[str]:
    words = list(re.finditer(r"\S+", sentence, re.ASCII))
    window_starts = range(len(words) - 9) if len(words) > rules.longest_sentence else []
    shortest_word_indices = (
        min(range(start, start + 10), key=lambda i: len(words[i][0].encode()))
        for start in window_starts
    )
    boundaries = sorted(
        {
            0,
            *(
                words[i].start()
                for i in shortest_word_indices
                if words[i][0] != words[i - 1][0]
            ),
            len(sentence),
        }
    )
    return [sentence[start:end] for start, end in pairwise(boundaries)]


def generate_unpunctuated_text(seed: int, n_words: int) -> str:
    return " ".join(words_of(generate_text(seed, n_words, "southern").replace(".", "")))


def find_periodic_spans(
    words: list[str], rules: SpanRules
) -> list[tuple[int, int, int]]:
    length, spans = rules.enough_words + 21, []
    for start in range(len(words) - length + 1):
        end = start + length
        if start and len(set(words[start - 1 : end])) == 1:
            spans[-1] = (*spans[-1][:2], end)
        elif words[start] == words[start + 1] or words[end - 11] == words[end - 10]:
            spans.append((start, end, end))
    return spans


def remove_duplicate_spans_reference(
    texts: list[str | None], rules: SpanRules
) -> list[str | None]:
    def meets_min_length(span: list[str]) -> bool:
        n_words = sum(len(words_of(sentence)) for sentence in span)
        return (
            n_words >= rules.enough_words
            or n_words >= rules.min_words
            and len(span) >= rules.sentences
        )

    seen, results = set(), []
    for text in texts:
        sentences = [
            clause
            for sentence in SENTENCE_PATTERN.findall(text or "")
            for clause in split_clauses(sentence, rules)
        ]
        candidates = [
            (a, b)
            for b in range(len(sentences) + 1)
            for a in range(max(b - 40, 0), b)
            if meets_min_length(sentences[a:b])
        ]
        spans = {
            (a, b)
            for a, b in candidates
            if (a, b - 1) not in candidates or (a + 1, b) not in candidates
        }
        if (
            not candidates
            and sum(len(words_of(sentence)) for sentence in sentences)
            >= rules.min_words
        ):
            spans = {(0, len(sentences))}
        words_with_whitespace = [
            word for sentence in sentences for word in WORD_PATTERN.findall(sentence)
        ]
        words = [word for sentence in sentences for word in words_of(sentence)]
        offsets = [0, *accumulate(len(words_of(sentence)) for sentence in sentences)]
        duplicate_positions = set()
        for start, key_end, end in sorted(
            {(offsets[a], offsets[b], offsets[b]) for a, b in spans}
            | {*find_periodic_spans(words, rules)}
        ):
            duplicate_positions |= (
                set(range(start, end)) if tuple(words[start:key_end]) in seen else set()
            )
            seen.add(tuple(words[start:key_end]))
        deduplicated_text = "".join(
            word
            for pos, word in enumerate(words_with_whitespace)
            if pos not in duplicate_positions
        )
        results.append(
            text and text.removesuffix("".join(sentences)) + deduplicated_text
        )
    return results


@pytest.mark.parametrize(
    "rules",
    [
        SpanRules(),
        SpanRules(sentences=2, min_words=1, enough_words=1000),
        SpanRules(longest_sentence=12),
    ],
)
def test_span_removal_matches_sequential_scan_in_id_order(spark, rules):
    rng = random.Random(0)
    terminators = [". ", "!  ", "?\n", '." ', "\r\n\n", "。", " . "]
    sentence_pool = [
        generate_unpunctuated_text(n, rng.choice([1, 2, 7, 7, 13, 31]))
        for n in range(9)
    ]
    sentence_pool = [sentence + rng.choice(terminators) for sentence in sentence_pool]
    texts = [
        rng.choice(["", " \n"])
        + "".join(rng.choices(sentence_pool, k=rng.randrange(14)))
        for _ in range(120)
    ]
    texts += EDGE_CASE_TEXTS * 2
    rows = collect_sorted_by_id(remove_repeated_spans(documents(spark, texts), rules))
    expected = remove_duplicate_spans_reference(texts, rules)
    assert [row["text"] for row in rows] == expected
    removed_bytes = [
        len((text or "").encode()) - len((remaining or "").encode())
        for text, remaining in zip(texts, expected)
    ]
    assert [row["removed_bytes"] for row in rows] == removed_bytes
    assert sum(map(bool, removed_bytes)) > 40


def test_shared_passage_is_kept_only_in_first_document(spark):
    passage = generate_text(0, 56)
    prefixes = [generate_text(seed, 32) for seed in range(1, 300)] + [
        generate_text(300, 200_000)
    ]
    texts = [
        f"{prefix} {passage}\nEnd of text {i}." for i, prefix in enumerate(prefixes)
    ]
    rows = collect_sorted_by_id(remove_repeated_spans(documents(spark, texts)))
    assert [row["text"] for row in rows] == [
        texts[0],
        *(text.replace(f"{passage}\n", "") for text in texts[1:]),
    ]
    assert rows[1]["removed"] == [
        {"start": len(prefixes[1]) + 1, "end": len(prefixes[1]) + len(passage) + 2}
    ]


def test_removes_passage_from_unpunctuated_text_at_every_offset(spark):
    def generate_unique_text(seed: int, n_words: int) -> str:
        return " ".join(
            f"{word}{seed}"
            for word in words_of(generate_unpunctuated_text(seed, n_words))
        )

    passage = generate_unpunctuated_text(300, 51)
    repeated_word_text = generate_unpunctuated_text(301, 100_000) + " again" * 200
    contexts = [
        (
            generate_unique_text(offset, offset),
            generate_unique_text(100 + offset, 60 - offset),
        )
        for offset in range(61)
    ]
    texts = [
        *(f"{prefix} {passage} {suffix}" for prefix, suffix in contexts),
        repeated_word_text,
    ]
    first_row, *duplicate_rows, unique_row = collect_sorted_by_id(
        remove_repeated_spans(documents(spark, texts))
    )
    assert (first_row["text"], unique_row["text"]) == (texts[0], texts[-1])
    for row, (prefix, suffix) in zip(duplicate_rows, contexts[1:], strict=True):
        assert row["text"].startswith(prefix) and row["text"].endswith(suffix)
        assert len(words_of(row["text"])) < 60 + 20


def assert_duplicate_passages_removed(
    spark, cases: list[tuple[str, str, list[str], str]]
) -> None:
    texts = [
        text
        for original, prefix, words, suffix in cases
        for text in (original, " ".join([prefix, *words, suffix]))
    ]
    rows = collect_sorted_by_id(remove_repeated_spans(documents(spark, texts)))
    assert [row["text"] for row in rows[::2]] == texts[::2]
    for row, (_, prefix, words, suffix) in zip(rows[1::2], cases, strict=True):
        allowed_remainders = (
            words[:head] + words[len(words) - tail :]
            for head in range(11)
            for tail in range(11)
        )
        assert row["text"] in {
            " ".join([prefix, *remainder, suffix]) for remainder in allowed_remainders
        }


def test_removes_punctuated_passage_at_every_sentence_offset(spark):
    cases = []
    for length in (9, 10, 11, 17, 26, 29, 40, 50):
        for offset in range(length):
            words = words_of(generate_unpunctuated_text(len(cases), 150))
            words = [
                word + "." * (pos % length == length - 1)
                for pos, word in enumerate(words)
            ]
            cases.append(
                (
                    " ".join(words),
                    "As a note has it,",
                    words[offset : offset + 51],
                    "or so I am told.",
                )
            )
    assert_duplicate_passages_removed(spark, cases)


def test_removes_passage_starting_or_ending_in_repeated_word_run(spark):
    cases = []
    for offset in range(130):
        words = words_of(generate_unpunctuated_text(offset, 120))
        words[60:60] = [str(offset)] * 60
        cases.append(
            (
                " ".join(words),
                "As a note has it,",
                words[offset : offset + 51],
                "or so I am told.",
            )
        )
    assert_duplicate_passages_removed(spark, cases)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    text = generate_text(0, 40)
    docs = documents(
        spark, [text, text, text, text.replace(" ", "\t")], [None, 5, 5, 6]
    )
    rows = collect_sorted_by_id(
        remove_repeated_spans(with_conflicting_columns(docs, "key", "removed"))
    )
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (5, text),
        (5, text),
        (6, ""),
        (None, ""),
    ]
    assert {row["key"] for row in rows} == {"theirs"}
    assert remove_repeated_spans(documents(spark, [])).collect() == []


@pytest.mark.parametrize("settings", [{"min_words": 40}, {"longest_sentence": 9}])
def test_rejects_invalid_span_rules(settings):
    with pytest.raises(ValueError):
        SpanRules(**settings)
