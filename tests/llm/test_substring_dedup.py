"""Tests for substring deduplication against a brute-force Python reference that counts every window."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    extract_words,
)
from tiercast.llm.substring_dedup import remove_repeats


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    words_by_doc = [extract_words(row[1]) for row in rows]
    ngrams_by_doc = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = []
    for row, words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        expected.append(
            (
                row[0],
                deduped_text,
                len(words),
                len(removed),
                [(run[0], run[-1] + 1) for run in runs],
            )
        )
    return expected


@pytest.mark.parametrize("window", [6, 35])
def test_dedup_matches_brute_force_across_chunks(spark, window):
    rng = random.Random(3)
    shared = generate_text(0, 60)
    texts = [
        f"{generate_text(i, i % 50)} {shared * (i % 3 == 0)}\n{generate_text(-i - 500, 80)}"
        for i in range(1, 240)
    ]
    texts += [" ".join(rng.choices("abcd", k=rng.randrange(60))) for _ in range(30)]
    texts += [
        f"{generate_text(700, n)} between {generate_text(700, n)}" for n in (34, 35)
    ] + ["ho " * 36, shared.upper()]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = remove_repeats(
        documents(spark, rows), window, chunk_bytes=40_000
    ).collect()
    assert_same_rows(
        [(row[0], " ".join(extract_words(row[1])), *row[2:]) for row in result],
        reference_substring_dedup(rows, window),
    )


def test_preserves_whitespace_in_remaining_text(spark):
    result = remove_repeats(
        documents(spark, [(1, " x\ta b\nc  y\n"), (2, "z\n\na  b c "), (3, None)]),
        window=3,
    )
    assert sorted(row[:2] for row in result.collect()) == [
        (1, " x\ty\n"),
        (2, "z\n\n"),
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
