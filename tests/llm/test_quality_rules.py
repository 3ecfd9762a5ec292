"""Test base quality counts against plain Python, and divergence from per-language reference distributions."""

from __future__ import annotations

from collections import Counter
from math import log2, sqrt

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    extract_words,
)
from tiercast.llm.quality_rules import (
    drop_low_quality,
    jensen_shannon,
    evaluate_quality,
    language_references,
)

CLEAN_ROWS = [
    (i, generate_text(i, 60 + 9 * i, lang), lang, "web")
    for i, lang in enumerate(["en", "de"] * 25)
]
# Deliberately low-quality texts, keyed by expected rejection reason.
LOW_QUALITY_TEXTS = {
    "characters": [
        generate_text(100, 300).upper(),
        generate_text(101, 300).replace(" ", " | "),
        generate_text(102, 80).replace(" ", "### "),
    ],
    "common_words": [generate_text(103, 900, "de")],
    "repetitive": [generate_text(104, 40) + "\nbuy it now" * 14],
    "short": [generate_text(105, 49)],
}


def reference_quality_counts(text: str | None) -> tuple:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + step
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for step in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_reference_and_only_low_quality_rows_fail_despite_many_duplicates(
    spark,
):
    reasons = {
        100 + i: reason
        for i, reason in enumerate(
            reason for reason in LOW_QUALITY_TEXTS for _ in LOW_QUALITY_TEXTS[reason]
        )
    }
    low_quality_rows = list(
        zip(reasons, (text for texts in LOW_QUALITY_TEXTS.values() for text in texts))
    )
    extra_rows = [
        (200, "a a a a"),
        (201, "a b\n \n \na b\na b \n<a>"),
        (202, generate_text(202), "rare", "web"),
    ]
    rows = [
        *CLEAN_ROWS,
        *low_quality_rows,
        *[low_quality_rows[0]] * 60,
        *extra_rows,
        *make_edge_case_rows(),
    ]
    quality_results = evaluate_quality(documents(spark, rows))
    actual = quality_results.collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [(row[0], *reference_quality_counts(row[1])) for row in rows],
    )
    short_text_reasons = dict.fromkeys(
        [200, 201, 9001, 9002, 9003, 9004, 9006], "short"
    )
    assert {
        row.doc_id: row.reason for row in actual if not row.kept
    } == reasons | short_text_reasons


def test_filters_with_references_from_another_corpus(spark):
    references = language_references(documents(spark, CLEAN_ROWS))
    docs = documents(
        spark,
        [
            (1, generate_text(1)),
            (1, generate_text(2).upper()),
            (None, generate_text(3)),
            (2, generate_text(4).upper(), None, None),
        ],
    )
    filtered_docs = drop_low_quality(docs, references=references)
    assert filtered_docs.columns == docs.columns
    assert {row[:2] for row in filtered_docs.collect()} == {
        (1, generate_text(1)),
        (None, generate_text(3)),
    }


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 3], [2, 6]), ([5, 0], [0, 1]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = (
        jensen_shannon(lit(left), lit(right)).alias(f"d{i}")
        for i, (left, right) in enumerate(pairs)
    )
    assert tuple(spark.range(1).select(*distances).first()) == (
        0,
        1,
        pytest.approx(sqrt(1.5 - 0.75 * log2(3))),
        None,
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1))]])
def test_applies_only_base_rules_without_references(spark, rows):
    quality_results = evaluate_quality(documents(spark, rows)).collect()
    assert [(row.kept, row.class_distance) for row in quality_results] == [
        (True, None)
    ] * len(rows)
