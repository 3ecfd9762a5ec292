"""Test the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    extract_words,
)
from tiercast.llm import jaccard_join
from tiercast.llm.components import connected_components
from tiercast.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)

SMALL_TASK_CONFIG = {
    "chunk_bytes": 60_000,
    "matches_per_salt": 50,
    "pairs_per_tile": 2000,
}


def shingles(text: str | None, size: int) -> frozenset:
    words = [word.encode().lower() for word in extract_words(text)]
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    )


def reference_similar_pairs(doc_shingles: list[tuple], threshold: float) -> list[tuple]:
    overlaps = (
        (a, b, len(x & y), len(x) + len(y) - len(x & y))
        for (a, x), (b, y) in combinations(doc_shingles, 2)
        if x and y
    )
    return [
        pair for pair in overlaps if 100 * pair[2] >= round(100 * threshold) * pair[3]
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Return near duplicates around the threshold, sliding-window texts, and tiny-vocabulary texts whose shingles all recur."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(cluster, 100), 100 * cluster + i, i % 6)
        for cluster in range(6)
        for i in range(14)
    ]
    texts += [
        " ".join(generate_text(50, 400).split()[start : start + 100])
        for start in range(0, 300, 12)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 70))) for _ in range(60)]
    texts += ["Äb c", "äb c", "äB\n\tC ", "1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8"]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_groups_match_connected_components_of_reference_pairs(spark):
    rows = [*make_near_duplicate_rows(), *make_edge_case_rows()]
    doc_shingles = [(row[0], shingles(row[1], 5)) for row in rows]
    components = {doc_id: {doc_id} for doc_id, _ in doc_shingles}
    for a, b, *_ in reference_similar_pairs(
        [entry for entry in doc_shingles if entry[0] is not None], 0.75
    ):
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    actual = find_similar_groups(
        documents(spark, rows), SimilarityConfig(**SMALL_TASK_CONFIG)
    ).drop("text_hash")
    assert_same_rows(
        collect_rows(actual),
        [
            (doc_id, len(shingle_set), min(components[doc_id]))
            for doc_id, shingle_set in doc_shingles
        ],
    )


@pytest.mark.parametrize(("size", "threshold"), [(5, 0.75), (3, 0.4)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, size, threshold):
    doc_shingles = sorted(
        (doc_id, shingles(text, size)) for doc_id, text in make_near_duplicate_rows()
    )
    canonical_ids = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(doc_shingles)
    }
    pairs, duplicates = find_similar_pairs(
        documents(spark, make_near_duplicate_rows()),
        SimilarityConfig(size, threshold, **SMALL_TASK_CONFIG),
    )
    assert sorted(collect_rows(pairs)) == reference_similar_pairs(
        [
            (i, shingle_set)
            for i, shingle_set in doc_shingles
            if canonical_ids[shingle_set] == i
        ],
        threshold,
    )
    assert sorted(collect_rows(duplicates)) == [
        (doc_id, canonical_ids[shingle_set])
        for doc_id, shingle_set in doc_shingles
        if canonical_ids[shingle_set] != doc_id
    ]


def test_deduplicates_large_group_without_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []

    def verify_spy(pairs, *args, verify=jaccard_join._verify):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    group = [
        (i, apply_random_edits(generate_text(0, 200), i, i % 3)) for i in range(900)
    ]
    docs = documents(
        spark,
        [
            *group,
            *group[:2],
            (901, generate_text(1)),
            (902, None),
            (None, generate_text(2)),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and sorted(
        row.doc_id for row in deduplicated.collect()
    ) == [0, 901, 902]
    assert sum(pair_counts) < 10 * len(group)


def test_connected_components_handles_long_shuffled_chain(spark):
    nodes = random.Random(2).sample(range(-20, 20), 40)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (70, 71), (71, 70), (80, 80)], "a long, b long"
    )
    assert dict(collect_rows(connected_components(edges))) == dict.fromkeys(
        range(-19, 20), -20
    ) | {71: 70}


def test_empty_input_returns_no_groups(spark):
    assert find_similar_groups(documents(spark, [])).collect() == []
