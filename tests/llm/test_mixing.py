"""Test that raked sampling probabilities satisfy all marginal targets simultaneously."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tiercast.llm import mixing
from tiercast.llm.mixing import (
    MixtureConfig,
    rake,
    sample_mixture,
    compute_sampling_probabilities,
)
from tiercast.llm.topics import with_topics


def compute_token_shares(rows, margin: str, weight_col: str) -> dict:
    token_counts = Counter()
    for row in rows:
        token_counts[row[margin]] += row.n_tokens * row[weight_col]
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


def test_expected_and_sampled_token_shares_meet_all_margins_with_skewed_source(spark):
    rng = random.Random(5)
    rows = [
        (
            i,
            "w " * rng.randrange(1, 30),
            rng.choice(["en", "en", "de", None]),
            rng.choice("aaabc"),
        )
        for i in range(6000)
    ]
    docs = documents(spark, rows).withColumn(
        "theme", (col("doc_id") % 3 == 0) & (col("source") != "b")
    )
    targets = {
        "source": {"a": 0.3, "b": 0.3, "c": 0.4},
        "lang": {"en": 0.4, "de": 0.5},
        "topic": {"true": 0.3},
    }
    mixture = MixtureConfig(targets, token_share=0.35)
    result = compute_sampling_probabilities(docs, mixture, topic="theme").collect()
    for margin, remainder in (
        ("source", {}),
        ("lang", {None: 0.1}),
        ("topic", {"false": 0.7}),
    ):
        assert compute_token_shares(result, margin, "probability") == pytest.approx(
            targets[margin] | remainder, abs=1e-4
        )
        assert compute_token_shares(result, margin, "selected") == pytest.approx(
            targets[margin] | remainder, abs=0.04
        )
    assert max(row.probability for row in result) == 1
    sampling_fraction = np.average(
        [row.probability for row in result], weights=[row.n_tokens for row in result]
    )
    assert sampling_fraction == pytest.approx(0.35, abs=1e-4)
    sample = sample_mixture(docs.repartition(5), mixture, topic="theme")
    assert sample.columns == docs.columns
    assert sorted(row.doc_id for row in sample.collect()) == sorted(
        row.doc_id for row in result if row.selected
    )


@pytest.mark.parametrize("margin", ["source", "lang"])
def test_upweights_long_tail_values_relative_to_hot_key(spark, margin):
    values = ["hot"] * 500 + [None, "", *(f"small-{i}" for i in range(998))]
    rows = [
        (i, "w w", *(("en", value) if margin == "source" else (value, "web")))
        for i, value in enumerate(values)
    ]
    result = compute_sampling_probabilities(
        documents(spark, rows).withColumn("theme", lit(0)), topic="theme"
    ).collect()
    hot_key_share = 500**0.7 / (500**0.7 + 1000)
    expected = dict.fromkeys(values, (1 - hot_key_share) / 1000) | {
        "hot": hot_key_share
    }
    assert compute_token_shares(result, margin, "probability") == pytest.approx(
        expected, rel=1e-9
    )


def test_caps_small_sources_at_90_percent_and_redistributes_remainder(spark):
    sizes = [1] * 100 + [20] * 100 + [4000, 8000]
    docs = documents(
        spark, [(i, "w " * size, "en", f"site-{i}") for i, size in enumerate(sizes)]
    )
    result = (
        compute_sampling_probabilities(docs, topic="lang").orderBy("doc_id").collect()
    )
    uncapped_scale = (0.6 * sum(sizes) - 0.9 * 2100) / (4000**0.7 + 8000**0.7)
    assert [row.probability for row in result] == pytest.approx(
        [0.9] * 200 + [uncapped_scale / 4000**0.3, uncapped_scale / 8000**0.3]
    )


@pytest.mark.parametrize(
    ("mixture", "missed"),
    [
        (MixtureConfig(), False),
        (
            MixtureConfig({"lang": {"de": 0.8, "en": 0, "absent": 0.1}}, max_sweeps=3),
            True,
        ),
    ],
    ids=["within reach", "out of reach"],
)
def test_distributed_raking_matches_in_memory_raking(
    spark, monkeypatch, recwarn, mixture, missed
):
    rng = random.Random(7)
    langs = ["en", "en", "de", None]
    sources = ["hot"] * 50 + [None, *(f"small-{i}" for i in range(100))]
    rows = [
        (i, "w " * rng.randrange(9), rng.choice(langs), rng.choice(sources))
        for i in range(9000)
    ]
    docs = documents(spark, rows).withColumn("theme", col("doc_id") % 3 == 0)

    def collect_probabilities() -> dict:
        return dict(
            compute_sampling_probabilities(docs, mixture, topic="theme")
            .select("doc_id", "probability")
            .collect()
        )

    in_memory = collect_probabilities()
    monkeypatch.setattr(mixing, "_LOCAL_CELLS", 0)
    monkeypatch.delattr(mixing, "rake")
    assert collect_probabilities() == pytest.approx(in_memory, rel=1e-9)
    assert (
        sum("cannot meet all targets" in str(warning.message) for warning in recwarn)
        == 2 * missed
    )


def test_raking_preserves_odds_ratios_and_warns_on_infeasible_targets():
    tokens = np.array([60, 20, 10, 10])
    targets = [np.full(2, 0.5)] * 2
    values = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    a, b, c, d = tokens * rake(tokens, values, targets, MixtureConfig(token_share=0.1))
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((5, 5, 3), rel=1e-4)
    with pytest.warns(UserWarning, match="cannot meet all targets"):
        assert rake(tokens, values, targets, MixtureConfig(token_share=0.6))[
            2:
        ].tolist() == [1, 1]


@pytest.mark.filterwarnings("ignore:the corpus cannot meet")
@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, None, None, None)], []],
    ids=["odd", "wordless", "empty"],
)
def test_assigns_probabilities_and_never_selects_rows_without_tokens(spark, rows):
    result = compute_sampling_probabilities(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    assert all(
        (
            0 < row.probability <= 1
            if row.n_tokens
            else not row.selected and row.topic is None
        )
        for row in result
    )


def test_topics_cluster_by_subject_not_language(spark):
    subjects = [generate_text(seed, 40) for seed in (1, 2)]
    languages = {"en": generate_text(3, 80), "de": generate_text(4, 80, "de")}
    rows = [
        (
            i,
            f"{languages[lang]} {subjects[i % 2]} {generate_text(9 + i, 8)}",
            lang,
            "web",
        )
        for i in range(40)
        for lang in languages
    ]
    result = with_topics(
        documents(spark, rows).select("doc_id", "lang", "text"), 2
    ).collect()
    assert {(row.doc_id + row.topic) % 2 for row in result} in ({0}, {1})
