"""Test the co-trained classifier on held-out labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tiercast.llm import corpus
from tiercast.llm.cotraining import CoTrainingConfig, score_quality

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels_with_calibrated_scores(spark, medium_dir):
    labels = corpus.read(spark, medium_dir, "labels")
    scores = score_quality(
        corpus.read(spark, medium_dir), labels.filter("doc_id % 3 > 0")
    )
    held_out = scores.join(labels.filter("doc_id % 3 = 0"), "doc_id").select(
        "quality", "kept", "score"
    )
    quality, predicted, score = np.array(collect_rows(held_out)).T
    assert (
        predicted[quality == 1].mean() > 0.97 and predicted[quality == 0].mean() < 0.25
    )
    assert np.square(score - quality).mean() < 0.3 * quality.var()
    assert score.mean() == pytest.approx(quality.mean(), abs=0.05)


def test_metadata_view_learns_unlabelled_hosts_from_content_view(spark):
    # Deliberately corrupted texts with normal titles. Hosts 2 and 3 have no labelled pages.
    rows = [
        (i, "Title\n" + (generate_text(i).upper() if i % 2 else generate_text(i)))
        for i in range(400)
    ]
    pages = spark.createDataFrame(
        [(i, f"https://host{i % 4}.example/", None) for i in range(400)],
        "doc_id long, url string, title string",
    )
    labels = [(i, 1 - i % 2) for i in range(200) if i % 4 < 2]
    labels = spark.createDataFrame(
        [*labels, *labels[:5], (0, 0), (None, 1), (2, None), (3, 7), (9001, 1)],
        LABELS_SCHEMA,
    )
    docs = documents(spark, [*rows, *make_edge_case_rows()])

    def compute_host_score_gap(rounds: int) -> float:
        scored = score_quality(
            docs, labels, pages, CoTrainingConfig(rounds=rounds)
        ).collect()
        assert Counter(row.doc_id for row in scored) == Counter(
            row[0] for row in [*rows, *make_edge_case_rows()]
        )
        assert all(0 <= row.score <= 1 for row in scored) and {
            row.score for row in scored if row.doc_id == 9001
        } == {0}
        good_scores, bad_scores = (
            [row.metadata_score for row in scored if row.doc_id in range(host, 400, 4)]
            for host in (2, 3)
        )
        return np.mean(good_scores) - np.mean(bad_scores)

    assert (
        compute_host_score_gap(0) == pytest.approx(0, abs=0.01)
        and compute_host_score_gap(1) > 0.5
    )


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "b")]])
def test_single_class_labels_fall_back_to_prior(spark, rows):
    scores = score_quality(
        documents(spark, rows), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    assert [row.score for row in scores.collect()] == pytest.approx([2 / 3] * len(rows))
