"""Test secret candidate extraction, features and the random forest classifier. All credentials here are fake."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tiercast.llm.secret_scan import (
    build_candidate_features,
    find_candidates,
    find_frequent_words,
    scan_secrets,
    train_forest,
)

DICTIONARY = (
    "user name account manager service request handler default config value".split()
)
FINDINGS_SCHEMA = (
    "path string, value string, before string, after string, is_secret boolean"
)


def make_synthetic_files(doc_ids: range) -> list[tuple]:
    """Generate documents with one candidate each. The candidate is a secret if the id is divisible by 3."""

    def make_file(doc_id: int) -> tuple:
        rng = random.Random(doc_id)
        key = "".join(
            rng.choices(
                rng.choice(
                    [string.hexdigits[:16], string.ascii_letters + string.digits]
                ),
                k=32,
            )
        )
        secrets = [
            (f'token = "{key}"', "app/.env"),
            (f"Bearer {key}", None),
            (f"password: '{key[:10]}!'", "app/main.py"),
        ]
        non_secrets = [
            (f"commit {key}", "app/main.py"),
            (f'token = "{key}"', "tests/fixtures.py"),
            (
                f'token = "{"".join(word.title() for word in rng.sample(DICTIONARY, 5))}"',
                "app/.env",
            ),
        ]
        line, path = rng.choice(non_secrets if doc_id % 3 else secrets)
        return (
            doc_id,
            f"{generate_text(doc_id, 9)} {line} {generate_text(-doc_id, 9)}",
            "en",
            path,
        )

    return list(map(make_file, doc_ids))


def test_forest_detects_held_out_secrets_and_matches_mllib_scores(spark, monkeypatch):
    fitted_models = []

    def fit_spy(estimator, training_df, fit=RandomForestClassifier.fit):
        fitted_models.append(fit(estimator, training_df))
        return fitted_models[0]

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    findings = find_candidates(
        documents(spark, make_synthetic_files(range(600)))
    ).withColumn("is_secret", col("doc_id") % 3 == 0)
    forest = train_forest(findings, DICTIONARY)
    docs = documents(
        spark, [*make_synthetic_files(range(600, 900)), *make_edge_case_rows()]
    )
    assert sorted(row.doc_id for row in scan_secrets(docs, forest).collect()) == list(
        range(600, 900, 3)
    )

    scored = scan_secrets(docs, forest, threshold=0)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "UDF"))
    features = array(
        *(
            feature.cast("double")
            for feature in build_candidate_features(DICTIONARY).values()
        )
    )
    predictions = (
        fitted_models[0]
        .transform(scored.withColumn("features", array_to_vector(features)))
        .collect()
    )
    assert len(predictions) == 301 and [
        row.score for row in predictions
    ] == pytest.approx([row.probability[1] for row in predictions])


def test_candidates_have_document_offsets_and_are_deduplicated(spark):
    key, filler = "Zx81" * 5, "😀 é " * 30_000
    text = f'{key} pin="s3cr3t!pw" say "not-assigned" {filler}{key}=='
    candidates = find_candidates(
        documents(
            spark, [(1, text), (1, text), (None, key, None, None), (2, None), (3, "")]
        )
    )
    expected = [
        (1, 0, key),
        (1, 26, "s3cr3t!pw"),
        (1, len(text) - 22, f"{key}=="),
        (None, 0, key),
    ]
    assert_same_rows(
        collect_rows(candidates.select("doc_id", "start", "value")), expected
    )


def test_candidate_features_match_known_values(spark):
    finding = spark.createDataFrame(
        [(None, "userName12aa", 'API_KEY = "', '" ok', None)], FINDINGS_SCHEMA
    )
    features = (
        finding.withColumns(build_candidate_features(["user", "sername", "name12aab"]))
        .first()
        .asDict()
    )
    expected = {
        "length": 12,
        "letter_digit": 2 / 12,
        "case_change": 1 / 12,
        "repeat": 1 / 12,
        "dictionary_coverage": 8 / 12,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert features["entropy"] == pytest.approx(3.022055)
    assert (
        all(features[name] for name in ("secret_word", "assigned", "quoted"))
        and not features["sample_path"]
    )


def test_dictionary_uses_document_frequency_and_scan_flags_all_candidates_without_labels(
    spark,
):
    docs = documents(
        spark,
        [
            (1, "pear pear pear fig"),
            (2, "fig plum " + "k" * 16),
            (3, "plum fig"),
            (4, None),
        ],
    )
    assert (
        find_frequent_words(docs, 2) == ["fig", "plum"]
        and find_frequent_words(docs.limit(0)) == []
    )
    forest = train_forest(
        spark.createDataFrame(
            [("a", None, "", "", True), ("a", "b", "", "", None)], FINDINGS_SCHEMA
        ),
        [],
    )
    assert [
        (row.doc_id, row.score) for row in scan_secrets(docs, forest).collect()
    ] == [(2, 1.0)]
    assert scan_secrets(documents(spark, []), forest).collect() == []
