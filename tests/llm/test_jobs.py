"""End-to-end tests for the jobs and the corpus pipeline."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.compare import assert_matches_sql, collect_rows, run_sql
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_tokens import encode
from tiercast.llm import jobs, jobs_sql


def read_texts(data_dir: str) -> list[tuple]:
    return run_sql(data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")[1]


def test_quality_counts_match_reference_sql(spark, medium_dir):
    quality_results = jobs.quality_verdicts(spark, medium_dir)
    assert_matches_sql(
        quality_results.select(quality_results.columns[:7]),
        medium_dir,
        jobs_sql.QUALITY_COUNTS_SQL,
    )


def test_near_duplicate_groups_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, medium_dir),
        medium_dir,
        jobs_sql.NEAR_DUPLICATE_GROUPS_SQL,
    )


def test_passage_removal_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        jobs.repeated_passage_removal(spark, small_dir),
        small_dir,
        jobs_sql.REPEATED_PASSAGE_REMOVAL_SQL,
    )


def test_shard_and_token_file_checksums_match_source_texts(spark, small_dir):
    texts = read_texts(small_dir)
    shards = sorted(
        row[:3] for row in collect_rows(jobs.shard_assignments(spark, small_dir))
    )
    assert shards == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    token_arrays = [
        np.array([*encoding.ids, jobs.END_ID], "<u4")
        for encoding in encode(text for _, text in texts)
    ]
    index = sorted(collect_rows(jobs.token_file_index(spark, small_dir)))
    assert [row[2:] for row in index] == [
        (len(token_ids), zlib.crc32(token_ids)) for token_ids in token_arrays
    ]


def test_flags_exactly_the_documents_containing_benchmark_items(spark, medium_dir):
    expected_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    assert_matches_sql(
        jobs.benchmark_contamination(spark, medium_dir)
        .filter("contaminated")
        .select("doc_id"),
        medium_dir,
        expected_sql,
    )


def test_each_pipeline_stage_drops_expected_rows(spark, tmp_path, monkeypatch):
    # Document 200 is deliberately corrupted, 201 and 202 are duplicates, and 203 contains a synthetic benchmark item.
    item, ids_by_stage = generate_text(999, 25), {}
    injected_rows = [
        (200, generate_text(200).upper()),
        (201, generate_text(1)),
        (202, apply_random_edits(generate_text(2), 0, 1)),
        (203, f"{generate_text(203)} {item}"),
    ]
    docs = documents(
        spark,
        [
            *((i, generate_text(i), "en", "aab"[i % 3]) for i in range(150)),
            *injected_rows,
            *make_edge_case_rows(),
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    def materialize_spy(df, name, materialize=corpus_pipeline.materialize):
        materialized = materialize(df, name)
        assert materialized.columns == docs.columns + ["shard", "slot"] * (
            name == "sharding"
        )
        ids_by_stage[name] = sorted(
            (row.doc_id for row in materialized.collect()), key=repr
        )
        return materialized

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    corpus_pipeline.run(spark, str(tmp_path))
    clean_ids = [*range(150), 9005, 9007, 9008, -(2**63), 2**63 - 1]
    assert ids_by_stage["quality_rules"] == sorted(
        [*clean_ids, 201, 202, 203, 9007, 9008, None], key=repr
    )
    assert ids_by_stage["near_duplicates"] == sorted([*clean_ids, 203], key=repr)
    assert ids_by_stage["decontamination"] == sorted(clean_ids, key=repr)
    assert (
        set(ids_by_stage["mixing"]) < set(clean_ids)
        and ids_by_stage["sharding"] == ids_by_stage["mixing"] != []
    )


@pytest.mark.filterwarnings("ignore:the corpus cannot meet")
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path, name):
    items = spark.createDataFrame(
        [(1, generate_text(9007, 30)), (None, None)], "item_id long, text string"
    )
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, make_edge_case_rows())
    input_counts = Counter(row[:4] for row in docs.collect())
    output_counts = Counter(
        row[:4]
        for row in dict(corpus_pipeline.STAGES)[name](
            spark, docs, str(tmp_path)
        ).collect()
    )
    dropped_ids = Counter(row[0] for row in (input_counts - output_counts).elements())
    assert output_counts and output_counts <= input_counts
    if name == "mixing":
        assert dropped_ids >= Counter([9001, 9002, 9003])
    else:
        expected = {
            "near_duplicates": [9007, 9008, None],
            "decontamination": [9007, 9007],
            "sharding": [],
        }
        assert dropped_ids == Counter(expected[name])


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
