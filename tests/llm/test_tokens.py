"""Tests for encoding, token files and token counts, using the tokenizer as the reference."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr, lit, struct, transform
from tokenizers import Tokenizer

from tests.compare import collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tiercast.llm.encoder import DEFAULT_VOCABULARY, Encoder
from tiercast.llm.token_counts import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    concat_fields_with_sections,
    sections_from_spans,
    sections_from_sentences,
)
from tiercast.llm.token_files import read_token_files, write_token_files


def load_tokenizer(name: str = DEFAULT_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode(texts, name: str = DEFAULT_VOCABULARY) -> list:
    return load_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_ids_and_spans_match_full_text_encoding(name):
    rng = random.Random(4)
    fragments = [
        *"  \n\n\t\rab'sé7.😀\u00a0\u2003\u3000\u0085\u1680\x1c",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)),
        " ",
    ]
    encoder = Encoder(load_tokenizer(name).to_str())
    expected = encode(texts, name)
    for _ in range(2):
        ids, bounds = encoder.ids(pa.array(texts))
        assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == [
            encoding.ids for encoding in expected
        ]
    starts, ends, bounds = encoder.spans(pa.array(texts))
    assert list(zip(starts, ends)) == [
        (start + base, end + base)
        for encoding, base in zip(expected, bounds)
        for start, end in encoding.offsets
    ]


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_round_trip_all_documents_in_order(spark, tmp_path, end_id, dtype):
    rows = [*((i, generate_text(i, i)) for i in range(60)), *make_edge_case_rows()]
    manifest = (
        write_token_files(documents(spark, rows), tmp_path.as_uri(), end_id)
        .orderBy("part")
        .collect()
    )
    (tmp_path / "tokens-000000-abandoned.tokens").write_bytes(b"left by a lost task")
    stored = sorted(
        collect_rows(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
    )

    expected = Counter(
        (row[0], *encoding.ids, end_id)
        for row, encoding in zip(rows, encode(row[1] for row in rows))
    )
    assert Counter((doc_id, *ids) for doc_id, _, _, ids in stored) == expected
    assert [row[0] for row in stored] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row[1] for row in stored] == [
        0,
        *accumulate(len(row[3]) for row in stored[:-1]),
    ]
    all_tokens = np.concatenate(
        [np.memmap(tmp_path / f"{part.name}.tokens", dtype, "r") for part in manifest]
    )
    assert len(manifest) > 1 and all_tokens.tolist() == [
        token for row in stored for token in row[3]
    ]

    (tmp_path / f"{manifest[0].name}.tokens").write_bytes(bytes(4))
    with pytest.raises(PythonException, match="but the manifest says"):
        read_token_files(spark, str(tmp_path), packed=True).collect()


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path), 2).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert (
        attribute_tokens(documents(spark, []), sections_from_sentences()).collect()
        == []
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_tokens_spanning_sections_follow_attribution_rule(spark, rule):
    texts = [f"{generate_text(i, 6)} extraordinarily 😀é" for i in range(20)]
    lengths = [3, 0, 1, 1, None, 9, -2, 2, 7, 4, 4, 1, 1, 1, 5]
    sections = transform(lit(lengths), lambda length: struct(lit("part"), length))
    result = (
        attribute_tokens(documents(spark, enumerate(texts)), sections, rule)
        .orderBy("doc_id", "section")
        .collect()
    )
    for doc_id, encoding in enumerate(encode(texts)):
        doc_rows = [row for row in result if row.doc_id == doc_id]
        assert [row.end for row in doc_rows] == [
            *accumulate(max(n or 0, 0) for n in lengths),
            len(texts[doc_id]),
        ]
        token_counts = np.zeros(len(doc_rows))
        crossing_counts = np.zeros(len(doc_rows))
        for start, end in encoding.offsets:
            overlaps = np.array(
                [max(min(end, row.end) - max(start, row.start), 0) for row in doc_rows]
            )
            overlap_idx = np.flatnonzero(overlaps)
            crossing_counts[overlap_idx] += len(overlap_idx) > 1
            if rule == "proportional":
                token_counts += overlaps / overlaps.sum()
            else:
                token_counts[
                    {
                        "first": overlap_idx[0],
                        "last": overlap_idx[-1],
                        "majority": overlaps.argmax(),
                    }[rule]
                ] += 1
        assert [row.n_tokens for row in doc_rows] == pytest.approx(token_counts)
        assert [row.n_crossing for row in doc_rows] == crossing_counts.tolist()


def test_sentence_token_counts_sum_to_document_total_for_edge_cases(spark):
    expected = Counter()
    for row, encoding in zip(
        make_edge_case_rows(), encode(row[1] for row in make_edge_case_rows())
    ):
        expected[row[0]] += len(encoding.ids)
    counts = attribute_tokens(
        documents(spark, make_edge_case_rows()), sections_from_sentences()
    )
    assert dict(collect_rows(counts.groupBy("doc_id").sum("n_tokens"))) == dict(
        expected
    )


def test_builds_sections_from_fields_spans_and_sentences(spark):
    df = spark.sql(
        "select 1L as doc_id, 'Big news.' as title, string(null) as note, 'It works now' as body"
    )
    text, field_sections = concat_fields_with_sections(
        "title", "note", "body", separator=" "
    )
    spans = expr(
        "array(struct('verb' as name, 14 as start, 19 as end), struct('all' as name, 4 as start, 99 as end))"
    )
    cases = [
        (
            field_sections,
            [("title", 0, 10, 4), ("note", 10, 11, 0), ("body", 11, 23, 3)],
        ),
        (
            sections_from_spans(spans),
            [
                (None, 0, 4, 1),
                ("all", 4, 14, 4),
                ("verb", 14, 19, 1),
                (None, 19, 23, 1),
            ],
        ),
        (sections_from_sentences(), [("lead", 0, 11, 4), ("body", 11, 23, 3)]),
    ]
    for sections, expected in cases:
        counts = attribute_tokens(df.withColumn("text", text), sections)
        assert (
            collect_rows(counts.select("name", "start", "end", "n_tokens")) == expected
        )


def test_skewed_doc_id_is_split_across_part_files(spark, tmp_path):
    rows = [
        (300, generate_text(300, 9)) if i % 3 == 0 else (i, generate_text(i, 9))
        for i in range(600)
    ]
    manifest = write_token_files(
        documents(spark, rows, n_partitions=8), str(tmp_path), end_id=2, part_bytes=4000
    )
    assert max(part.n_docs for part in manifest.collect()) < 120
    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    doc_ids, texts = zip(*sorted(rows))
    assert tuple(row.doc_id for row in stored) == doc_ids
    assert [row.ids for row in stored] == [
        [*encoding.ids, 2] for encoding in encode(texts)
    ]
