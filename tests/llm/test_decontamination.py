"""Test the latent space against a dense SVD, and leak detection on copied and paraphrased synthetic benchmark items."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tiercast.llm.decontamination import (
    LeakRules,
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
    flag_contamination,
    count_ngram_overlap_words,
)
from tiercast.llm.latent_space import (
    N_COLUMNS,
    Passages,
    fit_latent_space,
    encode_term_hashes,
)

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def test_randomised_svd_matches_top_components_of_dense_svd(spark):
    texts = [
        apply_random_edits(generate_text(i % 4, 20 + 30 * (i % 4)), i, 3)
        for i in range(60)
    ]
    terms = encode_term_hashes(pa.array([*texts, ""]))
    columns = [
        np.frombuffer(row, np.uint32) % N_COLUMNS for row in terms.to_pylist() if row
    ]
    passages = [
        indices[start : start + 64]
        for indices in columns
        for start in range(0, max(len(indices) - 32, 1), 32)
    ]
    counts = np.array(
        [np.bincount(passage, minlength=N_COLUMNS) for passage in passages]
    )
    tfidf = (counts * np.log((len(counts) + 2) / ((counts > 0).sum(axis=0) + 1)))[
        :, counts.any(axis=0)
    ]
    left_vectors, singular_values, _ = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True), full_matrices=False
    )

    terms_df = spark.createDataFrame(
        pa.table({"terms": terms, "weight": np.ones(len(terms))})
    ).repartition(3)
    space = fit_latent_space(terms_df, rank=5, power_iterations=1)
    np.testing.assert_allclose(space.singular_values, singular_values[:5], rtol=0.01)
    np.testing.assert_allclose(
        np.abs(space.embed(Passages(terms))[0]),
        np.abs(left_vectors * singular_values)[:, :5],
        atol=0.08,
    )


def test_lcs_length_matches_dynamic_programming_reference():
    rng = random.Random(6)
    for _ in range(100):
        left, right = (rng.choices(range(5), k=rng.randrange(80)) for _ in range(2))
        table = np.zeros((len(left) + 1, len(right) + 1), int)
        for i, j in np.ndindex(len(left), len(right)):
            table[i + 1, j + 1] = (
                table[i, j] + 1
                if left[i] == right[j]
                else max(table[i, j + 1], table[i + 1, j])
            )
        assert common_subsequence_length(left, right) == table[-1, -1]


def test_flags_copies_and_paraphrases_with_answers_but_not_near_misses(spark):
    items = [
        (i, generate_text(1000 + i, size), None)
        for i, size in enumerate([5, 14, 20, 33, 59, 200] * 5)
    ]
    question = generate_text(2000, 40)
    answer = "Zuvo quixa"
    items += [
        (30, question, answer),
        (30, question, answer),
        (31, None, None),
        (None, "?!", None),
    ]
    shuffled_item = " ".join(random.Random(7).sample(items[3][1].split(), 33))

    def make_row(doc_id: int | None, passage: str, offset: int = 77) -> tuple:
        return (
            doc_id,
            f"{generate_text(doc_id or 0, offset)} {passage} {generate_text(500 + offset, 90)}",
        )

    rows = [
        make_row(item_id, text, offset=7 * item_id) for item_id, text, _ in items[:30]
    ]
    rows += [
        make_row(40, items[2][1].upper().replace(" ", "” | ")),
        make_row(41, items[4][1], offset=50_000),
        make_row(None, items[1][1]),
    ]
    rows += [
        make_row(42, f"{apply_random_edits(question, 1, 13)} {answer}"),
        make_row(43, apply_random_edits(question, 1, 13)),
        make_row(44, answer),
    ]
    rows += [
        make_row(45, shuffled_item),
        make_row(46, items[0][1].replace(" ", " gap ")),
        rows[0],
        *make_edge_case_rows(),
    ]
    rows += [(100 + i, generate_text(100 + i, 400)) for i in range(150)]
    leaks = find_leaks(
        documents(spark, rows),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        LeakRules(block_words=1000),
    )
    assert_same_rows(
        collect_rows(leaks.select("doc_id", "item_id")),
        [*zip(range(30), range(30)), (40, 2), (41, 4), (None, 1), (42, 30)],
    )


def test_paraphrase_match_requires_rarest_words_when_item_has_no_answer(spark):
    common_words = "the of and to a in is that".split()
    rare_words = "zuvo quixa wexy jyzo".split()
    filler_words = generate_text(3000, 12).split()
    item = " ".join([*rare_words, *common_words, *filler_words])
    # Both rows have about two thirds of the item's words in order: between the paraphrase and copy thresholds.
    rows = [
        (1, " ".join([*reversed(rare_words), *common_words, *filler_words[:7]])),
        (2, " ".join([*common_words, *filler_words[3:]])),
    ]
    rows += [
        (10 + i, f"{generate_text(10 + i)} {filler_words[i % 12]}") for i in range(96)
    ]
    leaks = find_leaks(
        documents(spark, rows),
        spark.createDataFrame([(7, item, None)], BENCHMARK_SCHEMA),
    )
    assert collect_rows(leaks.select("doc_id", "answer_share")) == [(1, 1.0)]


def test_ngram_overlap_counts_words_once_regardless_of_match_order():
    item = [1, 2, 3, 4, 5, 6, 7, 8]
    assert [
        count_ngram_overlap_words(item, [6, 7, 8, 0, 1, 2, 3, 4, 1, 2, 3], size)
        for size in (3, 4, 5)
    ] == [7, 4, 0]
    assert (
        count_ngram_overlap_words([1, 2], item, 3)
        == count_ngram_overlap_words(item, [], 3)
        == 0
    )


def test_flags_reordered_clauses_and_long_excerpts_but_not_short_quotes(spark):
    items = [
        (i, generate_text(4000 + i, size), None) for i, size in enumerate([36, 300])
    ]
    short_item, long_item = (text.split() for _, text, _ in items)
    injected_passages = [
        short_item[24:] + short_item[12:24] + short_item[:12],
        long_item[130:175],
        long_item[130:142],
    ]
    rows = [
        (i, " ".join([generate_text(i, 50), *words, generate_text(50 + i)]))
        for i, words in enumerate(injected_passages)
    ]
    rows += [(100 + i, generate_text(100 + i)) for i in range(60)]
    leaks = sorted(
        find_leaks(
            documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
        ).collect()
    )
    assert [(leak.doc_id, leak.item_id, leak.phrase_share) for leak in leaks] == [
        (0, 0, 1.0),
        (1, 1, 45 / 300),
    ]
    assert all(leak.lcs_share < LeakRules().paraphrase_share for leak in leaks)


def test_cosine_search_has_high_recall_against_exhaustive_search(spark):
    # More items than the latent space has dimensions, each injected with up to a third of its words replaced.
    items = [(i, generate_text(5000 + i, 15 + i % 45), None) for i in range(150)]
    injected_passages = [
        apply_random_edits(text, i, i % 45 // 3 + i % 6) for i, text, _ in items
    ]
    rows = [
        (i, f"{generate_text(i, i % 64)} {text} {generate_text(200 + i, 40)}")
        for i, text in enumerate(injected_passages)
    ]
    docs = documents(spark, rows)
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    cosine_matches, exhaustive_matches = (
        set(
            collect_rows(find_leaks(docs, benchmark, rules).select("doc_id", "item_id"))
        )
        for rules in (LeakRules(), LeakRules(min_cosine=-np.inf))
    )
    assert (
        cosine_matches <= exhaustive_matches
        and len(cosine_matches) >= 0.9 * len(exhaustive_matches) > 90
    )


def test_drops_only_contaminated_row_when_ids_are_duplicated(spark):
    docs = documents(
        spark, [(1, generate_text(1)), (1, generate_text(2)), (None, None)]
    )
    clean_docs = drop_contaminated(
        docs,
        spark.createDataFrame([(7, generate_text(1, 30))], "item_id int, text string"),
    )
    assert clean_docs.columns == docs.columns and {
        row[:2] for row in clean_docs.collect()
    } == {(1, generate_text(2)), (None, None)}


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "some item", None)]), ([(1, "some text")], [])]
)
def test_no_contamination_when_corpus_or_benchmark_is_empty(spark, rows, items):
    flags = flag_contamination(
        documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert [row[:3] for row in flags.collect()] == [(1, False, 0)] * len(rows)
