"""Detect copied or paraphrased benchmark items in a corpus using latent semantic retrieval.

The corpus and benchmark are split into passages, and a single latent space is fitted to both, with equal total weight
given to each. Every corpus passage is compared with the benchmark passages by cosine similarity. For each candidate,
the surrounding words are checked against the item by longest common subsequence (LCS), and against the item's answer.
LCS misses reordered clauses, so n-gram overlap is measured as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tiercast.llm import corpus
from tiercast.llm.arrays import slice_batches
from tiercast.llm.latent_space import (
    N_COLUMNS,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    encode_term_hashes,
)
from tiercast.sources.scratch import materialize

_SCORES_PER_BATCH = 1 << 20
_FALLBACK_ANSWER_WORDS = 4
_OVERLAP_COLUMNS = ("lcs_share", "phrase_share", "answer_share")
_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        **dict.fromkeys(_OVERLAP_COLUMNS, pa.float64()),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and search settings for benchmark leak detection.

    A passage is a candidate if its cosine similarity is at least ``min_cosine``. An item with a smaller norm than the
    passage scores at most the ratio of their norms even when copied in full, so the threshold is scaled by that ratio.

    Word overlap around a candidate is measured in two ways: by LCS, and by n-grams of ``phrase_words`` words in any
    order. An item is flagged if either covers ``copy_share`` of its words, or ``paraphrase_share`` of its words along
    with ``answer_share`` of its answer. Items with fewer than ``min_loose_words`` words require a contiguous match.

    A match of ``conclusive_words`` words is too long to be chance. A contiguous match of that size is a leak regardless
    of item length, and a paraphrase with that many matching words needs no further evidence if the item has no answer.

    Larger benchmarks need a higher ``rank`` to limit the number of candidates. The benchmark is searched in blocks of
    about ``block_words`` words.
    """

    min_cosine: float = 0.35
    copy_share: float = 0.8
    paraphrase_share: float = 0.5
    answer_share: float = 0.75
    min_loose_words: int = 8
    rank: int = 96
    power_iterations: int = 0
    block_words: int = 500_000
    phrase_words: int = 4
    conclusive_words: int = 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and leaked item with ``doc_id``, ``text_hash``, ``item_id`` and the match scores.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``. Items without an answer fall back to their
    rarest words. Case and punctuation are ignored. Null or empty texts and items never match, ids may be null or
    non-unique, and duplicate rows are reported once.
    """
    spark = docs.sparkSession
    doc_terms = _hash_terms(
        docs.select(
            corpus.doc_id(), corpus.text_hash(), corpus.valid_utf8_text().alias("terms")
        ),
        ["terms"],
    )
    answer = make_valid_utf8(corpus.column_or_null(benchmark, "answer")).alias("answer")
    items = benchmark.select(
        col("item_id").cast("long"), corpus.valid_utf8_text().alias("terms"), answer
    )
    items = _hash_terms(items.distinct(), ["terms", "answer"]).where(
        "length(terms) > 0"
    )
    n_doc_words, n_item_words = (
        (df.agg(F.sum(length("terms"))).first()[0] or 0) // 4
        for df in (doc_terms, items)
    )
    if not n_doc_words or not n_item_words:
        return spark.createDataFrame([], from_arrow_schema(_LEAKS_SCHEMA))

    weighted_items = items.select("terms", lit(n_doc_words / n_item_words))
    weighted_terms = doc_terms.select("terms", lit(1.0).alias("weight")).union(
        weighted_items
    )
    space = fit_latent_space(weighted_terms, rules.rank, rules.power_iterations)
    n_blocks = math.ceil(n_item_words / rules.block_words)
    blocks = (
        items.where(pmod(xxhash64("item_id", "terms"), n_blocks) == block_id)
        for block_id in range(n_blocks)
    )
    block_leaks = (
        _find_block_leaks(doc_terms, block.toArrow(), space, rules) for block in blocks
    )
    return reduce(lambda acc, df: acc.union(df), block_leaks).distinct()


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best-matching item's id and scores for each input row."""
    best_match = F.max(struct(*_OVERLAP_COLUMNS, "item_id", "cosine")).alias("best")
    group_keys = col("doc_id").alias("leak_id"), col("text_hash").alias("leak_hash")
    leaks_by_doc = find_leaks(docs, benchmark, rules).groupBy(*group_keys)
    join_condition = col("doc_id").eqNullSafe(col("leak_id")) & (
        col("text_hash") == col("leak_hash")
    )
    joined = docs.select(corpus.doc_id(), corpus.text_hash()).join(
        leaks_by_doc.agg(count("*").alias("n"), best_match), join_condition, "left"
    )
    return joined.selectExpr(
        "doc_id", "n is not null as contaminated", "coalesce(n, 0) as n_items", "best.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all input columns."""
    return corpus.filter_by_results(
        docs, find_leaks(docs, benchmark, rules), "left_anti"
    )


def common_subsequence_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm that packs each DP row into an integer (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for word in right:
        if matches := unmatched & position_masks.get(word, 0):
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(left) - unmatched.bit_count()


def count_ngram_overlap_words(
    left: Sequence[int], right: Sequence[int], size: int
) -> int:
    """Count the words in ``left`` covered by an n-gram of ``size`` words that also occurs anywhere in ``right``."""

    def iter_ngrams(words: Sequence[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[offset:] for offset in range(size)))

    shared_ngrams = set(iter_ngrams(left)).intersection(iter_ngrams(right))
    starts = (
        (
            start
            for start, ngram in enumerate(iter_ngrams(left))
            if ngram in shared_ngrams
        )
        if shared_ngrams
        else ()
    )
    return len({start + offset for start in starts for offset in range(size)})


def _hash_terms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``encode_term_hashes`` to the text ``columns`` and materialize the result so later passes skip parsing."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column=columns[0]):
            names = batch.schema.names
            yield pa.record_batch(
                [
                    encode_term_hashes(batch[name]) if name in columns else batch[name]
                    for name in names
                ],
                names,
            )

    schema = ", ".join(
        f"{name} {'binary' if name in columns else data_type}"
        for name, data_type in df.dtypes
    )
    return materialize(df.mapInArrow(encode_batches, schema), "terms")


def _find_block_leaks(
    doc_terms: DataFrame, items: pa.Table, space: LatentSpace, rules: LeakRules
) -> DataFrame:
    """Broadcast one block of benchmark items and search all documents for leaks of those items."""
    block_broadcast = doc_terms.sparkSession.sparkContext.broadcast(
        (items, tuple(space))
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _ItemBlock(
            block_broadcast.value[0], LatentSpace(*block_broadcast.value[1]), rules
        )
        for batch in slice_batches(batches, column="terms"):
            yield pa.RecordBatch.from_pylist(block.leaks_in(batch), _LEAKS_SCHEMA)

    leaks = materialize(
        doc_terms.mapInArrow(search_batches, from_arrow_schema(_LEAKS_SCHEMA)), "leaks"
    )
    block_broadcast.destroy()
    return leaks


class _ItemBlock:
    """A block of benchmark items with precomputed embeddings for matching against document batches."""

    def __init__(self, items: pa.Table, space: LatentSpace, rules: LeakRules) -> None:
        self._space = space
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        self._items = Passages(items["terms"])
        self._answers = Passages(items["answer"])
        embeddings, self._norms = space.embed(self._items)
        # Rank truncation shrinks vectors. Rescale so each item passage has a cosine similarity of 1 with itself.
        self._directions = embeddings / np.maximum(
            np.square(embeddings).sum(axis=1, keepdims=True), 1e-12
        )

    def leaks_in(self, batch: pa.RecordBatch) -> list[dict]:
        passages = Passages(batch["terms"])
        best_scores = {}
        for passage_idx, query_idx, cosine in self._candidates(passages):
            row_idx, item_idx = passages.row[passage_idx], self._items.row[query_idx]
            start = passages.start[passage_idx] - self._items.start[query_idx]
            if overlaps := self._check(passages.text(row_idx), item_idx, start):
                best_scores[row_idx, item_idx] = max(
                    best_scores.get((row_idx, item_idx), ()), (*overlaps, float(cosine))
                )
        doc_ids = batch["doc_id"]
        text_hashes = batch["text_hash"]
        return [
            dict(
                zip(
                    _LEAKS_SCHEMA.names,
                    (
                        doc_ids[row_idx],
                        text_hashes[row_idx],
                        self._ids[item_idx],
                        cosine,
                        *overlaps,
                    ),
                )
            )
            for (row_idx, item_idx), (*overlaps, cosine) in best_scores.items()
        ]

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        embeddings, norms = self._space.embed(passages)
        batch_size = _SCORES_PER_BATCH // (len(self._norms) + 1) + 1
        for start in range(0, len(norms), batch_size):
            cosines = embeddings[start : start + batch_size] @ self._directions.T
            max_cosines = np.minimum(
                self._norms / norms[start : start + batch_size, None], 1
            )
            passage_idx, query_idx = np.nonzero(
                cosines >= self._rules.min_cosine * max_cosines
            )
            yield from zip(
                passage_idx + start,
                query_idx,
                np.minimum(cosines[passage_idx, query_idx], 1),
            )

    def _check(
        self, doc_words: np.ndarray, item_idx: int, start: int
    ) -> tuple[float, float, float] | None:
        """Return the ``_OVERLAP_COLUMNS`` values if the item leaks into ``doc_words`` near ``start``, else ``None``."""
        rules = self._rules
        item_words = self._items.text(item_idx)
        answer = self._answers.text(item_idx)
        window_start = max(start - min(len(item_words), PASSAGE_WORDS), 0)
        window = doc_words[
            window_start : start + PASSAGE_WORDS + len(item_words) + len(answer)
        ]
        sequences = item_words.tolist(), window.tolist()
        lcs_length = common_subsequence_length(*sequences)
        ngram_overlap = count_ngram_overlap_words(*sequences, rules.phrase_words)
        n_matched = max(lcs_length, ngram_overlap)
        is_quoted = (
            ngram_overlap >= rules.conclusive_words
            and count_ngram_overlap_words(*sequences, rules.conclusive_words) > 0
        )
        if n_matched / len(item_words) < rules.paraphrase_share and not is_quoted:
            return None
        if (
            len(item_words) < rules.min_loose_words
            and item_words.tobytes() not in window.tobytes()
        ):
            return None
        is_conclusive = is_quoted or n_matched / len(item_words) >= rules.copy_share
        if not len(answer):
            # A leak lowers the IDF of the words it retains, so the rare-word fallback alone would miss many paraphrases.
            is_conclusive = is_conclusive or n_matched >= rules.conclusive_words
            terms = np.unique(item_words)
            answer = terms[
                np.argsort(self._space.idf[terms % N_COLUMNS], kind="stable")[
                    -_FALLBACK_ANSWER_WORDS:
                ]
            ]
        answer_share = float(np.isin(answer, window).mean())
        is_leak = is_conclusive or answer_share >= rules.answer_share
        return (
            (
                lcs_length / len(item_words),
                ngram_overlap / len(item_words),
                answer_share,
            )
            if is_leak
            else None
        )
