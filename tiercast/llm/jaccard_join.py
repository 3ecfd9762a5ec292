"""Exact Jaccard similarity self-join over the word shingles of documents (PPJoin+, Xiao et al., 2008).

Shingles are counted across the corpus and sorted by ascending frequency within each document. Two similar sets must
then share a shingle in their short *prefixes*, so only prefixes are joined. Length, positional and suffix filters prune
the candidates, and each remaining pair is verified once. Shingles that occur only once cannot match, so they only
contribute to set sizes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)

from tiercast.llm import corpus
from tiercast.llm.arrays import (
    sizes_to_offsets,
    distinct,
    to_list_array,
    ranges,
    sizes_to_row_indices,
    run_start_mask,
    sorted_unique_per_row,
)
from tiercast.llm.components import connected_components
from tiercast.llm.repeats import CHUNK_BYTES, Fingerprints, RepeatCounter, Repeats
from tiercast.llm.words import ASCII_LOWER, rabin_karp, split_words
from tiercast.operators.joins import lookup_join
from tiercast.sources.scratch import materialize

_BASE = 0xD1342543DE82EF95
_ID_BITS = 52
_SUFFIX_PARTS = 16
_LINKS = "left_id long, right_id long, n_common long, n_union long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and task sizing for the similarity join. Task sizing never affects the results."""

    shingle_words: int = 5
    threshold: float = 0.75
    chunk_bytes: int = CHUNK_BYTES
    matches_per_salt: int = 100_000
    shingles_per_tile: int = 1_000_000
    pairs_per_tile: int = 100_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )

    def reached(self, part, total):
        """Check whether ``part / total`` meets the threshold using integer arithmetic. Accepts columns or arrays."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return part * ratio.denominator >= total * ratio.numerator


def find_similar_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``text_hash`` for each row.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle becomes a single shingle,
    and a text with no words never matches. Rows that share an id form one node. Rows with a null id get a null component.

    Pairs within a group are not enumerated. Each set is first compared only with the leader of each of its prefix
    shingles, which connects near-duplicate groups in linear time. The full prefix join then runs only across components.
    """
    shingled_docs, sets, duplicates = _build_shingle_sets(docs, similarity)
    leader_pairs = materialize(
        _find_leader_candidates(_explode_prefixes(sets, similarity), similarity),
        "leader-pairs",
    )
    roots = connected_components(
        _verify(leader_pairs, sets, similarity)
        .select("left_id", "right_id")
        .union(duplicates)
    )
    candidates = _find_cross_component_candidates(
        _explode_prefixes(sets, similarity, roots), similarity
    )
    unverified_pairs = materialize(
        candidates.join(leader_pairs, ["left_set", "right_set"], "left_anti"),
        "open-pairs",
    )
    if not unverified_pairs.isEmpty():
        roots = connected_components(
            _verify(unverified_pairs, sets, similarity)
            .select("left_id", "right_id")
            .union(roots)
        )
    docs_with_roots = shingled_docs.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return docs_with_roots.select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        "text_hash",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents that duplicate another document's set.

    Pairs have ``left_id``, ``right_id``, ``n_common`` and ``n_union``, with each set identified by its smallest
    document id. Duplicates have ``doc_id`` and ``same_as``. The pair count is quadratic in the size of a near-duplicate
    group; ``find_similar_groups`` avoids this cost and documents how edge cases are handled.
    """
    _, sets, duplicates = _build_shingle_sets(docs, similarity)
    candidates = materialize(
        _find_cross_component_candidates(
            _explode_prefixes(sets, similarity), similarity
        ),
        "open-pairs",
    )
    return _verify(candidates, sets, similarity), duplicates


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group, choosing the smallest id and preserving all columns. Rows with a null id are dropped."""
    root_docs = find_similar_groups(docs, similarity).filter("doc_id = component_id")
    representatives = root_docs.groupBy("doc_id").agg(
        F.min("text_hash").alias("text_hash"), count("*").alias("n_rows")
    )
    representatives = materialize(representatives, "representatives")
    unique_ids = representatives.filter("n_rows = 1")
    duplicate_ids = representatives.filter("n_rows > 1")
    if duplicate_ids.isEmpty():
        return corpus.filter_by_results(docs, unique_ids)
    return corpus.filter_by_results(docs, unique_ids).union(
        corpus.filter_by_results(docs, duplicate_ids).dropDuplicates(["doc_id"])
    )


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all shingled rows, the distinct sets that could match, and the ids that duplicate a smaller id's set."""
    counter = RepeatCounter(
        partial(_hash_shingles, similarity.shingle_words),
        partial(_rank_shingles_by_frequency, similarity),
        "n_shingles long, shared array<long>",
        check_bytes=6,
        with_ids=True,
    )
    digest = struct(
        xxhash64("shared").alias("forward"),
        xxhash64(reverse("shared")).alias("backward"),
        when(size("shared") < col("n_shingles"), col("text_hash"))
        .otherwise(0)
        .alias("unshared"),
    )
    is_eligible = (size("shared") > 0) & col("doc_id").isNotNull()
    shingled_docs = counter.apply(docs, similarity.chunk_bytes).withColumn(
        "digest", when(is_eligible, digest)
    )
    shingled_docs = materialize(shingled_docs, "shingles")
    eligible_docs = shingled_docs.filter("digest is not null")
    sets = eligible_docs.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("n_shingles").alias("n_shingles"),
        first("shared").alias("shared"),
    )
    sets = materialize(
        sets.withColumn("set_id", monotonically_increasing_id()), "shingle-sets"
    )
    members = lookup_join(
        eligible_docs.select("doc_id", "digest"),
        sets.selectExpr("digest", "doc_id as same_as"),
        ["digest"],
    )
    return (
        shingled_docs,
        sets,
        members.filter("doc_id != same_as").select("doc_id", "same_as").distinct(),
    )


def _hash_shingles(shingle_words: int, texts: pa.Array) -> Fingerprints:
    words = split_words(texts, ASCII_LOWER)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_lengths + 1, 0)
    starts = ranges(words.bounds[:-1], shingle_counts)
    hashes = rabin_karp(
        words.hashes(),
        starts,
        starts + np.repeat(shingle_lengths, shingle_counts),
        _BASE,
    )
    hashes, offsets = sorted_unique_per_row(hashes, sizes_to_offsets(shingle_counts))
    return Fingerprints(hashes, hashes, np.diff(offsets))


def _rank_shingles_by_frequency(
    similarity: SimilarityConfig, repeats: Repeats
) -> dict[str, pa.Array | np.ndarray]:
    """Rank each set's shared shingles by ascending frequency. Sets that share too few to match get an empty list."""
    sizes = np.diff(repeats.bounds)
    n_shared = np.diff(np.searchsorted(repeats.positions, repeats.bounds))
    is_eligible = similarity.reached(n_shared, sizes)
    ranks = (repeats.classes.astype(np.int64) << _ID_BITS | repeats.ids)[
        np.repeat(is_eligible, n_shared)
    ]
    return {
        "n_shingles": sizes,
        "shared": to_list_array(
            *sorted_unique_per_row(ranks, sizes_to_offsets(n_shared * is_eligible))
        ),
    }


def _explode_prefixes(
    sets: DataFrame, similarity: SimilarityConfig, roots: DataFrame | None = None
) -> DataFrame:
    """Return one row per set and prefix ``shingle``. ``rest`` counts that shingle and all later ones in the set."""
    n_shared = size("shared").cast("long")
    prefix = F.filter(
        "shared",
        lambda _, position: similarity.reached(n_shared - position, col("n_shingles")),
    )
    prefixes = sets.select(
        "set_id",
        "doc_id",
        "n_shingles",
        n_shared.alias("n_shared"),
        prefix.alias("prefix"),
    )
    if roots is not None:
        prefixes_with_roots = prefixes.join(roots, col("doc_id") == col("node"), "left")
        prefixes = prefixes_with_roots.withColumn("doc_id", coalesce("root", "doc_id"))
    exploded = prefixes.select("*", posexplode("prefix").alias("skipped", "shingle"))
    return exploded.selectExpr(
        "shingle",
        "set_id",
        "doc_id as component",
        "n_shingles as size",
        "n_shared - skipped as rest",
    )


def _find_leader_candidates(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each set with the leader of each of its prefix shingles.

    A shingle's leader is the set with the fewest rarer shingles, which makes it the most representative.
    """
    leader = F.min(expr("struct(size - rest as rarer, set_id, size, rest)")).alias(
        "other"
    )
    leaders = (
        prefixes.groupBy("shingle")
        .agg(leader, count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    matches = lookup_join(prefixes, leaders, ["shingle"], "inner").filter(
        "set_id != other.set_id"
    )
    return _filter_candidate_pairs(matches, similarity)


def _find_cross_component_candidates(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs of sets that share a prefix shingle and belong to different components.

    At least one set in each pair is outside the shingle's largest component, so only those sets form the probe side.
    Skewed shingles are salted: the build side is spread across salt buckets, and the probe side is replicated to each.
    """
    component_counts = prefixes.groupBy("shingle", "component").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        expr("max(struct(count, component)) as top"), expr("sum(count) as n")
    )
    cross_component_shingles = shingle_stats.filter("n > top.count").selectExpr(
        "shingle",
        "top.component as largest",
        f"least(n, ceil(double(n - top.count) * n / {similarity.matches_per_salt})) as n_salts",
    )
    entries = materialize(
        lookup_join(prefixes, cross_component_shingles, ["shingle"], "inner"),
        "contested-prefixes",
    )
    build_side = entries.selectExpr(
        "shingle",
        "pmod(xxhash64(set_id), n_salts) as salt",
        "struct(set_id, component, size, rest) as other",
    )
    probe_side = entries.filter("component != largest").withColumn(
        "salt", expr("explode(sequence(0, n_salts - 1))")
    )
    dedup_condition = "other.component = largest or component < other.component"
    matches = probe_side.join(build_side, ["shingle", "salt"]).filter(dedup_condition)
    return _filter_candidate_pairs(matches, similarity)


def _filter_candidate_pairs(
    matches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply the length and positional filters, then deduplicate pairs, keeping the rarest matching shingle."""
    length_filter = similarity.reached(
        least("size", "other.size"), greatest("size", "other.size")
    )
    max_overlap = least("rest", "other.rest")
    positional_filter = similarity.reached(
        max_overlap, col("size") + col("other.size") - max_overlap
    )
    pair_keys = least("set_id", "other.set_id").alias("left_set"), greatest(
        "set_id", "other.set_id"
    ).alias("right_set")
    return (
        matches.filter(length_filter & positional_filter)
        .groupBy(*pair_keys)
        .agg(F.min("shingle").alias("shingle"))
    )


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify the materialized candidate ``pairs`` and return those that meet the similarity threshold.

    Pairs are partitioned into a square grid of tiles so each set is shuffled once per tile instead of once per pair.
    """
    candidate_ids = pairs.selectExpr(
        "explode(array(left_set, right_set)) as set_id"
    ).distinct()
    set_stats = (
        sets.join(candidate_ids, "set_id", "left_semi")
        .agg(F.sum("n_shingles"), count("*"))
        .first()
    )
    n_pairs = pairs.count()
    n_shingles = set_stats[0] or 0
    # Tile size has two upper bounds: all the sets in its grid row and column, and two sets per pair.
    n_stripes = 2 * n_shingles / similarity.shingles_per_tile
    grid_size = min(n_stripes, math.sqrt(n_stripes * n_pairs / max(set_stats[1], 1)))
    grid_size = math.ceil(
        max(
            grid_size,
            math.sqrt(
                corpus.estimate_task_count(
                    pairs.sparkSession, n_pairs, similarity.pairs_per_tile
                )
            ),
        )
    )
    tile_expr = f"int(pmod(xxhash64(left_set), {grid_size}) * {grid_size} + pmod(xxhash64(right_set), {grid_size})) as tile"
    tile_set_ids = pairs.selectExpr(
        tile_expr, "explode(array(left_set, right_set)) as set_id"
    ).distinct()
    tiled_sets = tile_set_ids.join(sets, "set_id").select(
        "tile", "set_id", "doc_id", "n_shingles", "shared"
    )
    tiled_pairs = pairs.selectExpr("*", tile_expr)
    left, right = (
        df.repartitionById(grid_size**2, "tile").groupBy("tile")
        for df in (tiled_pairs, tiled_sets)
    )
    return left.cogroup(right).applyInArrow(
        lambda pairs, sets: _verify_tile(pairs, sets, similarity), _LINKS
    )


def _verify_tile(
    pairs: pa.Table, sets: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    pairs, sets = pairs.sort_by("left_set"), sets.sort_by("set_id")
    set_ids, doc_ids, sizes = (
        sets[name].to_numpy() for name in ("set_id", "doc_id", "n_shingles")
    )
    left, right = (
        np.searchsorted(set_ids, pairs[name].to_numpy())
        for name in ("left_set", "right_set")
    )
    shared = sets["shared"].combine_chunks()
    shingles = shared.flatten().to_numpy()
    offsets = sizes_to_offsets(shared.value_lengths().to_numpy())
    ranks, first_indices = distinct(shingles)
    match_ranks = np.searchsorted(shingles[first_indices], pairs["shingle"].to_numpy())

    max_overlap = _compute_suffix_bound(ranks, offsets, left, right, match_ranks)
    passes_suffix_filter = similarity.reached(
        max_overlap, sizes[left] + sizes[right] - max_overlap
    )
    left = left[passes_suffix_filter]
    right = right[passes_suffix_filter]
    n_common = _compute_intersection_sizes(ranks, offsets, left, right)
    n_union = sizes[left] + sizes[right] - n_common
    min_ids = np.minimum(doc_ids[left], doc_ids[right])
    max_ids = np.maximum(doc_ids[left], doc_ids[right])
    scored_pairs = pa.table(
        {
            "left_id": min_ids,
            "right_id": max_ids,
            "n_common": n_common,
            "n_union": n_union,
        }
    )
    return scored_pairs.filter(pa.array(similarity.reached(n_common, n_union)))


def _compute_suffix_bound(
    ranks: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    match_ranks: np.ndarray,
) -> np.ndarray:
    """Return the suffix filter's upper bound on each pair's overlap.

    Pivots are taken from the left set's suffix, starting at the matched shingle, and located in the right set by binary
    search. They split both sets into aligned segments, and each segment pair's overlap is at most the shorter length.
    """
    sort_keys = sizes_to_row_indices(np.diff(offsets)) << 32 | ranks
    start = np.searchsorted(sort_keys, left << 32 | match_ranks)
    end = offsets[left + 1]
    left_pivots = (
        start[:, None]
        + (end - start)[:, None] * np.arange(_SUFFIX_PARTS) // _SUFFIX_PARTS
    )
    right_pivots = np.searchsorted(sort_keys, right[:, None] << 32 | ranks[left_pivots])
    left_segment_sizes = np.diff(np.column_stack([offsets[left], left_pivots, end]))
    right_segment_sizes = np.diff(
        np.column_stack([offsets[right], right_pivots, offsets[right + 1]])
    )
    return np.minimum(left_segment_sizes, right_segment_sizes).sum(axis=1)


def _compute_intersection_sizes(
    ranks: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each pair. Expects pairs sorted by ``left``."""
    ranks_by_set = np.split(ranks, offsets[1:-1])
    in_left = np.zeros(len(ranks), bool)
    overlaps = np.zeros(len(left), np.int64)
    for start, stop in pairwise([*np.flatnonzero(run_start_mask(left)), len(left)]):
        in_left[ranks_by_set[left[start]]] = True
        overlaps[start:stop] = [
            np.count_nonzero(in_left[ranks_by_set[right_idx]])
            for right_idx in right[start:stop]
        ]
        in_left[ranks_by_set[left[start]]] = False
    return overlaps
