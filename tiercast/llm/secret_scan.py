"""Detect credentials in text with a high-recall regex, then filter out false positives with a random forest.

The forest is trained with MLlib on labelled findings. Scanning, including tree traversal, uses only built-in Spark
functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    left,
    lit,
    log2,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tiercast.functions.columns import bind
from tiercast.llm import corpus
from tiercast.sources.scratch import materialize, new_scratch_path

# Matches a quoted value in an assignment, or a long run of characters typical of API keys.
CANDIDATE_PATTERN = (
    r"""(?<![\w+/-])(?:(?<=["'])(?<=[=:] ?.)[^\s"']{8,}+(?=["'])|[\w+/-]{16,}+={0,2})"""
)

_NODE_SCHEMA = (
    "struct<feature: int, limit: double, left: int, right: int, share: double>"
)
_CONTEXT_CHARS = 40
_WORD_LENGTH_RANGE = (3, 12)
# Character bigram and single-character patterns. Each feature is the match count divided by the candidate's length.
_VALUE_PATTERNS = {
    "letter_digit": r"[A-Za-z](?=\d)|\d(?=[A-Za-z])",
    "case_change": r"[a-z](?=[A-Z])",
    "consonant_pair": r"(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])",
    "repeat": r"(.)(?=\1)",
    "digit": r"\d",
    "separator": r"[^A-Za-z\d]",
}
# Boolean features, matched against the lower-cased path or the context on either side of a candidate.
_INDICATOR_PATTERNS = {
    "sample_path": ("path", r"test|fixture|example|sample|mock|docs?/|readme"),
    "config_path": (
        "path",
        r"\.env|config|settings|secret|credential|deploy|\.ya?ml|\.ini|\.properties",
    ),
    "generated_path": ("path", r"lock|\.sum|\.min\.|\.map|\.svg|changelog"),
    "secret_word": (
        "before",
        r"(token|secret|passw(or)?d|pwd|key|credentials?|auth|bearer)\w*\W*$",
    ),
    "harmless_word": (
        "before",
        r"(commit|sha\d*|md5|hash|checksum|digest|etag|id|version|integrity|name|path)\W*$",
    ),
    "assigned": ("before", r"""[=:]\s*["']?$"""),
    "quoted": ("after", r"""^["']"""),
    "disclaimed": ("after", r"example|placeholder|dummy|fake|revoked"),
}


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest. A leaf's ``left`` and ``right`` point to itself; ``share`` is its secret probability."""

    dictionary: Sequence[str]
    depth: int
    roots: list[int]
    nodes: list[dict]

    def score(self, features: Column) -> Column:
        """Return the secret probability for a ``features`` array, averaged over all trees."""
        nodes = corpus.constant(self.nodes, f"array<{_NODE_SCHEMA}>")

        def predict_probability(feature_values: Column) -> Column:
            def select_child(node_index: Column, _: Column) -> Column:
                node = nodes[node_index]
                return when(
                    feature_values[node["feature"]] <= node["limit"], node["left"]
                ).otherwise(node["right"])

            def add_tree_score(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + nodes[
                        aggregate(sequence(lit(1), lit(self.depth)), root, select_child)
                    ]["share"]
                )

            return aggregate(
                corpus.constant(self.roots, "array<int>"), lit(0.0), add_tree_score
            ) / len(self.roots)

        return bind(features, predict_probability)


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per ``CANDIDATE_PATTERN`` match.

    Output columns are ``doc_id``, ``path``, ``start`` (0-based character offset), ``value``, ``before`` and ``after``.
    ``path_col`` names the source path column, which may be null or missing. Null texts produce no candidates, ids may
    be null or non-unique, and candidates from duplicate rows are deduplicated.
    """
    source_path = corpus.column_or_null(docs, path_col).alias("path")
    texts = docs.select(
        corpus.doc_id(), corpus.text_hash(), source_path, corpus.valid_utf8_text()
    )
    texts = texts.withColumn("gaps", split("text", CANDIDATE_PATTERN))
    gaps = col("gaps")

    def add_context(value: Column, i: Column) -> Column:
        before = right(gaps[i], lit(_CONTEXT_CHARS))
        after = left(gaps[i + 1], lit(_CONTEXT_CHARS))
        offset_delta = F.length(gaps[i]) + F.length(value)
        return struct(
            value.alias("value"),
            before.alias("before"),
            after.alias("after"),
            offset_delta.alias("advance"),
        )

    match_array = when(
        size(gaps) > 1,
        transform(regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0), add_context),
    )
    key_cols = ["doc_id", "text_hash", "path"]
    matches = (
        texts.select(*key_cols, posexplode(match_array).alias("number", "match"))
        .repartition(*key_cols)
        .distinct()
    )
    start = F.sum("match.advance").over(
        Window.partitionBy(*key_cols).orderBy("number")
    ) - F.length("match.value")
    return matches.select(
        "doc_id",
        "path",
        start.alias("start"),
        "match.value",
        "match.before",
        "match.after",
    )


def find_frequent_words(docs: DataFrame, top_n: int = 5000) -> list[str]:
    """Return the ``top_n`` lower-case words by document frequency, as a dictionary for ``train_forest``."""
    words = regexp_extract_all(
        corpus.text_or_empty(),
        lit(r"(?<!\S)[a-z]{%d,%d}+(?!\S)" % _WORD_LENGTH_RANGE),
        0,
    )
    doc_frequencies = (
        docs.select(explode(array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    return [
        row["word"]
        for row in doc_frequencies.orderBy(desc("count"), "word").limit(top_n).collect()
    ]


def build_candidate_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build the named feature expressions for the output of ``find_candidates``."""
    value = col("value")
    length = F.length(value)
    return {
        "length": length,
        "entropy": _entropy(value),
        **{
            name: regexp_count(value, lit(pattern)) / length
            for name, pattern in _VALUE_PATTERNS.items()
        },
        "dictionary_coverage": _dictionary_coverage(value, dictionary),
        **{
            name: coalesce(lower(column).rlike(pattern), lit(False))
            for name, (column, pattern) in _INDICATOR_PATTERNS.items()
        },
    }


def train_forest(
    findings: DataFrame,
    dictionary: Sequence[str],
    n_trees: int = 32,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on ``findings``, which has the ``find_candidates`` columns and an ``is_secret`` label.

    Rows without a value or a label are ignored. If none remain, the model scores every candidate as a secret.
    """
    spark = findings.sparkSession
    valid_findings = findings.filter("length(value) > 0 and is_secret is not null")
    label = col("is_secret").cast("double").alias("label")
    features = array_to_vector(_build_feature_array(dictionary)).alias("features")
    training_data = materialize(valid_findings.select(features, label), "findings")
    if training_data.isEmpty():
        return SecretForest(
            dictionary,
            max_depth,
            [0],
            [{"feature": 0, "limit": 0.0, "left": 0, "right": 0, "share": 1.0}],
        )
    model_path = new_scratch_path(spark, "secret-forest")
    RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=64, seed=seed
    ).fit(training_data).save(model_path)

    # The collect is bounded: each tree has fewer than 2 ** (max_depth + 1) nodes.
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    index_by_id = {
        (node.treeID, node.id): index for index, node in enumerate(node_rows)
    }
    nodes = [
        {
            "feature": max(node.split.featureIndex, 0),
            "limit": next(iter(node.split.leftCategoriesOrThreshold), 0.0),
            "left": index_by_id.get((node.treeID, node.leftChild), index),
            "right": index_by_id.get((node.treeID, node.rightChild), index),
            "share": sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1.0),
        }
        for index, node in enumerate(node_rows)
    ]
    return SecretForest(
        dictionary,
        max_depth,
        [index_by_id[tree_id, 0] for tree_id in range(n_trees)],
        nodes,
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the candidates whose ``score`` is at least ``threshold``. The output contains plaintext secrets."""
    scored = find_candidates(docs, path_col).withColumn(
        "score", forest.score(_build_feature_array(forest.dictionary))
    )
    return scored.filter(col("score") >= threshold)


def _build_feature_array(dictionary: Sequence[str]) -> Column:
    return array(
        *(
            feature.cast("double")
            for feature in build_candidate_features(dictionary).values()
        )
    )


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of ``value`` in bits per character."""
    distinct_chars = array_distinct(split(value, ""))
    probabilities = transform(
        distinct_chars,
        lambda char: 1 - F.length(replace(value, char)) / F.length(value),
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _dictionary_coverage(value: Column, dictionary: Sequence[str]) -> Column:
    """Compute the fraction of the value's bytes covered by dictionary words, ignoring the value's case."""
    min_length, max_length = _WORD_LENGTH_RANGE

    # Slicing binary data avoids rescanning the string, which keeps the cost linear for very long values.
    def compute_coverage(value_bytes: Column) -> Column:
        def update_coverage(acc: Column, offset: Column) -> Column:
            def is_word(length: Column) -> Column:
                in_bounds = offset + length <= F.length(value_bytes)
                return in_bounds & value_bytes.substr(offset + 1, length).cast(
                    "string"
                ).isin(*dictionary)

            match_end = offset + array_max(
                F.filter(sequence(lit(min_length), lit(max_length)), is_word)
            )
            newly_covered = greatest(match_end - greatest(offset, acc[1]), lit(0))
            return array(acc[0] + newly_covered, greatest(acc[1], match_end))

        covered_and_max_end = aggregate(
            sequence(lit(0), F.length(value_bytes)), lit([0, 0]), update_coverage
        )
        return covered_and_max_end[0] / F.length(value_bytes)

    return bind(lower(value).cast("binary"), compute_coverage)
