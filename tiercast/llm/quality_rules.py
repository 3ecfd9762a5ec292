"""Filter out documents whose character or common-word distributions are outliers for their language.

Uses only built-in Spark functions; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    find_in_set,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    median,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tiercast.functions.columns import bind, make_struct
from tiercast.llm import corpus
from tiercast.operators.joins import find_skewed_keys
from tiercast.sources.scratch import materialize

# Character classes matched by regex. The lowercase, whitespace and "other" counts are derived separately.
_CHAR_CLASSES = {
    "upper": r"[\p{Lu}\p{Lt}]",
    "caseless": r"[\p{Lo}\p{Lm}\p{M}]",
    "digit": r"\p{N}",
    "punctuation": r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}。、，]""",
}
# Minimum reference share per class. Valid prose may contain digits even when the median text has none.
_CHAR_CLASS_FLOORS = [
    0.01 * (name == "digit") for name in ("lower", "space", *_CHAR_CLASSES, "other")
]
# A text counts as heavily duplicated if it accounts for more than one in this many rows.
_DOMINANT_TEXTS = 1000
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances are base-2 Jensen-Shannon distances, between 0 and 1.

    To allow for sampling noise in short texts, the distance threshold for ``n`` characters or words is
    ``sqrt(max_distance ** 2 + allowance / n)``. A language needs ``min_reference_docs`` valid texts to get a reference.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.12
    class_allowance: float = 15.0
    max_word_distance: float = 0.25
    word_allowance: float = 8.0
    n_common_words: int = 24
    min_reference_docs: int = 10


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, five counts, ``base_failed``, ``kept``, ``reason``, distances and ``text_hash``.

    The counts are ``n_words``; ``word_chars``, characters in words; ``n_symbols``, occurrences of ``#*$%&|<>``;
    ``n_dup_lines``, non-blank lines that duplicate an earlier line; and ``n_repeat_words``, words covered by trigrams
    that repeat within the text. A text fails the base rules if it is too short or too repetitive. All other texts are
    compared with the ``references`` for their ``lang``, which are computed from ``docs`` by default. ``reason`` is set
    only for rejected rows.

    A null or empty text has no words, is rejected, and has null distances like any text under ``min_words``. If the
    language is null or has no reference, only the character distribution is compared, against the pooled reference
    for all languages. Rows are evaluated independently, even if they share an ID.
    """
    if references is None:
        profiles, references = _build_profiles_and_references(docs, rules)
    else:
        profiles = materialize(
            _profile_documents(docs, references, rules), "quality-profiles"
        )
    scored = _with_char_class_check(profiles, references, rules)
    scored = scored.withColumn(
        "word_distance", _distance_to_reference("word_counts", "word_shares", rules)
    )
    reason = (
        when(col("n_words") < rules.min_words, "short")
        .when(col("base_failed"), "repetitive")
        .when(col("odd_characters"), "characters")
        .when(
            _exceeds_threshold(
                "word_distance",
                rules.max_word_distance,
                rules.word_allowance,
                "n_words",
            ),
            "common_words",
        )
    )
    status_cols = reason.isNull().alias("kept"), reason.alias("reason")
    return scored.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        *status_cols,
        "class_distance",
        "word_distance",
        "text_hash",
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    return corpus.filter_by_results(
        docs, evaluate_quality(docs, rules, references).filter("not kept"), "left_anti"
    )


def language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the reference ``common_words``, ``word_shares`` and ``class_shares`` for each ``lang``.

    The row with a null ``lang`` pools all languages. Class shares are medians over the distinct texts that pass the
    base rules, which makes them robust to low-quality and heavily duplicated texts. Word shares are pooled over the
    subset of those texts that also passes the character class check.
    """
    return _build_profiles_and_references(docs, rules)[1]


def jensen_shannon(left: Column | str, right: Column | str) -> Column:
    """Return the Jensen-Shannon distance between two arrays of counts or shares; null if either is null or sums to 0."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        _normalize_counts(left),
        _normalize_counts(right),
        lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2,
    )
    return sqrt(F.abs(_total(terms)))


def _build_profiles_and_references(
    docs: DataFrame, rules: QualityRules
) -> tuple[DataFrame, DataFrame]:
    """Return the document profiles and the language references derived from them."""
    common_words = materialize(_find_common_words(docs, rules), "common-words")
    profiles = materialize(
        _profile_documents(docs, common_words, rules), "quality-profiles"
    )
    valid_profiles = profiles.filter("not base_failed").dropDuplicates(
        ["lang", "text_hash"]
    )

    # Round to limit the exact median's aggregation state to about a thousand distinct values.
    medians = (
        greatest(
            median(F.round(col("class_counts")[i] / col("n_chars"), 3)), lit(floor)
        )
        for i, floor in enumerate(_CHAR_CLASS_FLOORS)
    )
    agg_exprs = array(*medians).alias("class_shares"), F.count("*").alias("n_docs")
    by_language = (
        valid_profiles.filter("lang is not null").groupBy("lang").agg(*agg_exprs)
    )
    class_refs = by_language.unionByName(
        valid_profiles.agg(*agg_exprs), allowMissingColumns=True
    )
    class_refs = materialize(
        class_refs.filter(col("n_docs") >= rules.min_reference_docs), "class-shares"
    )

    totals = (F.sum(get("word_counts", i)) for i in range(rules.n_common_words + 1))
    inliers = _with_char_class_check(valid_profiles, class_refs, rules).filter(
        "not odd_characters"
    )
    word_refs = inliers.groupBy("lang").agg(
        array_compact(array(*totals)).alias("totals")
    )
    word_refs = word_refs.select(
        "lang", _normalize_counts("totals").alias("word_shares")
    )
    return profiles, materialize(
        class_refs.join(common_words.join(word_refs, "lang"), "lang", "left"),
        "language-references",
    )


def _find_common_words(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Find each language's top alphabetic words by document frequency, downweighting heavily duplicated texts."""
    texts = docs.select(
        corpus.column_or_null(docs, "lang"), corpus.text_hash(), corpus.text_or_empty()
    ).dropna(subset="lang")
    skewed_hashes = find_skewed_keys(
        texts, "text_hash", min_rows=1, n_parts=_DOMINANT_TEXTS
    )
    word = explode(array_distinct(corpus.extract_words("text"))).alias("word")
    doc_weight = expr(f"{_DOMINANT_TEXTS} div coalesce(n_salts, 1) as votes")
    doc_freqs = texts.join(broadcast(skewed_hashes), "text_hash", "left").select(
        "lang", doc_weight, word
    )
    doc_freqs = doc_freqs.groupBy("lang", "word").agg(F.sum("votes").alias("count"))
    is_alphabetic = col("word").rlike(r"\A[\p{L}\p{M}]+\z")
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(is_alphabetic.desc(), desc("count"), "word")
    )
    top_words = doc_freqs.withColumn("rank", rank).filter(
        (col("rank") <= rules.n_common_words) & is_alphabetic
    )
    return top_words.groupBy("lang").agg(
        sort_array(collect_list("word")).alias("common_words")
    )


def _profile_documents(
    docs: DataFrame, languages: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute counts and histograms for each row. The last bin of each histogram holds the remainder."""
    texts = docs.select(
        corpus.doc_id(),
        corpus.text_hash(),
        corpus.column_or_null(docs, "lang"),
        corpus.text_or_empty(),
    )
    texts = texts.join(
        corpus.broadcast_if_small(languages.select("lang", "common_words")),
        "lang",
        "left",
    )
    tokenized = (
        texts.withColumn("words", corpus.extract_words("text"))
        .withColumn(
            "lines",
            F.filter(
                split("text", "\n"),
                lambda line: line.rlike(f"[^{corpus.WHITESPACE_CHARS}]"),
            ),
        )
        .withColumn("keys", _build_trigram_keys(col("words")))
        .withColumn("windows", _find_candidate_trigrams(col("words"), col("keys")))
        .withColumn("bins", bind(array_join("common_words", ","), _common_word_bins))
        .withColumn("ink", array_join("words", ""))
        .withColumn("not_lower", regexp_replace("ink", r"\p{Ll}+", ""))
    )
    word_counts = (
        size("bins") - size(array_remove("bins", i + 1))
        for i in range(rules.n_common_words)
    )
    profiles = tokenized.select(
        "doc_id",
        "text_hash",
        "lang",
        length("text").alias("n_chars"),
        size("words").alias("n_words"),
        length("ink").alias("word_chars"),
        regexp_count("not_lower", lit("[#*$%&|<>]")).alias("n_symbols"),
        (size("lines") - size(array_distinct("lines"))).alias("n_dup_lines"),
        _count_repeated_words(col("windows")).alias("n_repeat_words"),
        length("not_lower").alias("n_not_lower"),
        array(
            *(
                regexp_count("not_lower", lit(pattern))
                for pattern in _CHAR_CLASSES.values()
            )
        ).alias("class_counts"),
        F.slice(array(*word_counts), 1, array_size("common_words")).alias(
            "word_counts"
        ),
    ).withColumns({name: col(name).cast("long") for name in _COUNT_COLUMNS})
    lower_and_space_counts = expr(
        "array(word_chars - n_not_lower, n_chars - word_chars)"
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return profiles.withColumns(
        {
            "class_counts": _append_remainder_bin(
                concat(lower_and_space_counts, "class_counts"), "n_chars"
            ),
            "word_counts": _append_remainder_bin(col("word_counts"), "n_words"),
            "base_failed": (col("n_words") < rules.min_words) | is_repetitive,
        }
    ).drop("n_not_lower")


def _common_word_bins(listed: Column) -> Column:
    """Map each occurrence of a common word to its 1-based index in the comma-separated string ``listed``."""
    return array_remove(transform("words", lambda word: find_in_set(word, listed)), 0)


def _build_trigram_keys(words: Column) -> Column:
    """Return sorted longs, one per trigram, with its hash in the upper 32 bits and its start index in the lower 32."""
    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))

    def pack_key(word: Column, start: Column) -> Column:
        return shiftleft(
            xxhash64(word, words[start + 1], words[start + 2]), 32
        ).bitwiseOR(start)

    return sort_array(transform(first_words, pack_key))


def _find_candidate_trigrams(words: Column, keys: Column) -> Column:
    """Return the text and start index of trigrams with a duplicate hash, sorted so that equal trigrams are adjacent."""

    def has_duplicate_hash(key: Column, i: Column) -> Column:
        matches_prev, matches_next = (
            shiftright(key.bitwiseXOR(get(keys, i + step)), 32) == 0 for step in (-1, 1)
        )
        return matches_prev | matches_next

    def decode_trigram(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return make_struct(
            words=concat_ws(" ", words[start], words[start + 1], words[start + 2]),
            start=start,
        )

    return sort_array(transform(F.filter(keys, has_duplicate_hash), decode_trigram))


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, i: Column) -> Column:
        return (trigram["words"] == get(trigrams, i - 1)["words"]) | (
            trigram["words"] == get(trigrams, i + 1)["words"]
        )

    positions = transform(
        F.filter(trigrams, is_duplicate),
        lambda trigram: sequence(trigram["start"], trigram["start"] + 2),
    )
    return size(array_distinct(flatten(positions)))


def _with_char_class_check(
    profiles: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    pooled_ref = references.filter("lang is null").select("class_shares").first()
    ref_shares = coalesce("class_shares", lit(pooled_ref and pooled_ref[0]))
    joined = profiles.join(corpus.broadcast_if_small(references), "lang", "left")
    return joined.withColumn(
        "class_distance", _distance_to_reference("class_counts", ref_shares, rules)
    ).withColumn(
        "odd_characters",
        _exceeds_threshold(
            "class_distance", rules.max_class_distance, rules.class_allowance, "n_chars"
        ),
    )


def _distance_to_reference(
    counts_col: str, ref_shares: Column | str, rules: QualityRules
) -> Column:
    return when(
        col("n_words") >= rules.min_words, jensen_shannon(counts_col, ref_shares)
    )


def _exceeds_threshold(
    distance_col: str, max_distance: float, allowance: float, length_col: str
) -> Column:
    return col(distance_col) > sqrt(
        max_distance**2 + try_divide(lit(allowance), length_col)
    )


def _total(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _normalize_counts(counts: Column | str) -> Column:
    def divide_by_total(total: Column) -> Column:
        return transform(counts, lambda count: try_divide(count, total))

    return aggregate(counts, lit(0.0), lambda acc, count: acc + count, divide_by_total)


def _append_remainder_bin(counts: Column, total_col: str) -> Column:
    return array_append(
        counts.cast("array<long>"), col(total_col) - _total(counts).cast("long")
    )
