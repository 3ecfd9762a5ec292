"""Jobs that run the corpus operators on a data directory with production settings and return compact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, lit, nullif, regexp_extract, sha2

from tiercast.llm import corpus
from tiercast.llm.cotraining import score_quality
from tiercast.llm.decontamination import flag_contamination
from tiercast.llm.jaccard_join import find_similar_groups
from tiercast.llm.mixing import compute_sampling_probabilities
from tiercast.llm.quality_rules import evaluate_quality
from tiercast.llm.sharding import assign_shards
from tiercast.llm.substring_dedup import remove_repeats
from tiercast.llm.token_counts import attribute_tokens, sections_from_sentences
from tiercast.llm.token_files import read_token_files, write_token_files
from tiercast.sources.scratch import new_scratch_path

N_SHARDS = 16
END_ID = 2


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, its distances from its language baseline, and whether it is kept."""
    return evaluate_quality(corpus.read(spark, data_dir)).drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on ``labels``. Pages join on the id at the end of their URL path."""
    pages = corpus.read(spark, data_dir, "pages").select(
        regexp_extract("url", r"^[^?#]*/(\d+)(?:\.html?)?/?(?:[?#]|$)", 1)
        .try_cast("long")
        .alias("doc_id"),
        "url",
        nullif(regexp_extract("html", r"(?i)<title[^>]*>([^<]*)", 1), lit("")).alias(
            "title"
        ),
    )
    return score_quality(
        corpus.read(spark, data_dir), corpus.read(spark, data_dir, "labels"), pages
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a ``benchmark`` item, along with the match scores."""
    return flag_contamination(
        corpus.read(spark, data_dir), corpus.read(spark, data_dir, "benchmark")
    )


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag, rebalancing by source, language and topic."""
    return compute_sampling_probabilities(corpus.read(spark, data_dir)).drop(
        "text_hash"
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per sentence. A token that spans a boundary is assigned to the sentence with most of its characters."""
    return attribute_tokens(
        corpus.read(spark, data_dir), sections_from_sentences(), rule="majority"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to ``N_SHARDS`` shards balanced by byte size, with a checksum of each text after sharding."""
    return assign_shards(corpus.read(spark, data_dir), N_SHARDS).select(
        "doc_id",
        "size",
        crc32(corpus.text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return find_similar_groups(corpus.read(spark, data_dir)).drop("text_hash")


def token_file_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files, then read them back and return each document's offset, length and checksum."""
    output_path = out_dir or new_scratch_path(spark, "token-files")
    write_token_files(corpus.read(spark, data_dir), output_path, END_ID)
    tokenized_docs = read_token_files(spark, output_path, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's removed word count and a digest of its remaining words."""
    remaining_text = array_join(corpus.extract_words("text"), " ")
    deduplicated_docs = remove_repeats(corpus.read(spark, data_dir))
    return deduplicated_docs.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )
