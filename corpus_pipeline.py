"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output, and all but the last preserve the ``documents`` schema. The first stage
drops null, empty and short texts. The second drops rows with a null id and keeps one row from each set of duplicates.
Null languages and sources are retained, extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiercast.llm import corpus
from tiercast.llm.decontamination import drop_contaminated
from tiercast.llm.jaccard_join import drop_near_duplicates
from tiercast.llm.jobs import N_SHARDS
from tiercast.llm.mixing import sample_mixture
from tiercast.llm.quality_rules import drop_low_quality
from tiercast.llm.sharding import assign_shards
from tiercast.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or diverge from their language's reference distribution."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased item from the ``benchmark`` table."""
    return drop_contaminated(docs, corpus.read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to reduce imbalance across sources, languages and topics."""
    return sample_mixture(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any existing columns with those names."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = corpus.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
