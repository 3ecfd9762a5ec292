"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Tokens are summed per (source, language, topic) cell. Iterative proportional fitting, or raking (Deming and Stephan,
1940), adjusts the cell weights until all three margins match. The weights are then used as sampling probabilities.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    least,
    lit,
    size,
    try_element_at,
    when,
)

from tiercast.llm import corpus
from tiercast.llm.topics import with_topics
from tiercast.sources.scratch import materialize, new_scratch_path

MARGINS = ("source", "lang", "topic")

# Cap default targets at this fraction of a value's available tokens, leaving slack to fit the other margins.
_MAX_USE = 0.9
_MAX_WEIGHT = 1e12
# Rake up to this many cells on the driver to avoid Spark jobs per iteration. Larger inputs are raked as DataFrames.
_LOCAL_CELLS = 250_000
_GROUPS = [f"{margin}_group" for margin in MARGINS]
_SHARES = [f"{margin}_share" for margin in MARGINS]


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for sampling ``token_share`` of all tokens, distributed according to ``targets``.

    ``targets`` maps a margin to the shares of its values, for example ``{"lang": {"en": 0.5, "de": 0.3}}``. The
    remaining share goes to all other values, including null, as one group. A margin without targets uses its observed
    shares raised to the power ``smoothing``, which upweights rare values. Each of its values, including null, then
    gets its own target, regardless of cardinality.
    """

    targets: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    token_share: float = 0.6
    smoothing: float = 0.7
    n_topics: int = 8
    tolerance: float = 1e-6
    max_sweeps: int = 2000
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.token_share <= 1:
            raise ValueError("token_share must lie in (0, 1]")
        for margin, shares in self.targets.items():
            if (
                margin not in MARGINS
                or min(shares.values(), default=0) < 0
                or sum(shares.values()) > 1 + 1e-9
            ):
                raise ValueError(
                    f"targets must be for {MARGINS}, not negative, and add up to at most 1"
                )


def compute_sampling_probabilities(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    topic: str | None = None,
    tokens: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, three margins, ``n_tokens``, ``probability``, ``selected`` and ``text_hash``.

    ``topic`` and ``tokens`` are column names in ``docs``. If omitted, topics are inferred by ``with_topics`` and word
    counts are used as token counts. Rows without tokens are never selected. The random draw depends only on the seed,
    ID and text, so duplicate rows get the same result. Target shares of values with no tokens are redistributed
    proportionally. Sampling is without replacement, so if a value has fewer tokens than its target, all of them are
    selected and a warning reports the shortfall.
    """
    rows = materialize(
        _extract_sampling_attributes(docs, config, topic, tokens), "mixture-rows"
    )
    rows = rows.withColumns(
        {
            group_col: _group(margin, config)
            for margin, group_col in zip(MARGINS, _GROUPS)
        }
    )
    cells = (
        rows.filter("n_tokens > 0")
        .groupBy(*_GROUPS)
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    cells = materialize(cells, "mixture-cells")
    n_cells, total_tokens = cells.agg(
        count("*"), coalesce(F.sum("n_tokens"), lit(0))
    ).first()

    cell_targets = cells
    for margin, group_col, share_col in zip(MARGINS, _GROUPS, _SHARES):
        targets = config.targets.get(margin)
        shares = (
            _compute_explicit_shares(cells, group_col, targets)
            if targets
            else _compute_smoothed_shares(cells, group_col, total_tokens, config)
        )
        cell_targets = cell_targets.join(shares.toDF(group_col, share_col), group_col)
    fitted = (
        _rake_in_memory(cell_targets, config)
        if n_cells <= _LOCAL_CELLS
        else _rake_distributed(cell_targets, total_tokens, config)
    )

    probability = when(col("n_tokens") > 0, col("fitted")).otherwise(0.0)
    is_selected = corpus.uniform(config.seed, "doc_id", "text_hash") < probability
    return rows.join(fitted, _GROUPS, "left").select(
        "doc_id",
        *MARGINS,
        "n_tokens",
        probability.alias("probability"),
        is_selected.alias("selected"),
        "text_hash",
    )


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    topic: str | None = None,
    tokens: str | None = None,
) -> DataFrame:
    """Return the rows selected by ``compute_sampling_probabilities``, preserving all input columns."""
    return corpus.filter_by_results(
        docs,
        compute_sampling_probabilities(docs, config, topic, tokens).filter("selected"),
    )


def rake(
    token_counts: np.ndarray,
    margin_codes: Sequence[np.ndarray],
    shares: Sequence[np.ndarray],
    config: MixtureConfig,
) -> np.ndarray:
    """Fit each cell's sampling probability from its token count, its value code per margin and the target ``shares``.

    A cell's weight is the product of one factor per margin, and its probability is that weight capped at 1.
    """
    budget = config.token_share * token_counts.sum()
    token_targets = []
    for codes, margin_shares in zip(margin_codes, shares):
        nonempty_shares = margin_shares * (
            np.bincount(codes, token_counts, len(margin_shares)) > 0
        )
        token_targets.append(budget * nonempty_shares / (nonempty_shares.sum() or 1))
    weights = np.full(len(token_counts), float(config.token_share))
    max_error = 0.0
    for _ in range(config.max_sweeps):
        max_error = 0.0
        for codes, target in zip(margin_codes, token_targets):
            expected = np.bincount(
                codes, token_counts * np.minimum(weights, 1), len(target)
            )
            max_error = max(
                max_error, np.abs(expected - target).max(initial=0) / (budget or 1)
            )
            weights = np.minimum(
                weights * (target / np.where(expected > 0, expected, 1))[codes],
                _MAX_WEIGHT,
            )
        if max_error <= config.tolerance:
            break
    _warn_if_targets_missed(max_error, config)
    return np.minimum(weights, 1)


def _rake_in_memory(cells: DataFrame, config: MixtureConfig) -> DataFrame:
    """Run ``rake`` on the driver and return each cell's group keys and ``fitted`` probability."""
    table = cells.toArrow().sort_by([(group_col, "ascending") for group_col in _GROUPS])
    margin_codes = [
        table[group_col]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(int)
        for group_col in _GROUPS
    ]
    first_indices = (np.unique(codes, return_index=True)[1] for codes in margin_codes)
    shares = [
        table[share_col].to_numpy()[indices]
        for share_col, indices in zip(_SHARES, first_indices)
    ]
    fitted = pa.array(rake(table["n_tokens"].to_numpy(), margin_codes, shares, config))
    return broadcast(
        cells.sparkSession.createDataFrame(
            table.select(_GROUPS).append_column("fitted", fitted)
        )
    )


def _rake_distributed(
    cells: DataFrame, total_tokens: int, config: MixtureConfig
) -> DataFrame:
    """Match ``_rake_in_memory`` using one aggregation and join per margin and iteration, collecting only scalars."""
    spark = cells.sparkSession
    budget = config.token_share * total_tokens
    checkpoint_dir = new_scratch_path(spark, "mixture-sweeps")

    def checkpoint(df: DataFrame, iteration: int, name: str) -> DataFrame:
        # Each iteration reads only the previous one, so alternate between two paths to keep disk usage bounded.
        path = f"{checkpoint_dir}/{name}-{iteration % 2}"
        df.write.parquet(path, mode="overwrite")
        return spark.read.schema(df.schema).parquet(path)

    cells = materialize(
        cells.withColumn("weight", lit(float(config.token_share))), "mixture-weights"
    )
    probability = least("weight", lit(1.0))
    expected = col("drawn")
    target = col("target")
    factor = (target / when(expected > 0, expected).otherwise(1)).alias("factor")
    weight = least(col("weight") * col("factor"), lit(_MAX_WEIGHT))
    max_error = 0.0
    for iteration in range(config.max_sweeps):
        margin_errors = []
        for group_col, share_col in zip(_GROUPS, _SHARES):
            totals = cells.groupBy(group_col).agg(
                F.sum(col("n_tokens") * probability).alias("drawn"),
                (budget * F.max(share_col)).alias("target"),
            )
            totals = checkpoint(totals, iteration, group_col)
            margin_errors.append(totals.agg(F.max(F.abs(expected - target))).first()[0])
            cells = (
                cells.join(totals.select(group_col, factor), group_col)
                .withColumn("weight", weight)
                .drop("factor")
            )
        cells = checkpoint(cells, iteration, "cells")
        max_error = max(margin_errors) / budget
        if max_error <= config.tolerance:
            break
    _warn_if_targets_missed(max_error, config)
    return cells.select(*_GROUPS, probability.alias("fitted"))


def _warn_if_targets_missed(max_error: float, config: MixtureConfig) -> None:
    if max_error > config.tolerance:
        warnings.warn(
            f"the corpus cannot meet all targets; one is missed by {max_error:.2%} of the sample",
            stacklevel=3,
        )


def _extract_sampling_attributes(
    docs: DataFrame, config: MixtureConfig, topic: str | None, tokens: str | None
) -> DataFrame:
    """Select each row's ``doc_id``, ``text_hash``, margin values as strings, and ``n_tokens``."""
    base_cols = [
        corpus.doc_id(),
        corpus.text_hash(),
        corpus.column_or_null(docs, "source"),
        corpus.column_or_null(docs, "lang"),
    ]
    if tokens:
        base_cols.append(corpus.column(tokens).alias("given"))
    if topic:
        n_words = size(corpus.extract_words(corpus.text_or_empty())).alias("n_words")
        rows = docs.select(*base_cols, corpus.column(topic).alias("topic"), n_words)
    else:
        rows = with_topics(
            docs.select(*base_cols, corpus.text_or_empty()),
            config.n_topics,
            config.seed,
        )
    n_tokens = greatest(
        col("given" if tokens else "n_words").cast("long"), lit(0)
    ).alias("n_tokens")
    return rows.select(
        "doc_id", "text_hash", "source", "lang", col("topic").cast("string"), n_tokens
    )


def _group(margin: str, config: MixtureConfig) -> Column:
    """Build the key of a row's target group on this margin. It is never null, so it is safe as a join key."""
    targets = config.targets.get(margin)
    if not targets:
        # The prefix distinguishes an empty string from null. Use binary because values may not be valid UTF-8.
        return coalesce(concat(lit("="), col(margin)), lit("")).cast("binary")
    index_by_value = corpus.constant(
        {str(value): index for index, value in enumerate(targets)}, "map<string, long>"
    )
    return coalesce(try_element_at(index_by_value, col(margin)), lit(len(targets)))


def _compute_explicit_shares(
    cells: DataFrame, group_col: str, targets: Mapping[str, float]
) -> DataFrame:
    """Return each group's configured share, renormalized over the groups that have tokens."""
    target_shares = corpus.constant(
        [*map(float, targets.values()), max(1 - float(sum(targets.values())), 0.0)],
        "array<double>",
    )
    groups = (
        cells.select(group_col)
        .distinct()
        .withColumn("share", get(target_shares, col(group_col).cast("int")))
    )
    return groups.select(
        group_col,
        col("share") / (groups.agg(_stable_sum(col("share"))).first()[0] or 1),
    )


def _compute_smoothed_shares(
    cells: DataFrame, group_col: str, total_tokens: int, config: MixtureConfig
) -> DataFrame:
    """Return each group's smoothed share, capped by its available tokens. Any excess is redistributed proportionally."""
    observed = cells.groupBy(group_col).agg(
        (F.sum("n_tokens") / total_tokens).alias("have")
    )
    cap = col("have") * max(_MAX_USE / config.token_share, 1)
    smoothed = col("have") ** config.smoothing
    scale = 0.0
    while True:
        is_capped = scale * smoothed > cap
        capped_sum, uncapped_sum = observed.agg(
            _stable_sum(when(is_capped, cap)), _stable_sum(when(~is_capped, smoothed))
        ).first()
        # The scale stops increasing once no more groups reach their cap.
        if not uncapped_sum or (1 - capped_sum) / uncapped_sum <= scale:
            return observed.select(group_col, least(scale * smoothed, cap))
        scale = (1 - capped_sum) / uncapped_sum


def _stable_sum(shares: Column) -> Column:
    """Sum as decimals so that the result is independent of row order. Return 0 for empty input."""
    return coalesce(F.sum(shares.cast("decimal(38, 24)")).cast("double"), lit(0.0))
