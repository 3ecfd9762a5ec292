"""Time series hierarchy: the root total, intermediate levels and leaves."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tiercast.functions.numeric import total
from tiercast.operators.joins import lookup_join

ROOT_ID = "Total"


@dataclass(frozen=True)
class Hierarchy:
    """A strict hierarchy. A node at depth d is identified by the first d ``keys``; its remaining keys are null.

    Jobs group and join on the key columns and build path IDs only for their output.
    """

    keys: tuple[str, ...]
    levels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.levels) != len(self.keys) + 1:
            raise ValueError("name one level for the root and one for each key")

    def down_to(self, level: str) -> Hierarchy:
        """Return the hierarchy without the levels below ``level``."""
        depth = self.levels.index(level)
        return Hierarchy(self.keys[:depth], self.levels[: depth + 1])

    def is_root(self) -> Column:
        return col(self.keys[0]).isNull()

    def is_leaf(self) -> Column:
        return col(self.keys[-1]).isNotNull()

    def series_key(self) -> Column:
        """Concatenate a leaf's keys with underscores, such as ``3_12``; null for other nodes."""
        return F.expr(self._label(len(self.keys))).alias("series_key")

    def keys_of_series(self, series_key: str) -> list[Column]:
        """Parse a ``series_key`` column back into integer key columns."""
        parts = F.split(series_key, "_")
        return [
            get(parts, index).cast("bigint").alias(key)
            for index, key in enumerate(self.keys)
        ]

    def unique_id(self) -> Column:
        """Return a node's path ID, such as ``Total``, ``Total/3`` or ``Total/3/3_12``."""
        return self._path(len(self.keys)).alias("unique_id")

    def parent_id(self) -> Column:
        parents = [lit(None).cast("string"), *map(self._path, range(len(self.keys)))]
        return self._by_depth(parents).alias("parent_id")

    def node_level(self) -> Column:
        return self._by_depth([lit(level) for level in self.levels]).alias("node_level")

    def named(self, nodes: DataFrame) -> DataFrame:
        """Replace the key columns with ``unique_id``."""
        return nodes.select(
            self.unique_id(), *(name for name in nodes.columns if name not in self.keys)
        )

    def stack(self, level_dfs: Sequence[DataFrame]) -> DataFrame:
        """Union per-level DataFrames into one node table, filling each level's missing keys with null."""
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_dfs
        )

    def split(self, nodes: DataFrame) -> list[DataFrame]:
        """Split a node table into one DataFrame per level; the inverse of ``stack``."""
        return [
            nodes.filter(self.node_level() == level).drop(*self.keys[depth:])
            for depth, level in enumerate(self.levels)
        ]

    def join_nodes(
        self, nodes: DataFrame, other: DataFrame, extra_keys: Sequence[str]
    ) -> DataFrame:
        """Left-join two node tables using null-safe equality on the join keys."""
        join_keys = [*self.keys, *extra_keys]
        conditions = [
            col(f"nodes.{name}").eqNullSafe(col(f"other.{name}")) for name in join_keys
        ]
        other_cols = (
            f"other.{name}" for name in other.columns if name not in join_keys
        )
        return (
            nodes.alias("nodes")
            .join(other.alias("other"), conditions, "left")
            .select("nodes.*", *other_cols)
        )

    def rollup(
        self, df: DataFrame, extra_keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate leaf rows to every level in a single shuffle, with map-side partial aggregation."""
        grouping_sets = [
            [*self.keys[:depth], *extra_keys] for depth in range(len(self.levels))
        ]
        return df.groupingSets(grouping_sets, *self.keys, *extra_keys).agg(*aggregates)

    def series(self, df: DataFrame) -> DataFrame:
        """Sum ``y`` per node and date, with the row count ``n_rows`` and the non-null count ``n_values``."""
        counts = F.count("*").alias("n_rows"), F.count("y").alias("n_values")
        return self.rollup(df, ["ds"], total(col("y")).alias("y"), *counts)

    def series_of(self, df: DataFrame, selected_nodes: DataFrame) -> DataFrame:
        """Sum ``y`` per date for the root and ``selected_nodes`` only.

        ``selected_nodes`` is sent to every task in full, so it must be small, such as a top-N list.
        """
        selected_keys = selected_nodes.agg(collect_list(struct(*self.keys))).scalar()

        def build_node_key(depth: int) -> Column:
            return struct(
                *self.keys[:depth], *(lit(None).alias(key) for key in self.keys[depth:])
            )

        node_keys = array(*map(build_node_key, range(len(self.levels))))
        by_node = df.select(explode(node_keys).alias("node"), "ds", "y").select(
            "node.*", "*"
        )
        filtered = by_node.filter(
            self.is_root() | array_contains(selected_keys, col("node"))
        )
        return filtered.groupBy(*self.keys, "ds").agg(total(col("y")).alias("y"))

    def nodes(self, df: DataFrame) -> DataFrame:
        """Return the keys of every leaf in ``df`` and of its ancestors."""
        return self.rollup(df, [], F.count("*")).select(*self.keys)

    def summing_edges(self, df: DataFrame) -> DataFrame:
        """Return the non-zero entries of the summing matrix: each leaf paired with itself and every ancestor."""
        leaves = df.select(*self.keys).distinct()
        leaf_counts = [leaves.agg(F.count("*")).scalar()]
        with_counts = leaves
        for depth in range(1, len(self.keys)):
            per_node = leaves.groupBy(*self.keys[:depth]).agg(
                F.count("*").alias(f"_leaves_{depth}")
            )
            with_counts = lookup_join(with_counts, per_node, self.keys[:depth])
            leaf_counts.append(col(f"_leaves_{depth}"))
        leaf_counts.append(lit(1).cast("bigint"))
        ancestors = [
            struct(
                self._path(depth).alias("unique_id"),
                lit(level).alias("node_level"),
                count.alias("n_leaves"),
            )
            for depth, (level, count) in enumerate(zip(self.levels, leaf_counts))
        ]
        with_ancestors = with_counts.select(
            *self.keys,
            self.unique_id().alias("leaf_id"),
            array(*ancestors).alias("nodes"),
        )
        return with_ancestors.select(*self.keys, "leaf_id", inline("nodes"))

    def top_by_volume(self, df: DataFrame, n: int) -> DataFrame:
        """Return the top ``n`` nodes by total ``y`` for each level below the root.

        Volumes are compared at two decimal places, with ties broken by ascending key.
        """
        leaves = df.groupBy(*self.keys).agg(total(col("y")).alias("y"))
        ranked_dfs = []
        for depth in range(1, len(self.levels)):
            keys = self.keys[:depth]
            volumes = leaves.groupBy(*keys).agg(total(col("y")).alias("volume"))
            top_n = (
                volumes.withColumn("_order", -F.round("volume", 2))
                .orderBy("_order", *keys)
                .limit(n)
            )
            sorted_nodes = top_n.agg(
                sort_array(collect_list(struct("_order", *keys, "volume"))).alias(
                    "nodes"
                )
            )
            indexed = sorted_nodes.select(posexplode("nodes").alias("position", "node"))
            ranked_dfs.append(
                indexed.select(
                    (col("position") + 1).alias("volume_rank"), "node.*"
                ).drop("_order")
            )
        return self.stack(ranked_dfs)

    def _label(self, depth: int) -> str:
        return " || '_' || ".join(
            f"cast(`{key}` as string)" for key in self.keys[:depth]
        )

    def _path(self, depth: int) -> Column:
        return concat_ws(
            "/", lit(ROOT_ID), *(F.expr(self._label(d)) for d in range(1, depth + 1))
        )

    def _by_depth(self, exprs: Sequence[Column]) -> Column:
        result = exprs[0]
        for key, expr in zip(self.keys, exprs[1:]):
            result = when(col(key).isNotNull(), expr).otherwise(result)
        return result


CHAIN_HIERARCHY = Hierarchy(keys=("store", "dept"), levels=("total", "store", "leaf"))
STORE_HIERARCHY = CHAIN_HIERARCHY.down_to("store")
