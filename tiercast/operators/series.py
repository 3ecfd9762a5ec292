"""Series packed into array columns, one row per series, for operations that need the full history at once."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tiercast
from tiercast.kernels.arrays import pad_rows
from tiercast.operators.joins import repartitioned_lookup_join
from tiercast.sources.scratch import materialize

# Pickle kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tiercast)


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("ds")


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return an unbounded window over each series that shares its sort with ``date_ordered_window``."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def pack_series(
    series: DataFrame, keys: Sequence[str], columns: Sequence[str] = ("y",)
) -> DataFrame:
    """Collect ``ds`` and ``columns`` into date-ordered arrays, one row per series. The date range bounds their size."""
    sorted_rows = sort_array(collect_list(struct("ds", *columns)))
    packed = series.groupBy(*keys).agg(sorted_rows.alias("rows"))
    return packed.select(
        *keys, *(col("rows").getField(name).alias(name) for name in ("ds", *columns))
    )


def pack_by_feature(
    series: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply ``pack_series`` and unpivot to one row per series and ``feature``, with the values in the array ``y``."""
    features = (
        struct(lit(name).alias("feature"), col(name).alias("y")) for name in columns
    )
    return pack_series(spread(series, keys), keys, columns).select(
        *keys, "ds", inline(array(*features))
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by series with an explicit count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(_get_parallelism(df), *keys)


def with_parent_columns(
    packed: DataFrame, keys: Sequence[str], parent: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join ``columns`` from ``parent`` onto packed series, as arrays aligned with ``ds``.

    ``parent`` has one row per first key and ``ds``. It is packed too, so its values are shuffled once rather than once
    for every series that shares them. The series of a skewed key are distributed across several tasks.
    """
    packed_parent = pack_series(parent, keys[:1], columns).withColumnRenamed(
        "ds", "_dates"
    )
    positions = transform(
        "ds", lambda day: array_position("_dates", day).cast("int") - 1
    )
    joined = repartitioned_lookup_join(
        packed, packed_parent, keys, _get_parallelism(packed)
    )
    with_positions = joined.withColumn(
        "_positions", when(~col("ds").eqNullSafe(col("_dates")), positions)
    )

    def align_to_dates(name: str) -> Column:
        return coalesce(
            transform("_positions", lambda position: get(name, position)), name
        )

    return with_positions.withColumns(
        {name: align_to_dates(name) for name in columns}
    ).drop("_dates", "_positions")


def repartition_evenly(
    df: DataFrame, rows_per_task: int, range_columns: Sequence[Column] = ()
) -> DataFrame:
    """Materialize compute-heavy rows and distribute them evenly over short tasks, a multiple of the core count.

    More rows produce more tasks rather than longer ones, which limits the work lost when an executor fails. If
    ``range_columns`` is given, the rows are range-partitioned on those columns.
    """
    materialized = materialize(df, "work")
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    # A plain repartition restarts its round-robin in each input split, leaving some tasks several times larger.
    file_counts = dict(materialized.groupBy("_metadata.file_name").count().collect())
    file_offsets = from_json(
        lit(
            json.dumps(
                dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
            )
        ),
        "map<string, long>",
    )
    row_index = file_offsets[col("_metadata.file_name")] + col("_metadata.row_index")
    n_tasks = n_cores * max(
        math.ceil(sum(file_counts.values()) / (n_cores * rows_per_task)), 1
    )
    if range_columns:
        return materialized.repartitionByRange(n_tasks, *range_columns)
    return (
        materialized.withColumn("_task", (row_index % n_tasks).cast("int"))
        .repartitionById(n_tasks, "_task")
        .drop("_task")
    )


def map_batches(
    df: DataFrame,
    kernel: Callable[..., Iterable[tuple]],
    inputs: Sequence[Column | str],
    returns: str,
    keep: Sequence[str],
    batch_size: int = 256,
) -> DataFrame:
    """Run a NumPy ``kernel`` on batches of packed rows; the result has the columns in ``keep`` and ``returns``.

    The kernel receives one list per input and yields one tuple per row. Arrays are passed as vectors, nested
    arrays as matrices and structs as dicts. Null elements are converted to NaN, and NaN results to null.
    The ``keep`` columns stay in Arrow memory, so 64-bit IDs are never cast to floating point.
    """
    result_schema = StructType.fromDDL(returns)
    result_types = [to_arrow_type(field.dataType) for field in result_schema]
    output_schema = StructType([*(df.schema[name] for name in keep), *result_schema])
    names = output_schema.names
    n_passthrough = len(keep)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                columns = batch.slice(start, batch_size).columns
                results = zip(*kernel(*map(_from_arrow, columns[n_passthrough:])))
                yield pa.RecordBatch.from_arrays(
                    [*columns[:n_passthrough], *map(_to_arrow, results, result_types)],
                    names,
                )

    input_columns = (
        (col(c) if isinstance(c, str) else c).alias(f"_input_{i}")
        for i, c in enumerate(inputs)
    )
    return df.select(*keep, *input_columns).mapInArrow(apply_kernel, output_schema)


def map_series(
    df: DataFrame,
    kernel: Callable[..., tuple],
    inputs: Sequence[Column | str],
    returns: str,
    keep: Sequence[str],
) -> DataFrame:
    """Run ``map_batches`` with a row-wise kernel that takes one row's values and returns one tuple."""
    return map_batches(
        df, lambda *columns: map(kernel, *columns), inputs, returns, keep
    )


def iter_kernel_arguments(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[list[list]]:
    """Yield the columns of ``batches`` in the ``map_batches`` kernel input format, ``batch_size`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            yield list(map(_from_arrow, batch.slice(start, batch_size).columns))


def _get_parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _from_arrow(column: pa.Array) -> list:
    if pa.types.is_struct(column.type):
        rows = zip(*map(_from_arrow, column.flatten()))
        return [
            dict(zip(column.type.names, row)) if is_valid else None
            for row, is_valid in zip(rows, column.is_valid().to_pylist())
        ]
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    elements = column.flatten()
    bounds = pairwise(_get_list_offsets(column).tolist())
    if not pa.types.is_list(elements.type):
        values = elements.to_numpy(zero_copy_only=False)
        return [values[start:stop] for start, stop in bounds]
    values, offsets = elements.flatten().to_numpy(
        zero_copy_only=False
    ), _get_list_offsets(elements)
    return [
        _to_padded_matrix(values, offsets[start : stop + 1]) for start, stop in bounds
    ]


def _get_list_offsets(column: pa.ListArray) -> np.ndarray:
    return np.cumulative_sum(
        column.value_lengths().fill_null(0).to_numpy(), include_initial=True
    )


def _to_padded_matrix(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    if len(set((offsets[1:] - offsets[:-1]).tolist())) == 1:
        return values[offsets[0] : offsets[-1]].reshape(len(offsets) - 1, -1)
    return pad_rows([values[start:stop] for start, stop in pairwise(offsets)])


def _to_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
    rows = [
        list(value) if isinstance(value, np.ndarray) and value.ndim == 2 else value
        for value in values
    ]
    return pa.array(rows, data_type, from_pandas=True)
