"""Bitset-based exact distinct counts for dense integers, such as days or department numbers.

Add ``bitset_block_index`` to the grouping keys, aggregate with ``bitset_agg``, and sum ``bit_count`` over the
blocks. This shuffles up to 64 values in one row, whereas a regular distinct count shuffles one row per value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    lit,
    shiftright,
    when,
)


def bitset_block_index(value: Column) -> Column:
    return shiftright(value, 6)


def bitset_agg(value: Column) -> Column:
    """Aggregate a block's values into a bitset with one bit per distinct value."""
    return bit_or(_shift_mask(1, value))


def count_above(bitset: Column, block_index: Column, threshold: Column) -> Column:
    """Count the values in a block's ``bitset`` that are greater than ``threshold``."""
    bits_above = when(block_index > bitset_block_index(threshold), bitset).when(
        block_index == bitset_block_index(threshold),
        bitset.bitwiseAND(_shift_mask(-2, threshold)),
    )
    return bit_count(bits_above.otherwise(0))


def _shift_mask(mask: int, value: Column) -> Column:
    return call_function(
        "shiftleft", lit(mask).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
