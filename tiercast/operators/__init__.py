"""Reusable DataFrame transformations.

A *series table* has key columns, a date ``ds`` and a value ``y``, with one row per key and date. An
operator that applies a window or collects rows by key therefore handles at most one row per calendar
day in each group, regardless of how many raw rows that key has.
"""
