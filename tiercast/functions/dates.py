"""Weekly calendar helpers. Each week is identified by its week-ending date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    next_day,
    sequence,
    try_to_date,
    when,
)

DAYS_PER_WEEK = 7
WEEK_END_DAY = "FRI"
DAY_FIRST_FORMAT = "d/M/yyyy"

_DAY_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_day_first(date_str: Column) -> Column:
    """Parse a day/month/year string, returning null if it is invalid or has leading or trailing characters."""
    return when(
        date_str.rlike(_DAY_FIRST_PATTERN), try_to_date(date_str, DAY_FIRST_FORMAT)
    )


def get_week_end(day: Column, week_end: str = WEEK_END_DAY) -> Column:
    """Return the first week-ending date on or after ``day``."""
    return next_day(date_sub(day, 1), week_end)


def add_weeks(start: Column, weeks: Column) -> Column:
    return date_add(start, (weeks * DAYS_PER_WEEK).cast("int"))


def weeks_between(start: Column, end: Column) -> Column:
    """Return the number of whole weeks from ``start`` to ``end``."""
    return floor(datediff(end, start) / DAYS_PER_WEEK).cast("int")


def get_forecast_week(
    origin: Column | date, horizon: Column, week_end: str = WEEK_END_DAY
) -> Column:
    """Return the target week for ``horizon``. Horizon 1 is the first week-ending date after the origin."""
    return add_weeks(next_day(lit(origin), week_end), horizon - 1)


def explode_horizons(horizon: int) -> Column:
    """Explode each row into one row per horizon, from 1 to ``horizon``."""
    return explode(sequence(lit(1), lit(horizon)))


def explode_origins(origins: Iterable[date]) -> Column:
    """Explode each row into one row per forecast origin."""
    return explode(lit(list(origins)))
