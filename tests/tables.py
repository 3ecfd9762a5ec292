"""Input tables for the tests. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tiercast.settings import DEFAULTS
from tiercast.sources.schemas import TABLE_SCHEMAS

ORIGIN = DEFAULTS.backtest_origin
HUGE_ID = 2**62 + 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

BAD_DATES = [
    None,
    "",
    "31/02/2011",
    "2012-08-31",
    " 31/08/2012",
    "31/08/2012\n",
    "31/08/12",
    "０１/０４/２０１１",
    "x" * 2000,
]

SAVED_PARAMS = {
    "EN": {"alpha": 0.5, "l1_ratio": 0.5},
    "RF": {
        "n_estimators": 20,
        "max_depth": None,
        "min_samples_split": 2,
        "min_samples_leaf": 2,
        "max_features": "sqrt",
    },
    "LGBM": {"n_estimators": 100, "max_depth": 3, "learning_rate": 0.1},
    "XGB": {
        "n_estimators": 100,
        "max_depth": 4,
        "learning_rate": 0.2,
        "subsample": 0.8,
        "colsample_bytree": 0.7,
        "gamma": 1,
        "reg_alpha": 0.1,
        "reg_lambda": 2.0,
    },
}


def week(offset: int) -> date:
    """Return the Friday ``offset`` weeks after the backtest origin."""
    return ORIGIN + timedelta(weeks=offset)


def format_week_date(offset: int, padded: bool = True) -> str:
    day = week(offset)
    return f"{day:%d/%m/%Y}" if padded else f"{day.day}/{day.month}/{day.year}"


def make_timestamp(minutes: int) -> datetime:
    return datetime(2012, 11, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def sales_rows(
    store: int, dept: int, amounts: Sequence[float | None], last_week: int = 0
) -> list[tuple]:
    """Build one ``dept_sales`` row per amount, for consecutive weeks ending at ``last_week``."""
    first_week = last_week - len(amounts) + 1
    return [
        (store, dept, format_week_date(first_week + i), amount, False)
        for i, amount in enumerate(amounts)
    ]


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in TABLE_SCHEMAS[name].items()
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_order_lines(
    data_dir: Path,
    line_items: Iterable[tuple],
    nation_by_supplier: dict[int, int | None],
) -> None:
    """Write ``lineitem`` from (supplier, ship time, amount) rows and ``supplier`` from ``nation_by_supplier``."""
    schemas = {
        "lineitem": {
            "l_suppkey": pa.int64(),
            "l_shipdate": pa.timestamp("us"),
            "l_extendedprice": pa.float64(),
        },
        "supplier": {"s_suppkey": pa.int64(), "s_nationkey": pa.int32()},
    }
    for (name, types), rows in zip(
        schemas.items(), (line_items, nation_by_supplier.items())
    ):
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")


def perturb_future_values(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Return the tables with sales and covariate rows reversed and their floats perturbed after the backtest origin."""
    future_dates = {
        format_week_date(offset, padded)
        for offset in range(1, 60)
        for padded in (True, False)
    }

    def perturb_row(row: tuple) -> tuple:
        return (
            row
            if future_dates.isdisjoint(row)
            else tuple(3 * v + 17 if isinstance(v, float) else v for v in row)
        )

    return {
        **tables,
        **{
            name: [perturb_row(row) for row in reversed(tables[name])]
            for name in ("dept_sales", "store_features")
        },
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all input tables for a retail chain with edge-case data.

    Covers short, constant, sparse, discontinued and late-starting series, duplicates, nulls and invalid dates.
    """
    rng = random.Random(7)
    sales = _make_edge_case_sales(rng)
    leaves = sorted({row[:2] for row in sales})
    tables = {
        "dept_sales": sales,
        "store_features": _make_edge_case_features(rng),
        "sales_updates": _make_edge_case_updates(rng, [*leaves[:4], (1, 99), (77, 1)]),
        **_make_edge_case_forecasts(rng, [*leaves[1:], (88, 1)]),
        **_make_edge_case_experiments(rng),
    }
    for name, rows in tables.items():
        if name != "total_forecasts":
            rows += [row for row in rng.sample(rows, len(rows) // 12) if row[0] != 3]
        rng.shuffle(rows)
    stores = [
        (1, "A", 150_000),
        (2, "B", None),
        (3, " B", 126),
        (4, None, 90),
        (6, "C", 1),
        (50, "a", 2**31 - 1),
    ]
    return {**tables, "stores": stores, "inbox_lines": _make_edge_case_inbox()}


def _maybe_null(rng: random.Random, value, null_rate: float = 0.08):
    return None if rng.random() < null_rate else value


def _make_edge_case_sales(rng: random.Random) -> list[tuple]:
    def make_seasonal_rows(
        level: float, weeks: Iterable[int], store: int, dept: int
    ) -> list[tuple]:
        amounts = {
            w: level * (1 + 0.3 * math.sin(w * math.tau / 52) + rng.gauss(0, 0.12))
            for w in weeks
        }
        return [
            (
                store,
                dept,
                format_week_date(w, rng.random() < 0.7),
                _maybe_null(rng, round(y, 2), 0.02),
                _maybe_null(rng, w % 13 == 0),
            )
            for w, y in amounts.items()
            if w != -100
        ]

    return [
        *make_seasonal_rows(9000, range(-120, 9), 1, 1),
        *make_seasonal_rows(
            700, (w for w in range(-120, 9) if rng.random() < 0.8), 1, 2
        ),
        *make_seasonal_rows(300, range(-120, -8), 1, 3),
        *make_seasonal_rows(400, range(-30, -7), 1, 10),
        *make_seasonal_rows(5000, range(-104, 9), 2, 1),
        *make_seasonal_rows(-50, range(-20, 9), 2, 2),
        *sales_rows(3, 1, [0.1] * 60, 8),
        *sales_rows(3, 2, [1234.57] * 60, 8),
        *make_seasonal_rows(800, range(-3, 3), 4, 1),
        *make_seasonal_rows(800, [0], 4, 2),
        *make_seasonal_rows(600, range(2, 9), 5, 1),
        *sales_rows(6, 1, [None] * 12, 2),
        *make_seasonal_rows(2000, range(-19, 7), HUGE_ID, HUGE_ID + 2),
        *make_seasonal_rows(100, range(-6, 3), 1, 1),
        *(
            (store, 1, date_str, 10.0, True)
            for store in (1, 9)
            for date_str in BAD_DATES
        ),
    ]


def _make_edge_case_features(rng: random.Random) -> list[tuple]:
    def make_row(store: int, w: int) -> tuple:
        temperature_and_fuel = round(
            60 + 25 * math.sin(w * math.tau / 52) + rng.gauss(0, 4), 2
        ), round(3 + w / 200 + rng.gauss(0, 0.1), 3)
        markdowns = (
            _maybe_null(rng, round(rng.uniform(-20, 900), 2), 0.6) for _ in range(5)
        )
        economic_indicators = (
            (None, 7.5)
            if store == 2
            else (
                _maybe_null(rng, 210 + w / 9 + rng.random()),
                _maybe_null(rng, rng.uniform(6, 8)),
            )
        )
        return (
            store,
            format_week_date(w, store != 2),
            *temperature_and_fuel,
            *markdowns,
            *economic_indicators,
            _maybe_null(rng, w % 26 == 0),
        )

    rows = [
        make_row(store, w)
        for store in (1, 2, 3, 60, HUGE_ID)
        for w in range(-125, 20)
        if rng.random() < 0.95
    ]
    return rows + [
        (1, date_str, *rows[0][2:]) for date_str in BAD_DATES if date_str is not None
    ]


def _make_edge_case_updates(rng: random.Random, leaves: Sequence[tuple]) -> list[tuple]:
    date_strings = [
        format_week_date(w, padded)
        for w in (-100, -3, 0, 8, 9)
        for padded in (True, False)
    ]
    update_ids = rng.sample(range(HUGE_ID, HUGE_ID + 1000), 90)
    return [
        (
            update_id,
            make_timestamp(rng.randrange(4)),
            *rng.choice(leaves),
            date_str,
            _maybe_null(rng, round(rng.uniform(-99, 900), 2), 0.2),
            None,
        )
        for update_id, date_str in zip(
            update_ids, BAD_DATES + rng.choices(date_strings, k=len(update_ids))
        )
    ]


def _make_edge_case_forecasts(
    rng: random.Random, leaves: Sequence[tuple]
) -> dict[str, list[tuple]]:
    def sample_amount(high: float) -> float | None:
        return _maybe_null(rng, round(rng.uniform(-high / 8, high), 2))

    periods = [
        (week(origin), h, week(origin + h)) for origin in (-4, 4) for h in range(1, 9)
    ]
    return {
        "leaf_forecasts": [
            (
                store,
                dept,
                origin,
                ds,
                0.0 if store == 3 else sample_amount(5000),
                sample_amount(900),
                sample_amount(9000),
            )
            for store, dept in leaves
            for origin, _, ds in periods
            if rng.random() < 0.93
        ],
        "store_forecasts": [
            (store, *period, sample_amount(9000))
            for store in (2, 3, 4, 70, HUGE_ID)
            for period in periods[:-1]
        ],
        "total_forecasts": [
            (ledger, origin, ds, None if h == 3 else sample_amount(20_000))
            for ledger in (1, 2)
            for origin, h, ds in periods[1:]
        ],
        "forecast_paths": [
            (
                store,
                dept,
                week(-8),
                sample,
                [sample_amount(900) for _ in range(rng.choice([0, 3, 8, 8, 8, 9]))],
            )
            for store, dept in leaves[::3]
            for sample in range(rng.choice([1, 12]))
        ],
    }


def _make_edge_case_experiments(rng: random.Random) -> dict[str, list[tuple]]:
    def make_result_row(name: str, store: int, horizon: int) -> tuple:
        actual = _maybe_null(rng, rng.choice([0.0, 900.0, 5000.0, 8000.0]))
        model_results = [
            ((actual or 0) * rng.gauss(1, noise_std), round(rng.uniform(0, 9), 2))
            for noise_std in (0.3, 0.05, 0.04, 0.06)
        ]
        return (
            name,
            ORIGIN,
            horizon,
            week(horizon),
            store,
            actual,
            *(_maybe_null(rng, x) for pair in model_results for x in pair),
        )

    names = ["a_CV.csv", "_CV 100%+(é=1) [x],{y}*.csv", "lower_cv.csv", "%C3%A9 CV/2"]
    payloads = {
        model: [json.dumps(params)] * 5 + [None, "{broken", "{}"]
        for model, params in SAVED_PARAMS.items()
    }
    payloads["lgbm"] = payloads["LGBM"]
    keys = [
        (model, store, h)
        for model in payloads
        for store in (1, 3, 4, 70, HUGE_ID)
        for h in (0, 1, 4, 5)
    ] * 2
    return {
        "run_results": [
            make_result_row(name, store, h)
            for name in names
            for store in (1, 2, HUGE_ID)
            for h in range(1, 9)
        ],
        "tuned_params": [
            (id_, make_timestamp(rng.randrange(2)), *key, rng.choice(payloads[key[0]]))
            for id_, key in zip(rng.sample(range(10, 999), len(keys)), keys)
        ],
    }


def _make_edge_case_inbox() -> list[tuple]:
    files = {
        "sales_1.csv": [
            "1,1,02/11/2012,5.5,TRUE",
            "1,1,02/11/2012,5.5,TRUE",
            "1,1,02/11/2012,5.5,TRUE",
            " 007 , 2 , 2/11/2012 , -.5 , fAlSe ",
            f"{2**63 - 1},2,2/11/2012,+5.,",
            f"{2**63},2,2/11/2012,NA,NA",
            "1,2,2/11/2012,NA,NA",
            "-1,2,2/11/2012,1,TRUE",
            "1,NA,2/11/2012,1,TRUE",
            "1,2,,1,TRUE",
            "1,2,31/11/2012,1,TRUE",
            "1,2,2/11/2012,1e3,TRUE",
            "1,2,2/11/2012,NaN,TRUE",
            "1,2,2/11/2012,na,TRUE",
            "1,2,2/11/2012,.,TRUE",
            "1,2,2/11/2012,\t1,TRUE",
            "1,2,2/11/2012,1,yes",
            "１,2,2/11/2012,1,TRUE",
            "1,2,2/11/2012,1,TRUE,",
            "1,2,2/11/2012,1",
            "Store,Dept,Date,Weekly_Sales,IsHoliday",
            "",
            None,
        ],
        "features_.csv": [
            "header",
            "4,9/11/2012,-3.5,3,NA,,1,2,3,210.1,7,true",
            "4,9/11/2012,-3.5,3,NA,,1,2,3,2.1.0,7,true",
        ],
        "stores_2.csv": [
            "header",
            "1, a b ,",
            "2,NA,2147483647",
            "3,A,2147483648",
            "4,A,1.0",
            ",A,5",
        ],
        "Sales_1.csv": ["header", "1,1,02/11/2012,5.5,TRUE"],
        "sales_1.csv.bak": ["header", "1,1,02/11/2012,5.5,TRUE"],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
