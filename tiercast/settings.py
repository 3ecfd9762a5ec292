"""Configuration shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date

WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")


def _setting_field(default, help_text: str):
    return field(default=default, metadata={"help": help_text})


@dataclass(frozen=True)
class Settings:
    """All job parameters except the input and output directories. Each field is also a command-line flag."""

    date_column: str = _setting_field(
        "week_end", "input column with the date, as a date or as day/month/year text"
    )
    target_column: str = _setting_field(
        "weekly_sales", "input column with the amount to forecast"
    )
    store_column: str = _setting_field(
        "store", "input column with the upper key of the hierarchy"
    )
    dept_column: str = _setting_field(
        "dept", "input column with the lower key of the hierarchy"
    )
    week_end_day: str = _setting_field("FRI", "day on which weeks end: MON to SUN")

    backtest_origin: date = _setting_field(
        date(2012, 8, 31), "last week that backtest models see"
    )
    future_origin: date = _setting_field(
        date(2012, 10, 26), "last week that future forecasts see"
    )
    stored_backtest_origin: date = _setting_field(
        date(2012, 8, 3), "origin of the backtest in stored forecast tables"
    )
    stored_future_origin: date = _setting_field(
        date(2012, 9, 28), "origin of the future in stored forecast tables"
    )
    validation_end: date = _setting_field(
        date(2030, 1, 1), "validation weeks lie before this date"
    )
    horizon: int = _setting_field(8, "weeks to forecast")
    season_length: int = _setting_field(52, "weeks in a season")

    top_n: int = _setting_field(1, "largest stores and leaves to explore")
    rolling_window: int = _setting_field(10, "rows in a rolling window")
    histogram_bins: int = _setting_field(20, "bins per histogram")
    max_acf_lag: int = _setting_field(30, "longest autocorrelation lag")
    outlier_z: float = _setting_field(2.0, "z-score beyond which a week is an outlier")
    split_ratio: float = _setting_field(
        0.9, "share of a series' time span that is used for training"
    )

    lags: int = _setting_field(8, "lags (or leads) per column")
    corr_limit: float = _setting_field(
        0.3, "a correlation counts above this absolute value"
    )
    corr_ceiling: float = _setting_field(
        0.9, "a feature is suspected of leaking at this absolute correlation"
    )
    use_components: bool = _setting_field(
        True, "offer trend, season and residual as features"
    )

    learner: str = _setting_field(
        "LGBM", "learner of the store models: EN, RF, XGB or LGBM"
    )
    learners: tuple[str, ...] = _setting_field(
        ("LGBM", "XGB", "RF"), "learners that are run side by side"
    )
    lgbm_min_leaf: int = _setting_field(20, "fewest rows in a leaf of the LGBM learner")
    xgb_min_leaf: int = _setting_field(1, "fewest rows in a leaf of the XGB learner")
    n_candidates: int = _setting_field(50, "settings tried per search")
    cv_mode: str = _setting_field("gap", "layout of the validation folds: gap or block")
    n_folds: int = _setting_field(5, "validation folds per search")
    cv_loss: str | Callable = _setting_field(
        "squared", "what a search minimises: a named loss, or module:function"
    )
    standardize: bool = _setting_field(
        False, "standardise features and target before fitting"
    )
    seed: int = _setting_field(42, "seed of every random choice")
    min_accuracy: float = _setting_field(
        0.9, "accuracy that a learner must exceed to be adopted"
    )

    n_paths: int = _setting_field(200, "sampled futures per leaf")
    lower_percentile: int = _setting_field(20, "lower end of forecast intervals")
    upper_percentile: int = _setting_field(80, "upper end of forecast intervals")

    recent_weeks: int = _setting_field(8, "weeks before an origin that count as recent")
    min_recent_rows: int = _setting_field(
        8, "recent rows that a leaf needs to be reconciled"
    )

    locations: Mapping[str, str] = field(
        default_factory=dict,
        metadata={
            "help": "an input that lies elsewhere: NAME=PATH, table:TABLE or folder:PATH"
        },
    )

    def __post_init__(self) -> None:
        for name in (
            "horizon",
            "season_length",
            "lags",
            "top_n",
            "n_candidates",
            "n_folds",
            "n_paths",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if min(self.min_leaf.values()) < 1:
            raise ValueError("a leaf needs at least one row")
        if self.week_end_day not in WEEKDAYS:
            raise ValueError(f"week_end_day must be one of {', '.join(WEEKDAYS)}")
        if self.future_origin <= self.backtest_origin:
            raise ValueError("future_origin must come after backtest_origin")
        if not 0 <= self.lower_percentile < self.upper_percentile <= 100:
            raise ValueError("percentiles must satisfy 0 <= lower < upper <= 100")

    @property
    def origins(self) -> tuple[date, date]:
        return self.backtest_origin, self.future_origin

    @property
    def headings(self) -> dict[str, str]:
        """Map the configured source column names, lowercased, to the canonical names used by the jobs."""
        source_cols = (
            self.date_column,
            self.target_column,
            self.store_column,
            self.dept_column,
        )
        return {
            source_col.lower(): name
            for source_col, name in zip(
                source_cols, ("week_end", "weekly_sales", "store", "dept")
            )
        }

    @property
    def min_leaf(self) -> dict[str, int]:
        return {"LGBM": self.lgbm_min_leaf, "XGB": self.xgb_min_leaf}

    @property
    def percentiles(self) -> tuple[int, int]:
        return self.lower_percentile, self.upper_percentile


DEFAULTS = Settings()
