"""Hierarchical sales forecasting on Spark: prepare, explore, forecast, reconcile and score."""

from tiercast.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
