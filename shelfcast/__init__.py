"""Retail demand forecasting on Spark: feature engineering, per-store Tweedie models and scoring."""

from shelfcast.config import ForecastConfig

__all__ = ["ForecastConfig"]
__version__ = "0.1.0"
