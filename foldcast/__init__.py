"""Profiling, purged cross-validation, feature engineering, models and ensembles for time series on Spark."""

__version__ = "0.1.0"
