"""Tidemark: PySpark jobs for loading coin market history and computing metrics, correlations and forecasts."""

__version__ = "0.1.0"
