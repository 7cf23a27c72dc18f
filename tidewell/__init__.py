"""tidewell: time-series feature engineering, diagnostics and forecasting on Spark.

Operators take DataFrames and a :class:`tidewell.spec.SeriesSpec`; jobs in
:mod:`tidewell.plans` take a session and a folder of Parquet tables.
"""

__version__ = "0.1.0"
