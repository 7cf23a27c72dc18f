"""Reading the feed tables by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRAIN = "train_days"
TEST = "test_days"
TRIALS = "search_trials"
DICTIONARY = "feature_dictionary"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``; scans prune columns and push filters down."""
    return spark.read.parquet(table_path(root, name))
