"""Staging of intermediate tables that several Spark jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from autotrail.session import work_folder


def free_prefix(df: DataFrame) -> str:
    """Underscores that occur in no column name of ``df``, to begin the names of helper columns with."""
    prefix = "_"
    while any(prefix in name for name in df.columns):
        prefix += "_"
    return prefix


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later jobs, and retries after a lost executor, read the files instead of
    computing the plan again.
    """
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
