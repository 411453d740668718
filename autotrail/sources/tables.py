"""Readers of the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autotrail.schema import HISTORY, LEDGER, LISTINGS


def scan_listings(spark: SparkSession, path: str) -> DataFrame:
    """The current state, all columns typed as stored; nothing is inferred."""
    return spark.read.schema(LISTINGS).parquet(path)


def scan_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HISTORY).parquet(path)


def scan_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(path)
