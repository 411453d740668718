"""Fetched pages on disk: saved HTML files, the raw-page archive, the dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per top-level ``*.html`` file: its base name and whole UTF-8 text."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.html")
    return files.select(F.col("_metadata.file_name").alias("file_name"),
                        F.col("value").alias("html"))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Add pages to the archive, partitioned by UTC fetch date, and return its whole content.

    All columns are kept, so archived pages can be extracted like fetched ones.
    """
    (pages.withColumn("run_date", F.to_date("fetched_at"))
     .write.mode("append").partitionBy("run_date").parquet(folder))
    back = pages.sparkSession.read.parquet(folder)
    return back.withColumn("run_date", F.col("run_date").cast("date"))


def quarantine_pages(failed: DataFrame, folder: str) -> DataFrame:
    """Append failed pages to the dead-letter table and return its content."""
    failed.write.mode("append").parquet(folder)
    return failed.sparkSession.read.parquet(folder)
