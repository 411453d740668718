"""From fetched or saved pages to records and to the listing state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autotrail.functions.time import batch_name
from autotrail.operators import extract
from autotrail.plans import load as loader
from autotrail.plans.store import TableStore
from autotrail.schema import BATCH_RECORDS, LISTINGS
from autotrail.session import written
from autotrail.sources import batches, exports
from autotrail.sources.pages import quarantine_pages, scan_pages


def saved_page_records(spark: SparkSession, folder: str, problems: str) -> DataFrame:
    """Records of a folder of saved HTML pages, keeping what a damaged page still yields.

    Files that gave no records or only their first ones are listed in ``problems``
    with the reason and the number of cards kept.
    """
    pages = written(extract.classified_pages(scan_pages(spark, folder), strict=False), "saved-pages")
    (pages.where(F.col("status") != "ok").select("file_name", "status", F.size("_kept_cards").alias("kept_cards"))
     .write.parquet(problems))
    return extract.page_records(pages, ["file_name"])


def collect_and_load(store: TableStore, pages: DataFrame, folder: str) -> DataFrame:
    """Extract fetched pages, write one batch per UTC day, load the batches and return the new state.

    A day's batch is named after its last fetch and its number of records; days
    without records give empty batches. Batches, failed pages and the exported
    state are written below ``folder``.
    """
    classified = written(extract.classified_pages(pages, keep_html=True), "fetched-pages")
    quarantine_pages(extract.failed_pages(classified), f"{folder}/failed-pages")
    day = F.to_date("fetched_at").alias("_day")
    runs = classified.groupBy(day).agg(
        F.max("fetched_at").alias("_end"),
        F.sum(F.size("_kept_cards")).alias("_records"))
    runs = runs.select("_day", batch_name("_end", "_records").alias("batch_file"))
    records = (extract.records(classified, page_columns=("fetched_at",)).withColumn("_day", F.to_date("fetched_at"))
               .join(runs, "_day").select(*BATCH_RECORDS.fieldNames()))
    batches.write_batch(runs, records, f"{folder}/batches")
    files = store.spark.read.parquet(f"{folder}/batches/manifest").withColumn("readable", F.lit(True))
    loader.load_batches(store, files, batches.read_written_records(store.spark, f"{folder}/batches"))
    state = store.read("listings")
    exports.export_json(state, f"{folder}/export")
    return state.select(*LISTINGS.fieldNames())
