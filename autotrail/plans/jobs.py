"""Runnable jobs over a folder of stored tables.

Each job takes a session and a folder holding ``<table>.parquet`` files
(``listings``, ``listing_history``, ``load_ledger``, ``batch_files``,
``batch_records``, ``result_pages``, ``search_feeds``) and returns a
DataFrame. Jobs that write (loads, exports, archives) write below the
session's shared checkpoint folder, never into the input folder.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autotrail.functions.text import listing_id
from autotrail.functions.time import batch_timestamp as batch_time
from autotrail.operators import extract, features, maintenance, market, merge, repair, reports
from autotrail.operators.frontier import page_frontier as _page_frontier
from autotrail.operators.ordering import write_ranked
from autotrail.plans import collect, load as loader
from autotrail.plans.store import TableStore
from autotrail.schema import HISTORY, KEY, LISTINGS
from autotrail.session import read_table, use_utc, work_folder, written
from autotrail.sources import batches as batch_io
from autotrail.sources import exports, pages as page_io
from autotrail.sources.tables import scan_listings as _scan_listings


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


# -- stored state ----------------------------------------------------------

def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return _scan_listings(spark, os.path.join(data_dir, "listings.parquet"))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(HISTORY).parquet(os.path.join(data_dir, "listing_history.parquet"))


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored state with its declared schema."""
    return _listings(spark, data_dir)


# -- reports ---------------------------------------------------------------

def spec_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per regional spec; NULL is its own group."""
    return reports.spec_counts(_listings(spark, data_dir))


def model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per model name, pooled across makes."""
    return reports.model_counts(_listings(spark, data_dir))


def models_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL models offered under each make."""
    return reports.models_per_make(_listings(spark, data_dir))


def count_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of listings in the stored state."""
    return reports.count_listings(_listings(spark, data_dir))


def rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model counts ranked by count, largest first, ties by model name."""
    return reports.rank_report(reports.model_counts(_listings(spark, data_dir)),
                               "model_count", "model")


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change in the history log, with old and new price, for price-drop alerts."""
    return reports.price_change_events(_t(spark, data_dir, "listing_history"), _t(spark, data_dir, "history_updates"))


def price_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with at least two history rows: price and mileage trails and price range."""
    return reports.price_history_report(_listings(spark, data_dir), _history(spark, data_dir))


def join_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing with each of its history rows; listings without history keep one row."""
    return reports.join_history(_listings(spark, data_dir), _history(spark, data_dir))


def price_moves_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make and model, how many listings dropped or raised their price, and by how much."""
    return market.price_moves_by_model(_listings(spark, data_dir), price_change_events(spark, data_dir))


def price_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price against the median of its make, model and year, to find good offers."""
    return market.price_vs_peers(_listings(spark, data_dir))


def stale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings unchanged for 30 days, and whether they are still on offer."""
    return market.stale_listings(_listings(spark, data_dir), _t(spark, data_dir, "sighting_log"))


def time_to_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the listings of each make and model stay on offer."""
    return market.time_to_sell(_listings(spark, data_dir), _t(spark, data_dir, "sighting_log"))


EXAMPLE_SEARCHES = {
    "budget": market.Search(least={"price": 20000}, most={"price": 60000, "mileage": 80000}),
    "family": market.Search({"bodyType": "SUV", "transmissionType": "Automatic Transmission", "fuelType": "Petrol"}),
    "nearby": market.Search({"location": "Sand Gate, Emberlyn"}, least={"year": 2015}),
    "model": market.Search({"make": "Aurex", "model": "Arbor"}, most={"price": 100000}),
}


def search_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to four typical buyers' searches, cheapest car first."""
    return market.search_listings(_listings(spark, data_dir), EXAMPLE_SEARCHES)


def ranked_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price-history and models-per-make reports, each written in order, with their ranks."""
    folder = work_folder(spark, "ranked")
    published = []
    for name, report, item, count in [
            ("price_history", price_history_report(spark, data_dir), KEY, "history_count"),
            ("models_per_make", models_per_make(spark, data_dir), "make", "model_count")]:
        order = [F.col(count).desc(), F.col(item).asc_nulls_last()]
        ranked = write_ranked(report, order, f"{folder}/{name}")
        published.append(ranked.select(F.lit(name).alias("report"), "rank", F.col(item).alias("item"),
                                       F.col(count).alias("item_count")))
    return published[0].unionByName(published[1])


# -- merge steps over every batch record -------------------------------------

def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "batch_records")


def _fold_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.fold(_listings(spark, data_dir), merge.payload(_records(spark, data_dir)))


def drop_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch records that carry a listing key."""
    return merge.drop_keyless(_records(spark, data_dir)).select("batch_file", "pos", KEY)


def coerce_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and date fields of keyed batch records, typed as the state stores them."""
    typed = merge.coerce_payload(merge.drop_keyless(_records(spark, data_dir)))
    return typed.select("batch_file", "pos", KEY, "year", "mileage", "price", "cylinders",
                        "createdAt", "added")


def order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch time and load-order position of every batch record."""
    return merge.order_batches(_records(spark, data_dir))


def match_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each keyed record's listing is already in the stored state."""
    keyed = merge.drop_keyless(_records(spark, data_dir)).select("batch_file", "pos", KEY)
    return merge.match_existing(keyed, _listings(spark, data_dir))


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of a listing after each of its records: latest non-NULL value per column."""
    return merge.carry_forward(_fold_all(spark, data_dir))


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns each keyed record changes in the state just before it."""
    return merge.changed_columns(_fold_all(spark, data_dir))


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch record labelled new, updated, unchanged or skipped."""
    return merge.classify_changes(_records(spark, data_dir), _fold_all(spark, data_dir))


def merge_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All batch records merged into the stored state; NULL never overwrites."""
    incoming = merge.payload(_records(spark, data_dir))
    return merge.apply_to_listings(_listings(spark, data_dir), incoming)[1]


def build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and mileage history rows the merge writes."""
    return merge.build_history(_fold_all(spark, data_dir)).drop("_tsk")


def assign_history_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the new history rows, after the stored ones in load order."""
    rows = merge.build_history(_fold_all(spark, data_dir))
    return merge.assign_history_ids(rows, stored_history=_history(spark, data_dir)).select(
        "batch_file", "pos", "history_id")


def listing_id_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing id recovered from each record's detail page URL."""
    return _records(spark, data_dir).select("batch_file", "pos",
                                            listing_id("detailPageUrl").alias("url_id"))


def explode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of each listing's badges, extras and technical features."""
    return features.explode_features(_records(spark, data_dir))


# -- inbox and loads ---------------------------------------------------------

def batch_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch time of each inbox file, read from its name."""
    return _t(spark, data_dir, "batch_files").select(
        "batch_file", batch_time("batch_file").alias("batch_ts"))


def batch_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name a collection run gives its batch file, from time and record count."""
    files = _t(spark, data_dir, "batch_files").filter(F.col("readable"))
    return batch_io.batch_names(files, _records(spark, data_dir))


def consume_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inbox file marked loaded, unreadable or pending."""
    return loader.inbox_status(_t(spark, data_dir, "batch_files"),
                               _t(spark, data_dir, "load_ledger"))


def new_store(spark: SparkSession, data_dir: str, label: str = "store") -> TableStore:
    """A store in the shared folder whose first version is the given tables."""
    use_utc(spark)
    store = TableStore(spark, work_folder(spark, label))
    store.create({
        "listings": os.path.join(data_dir, "listings.parquet"),
        "listing_history": os.path.join(data_dir, "listing_history.parquet"),
        "load_ledger": os.path.join(data_dir, "load_ledger.parquet"),
    })
    return store


def _loaded_store(spark: SparkSession, data_dir: str, **kwargs) -> TableStore:
    store = new_store(spark, data_dir, "load")
    loader.load_batches(store, _t(spark, data_dir, "batch_files"),
                        _records(spark, data_dir), **kwargs)
    return store


def load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored state after loading the pending inbox files."""
    return _loaded_store(spark, data_dir).read("listings")


def publish_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings that a load adds or changes, written for copies elsewhere to take over."""
    store = new_store(spark, data_dir, "changes")
    before = store.current()
    loaded = loader.load_batches(store, _t(spark, data_dir, "batch_files"), _records(spark, data_dir)).version
    return written(market.changed_listings(store.read("listings", before), store.read("listings", loaded)), "listing-changes")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file: new, updated, unchanged and skipped records."""
    return _loaded_store(spark, data_dir).read("load_summary")


def history_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole price and mileage history after loading the inbox."""
    return _loaded_store(spark, data_dir).read("listing_history")


def ledger_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of loaded files after loading the inbox."""
    return _loaded_store(spark, data_dir).read("load_ledger")


def price_history_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price-history report over the state and history after a load."""
    store = _loaded_store(spark, data_dir)
    return reports.price_history_report(store.read("listings"), store.read("listing_history"))


def resume_interrupted_load(spark: SparkSession, data_dir: str, first_run_files: int = 3) -> DataFrame:
    """A load stopped after its first files, then resumed on the committed tables."""
    store = new_store(spark, data_dir, "resume")
    files, records = _t(spark, data_dir, "batch_files"), _records(spark, data_dir)
    loader.load_batches(store, files, records, max_files=first_run_files)
    loader.load_batches(store, files, records)
    return store.read("listings")


def two_step_load(spark: SparkSession, data_dir: str,
                  split_at: datetime = datetime(2026, 5, 15, tzinfo=timezone.utc)) -> DataFrame:
    """Two loads split by batch time give the state of one load."""
    store = new_store(spark, data_dir, "twostep")
    files, records = _t(spark, data_dir, "batch_files"), _records(spark, data_dir)
    loader.load_batches(store, files, records, before=split_at)
    loader.load_batches(store, files, records)
    return store.read("listings")


def apply_late_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oldest pending readable file applied after the stored state."""
    files, ledger = _t(spark, data_dir, "batch_files"), _t(spark, data_dir, "load_ledger")
    late = (loader.pending_files(files, ledger).filter(F.col("readable"))
            .filter(F.col("batch_ts").isNotNull())
            .orderBy("batch_ts", "batch_file").limit(1).select("batch_file"))
    recs = _records(spark, data_dir).join(F.broadcast(late), "batch_file", "left_semi")
    folded = merge.fold(_listings(spark, data_dir), merge.payload(recs))
    return merge.late_batch_view(folded)


# -- publication ---------------------------------------------------------------

def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A JSON document per listing with ISO dates and explicit nulls, in place of the last snapshot."""
    store = new_store(spark, data_dir, "snapshot")
    return store.publish("snapshot", exports.snapshot_documents(store.read("listings")))


def export_listings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON export (epoch ms, 1/0, explicit nulls, enveloped files) read back."""
    path = work_folder(spark, "export")
    listings = _listings(spark, data_dir)
    exports.export_json(listings, path)
    return exports.read_export(spark, path, exports.export_schema(LISTINGS))


# -- maintenance -------------------------------------------------------------

def evolve_listings_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state rewritten into its next schema, published as a new table version."""
    store = new_store(spark, data_dir, "evolve")
    return store.publish("listings", maintenance.evolve_listings_schema(store.read("listings")))


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state compacted and clustered, published as the store's next version."""
    return maintenance.compact_listings(new_store(spark, data_dir, "compact"))


def purge_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty versions of history then state, with their row counts afterwards."""
    store = new_store(spark, data_dir, "purge")
    return maintenance.purge_tables(store, ["listing_history", "listings"])


def storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, file count and size of each stored table, largest first."""
    names = ["search_feeds", "result_pages", "batch_files", "batch_records", "listings",
             "listing_history", "load_ledger"]
    return maintenance.storage_report(
        spark, {n: os.path.join(data_dir, f"{n}.parquet") for n in names})


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history without repeated rows and dangling links, published as the store's next version.

    Dropped and unlinked rows are kept in the table ``history_repairs`` with the reason.
    """
    store = new_store(spark, data_dir, "repair")
    v = store.current()
    labelled = store.stage(repair.label_history(store.read("listings", v), store.read("listing_history", v)), "history-labels")
    aside = store.write(labelled.where(F.col("problem").isNotNull()), "history_repairs")
    history = store.write(repair.repaired_history(labelled), "listing_history")
    store.commit(v, {"listing_history": history, "history_repairs": aside})
    return store.read("listing_history")


def reclaim_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox, delete stored files no table uses, and show what is left of each table."""
    store = _loaded_store(spark, data_dir)
    return maintenance.reclaim_space(store, ["listings", "listing_history", "load_ledger"])


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that break the stored tables' rules."""
    return maintenance.check_integrity(_listings(spark, data_dir), _history(spark, data_dir))


# -- collection ----------------------------------------------------------------

def page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL of every search-result page a collection run fetches."""
    return _page_frontier(_t(spark, data_dir, "search_feeds"))


def write_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's records written with batch time and position, and the run manifest."""
    files = _t(spark, data_dir, "batch_files").filter(F.col("readable"))
    path = work_folder(spark, "batches")
    return batch_io.write_batch(files, _records(spark, data_dir), path)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pages archived by UTC fetch date and read back."""
    path = work_folder(spark, "archive")
    return (page_io.archive_pages(_t(spark, data_dir, "result_pages"), path)
            .select("page_id", "run_date", "url", "html"))



# -- extraction from fetched pages ---------------------------------------------

def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "result_pages")


def _classified(spark: SparkSession, data_dir: str, keep_html: bool = False) -> DataFrame:
    return extract.classified_pages(_pages(spark, data_dir), keep_html)


def extract_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedded page-state text of each fetched page and whether it is JSON."""
    return extract.page_state(extract.parse_pages(_pages(spark, data_dir)))


def select_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of each page's fulfilled listings action."""
    return extract.select_hits(_classified(spark, data_dir))


def dedupe_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hit per page and uuid, the last one."""
    return extract.dedupe_hits(_classified(spark, data_dir))


def pivot_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit's detail labels as named columns."""
    return extract.pivot_details(extract.deduped_hits(_classified(spark, data_dir)))


def hit_times_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit's epoch-second times as UTC ISO text."""
    return extract.hit_times(extract.deduped_hits(_classified(spark, data_dir)))


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields of every listing card."""
    return extract.cards(extract.parse_pages(_pages(spark, data_dir)))


def card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's year and kilometre text as integers."""
    return extract.card_numbers(extract.cards(extract.parse_pages(_pages(spark, data_dir))))


def absolute_detail_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's link as an absolute detail page URL."""
    return extract.absolute_detail_url(
        extract.cards(extract.parse_pages(_pages(spark, data_dir))))


def join_cards_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card with the position of its page's hit of the same id."""
    return extract.join_cards_hits(_classified(spark, data_dir))


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetched page labelled usable or by its failure kind."""
    return _classified(spark, data_dir).select("page_id", "status")


def _classified_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified pages written once to the shared folder and read back, for
    jobs that read them twice (numbering cards needs page totals first), so
    each page's HTML is parsed only once."""
    path = work_folder(spark, "pages-parsed")
    _classified(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of usable pages in feed, page and card order, repeats kept."""
    return extract.union_feeds(_classified_once(spark, data_dir))


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, good and failed pages, and failed URLs of one collection pass."""
    return extract.extraction_summary(_classified(spark, data_dir))


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collector's output: one 35-field record per card of every ok page."""
    return extract.records(_classified_once(spark, data_dir))


def quarantine_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed pages appended to a dead-letter table, read back."""
    failed = extract.failed_pages(_classified(spark, data_dir, keep_html=True))
    return page_io.quarantine_pages(failed, work_folder(spark, "dead-letter"))


def collect_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched pages taken all the way to the listing state, one batch per day."""
    use_utc(spark)
    store = TableStore(spark, work_folder(spark, "collect"))
    store.create({"listings": os.path.join(data_dir, "listings.parquet")})
    return collect.collect_and_load(store, _pages(spark, data_dir), work_folder(spark, "collected"))
