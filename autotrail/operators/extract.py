"""Extraction of listing records from fetched search-result pages.

A page holds listing cards and an embedded JSON page state whose fulfilled
listings action carries the page's hits. One pass per page
(:mod:`autotrail.operators.html`) turns the HTML into raw card fields and the
state into typed hits. Everything after it is built-in Spark: hits are
de-duplicated and matched to cards inside the page's own row with
higher-order array functions, and texts, numbers, ids and URLs are Column
expressions. Extraction therefore needs no shuffle: a page is processed
whole by one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autotrail.functions.text import (
    absolute_url,
    clean_badges,
    clean_text,
    falsy_to_null,
    join_title,
    keyword_flag,
    leading_int,
    listing_id,
    remove_first,
)
from autotrail.functions.time import epoch_to_iso
from autotrail.operators.html import PARSED_DDL, batches_parser
from autotrail.operators.ordering import global_position
from autotrail.session import ship_package

FULFILLED_ACTION = "listings/fetchListingDataForQuery/fulfilled"

# Detail labels of a hit and the record columns they fill, in record order.
DETAIL_LABELS: dict[str, str] = {
    "make": "Make",
    "model": "Model",
    "spec": "Regional Specs",
    "bodyType": "Body Type",
    "engineCapacity": "Engine Capacity (cc)",
    "horsepower": "Horsepower",
    "transmissionType": "Transmission Type",
    "cylinders": "No. of Cylinders",
    "interiorColor": "Interior Color",
    "exteriorColor": "Exterior Color",
    "doors": "Doors",
    "seatingCapacity": "Seating Capacity",
    "trim": "Trim",
    "warranty": "Warranty",
    "fuelType": "Fuel Type",
    "motorsTrim": "Motors Trim",
    "sellerType": "Seller type",
    "vehicleReference": "Vehicle Reference",
}

# List-valued detail labels.
LIST_LABELS: dict[str, str] = {"extras": "Extras", "technicalFeatures": "Technical Features"}

# Suffix the regional spec loses (first occurrence only).
SPEC_SUFFIX = " Specs"


@dataclass(frozen=True)
class SiteProfile:
    """Site-specific constants of the classifieds pages."""

    origin: str = "https://www.autolist.example"
    location_class: str = "mui-style-t0mppt"
    action_type: str = FULFILLED_ACTION
    labels: dict[str, str] = field(default_factory=lambda: dict(DETAIL_LABELS))
    list_labels: dict[str, str] = field(default_factory=lambda: dict(LIST_LABELS))


DEFAULT_SITE = SiteProfile()


def parse_pages(pages: DataFrame, keep_html: bool = False,
                site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Run the page pass: add has_html, state, valid, the state's hits and raw cards.

    Pages are spread over all cores first when the input has fewer partitions
    than the cluster has task slots (a single large file, for instance).
    """
    spark = pages.sparkSession
    ship_package(spark)
    slots = spark.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < slots:
        pages = pages.repartition(slots)
    fields = [f for f in pages.schema.fields if keep_html or f.name != "html"]
    schema = T.StructType(fields + list(T.StructType.fromDDL(PARSED_DDL).fields))
    labels = list(site.labels.values()) + list(site.list_labels.values())
    return pages.mapInArrow(
        batches_parser("html", keep_html, site.location_class, site.action_type, labels), schema)


def _last_hit(hits: Column, uid: Column) -> Column:
    """The last hit whose uuid equals ``uid``; NULL when none or ``uid`` is NULL."""
    return F.try_element_at(F.filter(hits, lambda h: h["uuid"] == uid), F.lit(-1))


def _unique_hits(hits: Column) -> Column:
    """Hits with a uuid, keeping only the last hit of each uuid on the page."""
    return F.filter(hits, lambda h: h["uuid"].isNotNull() & ~F.exists(
        hits, lambda g: (g["uuid"] == h["uuid"]) & (g["hit_pos"] > h["hit_pos"])))


def _detail_values(details: Column, label: str) -> Column:
    return F.coalesce(details[label]["values"], F.array().cast("array<string>"))


def _label_column(details: Column, name: str, label: str) -> Column:
    value = details[label]["value"]
    if name == "spec":
        value = remove_first(value, SPEC_SUFFIX)
    return F.nullif(value, F.lit("")).alias(name)


def _label_broken(details: Column) -> Column:
    """A mapped label with a non-null value that lacks ``en``."""
    return F.coalesce(F.exists(F.map_values(details),
                               lambda d: d["present"] & ~d["has_en"]), F.lit(False))


def classify(parsed: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``status`` and ``_kept_cards`` (the cards that become records).

    ``status`` is the first of fetch_failed, no_cards, no_state, bad_json,
    bad_shape, ok that applies to the page. bad_shape: the action list is not
    a list, the first listings action has no hits list, or a card's hit (the
    last hit with the card's id) has a mapped detail label without ``en``.

    ``strict`` (the collector's live mode) keeps the cards of ok pages only.
    With ``strict=False`` (re-extraction of saved pages) a page without cards
    is ok, and a page whose n-th card breaks keeps the cards before it.
    """
    hits = F.col("hits")
    broken_pos = F.array_min(F.transform(
        F.filter("cards", lambda c: _label_broken(_last_hit(hits, listing_id(c["href"]))["details"])),
        lambda c: c["card_pos"]))
    parsed = parsed.withColumn("_first_broken", broken_pos)
    shape_ok = F.col("actions_ok") & ~(F.col("has_action") & ~F.col("hits_ok"))
    no_cards = F.size("cards") == 0
    status = (F.when(~F.col("has_html"), "fetch_failed")
              .when(no_cards & F.lit(strict), "no_cards")
              .when(F.col("state").isNull(), "no_state")
              .when(~F.col("valid"), "bad_json")
              .when(~shape_ok, "bad_shape")
              .when(F.col("_first_broken").isNotNull(), "bad_shape")
              .otherwise("ok"))
    parsed = parsed.withColumn("status", status)
    none = F.array().cast(parsed.schema["cards"].dataType)
    kept = F.when(F.col("status") == "ok", F.col("cards"))
    if not strict:
        kept = kept.when(F.col("has_html") & F.col("valid") & shape_ok,
                         F.filter("cards", lambda c: c["card_pos"] < F.col("_first_broken")))
    return parsed.withColumn("_kept_cards", F.coalesce(kept.otherwise(none), none))


def classified_pages(pages: DataFrame, keep_html: bool = False,
                     site: SiteProfile = DEFAULT_SITE, strict: bool = True) -> DataFrame:
    """Parse each page once and classify it."""
    return classify(parse_pages(pages, keep_html, site), strict)


# -- page-level outputs ------------------------------------------------------------

def page_state(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("has_html")).select("page_id", "state", "valid")


def select_hits(parsed: DataFrame) -> DataFrame:
    """Every hit of the first listings action, with its position."""
    return (parsed.filter(F.col("valid"))
            .select("page_id", F.explode("hits").alias("h"))
            .select("page_id", F.col("h.hit_pos").alias("hit_pos"),
                    F.col("h.uuid").alias("uuid"), F.col("h.price").alias("price")))


def deduped_hits(parsed: DataFrame) -> DataFrame:
    """One row per page and uuid: the last hit carrying that uuid."""
    return (parsed.filter(F.col("valid"))
            .select("page_id", F.explode(_unique_hits(F.col("hits"))).alias("hit"))
            .select("page_id", F.col("hit.uuid").alias("uuid"),
                    F.col("hit.hit_pos").alias("hit_pos"), "hit"))


def dedupe_hits(parsed: DataFrame) -> DataFrame:
    return deduped_hits(parsed).select("page_id", "uuid", "hit_pos",
                                       F.col("hit.price").alias("price"))


def pivot_details(hits: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Rows of :func:`deduped_hits` with one column per detail label."""
    details = F.col("hit.details")
    cols = [_label_column(details, name, label) for name, label in site.labels.items()]
    cols.append(F.nullif(F.col("hit.neighbourhood"), F.lit("")).alias("neighbourhood"))
    cols += [_detail_values(details, label).alias(name)
             for name, label in site.list_labels.items()]
    return hits.select("page_id", "uuid", *cols)


def hit_times(hits: DataFrame) -> DataFrame:
    return hits.select("page_id", "uuid", epoch_to_iso("hit.created_at").alias("createdAt"),
                       epoch_to_iso("hit.added").alias("added"))


def cards(parsed: DataFrame) -> DataFrame:
    """One row per card with its raw fields, trimmed as the collector trims them."""
    return (parsed.select("page_id", F.explode("cards").alias("c"))
            .select("page_id", F.col("c.card_pos").alias("card_pos"),
                    F.col("c.href").alias("href"),
                    join_title("c.headings").alias("title"),
                    clean_text("c.year_text").alias("year_text"),
                    clean_text("c.kms_text").alias("kms_text"),
                    clean_text("c.location_text").alias("location"),
                    F.col("c.thumbnail").alias("thumbnail"),
                    clean_badges("c.badge_texts").alias("badges"),
                    keyword_flag("c.text", "negotiable").alias("negotiable")))


def card_numbers(card_rows: DataFrame) -> DataFrame:
    return card_rows.select(
        "page_id", "card_pos",
        falsy_to_null(leading_int("year_text"), 0).alias("year"),
        falsy_to_null(leading_int("kms_text", strip_commas=True), 0).alias("mileage"))


def absolute_detail_url(card_rows: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    return card_rows.select("page_id", "card_pos",
                            absolute_url("href", site.origin).alias("detailPageUrl"))


def join_cards_hits(parsed: DataFrame) -> DataFrame:
    """Each card with the position of its page's last hit of the same id."""
    return (parsed.select("page_id", "hits", F.explode("cards").alias("c"))
            .select("page_id", F.col("c.card_pos").alias("card_pos"),
                    listing_id("c.href").alias("listingId"), "hits")
            .select("page_id", "card_pos", "listingId",
                    _last_hit(F.col("hits"), F.col("listingId"))["hit_pos"].alias("hit_pos")))


def _ok_pages_numbered(classified: DataFrame) -> DataFrame:
    """Pages with kept cards and ``_start``, the position of their first card.

    Page offsets come from per-(feed, page number) card totals, a table bounded
    by the frontier size, so no task numbers all cards.
    """
    ok = classified.filter(F.size("_kept_cards") > 0)
    ranked = global_position(
        ok, {"_b_feed": F.col("feed_pos"), "_b_page": F.col("page_num")},
        [F.col("fetched_at").asc(), F.col("page_id").asc()], "_end",
        weight=F.size("_kept_cards"))
    return ranked.withColumn("_start", F.col("_end") - F.size("_kept_cards"))


def union_feeds(classified: DataFrame) -> DataFrame:
    """Kept cards numbered in feed, page, fetch time, page id, card order."""
    return (_ok_pages_numbered(classified)
            .select("page_id", "_start", F.explode("_kept_cards").alias("c"))
            .select("page_id", F.col("c.card_pos").alias("card_pos"),
                    listing_id("c.href").alias("listingId"),
                    (F.col("_start") + F.col("c.card_pos")).cast("long").alias("pos")))


def extraction_summary(classified: DataFrame) -> DataFrame:
    """One row: cards on ok pages, good and failed pages, failed URLs by page id."""
    ok = F.col("status") == "ok"
    return classified.agg(
        F.coalesce(F.sum(F.size("_kept_cards")), F.lit(0)).cast("long").alias("records"),
        F.count_if(ok).alias("good_pages"),
        F.count_if(~ok).alias("failed_pages"),
        F.transform(F.array_sort(F.collect_list(F.when(~ok, F.struct("page_id", "url")))),
                    lambda s: s["url"]).alias("failed_urls"),
    )


def failed_pages(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("status") != "ok")
            .select("page_id", "url", "fetched_at", "html", "status"))


_PLAIN_LABELS = ["bodyType", "engineCapacity", "horsepower", "transmissionType", "cylinders",
                 "interiorColor", "exteriorColor", "doors", "seatingCapacity", "trim",
                 "warranty", "fuelType", "motorsTrim", "sellerType"]


def records(classified: DataFrame, site: SiteProfile = DEFAULT_SITE,
            page_columns: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """The 35-field collected record of every kept card, with its pos and the given page columns.

    A card's hit is the last hit on the same page whose uuid equals the card's
    id. Falsy hit and detail values become NULL, as the collector writes them.
    """
    pos = (F.col("_start") + F.col("c.card_pos")).cast("long").alias("pos")
    return page_records(_ok_pages_numbered(classified), list(page_columns), [pos], site)


def page_records(classified: DataFrame, page_columns: list[str], positions: list[Column] | None = None,
                 site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """The records of each page's kept cards, with ``page_columns`` and the card's place on the page."""
    rows = (classified.select("*", F.explode("_kept_cards").alias("c"))
            .withColumn("listingId", listing_id("c.href"))
            .withColumn("_h", _last_hit(F.col("hits"), F.col("listingId"))))
    details = F.col("_h.details")

    def label(name: str) -> Column:
        return _label_column(details, name, site.labels[name])

    year = falsy_to_null(leading_int(clean_text("c.year_text")), 0)
    mileage = falsy_to_null(leading_int(clean_text("c.kms_text"), strip_commas=True), 0)
    return rows.select(
        *page_columns, F.col("c.card_pos").alias("card_pos"), *(positions or []), "listingId",
        label("make"), label("model"), year.alias("year"), mileage.alias("mileage"),
        F.nullif(F.col("_h.price"), F.lit(0.0)).alias("price"),
        join_title("c.headings").alias("title"),
        label("spec"),
        F.nullif(F.col("_h.is_premium"), F.lit(False)).alias("isPremium"),
        *[label(n) for n in _PLAIN_LABELS],
        clean_text("c.location_text").alias("location"),
        F.nullif(F.col("_h.neighbourhood"), F.lit("")).alias("neighbourhood"),
        absolute_url("c.href", site.origin).alias("detailPageUrl"),
        keyword_flag("c.text", "negotiable").alias("isNegotiable"),
        F.col("c.thumbnail").alias("thumbnailUrl"),
        label("vehicleReference"),
        F.nullif(F.col("_h.is_verified_user"), F.lit(False)).alias("isVerifiedUser"),
        epoch_to_iso("_h.created_at").alias("createdAt"),
        epoch_to_iso("_h.added").alias("added"),
        clean_badges("c.badge_texts").alias("badges"),
        _detail_values(details, site.list_labels["extras"]).alias("extras"),
        _detail_values(details, site.list_labels["technicalFeatures"]).alias("technicalFeatures"),
    )
