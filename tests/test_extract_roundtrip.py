"""Records rendered into pages and extracted again come back unchanged.

Pages are built from the stored batch records with Spark: each record becomes
a listing card plus a hit in the page state, 25 cards to a page. Extraction
must return every field of every record.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from autotrail.operators import extract

ORIGIN = extract.DEFAULT_SITE.origin
FIELDS = ["listingId", "make", "model", "year", "mileage", "price", "title", "spec", "isPremium",
          "bodyType", "engineCapacity", "horsepower", "transmissionType", "cylinders",
          "interiorColor", "exteriorColor", "doors", "seatingCapacity", "trim", "warranty",
          "fuelType", "motorsTrim", "sellerType", "location", "neighbourhood", "detailPageUrl",
          "isNegotiable", "thumbnailUrl", "vehicleReference", "isVerifiedUser", "createdAt",
          "added", "badges", "extras", "technicalFeatures"]


def _esc(c):
    for raw, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.regexp_replace(c, raw, ent)
    return c


def _epoch(c):
    return F.unix_millis(F.try_to_timestamp(c)) / 1000.0


def _detail(col, label_value):
    return F.when(col.isNotNull(), F.struct(F.struct(label_value.alias("value")).alias("en")))


def _pages(records):
    keyed = (records.filter(F.col("listingId").isNotNull() & (F.col("listingId") != "")
                            & F.col("detailPageUrl").startswith(ORIGIN)
                            & F.col("isNegotiable").isNotNull()
                            & (F.col("price").isNull() | (F.col("price") != 0)))
             .withColumn("grp", F.floor(F.col("pos") / 25)))
    first = Window.partitionBy("batch_file", "grp", "listingId").orderBy("pos")
    keyed = keyed.withColumn("_k", F.row_number().over(first)).filter("_k = 1")
    in_page = Window.partitionBy("batch_file", "grp").orderBy("pos")
    pages = Window.orderBy("batch_file", "grp")
    keyed = (keyed.withColumn("card_pos", F.row_number().over(in_page) - 1)
             .withColumn("page_id", F.dense_rank().over(pages).cast("long")))
    href = F.substring(F.col("detailPageUrl"), len(ORIGIN) + 1, 100000)
    headings = F.array_join(F.transform(F.split(F.col("title"), " "), lambda p: F.concat(
        F.lit('<h2 data-testid="heading-text-1">'), _esc(p), F.lit("</h2>"))), "")
    badges = F.array_join(F.transform("badges", lambda b, j: F.concat(
        F.lit('<span data-testid="b'), j.cast("string"), F.lit('-badge">'), _esc(b),
        F.lit("undefined</span>"))), "")
    card = F.concat_ws(
        "", F.lit('<a data-testid="listing-'), F.col("card_pos").cast("string"), F.lit('" href="'),
        _esc(href), F.lit('">'),
        F.when(F.col("thumbnailUrl").isNotNull(),
               F.concat(F.lit('<img src="'), _esc(F.col("thumbnailUrl")), F.lit('">'))),
        F.lit("<div>"), headings,
        F.lit('<span data-testid="listing-year">'), F.coalesce(F.col("year").cast("string"), F.lit("")),
        F.lit('</span><span data-testid="listing-kms">'),
        F.when(F.col("mileage").isNotNull(), F.concat(F.format_number("mileage", 0), F.lit(" km"))),
        F.lit('</span><span class="card mui-style-t0mppt">'), _esc(F.col("location")), F.lit("</span>"),
        badges, F.when(F.col("isNegotiable"), F.lit("<span>Negotiable</span>")), F.lit("</div></a>"))
    labels = {name: label for name, label in extract.DETAIL_LABELS.items()}
    details = F.struct(*[
        _detail(F.col(name), F.concat(F.col(name), F.lit(" Specs")) if name == "spec" else F.col(name))
        .alias(label) for name, label in labels.items()],
        _detail(F.col("extras"), F.col("extras")).alias("Extras"),
        _detail(F.col("technicalFeatures"), F.col("technicalFeatures")).alias("Technical Features"))
    hit = F.to_json(F.struct(
        F.col("listingId").alias("uuid"), F.col("price").alias("price"),
        F.col("isPremium").alias("is_premium"), F.col("isVerifiedUser").alias("is_verified_user"),
        _epoch(F.col("createdAt")).alias("created_at"), _epoch(F.col("added")).alias("added"),
        F.struct(F.col("neighbourhood").alias("en")).alias("neighbourhood"),
        details.alias("details")))
    action = extract.FULFILLED_ACTION
    per_page = keyed.groupBy("page_id").agg(
        F.array_sort(F.collect_list(F.struct("card_pos", card.alias("card"), hit.alias("hit"))))
        .alias("items"))
    state = F.concat(
        F.lit('{"props":{"pageProps":{"reduxWrapperActionsGIPP":[{"type":"other","payload":1},'
              '{"type":"' + action + '","payload":{"hits":['),
        F.array_join(F.transform("items", lambda i: i["hit"]), ","), F.lit("]}}]}}}"))
    html = F.concat(
        F.lit('<html><head><title>Cars</title></head><body><main>'),
        F.array_join(F.transform("items", lambda i: i["card"]), ""),
        F.lit('</main><script id="__NEXT_DATA__" type="application/json">'), state,
        F.lit("</script></body></html>"))
    rendered = per_page.select(
        "page_id", F.lit(0).alias("feed_pos"), F.col("page_id").cast("int").alias("page_num"),
        F.lit("https://example.test/").alias("url"), F.current_timestamp().alias("fetched_at"),
        html.alias("html"))
    return rendered, keyed


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_rendered_records_come_back(spark, data_root, scale):
    records = spark.read.parquet(os.path.join(data_root, scale, "batch_records.parquet"))
    pages, expected = _pages(records)
    got = extract.records(extract.classified_pages(pages))
    want = expected.select("page_id", "card_pos", *FIELDS)
    have = got.select("page_id", F.col("card_pos").cast("long").alias("card_pos"), *FIELDS)
    want = want.withColumn("card_pos", F.col("card_pos").cast("long"))
    assert want.count() > 500
    missing = want.exceptAll(have)
    extra = have.exceptAll(want)
    assert missing.count() == 0, missing.limit(3).collect()
    assert extra.count() == 0, extra.limit(3).collect()
