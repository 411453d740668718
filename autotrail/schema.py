"""Stored schemas and column lists of the listing tables.

Column names keep the stored camelCase names so that exports and snapshots
match what existing consumers of the tables read.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "listingId"

# The 31 non-key attributes a batch record carries into the stored state, in
# stored column order.
ATTRIBUTES: list[str] = [
    "make", "model", "year", "mileage", "price", "title", "spec", "isPremium",
    "bodyType", "engineCapacity", "horsepower", "transmissionType", "cylinders",
    "interiorColor", "exteriorColor", "doors", "seatingCapacity", "trim",
    "warranty", "fuelType", "motorsTrim", "sellerType", "location",
    "neighbourhood", "detailPageUrl", "isNegotiable", "thumbnailUrl",
    "vehicleReference", "isVerifiedUser", "createdAt", "added",
]

# Columns whose change writes a history row.
TRACKED: list[str] = ["price", "mileage"]

# The array fields a record carries but the state does not store.
FEATURE_ARRAYS: list[str] = ["badges", "extras", "technicalFeatures"]

BIGINT_ATTRS = {"year", "mileage", "price", "cylinders"}
BOOLEAN_ATTRS = {"isPremium", "isNegotiable", "isVerifiedUser"}
TIMESTAMP_ATTRS = {"createdAt", "added"}


def _stored_type(name: str) -> T.DataType:
    if name in BIGINT_ATTRS:
        return T.LongType()
    if name in BOOLEAN_ATTRS:
        return T.BooleanType()
    if name in TIMESTAMP_ATTRS:
        return T.TimestampType()
    return T.StringType()


LISTINGS_COLUMNS: list[str] = [KEY, *ATTRIBUTES, "last_updated"]

LISTINGS = T.StructType(
    [T.StructField(KEY, T.StringType())]
    + [T.StructField(c, _stored_type(c)) for c in ATTRIBUTES]
    + [T.StructField("last_updated", T.TimestampType())]
)

HISTORY = T.StructType([
    T.StructField("history_id", T.LongType()),
    T.StructField(KEY, T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("mileage", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
])

LEDGER = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

BATCH_FILES = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("readable", T.BooleanType()),
])


def _record_type(name: str) -> T.DataType:
    """Types of a record as the collector writes it, before the loader coerces it."""
    if name in {"year", "mileage"}:
        return T.LongType()
    if name == "price":
        return T.DoubleType()
    if name in BOOLEAN_ATTRS:
        return T.BooleanType()
    return T.StringType()


# The 35 fields of a collected record, in the order the collector writes them.
RECORD_FIELDS = T.StructType(
    [T.StructField(KEY, T.StringType())]
    + [T.StructField(c, _record_type(c)) for c in ATTRIBUTES]
    + [T.StructField(c, T.ArrayType(T.StringType())) for c in FEATURE_ARRAYS]
)

BATCH_RECORDS = T.StructType(
    [T.StructField("batch_file", T.StringType()), T.StructField("pos", T.LongType())]
    + list(RECORD_FIELDS.fields)
)

# Batch files a stream has seen, decoded: readability and record count.
INBOX_FILES = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("record_count", T.LongType()),
])

LOAD_SUMMARY = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("new", T.LongType()),
    T.StructField("updated", T.LongType()),
    T.StructField("unchanged", T.LongType()),
    T.StructField("skipped", T.LongType()),
])

RESULT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("feed_pos", T.IntegerType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

SEARCH_FEEDS = T.StructType([
    T.StructField("feed_pos", T.IntegerType()),
    T.StructField("feed_url", T.StringType()),
    T.StructField("first_page", T.IntegerType()),
    T.StructField("last_page", T.IntegerType()),
])
