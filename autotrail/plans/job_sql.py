"""Reference SQL (DuckDB dialect) for the jobs in :mod:`autotrail.plans.jobs`.

Each constant states what one job returns, over views named after the stored
tables. The statements are deliberately plain (one window per key, global
row numbers) so they read as the specification; the Spark jobs compute the
same rows with skew-safe plans. Tests run both and compare.

Timestamps are compared as UTC wall-clock values: TIMESTAMPTZ columns are
converted with ``timezone('UTC', ...)``.
"""

from __future__ import annotations

from autotrail.schema import ATTRIBUTES, BOOLEAN_ATTRS, TIMESTAMP_ATTRS

_UTC = "timezone('UTC', {})"


def _batch_ts(name: str) -> str:
    """Batch time of a file name: 19 characters of UTC time plus count milliseconds."""
    return (f"CASE WHEN regexp_matches({name}, '^.{{19}}-[0-9]+') THEN "
            f"try_strptime(substr({name}, 1, 19), '%Y-%m-%dT%H-%M-%S') + "
            f"to_milliseconds(CAST(rpad(substr(regexp_extract({name}, '^.{{19}}-([0-9]+)', 1), 1, 3), "
            f"3, '0') AS BIGINT)) END")


_LEADING_INT = r"^[\s\p{Z}\x{FEFF}]*([+-]?[0-9]+)"


def _coerced(col: str) -> str:
    if col in ("year", "mileage"):
        return f"nullif(CAST({col} AS BIGINT), 0) AS {col}"
    if col == "price":
        return ("CASE WHEN price IS NULL OR price = 0 THEN NULL "
                "ELSE CAST(trunc(price) AS BIGINT) END AS price")
    if col == "cylinders":
        return (f"TRY_CAST(nullif(regexp_extract(CAST(cylinders AS VARCHAR), '{_LEADING_INT}', 1), '') "
                f"AS BIGINT) AS cylinders")
    if col in TIMESTAMP_ATTRS:
        return f"timezone('UTC', TRY_CAST(nullif({col}, '') AS TIMESTAMPTZ)) AS {col}"
    return col


def _stored(col: str) -> str:
    if col in TIMESTAMP_ATTRS:
        return f"timezone('UTC', {col}) AS {col}"
    return col


_ALL = ", ".join(ATTRIBUTES)
_ORDER = "inc, batch_ts NULLS LAST, batch_file, pos"
_ORDER_DESC = "inc DESC, batch_ts DESC NULLS FIRST, batch_file DESC, pos DESC"


def fold_sql(records_sql: str) -> str:
    """CTEs ``u`` … ``g``: the merge of ``records_sql`` rows into ``listings``.

    ``g`` has one row per stored row (inc = 0) and keyed record (inc = 1) with
    ``prev_c``, ``s_c`` (state after), ``chg_c``, ``is_new``, ``changed``,
    ``tracked`` and ``lu`` (the last_updated the row sets).
    """
    prev = ",\n    ".join(
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY listingId ORDER BY {_ORDER} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_{c}" for c in ATTRIBUTES)
    chg = ",\n    ".join(
        f"(inc = 1 AND {c} IS NOT NULL AND {c} IS DISTINCT FROM prev_{c}) AS chg_{c}, "
        f"coalesce({c}, prev_{c}) AS s_{c}" for c in ATTRIBUTES)
    any_chg = " OR ".join(f"chg_{c}" for c in ATTRIBUTES)
    return f"""recs AS ({records_sql}),
payload AS (
  SELECT 1 AS inc, batch_file, pos, {_batch_ts('batch_file')} AS batch_ts, listingId,
    {", ".join(_coerced(c) for c in ATTRIBUTES)}, CAST(NULL AS TIMESTAMP) AS stored_lu
  FROM recs WHERE listingId IS NOT NULL AND listingId <> ''),
stored AS (
  SELECT 0 AS inc, '' AS batch_file, CAST(-1 AS BIGINT) AS pos, CAST(NULL AS TIMESTAMP) AS batch_ts,
    listingId, {", ".join(_stored(c) for c in ATTRIBUTES)},
    timezone('UTC', last_updated) AS stored_lu
  FROM listings),
u AS (SELECT * FROM stored UNION ALL SELECT * FROM payload),
w AS (
  SELECT *, row_number() OVER (PARTITION BY listingId ORDER BY {_ORDER}) AS rn,
    {prev}
  FROM u),
f AS (SELECT *, {chg} FROM w),
g AS (
  SELECT *, (inc = 1 AND rn = 1) AS is_new, ({any_chg}) AS changed,
    (chg_price OR chg_mileage) AS tracked,
    CASE WHEN inc = 0 THEN stored_lu WHEN (inc = 1 AND rn = 1) OR ({any_chg}) THEN batch_ts END AS lu
  FROM f)"""


def _final_state() -> str:
    return f"""SELECT listingId, {", ".join(f"s_{c} AS {c}" for c in ATTRIBUTES)},
  last_updated FROM (
  SELECT *, last_value(lu IGNORE NULLS) OVER (PARTITION BY listingId ORDER BY {_ORDER}
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_updated,
    row_number() OVER (PARTITION BY listingId ORDER BY {_ORDER_DESC}) AS back
  FROM g) WHERE back = 1"""


# Pending files in load order and the files a load applies (stop before the
# first unreadable or unnamed file).
_LOAD_FILES = f"""pend AS (
  SELECT batch_file, readable, {_batch_ts('batch_file')} AS bts FROM batch_files
  WHERE batch_file NOT IN (SELECT batch_file FROM load_ledger)),
ranked AS (SELECT *, row_number() OVER (ORDER BY bts NULLS LAST, batch_file) AS r FROM pend),
stop_at AS (SELECT coalesce(min(r), 9223372036854775807) AS sr FROM ranked
  WHERE NOT readable OR bts IS NULL),
to_load AS (SELECT batch_file FROM ranked, stop_at WHERE r < sr)"""

_LOADED_RECORDS = "SELECT * FROM batch_records WHERE batch_file IN (SELECT batch_file FROM to_load)"

_HISTORY_ROWS = """SELECT batch_file, pos, listingId, s_price AS price, s_mileage AS mileage,
  batch_ts AS changed_at FROM g WHERE inc = 1 AND (is_new OR tracked)"""

_ACTIONS = """SELECT batch_file, pos, CASE WHEN is_new THEN 'new' WHEN changed THEN 'updated'
  ELSE 'unchanged' END AS action FROM g WHERE inc = 1
UNION ALL
SELECT batch_file, pos, 'skipped' FROM recs WHERE listingId IS NULL OR listingId = ''"""

_NEW_HISTORY = f"""new_hist AS (
  SELECT (SELECT coalesce(max(history_id), 0) FROM listing_history)
      + row_number() OVER (ORDER BY changed_at NULLS LAST, batch_file, pos) AS history_id,
    listingId, price, mileage, changed_at FROM ({_HISTORY_ROWS}))"""

_REPORT = """SELECT l.listingId, l.make, l.model, l.price, l.mileage, l.spec, h.history_price,
  h.price_difference, l.detailPageUrl, h.history_count, h.history_mileage
FROM {listings} l JOIN (
  SELECT listingId, count(*) AS history_count,
    string_agg(CAST(price AS VARCHAR), ',' ORDER BY history_id) AS history_price,
    max(price) - min(price) AS price_difference,
    string_agg(CAST(mileage AS VARCHAR), ',' ORDER BY history_id) AS history_mileage
  FROM {history} WHERE listingId IS NOT NULL GROUP BY listingId) h
ON l.listingId = h.listingId WHERE h.history_count >= 2"""

# -- reports -------------------------------------------------------------------

SPEC_COUNTS_SQL = "SELECT spec, count(*) AS spec_count FROM listings GROUP BY spec"

MODEL_COUNTS_SQL = "SELECT model, count(*) AS model_count FROM listings GROUP BY model"

MODELS_PER_MAKE_SQL = ("SELECT make, count(DISTINCT model) AS model_count "
                       "FROM listings GROUP BY make")

COUNT_LISTINGS_SQL = "SELECT count(*) AS total FROM listings"

RANK_REPORT_SQL = """SELECT model, model_count,
  CAST(row_number() OVER (ORDER BY model_count DESC, model ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT model, count(*) AS model_count FROM listings GROUP BY model)"""

PRICE_HISTORY_REPORT_SQL = _REPORT.format(listings="listings", history="listing_history")

JOIN_HISTORY_SQL = """SELECT l.listingId, h.history_id, h.price, h.mileage,
  timezone('UTC', h.changed_at) AS changed_at
FROM listings l LEFT JOIN listing_history h ON h.listingId = l.listingId"""

CHECK_INTEGRITY_SQL = """SELECT 'duplicate_key' AS "check", listingId AS item FROM listings
  WHERE listingId IS NOT NULL GROUP BY listingId HAVING count(*) > 1
UNION ALL SELECT 'null_key', NULL FROM listings WHERE listingId IS NULL
UNION ALL SELECT 'null_last_updated', listingId FROM listings WHERE last_updated IS NULL
UNION ALL SELECT 'duplicate_history_id', CAST(history_id AS VARCHAR) FROM listing_history
  WHERE history_id IS NOT NULL GROUP BY history_id HAVING count(*) > 1
UNION ALL SELECT 'null_changed_at', CAST(history_id AS VARCHAR) FROM listing_history
  WHERE changed_at IS NULL
UNION ALL SELECT 'orphan_history', CAST(history_id AS VARCHAR) FROM listing_history h
  WHERE h.listingId IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM listings l WHERE l.listingId = h.listingId)"""

SCAN_LISTINGS_SQL = f"""SELECT listingId, {", ".join(_stored(c) for c in ATTRIBUTES)},
  timezone('UTC', last_updated) AS last_updated FROM listings"""

COMPACT_TABLE_SQL = SCAN_LISTINGS_SQL

_EVOLVED = ["listingId", "make", "model", "spec"] + [
    c for c in ATTRIBUTES if c not in ("make", "model", "spec")]

EVOLVE_LISTINGS_SCHEMA_SQL = "SELECT " + ", ".join(
    "TRY_CAST(cylinders AS INTEGER) AS cylinders" if c == "cylinders" else _stored(c)
    for c in _EVOLVED) + ", timezone('UTC', last_updated) AS last_updated FROM listings"


def _export(col: str) -> str:
    if col in TIMESTAMP_ATTRS or col == "last_updated":
        return f"epoch_ms({col}) AS {col}"
    if col in BOOLEAN_ATTRS:
        return f"CAST({col} AS INTEGER) AS {col}"
    return col


EXPORT_LISTINGS_JSON_SQL = "SELECT " + ", ".join(
    _export(c) for c in ["listingId", *ATTRIBUTES, "last_updated"]) + " FROM listings"

# -- records and inbox -----------------------------------------------------------

DROP_KEYLESS_SQL = """SELECT batch_file, pos, listingId FROM batch_records
WHERE listingId IS NOT NULL AND listingId <> ''"""

COERCE_PAYLOAD_SQL = f"""SELECT batch_file, pos, listingId, {_coerced('year')}, {_coerced('mileage')},
  {_coerced('price')}, {_coerced('cylinders')}, {_coerced('createdAt')}, {_coerced('added')}
FROM batch_records WHERE listingId IS NOT NULL AND listingId <> ''"""

MATCH_EXISTING_SQL = """SELECT r.batch_file, r.pos, r.listingId,
  EXISTS (SELECT 1 FROM listings l WHERE l.listingId = r.listingId) AS is_stored
FROM batch_records r WHERE r.listingId IS NOT NULL AND r.listingId <> ''"""

ORDER_BATCHES_SQL = f"""SELECT batch_file, pos, batch_ts,
  row_number() OVER (ORDER BY batch_ts NULLS LAST, batch_file, pos) - 1 AS seq
FROM (SELECT batch_file, pos, {_batch_ts('batch_file')} AS batch_ts FROM batch_records)"""

LISTING_ID_FROM_URL_SQL = """SELECT batch_file, pos,
  nullif(regexp_extract(detailPageUrl, '---([a-z0-9]+)', 1), '') AS url_id FROM batch_records"""

EXPLODE_FEATURES_SQL = """SELECT DISTINCT listingId, feature_type, feature_name FROM (
  SELECT listingId, 'badges' AS feature_type, unnest(badges) AS feature_name FROM batch_records
    WHERE listingId IS NOT NULL AND listingId <> ''
  UNION ALL
  SELECT listingId, 'extras', unnest(extras) FROM batch_records
    WHERE listingId IS NOT NULL AND listingId <> ''
  UNION ALL
  SELECT listingId, 'technicalFeatures', unnest(technicalFeatures) FROM batch_records
    WHERE listingId IS NOT NULL AND listingId <> '') WHERE feature_name IS NOT NULL"""

BATCH_TIMESTAMP_SQL = f"SELECT batch_file, {_batch_ts('batch_file')} AS batch_ts FROM batch_files"

BATCH_NAME_SQL = f"""SELECT f.batch_file,
  strftime(date_trunc('second', {_batch_ts('f.batch_file')}), '%Y-%m-%dT%H-%M-%S') || '-'
    || CAST(coalesce(c.n, 0) AS VARCHAR) || '.json' AS name
FROM batch_files f LEFT JOIN (SELECT batch_file, count(*) AS n FROM batch_records GROUP BY 1) c
  ON c.batch_file = f.batch_file
WHERE f.readable"""

CONSUME_ONCE_SQL = """SELECT batch_file, CASE
  WHEN batch_file IN (SELECT batch_file FROM load_ledger) THEN 'loaded'
  WHEN NOT readable THEN 'unreadable' ELSE 'pending' END AS status FROM batch_files"""

PAGE_FRONTIER_SQL = """SELECT feed_pos, CAST(n AS INTEGER) AS page_num,
  feed_url || CASE WHEN contains(feed_url, '?') THEN '&page=' ELSE '?page=' END
    || CAST(n AS VARCHAR) AS url
FROM (SELECT feed_pos, feed_url, unnest(generate_series(first_page, last_page)) AS n
      FROM search_feeds)"""

WRITE_BATCH_SQL = f"""SELECT f.batch_file, {_batch_ts('f.batch_file')} AS batch_ts,
  coalesce(c.n, 0) AS record_count
FROM batch_files f LEFT JOIN (SELECT batch_file, count(*) AS n FROM batch_records GROUP BY 1) c
  ON c.batch_file = f.batch_file
WHERE f.readable"""

# -- the merge over every record -------------------------------------------------

_ALL_RECORDS = "SELECT * FROM batch_records"

CARRY_FORWARD_SQL = f"""WITH {fold_sql(_ALL_RECORDS)}
SELECT batch_file, pos, listingId, {", ".join(f"s_{c} AS {c}" for c in ATTRIBUTES)}
FROM g WHERE inc = 1"""

CHANGED_COLUMNS_SQL = f"""WITH {fold_sql(_ALL_RECORDS)}
SELECT batch_file, pos, listingId,
  list_filter([{", ".join(f"CASE WHEN chg_{c} THEN '{c}' END" for c in ATTRIBUTES)}],
              lambda x: x IS NOT NULL) AS changed
FROM g WHERE inc = 1"""

CLASSIFY_CHANGES_SQL = f"WITH {fold_sql(_ALL_RECORDS)}\n{_ACTIONS}"

MERGE_LISTINGS_SQL = f"WITH {fold_sql(_ALL_RECORDS)}\n{_final_state()}"

BUILD_HISTORY_SQL = f"WITH {fold_sql(_ALL_RECORDS)}\n{_HISTORY_ROWS}"

ASSIGN_HISTORY_IDS_SQL = f"""WITH {fold_sql(_ALL_RECORDS)}
SELECT batch_file, pos, (SELECT coalesce(max(history_id), 0) FROM listing_history)
    + row_number() OVER (ORDER BY changed_at NULLS LAST, batch_file, pos) AS history_id
FROM ({_HISTORY_ROWS})"""

# -- loads of the pending inbox ------------------------------------------------------

LOAD_BATCHES_SQL = f"WITH {_LOAD_FILES}, {fold_sql(_LOADED_RECORDS)}\n{_final_state()}"

RESUME_INTERRUPTED_LOAD_SQL = LOAD_BATCHES_SQL
TWO_STEP_LOAD_SQL = LOAD_BATCHES_SQL
STREAM_INBOX_INGEST_SQL = LOAD_BATCHES_SQL

LOAD_SUMMARY_SQL = f"""WITH {_LOAD_FILES}, {fold_sql(_LOADED_RECORDS)},
acts AS ({_ACTIONS})
SELECT t.batch_file, count(a.action) AS total,
  count(*) FILTER (WHERE a.action = 'new') AS new,
  count(*) FILTER (WHERE a.action = 'updated') AS updated,
  count(*) FILTER (WHERE a.action = 'unchanged') AS unchanged,
  count(*) FILTER (WHERE a.action = 'skipped') AS skipped
FROM to_load t LEFT JOIN acts a ON a.batch_file = t.batch_file GROUP BY t.batch_file"""

HISTORY_AFTER_LOAD_SQL = f"""WITH {_LOAD_FILES}, {fold_sql(_LOADED_RECORDS)}, {_NEW_HISTORY}
SELECT history_id, listingId, price, mileage, timezone('UTC', changed_at) AS changed_at
FROM listing_history
UNION ALL SELECT history_id, listingId, price, mileage, changed_at FROM new_hist"""

PRICE_HISTORY_AFTER_LOAD_SQL = f"""WITH {_LOAD_FILES}, {fold_sql(_LOADED_RECORDS)}, {_NEW_HISTORY},
state AS ({_final_state()}),
hist AS (SELECT history_id, listingId, price, mileage FROM listing_history
  UNION ALL SELECT history_id, listingId, price, mileage FROM new_hist)
{_REPORT.format(listings="state", history="hist")}"""

APPLY_LATE_BATCH_SQL = f"""WITH late AS (
  SELECT batch_file FROM batch_files
  WHERE readable AND batch_file NOT IN (SELECT batch_file FROM load_ledger)
    AND ({_batch_ts('batch_file')}) IS NOT NULL
  ORDER BY {_batch_ts('batch_file')}, batch_file LIMIT 1),
{fold_sql("SELECT * FROM batch_records WHERE batch_file IN (SELECT batch_file FROM late)")},
state AS ({_final_state()})
SELECT listingId, price, mileage, last_updated FROM state
WHERE listingId IN (SELECT listingId FROM payload)"""


TIME_TO_SELL_SQL = """WITH times AS (SELECT last_updated AS t FROM listings UNION ALL SELECT seen_at FROM sighting_log),
latest AS (SELECT max(t) - INTERVAL 720 HOUR AS lim FROM times),
seen AS (SELECT listingId, min(seen_at) AS first_seen, max(seen_at) AS latest_seen FROM sighting_log GROUP BY listingId),
cars AS (SELECT make, model, greatest(last_updated, latest_seen) AS last_seen,
    least(added, last_updated, first_seen) AS posted
  FROM listings LEFT JOIN seen USING (listingId)),
aged AS (SELECT make, model, last_seen <= lim AS gone, epoch_us(last_seen) - epoch_us(posted) AS us FROM cars, latest)
SELECT make, model, count(*) FILTER (WHERE NOT gone) AS on_offer, count(*) FILTER (WHERE gone) AS gone,
  median(us / 86400000000.0) FILTER (WHERE gone) AS median_days
FROM aged GROUP BY make, model"""

SEARCH_LISTINGS_SQL = """WITH found AS (
  SELECT 'budget' AS search, * FROM listings WHERE price BETWEEN 20000 AND 60000 AND mileage <= 80000
  UNION ALL SELECT 'family', * FROM listings
    WHERE bodyType = 'SUV' AND transmissionType = 'Automatic Transmission' AND fuelType = 'Petrol'
  UNION ALL SELECT 'nearby', * FROM listings WHERE location = 'Sand Gate, Emberlyn' AND year >= 2015
  UNION ALL SELECT 'model', * FROM listings WHERE make = 'Aurex' AND model = 'Arbor' AND price <= 100000)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY price NULLS LAST, listingId) AS INTEGER) AS rank,
  listingId, make, model, year, mileage, price, location FROM found"""
