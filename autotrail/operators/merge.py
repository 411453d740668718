"""The ordered merge of batch records into the current listing state.

Records apply one at a time in load order (batch time, then file name, then
position in the file), and each sees the result of those before it. A key's
stored row comes before all of its records. For every attribute the state is
the latest non-NULL value, so NULL never overwrites. A record is

* ``new`` when its key is neither stored nor seen in an earlier record,
* ``updated`` when some value is non-NULL and differs from the state before it,
* ``unchanged`` otherwise, and ``skipped`` when it has no key.

The set-based form is a window per key ordered by load order. Only stored rows
whose key has a record take part; the others are passed through. Ordinary keys
are folded in one window partition. A hot key (one sponsored listing can hold
a large share of all records) is split into chunks of consecutive records,
across files: each chunk is folded on its own, its final state is summarised,
and a second, much smaller window carries the state of earlier chunks into
later ones. No task ever holds a hot key's whole group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autotrail.functions.text import leading_int
from autotrail.functions.time import batch_timestamp, iso_to_timestamp
from autotrail.operators.ordering import global_position
from autotrail.schema import ATTRIBUTES, KEY, LISTINGS_COLUMNS, TRACKED
from autotrail.session import written

# Sort key of rows that have no parseable batch time: after every real time.
_NO_TIME = 2**62

# Load-order columns of a fold row: stored row first, then batch time, file, position.
ORDER_COLS = ["_inc", "_tsk", "batch_file", "pos"]


@dataclass(frozen=True)
class FoldSettings:
    """Skew handling of the fold.

    ``hot_key_rows``: a key with at least this many records is folded in chunks.
    ``chunk_rows``: records of a hot key folded together at most.
    """

    hot_key_rows: int = 5_000
    chunk_rows: int = 20_000
    whole_seconds: bool = False

    @property
    def range_rows(self) -> int:
        """Width of the position ranges that make up chunks: half a chunk, as the last may overhang."""
        return max(1, self.chunk_rows // 2)


DEFAULT_FOLD = FoldSettings()


def with_batch_time(records: DataFrame, whole_seconds: bool = False) -> DataFrame:
    """Add ``batch_ts``, the batch time recovered from ``batch_file``."""
    return records.withColumn("batch_ts", batch_timestamp("batch_file", whole_seconds))


def drop_keyless(records: DataFrame) -> DataFrame:
    """Keep records whose listingId is neither NULL nor ''."""
    return records.filter(F.col(KEY).isNotNull() & (F.col(KEY) != ""))


def coerce_payload(records: DataFrame) -> DataFrame:
    """Type a record's fields as the state stores them.

    year and mileage: 0 becomes NULL. price: 0 becomes NULL, other values are
    truncated toward zero. cylinders: the leading signed integer of its text,
    else NULL. createdAt, added: ISO-8601 text as an instant, else NULL.
    """
    price = F.col("price").cast("double")
    return records.withColumns({
        "year": F.nullif(F.col("year").cast("long"), F.lit(0)),
        "mileage": F.nullif(F.col("mileage").cast("long"), F.lit(0)),
        "price": F.when(price != 0, price.try_cast("long")),
        "cylinders": leading_int(F.nullif(F.col("cylinders").cast("string"), F.lit(""))),
        "createdAt": iso_to_timestamp(F.col("createdAt").cast("string")),
        "added": iso_to_timestamp(F.col("added").cast("string")),
    })


def payload(records: DataFrame) -> DataFrame:
    """Keyed, typed records: the input of the fold, which adds batch times itself."""
    return coerce_payload(drop_keyless(records))


def listing_keys(rows: DataFrame) -> DataFrame:
    """Each listing key of ``rows`` once.

    Spark broadcasts the side of a join whose files are small. Repeated keys take
    little room in a file but a lot in the driver's memory, so joins that only ask
    whether a key occurs use this.
    """
    return rows.select(KEY).distinct()


def match_existing(keyed: DataFrame, listings: DataFrame) -> DataFrame:
    """Flag each keyed record whose exact key the stored state holds.

    Semi and anti joins, unlike an aggregated side, let Spark split a listing
    with very many records.
    """
    stored = listings.select(KEY)
    known = keyed.join(stored, KEY, "left_semi").withColumn("is_stored", F.lit(True))
    unknown = keyed.join(stored, KEY, "left_anti").withColumn("is_stored", F.lit(False))
    return known.unionByName(unknown).select(*keyed.columns, "is_stored")


def _fold_rows(listings: DataFrame, incoming: DataFrame) -> DataFrame:
    stored = listings.selectExpr(
        "0 AS _inc", "'' AS batch_file", "CAST(-1 AS BIGINT) AS pos", KEY, *ATTRIBUTES,
        "last_updated AS _stored_lu")
    types = {f.name: f.dataType.simpleString() for f in listings.schema.fields}
    rows = incoming.selectExpr(
        "1 AS _inc", "batch_file", "CAST(pos AS BIGINT) AS pos", KEY,
        *[f"CAST({c} AS {types[c]}) AS {c}" for c in ATTRIBUTES],
        "CAST(NULL AS TIMESTAMP) AS _stored_lu")
    return stored.unionByName(rows)


def _with_times(rows: DataFrame, whole_seconds: bool = False) -> DataFrame:
    """Batch time and its sort key; stored rows sort first and have no time."""
    ts = F.when(F.col("_inc") == 1, batch_timestamp("batch_file", whole_seconds))
    return rows.withColumn("batch_ts", ts).withColumn(
        "_tsk", F.when(F.col("_inc") == 0, F.lit(0).cast("long"))
        .otherwise(F.coalesce(F.unix_micros("batch_ts"), F.lit(_NO_TIME))))


_ORDER_SQL = "_inc, _tsk, batch_file, pos"
_PART_SQL = f"PARTITION BY {KEY}, _chunk ORDER BY {_ORDER_SQL}"
_BEFORE_SQL = f"({_PART_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_WHOLE_SQL = f"({_PART_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
_CHUNK_ORDER_SQL = f"(PARTITION BY {KEY} ORDER BY _chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_DAY_MICROS = 86_400_000_000


def hot_chunks(incoming: DataFrame, settings: FoldSettings = DEFAULT_FOLD) -> DataFrame:
    """The chunk of each file and position range of the hot keys, plus chunk 0 for their stored rows.

    Records are counted per range, and ranges are added up in load order, first
    by day and then within each day, until they fill a chunk.
    """
    part = F.floor(F.col("pos") / settings.range_rows).cast("long")
    hot = (incoming.groupBy(KEY).count().where(F.col("count") >= settings.hot_key_rows).select(KEY))
    ranges = (incoming.join(hot, KEY, "left_semi").groupBy(KEY, "batch_file", part.alias("_part"))
              .agg(F.count("*").alias("_n"), F.lit(1).alias("_inc")))
    ranges = _with_times(ranges, settings.whole_seconds).withColumn("_day", F.floor(F.col("_tsk") / _DAY_MICROS))
    before = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    days = ranges.groupBy(KEY, "_day").agg(F.sum("_n").alias("_n")).selectExpr(
        KEY, "_day", f"coalesce(sum(_n) OVER (PARTITION BY {KEY} ORDER BY _day {before}), 0) AS _start")
    chunks = ranges.join(days, [KEY, "_day"]).selectExpr(
        KEY, "batch_file", "_part",
        f"CAST(floor((_start + coalesce(sum(_n) OVER (PARTITION BY {KEY}, _day ORDER BY _tsk, batch_file, _part "
        f"{before}), 0)) / {settings.range_rows}) AS BIGINT) AS _chunk")
    return chunks.unionByName(hot.selectExpr(
        KEY, "'' AS batch_file", "CAST(-1 AS BIGINT) AS _part", "CAST(0 AS BIGINT) AS _chunk"))


def fold(listings: DataFrame, incoming: DataFrame,
         settings: FoldSettings = DEFAULT_FOLD) -> DataFrame:
    """Run the ordered merge and return one row per stored row and keyed record.

    ``incoming`` holds keyed, typed records with ``batch_file`` and ``pos``
    (see :func:`payload`). Each output row carries, per attribute ``c``: ``c``
    (its own value), ``_prev_c`` (state before it), ``_state_c`` (state after
    it) and ``_chg_c`` (whether it changes ``c``); plus ``batch_ts``,
    ``_inc`` (1 for records, 0 for stored rows), ``_new``, ``_changed``,
    ``_tracked``, ``action``, ``_lu`` (the last_updated it sets, if any),
    ``_hot``, ``_last_in_part`` and ``_part_lu`` (used by :func:`merged_state`).

    Stored rows without a record have no row here. The fold is one window,
    partitioned by key and chunk, after one shuffle on the same columns. For a
    hot key, the state carried into each chunk from earlier chunks comes from a
    per-chunk summary of the hot rows (last non-NULL value per attribute) and a
    window over the chunks of one key, joined to the rows after the fold window.
    The wide projections are written as SQL expressions, which keeps plan
    construction cheap.
    """
    touched = listings.join(listing_keys(incoming), KEY, "left_semi")
    rows = _fold_rows(touched, incoming).withColumn(
        "_part", F.when(F.col("_inc") == 0, F.lit(-1)).otherwise(F.floor(F.col("pos") / settings.range_rows))
        .cast("long"))

    # Written first: Spark then knows its size, and joins a small one without moving the rows.
    chunks = written(hot_chunks(incoming, settings), "hot-chunks")
    rows = (rows.join(chunks, [KEY, "batch_file", "_part"], "left").drop("_part")
            .withColumn("_hot", F.col("_chunk").isNotNull())
            .withColumn("_chunk", F.coalesce("_chunk", F.lit(0).cast("long"))))

    # Shuffle once on key and chunk; batch times are derived after the shuffle,
    # in parallel.
    rows = _with_times(rows.repartition(KEY, "_chunk"), settings.whole_seconds)

    # State carried into each hot chunk: last non-NULL value per attribute of
    # every earlier chunk of the key. The summary has one row per hot chunk; the
    # carry window runs over those rows only.
    order = "struct(_inc, _tsk, batch_file, pos)"
    summary = (rows.filter(F.col("_hot")).groupBy(KEY, "_chunk").agg(
        *[F.expr(f"max_by({c}, CASE WHEN {c} IS NOT NULL THEN {order} END) AS _last_{c}")
          for c in ATTRIBUTES]))
    carry = summary.selectExpr(
        KEY, "_chunk",
        f"CAST(row_number() OVER (PARTITION BY {KEY} ORDER BY _chunk) - 1 AS BIGINT) AS _chunks_before",
        *[f"last(_last_{c}, true) OVER {_CHUNK_ORDER_SQL} AS _carry_{c}" for c in ATTRIBUTES])
    base = ["_inc", "_tsk", "batch_file", "pos", "batch_ts", KEY, "_stored_lu", "_hot",
            "_chunk", *ATTRIBUTES]
    rows = rows.selectExpr(
        *base,
        f"row_number() OVER ({_PART_SQL}) AS _rn",
        f"lead(1) OVER ({_PART_SQL}) IS NULL AS _last_in_part",
        *[f"last({c}, true) OVER {_BEFORE_SQL} AS _within_{c}" for c in ATTRIBUTES])
    # The carry joins after the window, so the sorted and buffered rows stay narrow.
    rows = rows.join(carry, [KEY, "_chunk"], "left").selectExpr(
        *base, "_rn", "_last_in_part", "coalesce(_chunks_before, 0) AS _chunks_before",
        *[f"coalesce(_within_{c}, _carry_{c}) AS _prev_{c}" for c in ATTRIBUTES])

    chg = {c: f"(_inc = 1 AND {c} IS NOT NULL AND NOT ({c} <=> _prev_{c}))" for c in ATTRIBUTES}
    any_chg = " OR ".join(chg.values())
    tracked = " OR ".join(chg[c] for c in TRACKED)
    out = rows.selectExpr(
        *[c for c in base if c != "_chunk"], "_last_in_part",
        *[f"_prev_{c}" for c in ATTRIBUTES],
        *[f"coalesce({c}, _prev_{c}) AS _state_{c}" for c in ATTRIBUTES],
        *[f"{chg[c]} AS _chg_{c}" for c in ATTRIBUTES],
        "(_inc = 1 AND _rn = 1 AND _chunks_before = 0) AS _new",
        f"({any_chg}) AS _changed", f"({tracked}) AS _tracked", "_chunk")
    out = out.selectExpr(
        "*",
        "CASE WHEN _inc = 0 THEN CAST(NULL AS STRING) WHEN _new THEN 'new' "
        "WHEN _changed THEN 'updated' ELSE 'unchanged' END AS action",
        "CASE WHEN _inc = 0 THEN _stored_lu WHEN _new OR _changed THEN batch_ts END AS _lu")
    return out.selectExpr("*", f"last(_lu, true) OVER {_WHOLE_SQL} AS _part_lu")


def order_batches(records: DataFrame, bucket_rows: int = 100_000) -> DataFrame:
    """Batch time and 0-based load-order position ``seq`` of every record.

    Positions are computed per (file, position range) bucket plus bucket offsets,
    so no single task ranks all records.
    """
    timed = with_batch_time(records.select("batch_file", "pos"))
    tsk = F.coalesce(F.unix_micros("batch_ts"), F.lit(_NO_TIME))
    ranked = global_position(
        timed,
        {"_b_ts": tsk, "_b_file": F.coalesce("batch_file", F.lit("")),
         "_b_part": F.floor(F.col("pos") / bucket_rows).cast("long")},
        [F.col("pos").asc()], "_end")
    return ranked.select("batch_file", "pos", "batch_ts", (F.col("_end") - 1).alias("seq"))


def classify_changes(records: DataFrame, folded: DataFrame) -> DataFrame:
    """One row per batch record: new, updated, unchanged or skipped."""
    keyless = (records.filter(F.col(KEY).isNull() | (F.col(KEY) == ""))
               .select("batch_file", F.col("pos").cast("long").alias("pos"),
                       F.lit("skipped").alias("action")))
    keyed = folded.filter(F.col("_inc") == 1).select("batch_file", "pos", "action")
    return keyed.unionByName(keyless)


def changed_columns(folded: DataFrame) -> DataFrame:
    """Per keyed record, the attributes it changes, in stored column order."""
    names = F.array_compact(F.array(*[F.when(F.col(f"_chg_{c}"), F.lit(c))
                                      for c in ATTRIBUTES]))
    return (folded.filter(F.col("_inc") == 1)
            .select("batch_file", "pos", KEY, names.alias("changed")))


def carry_forward(folded: DataFrame) -> DataFrame:
    """Per keyed record, the state after it: latest non-NULL value per attribute."""
    return (folded.filter(F.col("_inc") == 1)
            .select("batch_file", "pos", KEY,
                    *[F.col(f"_state_{c}").alias(c) for c in ATTRIBUTES]))


def merged_state(folded: DataFrame, materialised: bool = False) -> DataFrame:
    """The state after all records of every key that has one.

    Only the last row of each fold partition takes part: one row per ordinary
    key, and one per chunk of a hot key. By default those rows are combined per
    key with partial aggregation, so the shuffle carries about one row per key.
    When ``folded`` is a materialised table (read from files, not a plan),
    ordinary keys' last rows pass straight through with no shuffle at all and
    only hot keys' chunk rows are combined; reading the table twice is then
    cheaper than shuffling every key.
    """
    order = "struct(_inc, _tsk, batch_file, pos)"
    state = "struct(" + ", ".join(f"_state_{c} AS {c}" for c in ATTRIBUTES) + ")"
    last_rows = folded.filter(F.col("_last_in_part"))
    combined = last_rows.filter(F.col("_hot")) if materialised else last_rows
    agg = combined.groupBy(KEY).agg(
        F.expr(f"max_by({state}, {order}) AS _s"),
        F.expr(f"max_by(_part_lu, CASE WHEN _part_lu IS NOT NULL THEN {order} END) AS last_updated"))
    out = agg.selectExpr(KEY, *[f"_s.{c} AS {c}" for c in ATTRIBUTES], "last_updated")
    if not materialised:
        return out
    plain = last_rows.filter(~F.col("_hot")).selectExpr(
        KEY, *[f"_state_{c} AS {c}" for c in ATTRIBUTES], "_part_lu AS last_updated")
    return plain.unionByName(out)


def build_history(folded: DataFrame) -> DataFrame:
    """History rows the merge writes: one at insert, one per price or mileage change."""
    return (folded.filter((F.col("_inc") == 1) & (F.col("_new") | F.col("_tracked")))
            .select("batch_file", "pos", KEY,
                    F.col("_state_price").alias("price"),
                    F.col("_state_mileage").alias("mileage"),
                    F.col("batch_ts").alias("changed_at"), "_tsk"))


def assign_history_ids(history_rows: DataFrame, stored_history: DataFrame | None = None,
                       bucket_rows: int = 100_000, base_id: int | None = None) -> DataFrame:
    """Number new history rows after the largest stored id, in load order.

    ``base_id`` is the largest stored id when the caller already knows it (a
    load keeps it with each committed version); otherwise it is read from
    ``stored_history``.
    """
    ranked = global_position(
        history_rows,
        {"_b_ts": F.col("_tsk"), "_b_file": F.col("batch_file"),
         "_b_part": F.floor(F.col("pos") / bucket_rows).cast("long")},
        [F.col("pos").asc()], "_rank")
    if base_id is not None:
        return ranked.withColumn("history_id", F.lit(base_id).cast("long") + F.col("_rank")).drop("_rank")
    base = stored_history.agg(F.coalesce(F.max("history_id"), F.lit(0)).cast("long")
                              .alias("_base"))
    return (ranked.crossJoin(F.broadcast(base))
            .withColumn("history_id", F.col("_base") + F.col("_rank"))
            .drop("_base", "_rank"))


def load_summary(records: DataFrame, files: DataFrame, folded: DataFrame) -> DataFrame:
    """Per file: total, new, updated, unchanged and skipped records.

    ``files`` lists the loaded files (one row each, ``batch_file``); files with no
    records get zeros. ``records`` are those files' raw records.
    """
    actions = classify_changes(records, folded)
    counts = actions.groupBy("batch_file").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("action") == "new").alias("new"),
        F.count_if(F.col("action") == "updated").alias("updated"),
        F.count_if(F.col("action") == "unchanged").alias("unchanged"),
        F.count_if(F.col("action") == "skipped").alias("skipped"),
    )
    cols = ["total", "new", "updated", "unchanged", "skipped"]
    return (files.select("batch_file").join(counts, "batch_file", "left")
            .select("batch_file", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]))


def merge_listings(listings: DataFrame, folded: DataFrame, incoming: DataFrame | None = None,
                   materialised: bool = False) -> DataFrame:
    """The full state after the merge, in stored column order.

    Listings without a record are passed on as they are. ``incoming``, the input
    of the fold, tells them more cheaply than ``folded`` unless that is
    ``materialised`` (see :func:`merged_state`).
    """
    keys = listing_keys(folded if incoming is None else incoming)
    untouched = listings.join(keys, KEY, "left_anti")
    return (merged_state(folded, materialised).select(*LISTINGS_COLUMNS)
            .unionByName(untouched.select(*LISTINGS_COLUMNS)))


def apply_to_listings(listings: DataFrame, incoming: DataFrame,
                      settings: FoldSettings = DEFAULT_FOLD) -> tuple[DataFrame, DataFrame]:
    """Fold ``incoming`` into ``listings``; return (folded rows, new state)."""
    folded = fold(listings, incoming, settings)
    return folded, merge_listings(listings, folded, incoming)


def late_batch_view(folded: DataFrame) -> DataFrame:
    """Per key a file touched: price, mileage and last_updated afterwards."""
    return merged_state(folded).select(KEY, "price", "mileage", "last_updated")
