"""Near-duplicate documents: SuperMinHash bands, exact checks, components.

1. Each document becomes a set of word shingles (``shingles.py``) with a
   SuperMinHash signature cut into bands. Documents with equal sets form one
   class, which the rest of the work sees once.
2. Classes that agree on a band meet in a bucket. The full sets of all classes in
   buckets are made once; a bitmap of fixed size tells tasks which texts these are.
3. In each bucket the smallest class is compared with all others. Most of a large
   group of copies is linked by this alone, with one comparison per class.
4. Where a bucket still holds several components, all but the members of its
   largest one meet every member. Large buckets are dealt out in blocks, so no
   task holds one whole.
5. Connected components give every document its group.

With 64 slots in 16 bands, two documents at a similarity of 0.85 miss each
other in every band with a probability below 1 in 100,000; one common link of
a group is enough to hold it together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from autotrail.llm.components import connected_components
from autotrail.llm.shingles import band_keys, shingle_set, signatures
from autotrail.llm.tables import free_prefix, staged
from autotrail.session import ship_package


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``percent``: least similarity of a link, 100 * intersection / union.

    ``block_rows`` and ``block_shingles`` bound what one side of a block pair
    holds; they change how the work is dealt out, not its result.
    """

    percent: int = 80
    width: int = 5
    slots: int = 64
    bands: int = 16
    block_rows: int = 500
    block_shingles: int = 2_000_000


_DOCS_PER_STEP = 500
_BITS = 1 << 26


def _signed_sets(width: int, slots: int, bands: int):
    schema = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.string()),
                        ("band_keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _DOCS_PER_STEP):
                part = batch.slice(at, _DOCS_PER_STEP)
                sets = [shingle_set(text, width) for text in part["text"].to_pylist()]
                keys = band_keys(signatures(sets, slots), bands)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["text_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets], pa.string()),
                    pa.array([k if len(s) else None for s, k in zip(sets, keys)], pa.list_(pa.int64())),
                ], schema=schema)

    return run, "doc_id long, text_id long, n_shingles long, set_id string, band_keys array<long>"


def _text_bitmap(texts: DataFrame) -> np.ndarray:
    """Bits of which each ``text_id`` sets one, as bytes. Its size is fixed, whatever the number of texts."""
    place = F.pmod("text_id", F.lit(_BITS)) + 1
    rows = (texts.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bitmap = np.zeros((_BITS >> 15, 1 << 12), np.uint8)
    for row in rows:
        bitmap[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def _full_sets(width: int, bitmap: Broadcast):
    """The sets of the texts in the bitmap, and of the few others that share a bit with one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["text_id"].to_numpy() % _BITS
            batch = batch.filter(pa.array((bitmap.value[place >> 3] >> (place & 7) & 1).astype(bool)))
            for at in range(0, len(batch), _DOCS_PER_STEP):
                part = batch.slice(at, _DOCS_PER_STEP)
                sets = [shingle_set(text, width).tobytes() for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_id"], pa.array(sets, pa.binary())], names=["doc_id", "text_id", "shingles"])

    return run, "doc_id long, text_id long, shingles binary"


def shared_elements(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the intersection sizes of every two sets."""
    n = len(sets)
    if n == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    common = seen[column] > 1
    owner, column = owner[common], (np.cumsum(seen > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((n, n), np.int64)
    for low in range(0, int((seen > 1).sum()), 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        present = np.zeros((n, 4096), np.float32)
        present[owner[a:b], column[a:b] - low] = 1
        total += (present @ present.T).astype(np.int64)
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (root, member) that connect what the symmetric matrix connects."""
    waiting, found = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if not waiting[root]:
            continue
        waiting[root] = False
        edge = np.array([root])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & waiting)
            waiting[edge] = False
            found += [(root, int(member)) for member in edge]
    return found


def _block_links(percent: int):
    def run(block: pa.Table) -> pa.Table:
        docs, texts = block["doc_id"].to_numpy(), block["text_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        shared = shared_elements(sets) if len(sets) > 1 else np.zeros((len(sets),) * 2, np.int64)
        forest = _forest(100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared))
        a, b = np.array(forest, np.int64).reshape(-1, 2).T
        return pa.table({"a_doc": docs[a], "a_text": texts[a], "b_doc": docs[b], "b_text": texts[b]})

    return run


def _pivot_links(percent: int):
    """Links between a block's pivot and the others."""
    def run(block: pa.Table) -> pa.Table:
        docs, texts = block["doc_id"].to_numpy(), block["text_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
        at = int(np.flatnonzero(block["is_pivot"].to_numpy())[0])
        shared = np.array([len(np.intersect1d(sets[at], s, assume_unique=True)) for s in sets])
        sizes = np.array([len(s) for s in sets])
        b = np.flatnonzero(100 * shared >= percent * (sizes + sizes[at] - shared))
        b = b[b != at]
        return pa.table({"a_doc": np.full(len(b), docs[at]), "a_text": np.full(len(b), texts[at]), "b_doc": docs[b], "b_text": texts[b]})

    return run


def _document(doc_id: str = "doc_id", text_id: str = "text_id") -> Column:
    """What tells documents apart: the id, and a hash of the text for different texts with one id."""
    return F.struct(F.col(doc_id).alias("doc_id"), F.col(text_id).alias("text_id"))


_LINK = "a_doc long, a_text long, b_doc long, b_text long"


def _as_links(found: DataFrame) -> DataFrame:
    return found.select(_document("a_doc", "a_text").alias("a"), _document("b_doc", "b_text").alias("b"))


def _blocks(n: str, size: str, s: NearDuplicateSettings) -> Column:
    """How many blocks hold ``n`` sets of ``size`` shingles in all."""
    return F.ceil(F.greatest(F.col(n) / s.block_rows, F.col(size) / s.block_shingles, F.lit(1))).cast("int")


def _links_to_pivots(met: DataFrame, sets: DataFrame, s: NearDuplicateSettings) -> DataFrame:
    """Compare the smallest member of each bucket with the others, once where buckets share both."""
    stars = met.where("node <> pivot").select("pivot", "node", "n_shingles").distinct()
    sizes = stars.groupBy("pivot").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size")).withColumn("blocks", _blocks("n", "size", s))
    dealt = (stars.join(sizes, "pivot").select("pivot", F.expr("pmod(xxhash64(node), blocks)").alias("block"), "node", F.lit(False).alias("is_pivot"))
             .unionByName(sizes.select("pivot", F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("block"),
                                       F.col("pivot").alias("node"), F.lit(True).alias("is_pivot"))))
    return _as_links(dealt.join(sets, "node").select("pivot", "block", "node.*", "shingles", "is_pivot").groupBy("pivot", "block")
                     .applyInArrow(_pivot_links(s.percent), _LINK))


def _remaining_links(met: DataFrame, groups: DataFrame, sets: DataFrame, s: NearDuplicateSettings) -> DataFrame:
    """Compare what meets in a bucket and isn't connected yet.

    The members of a bucket's largest component (``main``) needn't meet each other. Of
    its other members, each block meets every block of either kind.
    """
    found = met.select("bucket", "node", "n_shingles").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = found.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    mixed = (parts.groupBy("bucket").agg(F.max(F.struct("n", "size", "root")).alias("main"), F.count("*").alias("parts"),
                                         F.sum("n").alias("n"), F.sum("size").alias("size")).where("parts > 1")
             .select("bucket", F.col("main.root").alias("main"), F.col("main.n").alias("main_n"), F.col("main.size").alias("main_size"),
                     (F.col("n") - F.col("main.n")).alias("n"), (F.col("size") - F.col("main.size")).alias("size"))
             .select("bucket", "main", _blocks("main_n", "main_size", s).alias("main_blocks"), _blocks("n", "size", s).alias("blocks")))
    dealt = (found.join(mixed, "bucket").withColumn("is_main", F.col("root") == F.col("main"))
             .withColumn("own", F.expr("cast(pmod(xxhash64(node), if(is_main, main_blocks, blocks)) as int)")))
    # Pairs (i, j): i counts the blocks outside the main component; j those, from 0, and main ones, from -1 down.
    pairs = F.expr("""
        case when is_main then transform(sequence(0, blocks - 1), i -> struct(i as i, -1 - own as j))
             when blocks = 1 then transform(sequence(1, main_blocks), j -> struct(own as i, -j as j))
             else concat(transform(sequence(1, main_blocks), j -> struct(own as i, -j as j)),
                         transform(sequence(0, blocks - 1), j -> struct(least(own, j) as i, greatest(own, j) as j))) end""")
    return _as_links(dealt.select("bucket", "node", F.explode(pairs).alias("pair")).join(sets, "node")
                     .select("bucket", "pair", "node.*", "shingles").groupBy("bucket", "pair")
                     .applyInArrow(_block_links(s.percent), _LINK))


def _grouped(docs: DataFrame, s: NearDuplicateSettings) -> DataFrame:
    """The columns of ``near_duplicate_groups`` and ``text_id``, the ``xxhash64`` of the text."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    run, schema = _signed_sets(s.width, s.slots, s.bands)
    signed = staged(docs.mapInArrow(run, schema), "signed-sets")

    classes = staged(signed.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min(_document()).alias("first"), F.first("n_shingles").alias("n_shingles"),
        F.first("band_keys").alias("band_keys")).select("set_id", "first.*", "n_shingles", "band_keys"), "classes")
    members = classes.select(_document().alias("node"), "n_shingles", F.explode("band_keys").alias("bucket"))
    buckets = (members.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"),
                    F.expr("bit_xor(xxhash64(node))").alias("who"), F.min("node").alias("pivot"))
               .where("n > 1")
               .groupBy("n", "size", "who", "pivot").agg(F.min("bucket").alias("bucket")))
    met = staged(members.join(buckets.select("bucket", "pivot"), "bucket"), "buckets")

    run, schema = _full_sets(s.width, docs.sparkSession.sparkContext.broadcast(_text_bitmap(met.select("node.text_id"))))
    sets = staged(docs.mapInArrow(run, schema).join(met.select("node.*").distinct(), ["doc_id", "text_id"], "left_semi")
                  .dropDuplicates(["doc_id", "text_id"]).select(_document().alias("node"), "shingles"), "full-sets")
    links = _links_to_pivots(met, sets, s)
    groups = connected_components(links)
    links = groups.select(F.col("root").alias("a"), F.col("node").alias("b")).unionByName(_remaining_links(met, groups, sets, s))
    groups = connected_components(links)

    component = (classes.select("set_id", _document().alias("node")).join(groups, "node", "left")
                 .select("set_id", F.coalesce("root", "node").alias("first")))
    return (signed.join(component, "set_id", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("first.doc_id", "doc_id")))
            .select("doc_id", "text_id", "n_shingles", "component_id",
                    (F.col("doc_id").isNull() | F.coalesce(_document() == F.col("first"), F.lit(True))).alias("kept")))


def near_duplicate_groups(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, n_shingles, component_id, kept)``, one row per input row.

    ``component_id`` is the smallest ``doc_id`` the document is linked to,
    directly or through others, itself included; ``kept`` marks that document.
    Null, empty and blank texts are linked with nothing. Rows that repeat a
    ``doc_id`` and its text count as one document, different texts with one
    ``doc_id`` as several. A row without a ``doc_id`` is linked with nothing, has
    no ``component_id`` and is kept. Other columns are ignored.
    """
    return _grouped(docs, settings).drop("text_id")


def drop_near_duplicates(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    Of rows that repeat a kept ``doc_id`` and its text one stays. Rows without a ``doc_id`` stay.
    """
    text_id = f"{free_prefix(docs)}text_id"
    document = ["doc_id", text_id]
    gone = _grouped(docs, settings).where("not kept").select("doc_id", F.col("text_id").alias(text_id)).distinct()
    left = docs.withColumn(text_id, F.xxhash64("text")).join(gone, document, "left_anti")
    return (left.where("doc_id is not null").dropDuplicates(document).unionByName(left.where("doc_id is null"))
            .drop(text_id))
