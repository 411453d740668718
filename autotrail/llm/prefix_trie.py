"""The trie of turns that conversations share from their start, with totals of its subtrees.

1. A prefix of a conversation is known by the combined hash of its turns, each
   hashed together with its place. Equal prefixes are one node. A node's name is its
   smallest conversation and its depth.
2. An Euler tour of the trie enters every node and leaves it again: two arcs a
   node, each pointing to the next. Nodes that follow each other mostly belong to
   neighbouring conversations, so tasks first walk the arcs within a block of
   names and keep one link for each stretch (a block is bounded, whatever the data).
3. Pointer jumping ranks these links: each round doubles how far a link reaches.
4. Sums over the tour up to an arc then give every subtree as a difference of two.

No step gathers the children of a node or the members of a group in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autotrail.llm.tables import staged
from autotrail.session import ship_package

# Siblings are ordered, and arcs walked, in blocks of so many conversation ids (and depths) at most.
_SIBLING_BITS = 8
_BLOCK_BITS = 9


def _prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, prefix, parent, size)``: one row per turn, for the prefix that it ends.

    ``size`` is the turn's text in UTF-8 bytes. Texts stay behind after this step.
    """
    turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = (turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
                .select("conv_id", F.octet_length("text").cast("long").alias("size"), F.row_number().over(turn).alias("depth"),
                        F.xxhash64("role", "text").alias("h1"), F.xxhash64("text", "role", F.lit(1)).alias("h2")))
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = [F.xxhash64("depth", "h1", "h2"), F.xxhash64("h2", "h1", "depth")]
    hashed = numbered.select("conv_id", "depth", "size", own[0].alias("h1"), own[1].alias("h2"))
    hashed = hashed.select("*", *[F.expr(f"bit_xor({h})").over(upto).alias(f"p{h}") for h in ("h1", "h2")])
    return hashed.select("conv_id", F.col("depth").cast("long").alias("depth"), "size",
                         F.struct("ph1", "ph2").alias("prefix"),
                         F.struct(F.col("ph1").bitwiseXOR(F.col("h1")).alias("ph1"),
                                  F.col("ph2").bitwiseXOR(F.col("h2")).alias("ph2")).alias("parent"))


def _name(conv_id: Column, depth: Column) -> Column:
    return F.struct(conv_id.alias("conv_id"), depth.alias("depth"))


def _with_relatives(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, the next sibling, the first child and ``n_children``.

    Children of one node are worked on in blocks of ids; only one row per block
    meets its parent.
    """
    nodes = nodes.withColumn("block", F.shiftright("conv_id", _SIBLING_BITS))
    families = (nodes.where("depth > 0").groupBy("parent", "block")
                .agg(F.min("conv_id").alias("eldest"), F.count("*").alias("n")))
    children = families.groupBy("parent").agg(F.min("eldest").alias("child"), F.sum("n").alias("n_children"))
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    after = F.lead("eldest").over(Window.partitionBy("parent").orderBy("block"))
    families = families.withColumn("next_block", after).join(parents, "parent").drop("eldest", "n")
    sibling = F.lead("conv_id").over(Window.partitionBy("parent", "block").orderBy("conv_id"))
    return (nodes.join(families, ["parent", "block"], "left")
            .withColumn("sibling", F.when(F.col("depth") > 0, F.coalesce(sibling, "next_block")))
            .join(children.withColumnRenamed("parent", "prefix"), "prefix", "left")
            .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
            .drop("prefix", "parent", "block", "next_block"))


_TOTALS = ("arcs", "leaves", "saved")
_ARC = pa.struct([("conv_id", pa.int64()), ("depth", pa.int64()), ("leave", pa.bool_())])
_ARC_SQL = "struct<conv_id:long,depth:long,leave:boolean>"
_SUMS_SQL = ", ".join(f"{name} long" for name in _TOTALS)


def _walk(block: pa.Table) -> pa.Table:
    """Follow the arcs that stay within a block.

    Per node and way (entering, leaving): the first arc ``head`` of its stretch, the
    arc ``next`` after the stretch, and the sums from this arc to the stretch's end.
    """
    column = {name: block[name].to_numpy(zero_copy_only=False) for name in ("conv_id", "depth", "n_convs", "size")}
    conv, depth, n = column["conv_id"], column["depth"], len(block)
    relative = {name: block[name].fill_null(-1).to_numpy() for name in ("child", "sibling", "parent_conv_id")}
    known = {name: block[name].is_valid().to_numpy(zero_copy_only=False) for name in relative}
    # Arc i enters node i, arc n + i leaves it.
    inward = np.where(known["child"], relative["child"], conv), depth + known["child"], ~known["child"]
    up = ~known["sibling"]
    outward = np.where(up, relative["parent_conv_id"], relative["sibling"]), depth - up, up
    to_conv, to_depth, to_leave = (np.concatenate(pair) for pair in zip(inward, outward))
    last = np.concatenate((np.zeros(n, bool), up & ~known["parent_conv_id"]))
    place = {key: i for i, key in enumerate(zip(conv.tolist(), depth.tolist()))}
    to = np.array([place.get(key, -1) for key in zip(to_conv.tolist(), to_depth.tolist())], np.int64)
    to = np.where((to < 0) | last, -1, to + n * to_leave)
    sums = np.zeros((3, 2 * n), np.int64)
    sums[0] = 1
    sums[1, :n] = ~known["child"]
    sums[2, :n] = (column["n_convs"] - 1) * column["size"]

    led = np.zeros(2 * n, bool)
    led[to[to >= 0]] = True
    heads = np.flatnonzero(~led)
    head, end = np.empty(2 * n, np.int64), np.empty(2 * n, np.int64)
    following = to.tolist()
    for first in heads.tolist():
        path, at = [], first
        while at >= 0:
            path.append(at)
            at = following[at]
        path = np.array(path)
        head[path], end[path] = first, path[-1]
        sums[:, path] = np.cumsum(sums[:, path[::-1]], axis=1)[:, ::-1]

    def arcs(conv_ids, depths, leave, valid=None):
        mask = None if valid is None else pa.array(~valid)
        return pa.StructArray.from_arrays([pa.array(conv_ids), pa.array(depths), pa.array(leave)], fields=list(_ARC), mask=mask)

    return pa.table({"conv_id": np.tile(conv, 2), "depth": np.tile(depth, 2), "leave": np.arange(2 * n) >= n,
                     "head": arcs(conv[head % n], depth[head % n], head >= n),
                     "next": arcs(to_conv[end], to_depth[end], to_leave[end].astype(bool), ~last[end]),
                     **dict(zip(_TOTALS, sums))})


def _jumped(links: DataFrame) -> DataFrame:
    """``links(head, next, sums)`` with the sums taken to the tour's end, by pointer jumping."""
    while True:
        links = staged(links, "tour-links")
        if links.where("next is not null").isEmpty():
            return links.drop("next")
        ahead = links.select(F.col("head").alias("next"), F.col("next").alias("after"), *[F.col(c).alias(f"more_{c}") for c in _TOTALS])
        links = (links.join(ahead, "next", "left")
                 .select("head", F.col("after").alias("next"),
                         *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in _TOTALS]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns(conv_id, turn, role, text)``, and where each conversation ends.

    Turns are taken in the order of ``turn`` (null first), then role and text; a null
    role or text counts as empty. ``conversations(conv_id)`` adds conversations that may
    have no turns. Rows without a ``conv_id`` are left out; other columns are ignored.

    Nodes: ``conv_id`` (smallest member) and ``depth`` name a node; the root has depth
    0. ``parent_conv_id``; ``n_convs``, the conversations that start with the node's
    turns; ``n_children``; ``n_leaves``, childless nodes in its subtree;
    ``saved_tokens``, the text bytes that needn't be processed again if every node of
    its subtree is processed once; ``entered_at``, its place in a depth-first tour,
    which keeps conversations with common turns together. Without any conversation
    there are no nodes.

    Ends: ``(conv_id, depth, member)``, the node where each conversation ends.
    """
    ship_package(turns.sparkSession)
    turns = turns.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
    prefixes = staged(_prefixes(turns), "prefixes")
    everyone = prefixes.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    root = F.struct(F.lit(0).cast("long").alias("ph1"), F.lit(0).cast("long").alias("ph2"))
    members = everyone.distinct()
    nodes = (prefixes.groupBy("prefix", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                                     F.min("parent").alias("parent"), F.min("size").alias("size"))
             .unionByName(members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
                          .withColumns({"prefix": root, "parent": F.lit(None).cast("struct<ph1:long,ph2:long>"),
                                        "depth": F.lit(0).cast("long"), "size": F.lit(0).cast("long")})))
    nodes = staged(nodes, "trie-nodes")
    related = staged(_with_relatives(nodes), "trie-relatives")

    arcs = staged(related.groupBy(F.shiftright("conv_id", _BLOCK_BITS), F.shiftright("depth", _BLOCK_BITS))
                  .applyInArrow(_walk, f"conv_id long, depth long, leave boolean, head {_ARC_SQL}, next {_ARC_SQL}, {_SUMS_SQL}"), "tour-arcs")
    first = F.struct("conv_id", "depth", "leave") == F.col("head")
    stretches = _jumped(arcs.where(first).select("head", "next", *_TOTALS))
    beyond = arcs.where(first).select("head", *[F.col(c).alias(f"own_{c}") for c in _TOTALS]).join(stretches, "head")
    beyond = beyond.select("head", *[(F.col(c) - F.col(f"own_{c}")).alias(f"beyond_{c}") for c in _TOTALS])
    to_end = arcs.join(beyond, "head").select(
        "conv_id", "depth", "leave", *[(F.col(c) + F.col(f"beyond_{c}")).alias(c) for c in _TOTALS])

    def way(leave: bool) -> list[Column]:
        return [F.sum(F.when(F.col("leave") == leave, F.col(c))).alias(f"{c}_{int(leave)}") for c in _TOTALS]

    passed = to_end.groupBy("conv_id", "depth").agg(*way(False), *way(True))
    n_arcs = 2 * nodes.count()
    result = (related.join(passed, ["conv_id", "depth"])
              .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                      (F.col("leaves_0") - F.col("leaves_1")).alias("n_leaves"),
                      (F.col("saved_0") - F.col("saved_1")).alias("saved_tokens"),
                      (n_arcs - F.col("arcs_0")).alias("entered_at")))

    last = prefixes.groupBy(F.col("conv_id").alias("member")).agg(F.max_by("prefix", "depth").alias("prefix"))
    ends = (members.withColumnRenamed("conv_id", "member").join(last, "member", "left")
            .withColumn("prefix", F.coalesce("prefix", root))
            .join(nodes.select("prefix", "conv_id", "depth"), "prefix").select("conv_id", "depth", "member"))
    return result, ends
