"""A prefix trie over whole conversations.

Every distinct sequence of first turns is a node. Training or serving that shares the work on
common beginnings saves each node's tokens for all conversations but one that pass through it.

Equal conversations are first put together into one sequence with a weight and a list of the
conversations that end there. Sequences that no other one continues are the leaves. Only distinct
sequences are then cut into their prefixes, and each node adds up their weights. A node is named by
its depth and a 128-bit sum over its turns, so no task needs a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.shared import attach, running, stored

#: Turns that are summed up at a time, and ids in one piece of an end list.
PART, PIECE = 50_000, 1000
#: The node without turns.
ROOT = "0-0-0"


def node_name(depth: Column | str, a: Column | str, b: Column | str) -> Column:
    return F.concat_ws("-", depth, F.hex(a), F.hex(b))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, rank, a, b, size``: each turn's place from 1, two hashes and UTF-8 bytes."""
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    sorted_turns = (conversations.select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
                    .where("conv_id IS NOT NULL").repartitionByRange(*order).sortWithinPartitions(*order))
    turns = stored(sorted_turns.select(
        "conv_id", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
        F.octet_length("text").cast("long").alias("size"), F.lit(1).cast("long").alias("rank"),
        F.monotonically_increasing_id().alias("place")))
    # The upper bits of a place are its partition's number.
    return running(turns.withColumn("part", F.shiftright("place", 33)), "conv_id", "part", "place", ["rank"], []
                   ).select("conv_id", "rank", "a", "b", "size")


def grafted(turns: DataFrame, base: Column, shared: Column, most: int) -> tuple[DataFrame, DataFrame]:
    """Conversations that begin with another one's turns.

    The first ``shared`` turns of conversation ``base``, or all that it has, take the place of the
    first ``shared`` ones of each conversation; both are expressions over ``conv_id``, and ``shared``
    is at most ``most``. Returns the turns, with their new ``depth``, and all ``conv_id``.
    """
    lengths = stored(turns.groupBy("conv_id").agg(F.max("rank").alias("length")))
    places = {"base": base, "shared": shared}
    begin = turns.where(F.col("rank") <= most).select(
        F.col("conv_id").alias("base"), F.col("rank").alias("depth"), "a", "b", "size")
    taken = (lengths.select("conv_id").withColumns(places).where("base != conv_id")
             .join(begin, "base").where("depth <= shared").select("conv_id", "depth", "a", "b", "size"))
    own = turns.withColumns(places).where("base = conv_id OR rank > shared")
    base_lengths = lengths.select(F.col("conv_id").alias("base"), "length")
    moved = F.when(F.col("base") == F.col("conv_id"), 0).otherwise(
        F.least("shared", F.coalesce("length", F.lit(0))) - F.col("shared"))
    kept = attach(own, base_lengths, "base").select(
        "conv_id", (F.col("rank") + moved).alias("depth"), "a", "b", "size")
    return kept.unionByName(taken), lengths.select("conv_id")


def end_lists(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the hash of the ascending, comma-joined ``conv_id`` of each node.

    A node's ids can be very many, so they are sorted and joined in pieces by many tasks. Only the
    hashing itself runs through a node's pieces in order, and it holds one at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for node, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), lambda r: r[0]):
                ids = [r[1] for r in rows]
                pieces += [(node, ids[i], ",".join(map(str, ids[i:i + PIECE]))) for i in range(0, len(ids), PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*pieces)] if pieces else [
                pa.array([], t) for t in (pa.string(), pa.int64(), pa.string())], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(b.column(0).to_pylist(), b.column(2).to_pylist()))
        done = []
        for node, pieces in groupby(rows, lambda r: r[0]):
            sha = hashlib.sha256(next(pieces)[1].encode())
            for _, ids in pieces:
                sha.update(b"," + ids.encode())
            done.append((node, sha.hexdigest()))
            if len(done) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["node", "ends_sha256"])
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["node", "ends_sha256"])

    return (ends.select("node", "conv_id").repartitionByRange("node", "conv_id")
            .sortWithinPartitions("node", "conv_id").mapInArrow(join, "node string, first long, ids string")
            .repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(digest, "node string, ends_sha256 string"))


def build(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of all ``conversations`` (one row per ``conv_id``) with their ``turns``
    (``conv_id, depth, a, b, size``, depths from 1 without gaps).

    Returns one row per node: ``conv_id`` (the smallest that begins with it), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` and
    ``ends_sha256``, as :func:`prefix_trie` describes them.
    """
    depth = F.col("depth")
    turns = stored(turns.withColumns({"a": F.xxhash64("depth", "a"), "b": F.xxhash64("depth", "b", F.lit(2))}))
    zero = F.lit(0).cast("long")
    whole = turns.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.bit_xor("a").alias("a"),
                                         F.bit_xor("b").alias("b"), F.sum("size").alias("total"))
    ends = stored(conversations.join(whole, "conv_id", "left").fillna(0, ["depth", "a", "b", "total"])
                  .select("conv_id", node_name("depth", "a", "b").alias("node"), "total"))
    sequences = stored(ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"),
                                                F.first("total").alias("total")))
    own = attach(turns, sequences.select("conv_id"), "conv_id", "inner").select(
        "conv_id", "depth", "a", "b", "size", F.col("a").alias("last_a"), F.col("b").alias("last_b"),
        F.col("size").alias("through"), F.floor(depth / PART).alias("part"))
    prefixes = stored(running(own, "conv_id", "part", "depth", ["through"], ["a", "b"]).select(
        "conv_id", "depth", "size", node_name("depth", "a", "b").alias("node"),
        node_name(depth - 1, F.col("a").bitwiseXOR(F.col("last_a")), F.col("b").bitwiseXOR(F.col("last_b"))).alias("parent"),
        (F.col("through") - F.col("size")).alias("before"))
        .unionByName(sequences.select("conv_id", zero.alias("depth"), zero.alias("size"), F.lit(ROOT).alias("node"),
                                      F.lit(None).cast("string").alias("parent"), zero.alias("before"))))
    leaves = sequences.join(prefixes.select(F.col("parent").alias("node")).distinct(), "node", "left_anti")
    weights = stored(sequences.join(leaves.select("node", F.lit(True).alias("leaf")), "node", "left")
                     .select("conv_id", "weight", "total", F.coalesce("leaf", F.lit(False)).alias("leaf")))
    prefixes = stored(attach(prefixes, weights, "conv_id").withColumn("rest", F.col("total") - F.col("before")))
    nodes = stored(prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("size").alias("size"), F.sum("weight").alias("n_convs"), F.count_if("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("rest")).alias("all_tokens"),
        F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("owner")))
    # What is stored once below a node: each node there counts for the smallest leaf below itself.
    # Such nodes are always the last ones of their leaf's sequence.
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.sum("size").alias("owned"))
    once = (attach(prefixes.where("leaf"), owned, "conv_id", "inner").groupBy("node")
            .agg(F.sum(F.least("rest", "owned")).alias("stored_tokens")))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    parents = (nodes.select("node", "conv_id").join(children.select("node"), "node")
               .select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    return (attach(nodes, parents, "parent").join(once, "node").join(children, "node", "left")
            .join(end_lists(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
                    (F.col("all_tokens") - F.col("stored_tokens")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def prefix_trie(conversations: DataFrame, base: Column | None = None, shared: Column | None = None,
                most: int = 0) -> DataFrame:
    """The prefix trie of a table with ``conv_id``, ``turn``, ``role`` and ``text``.

    One row per node, a distinct sequence of first turns (role and text), from the root without
    turns on: ``conv_id`` (the smallest conversation that begins with it), ``depth``,
    ``parent_conv_id`` (NULL for the root), ``n_convs`` (conversations that begin with it),
    ``n_children``, ``n_leaves`` (childless nodes at or below it), ``saved_tokens`` (summed at and
    below it: the UTF-8 bytes of a node's last text for each of its conversations but one) and
    ``ends_sha256`` (SHA-256 of the ascending, comma-joined ids of conversations that end there).

    ``base``, ``shared`` and ``most`` let conversations begin with turns of others, see
    :func:`grafted`. Turns are ordered by ``turn``, NULL first, then by role and text; a repeated
    row is a turn of its own. NULL roles and texts are empty ones. Rows without a ``conv_id`` are
    left out. An empty table gives no node at all. Other columns don't matter.
    """
    turns = stored(numbered_turns(conversations))
    if base is None:
        return build(turns.withColumnRenamed("rank", "depth"), turns.select("conv_id").distinct())
    return build(*grafted(turns, base, shared, most))
