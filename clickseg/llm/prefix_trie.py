"""The trie of conversations that begin alike, to store or compute shared beginnings once.

A node of depth d is a distinct sequence of d first turns (role and text); its members are the
conversations that begin with it. The root has no turn and every conversation as a member.

Method. Every turn is hashed once, to 128 bits; texts are not shuffled. Turns are cut into blocks of
BLOCK, so that a conversation is a few block rows, each holding the running digests of its turns.

1. Conversations are grouped by successive blocks, a block standing for all turns before it as well.
2. Where a group goes on with one block only, the block's turns are nodes with the same members.
   Only where siblings diverge, their different blocks (not their conversations) are split into
   turns and grouped turn by turn.
3. A node belongs to its smallest member, its owner. A conversation owns the nodes from the turn at
   which it leaves an earlier one's path down to its end. So every sum over a subtree is a sum over
   the owners below it, and each owner adds to the few shared nodes above its own: no walk down the
   tree, whatever its depth.

Groups of any size are added up before the shuffle; turns are numbered by a window that spills, and
the ids of conversations that end at a node are hashed in order as a stream.

Rows: null roles and texts are empty ones; turns are ordered by `turn`, nulls first, and equal
numbers by their digests; repeated rows are repeated turns. `conversations` may name ids that have no turn.
Rows without an id are left out. An empty table has no node. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickseg.session import ensure_checkpoint_dir

BLOCK = 4
# Ids that share all but this many low bits are listed together, so a list has at most 2**LISTED ids.
LISTED = 12
KEY = ["depth", "a", "b"]
WORD = "[^ \\t-\\r]+"


def _digests(*values: Column) -> dict[str, Column]:
    """Two independent 64-bit hashes of the values."""
    return {"a": F.xxhash64(F.lit(1), *values), "b": F.xxhash64(F.lit(2), *values)}


def turn_blocks(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per conversation and `block` turns.

    `turns` holds for each of them its depth, the digest (a, b) of all turns up to it, its words and all
    words up to it; `before` is the last turn of the block before, `ends` says whether it is the last block,
    and `total` is the number of words of the whole conversation.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"), *[c.alias(n) for n, c in _digests(*said).items()])
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    entry = F.struct(*KEY, "words", "upto")
    return (rows.withColumn("depth", F.row_number().over(order).cast("long"))
            .withColumns({n: F.xxhash64("depth", n, "a", "b") for n in "ab"})
            .withColumns({**{n: F.bit_xor(n).over(so_far) for n in "ab"}, "upto": F.sum("words").over(so_far)})
            .withColumn("entry", entry)
            .withColumn("previous", F.lag("entry").over(order)).withColumn("ends", F.lead("entry").over(order).isNull())
            .withColumn("total", F.sum("words").over(Window.partitionBy("conv_id")))
            .groupBy("conv_id", F.floor((F.col("depth") - 1) / block).alias("block"))
            .agg(F.sort_array(F.collect_list("entry")).alias("turns"), F.min_by("previous", "depth").alias("before"),
                 F.max("ends").alias("ends"), F.max("total").alias("total")))


def _split_turns(blocks: DataFrame, *keep: str) -> DataFrame:
    """One row per turn of each block, with the turn before it; only a block's last turn can end a conversation."""
    return (blocks.select(*keep, "before", "turns", F.posexplode("turns").alias("i", "turn"))
            .withColumn("above", F.when(F.col("i") == 0, F.col("before")).otherwise(F.get("turns", F.col("i") - 1)))
            .withColumn("last", F.col("i") == F.size("turns") - 1).drop("before", "turns", "i"))


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """Every node but the root: its key, the key above it, members, the smallest one (`owner`) with its
    number of words, the members' words in all, and how many conversations end here."""
    groups = (blocks.groupBy("block", "before", "turns")
              .agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("owner"), F.min_by("total", "conv_id").alias("owner_words"),
                   F.sum("total").alias("all_words"), F.sum(F.col("ends").cast("long")).alias("ended")))
    # the first blocks all follow the root, where siblings diverge; later ones are looked up
    siblings = groups.where("block > 0").groupBy("before").agg(F.count(F.lit(1)).alias("siblings"))
    later = groups.where("block > 0").join(siblings, "before")
    measures = ["members", "owner", "owner_words", "all_words", "ended"]
    alone = _split_turns(later.where("siblings = 1"), *measures)
    diverging = _split_turns(groups.where("block = 0").unionByName(later.where("siblings > 1").drop("siblings")), *measures)
    ended = F.when(F.col("last"), F.col("ended")).otherwise(0)
    refined = diverging.groupBy("turn", "above").agg(
        F.sum("members").alias("members"), F.min("owner").alias("owner"), F.min_by("owner_words", "owner").alias("owner_words"),
        F.sum("all_words").alias("all_words"), F.sum(ended).alias("ended"))
    nodes = refined.unionByName(alone.withColumn("ended", ended).drop("last"))
    return nodes.select("turn.*", *[F.coalesce(F.col("above")[k], F.lit(0)).alias(f"above_{k}") for k in KEY], *measures)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the lists of each node, which arrive in order and may span many batches."""
    current, digest, rows = None, None, []
    for batch in batches:
        for *key, listed in zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns))):
            if key != current:
                if current is not None:
                    rows.append((*current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(listed.encode())
            else:
                digest.update(b"," + listed.encode())
        if len(rows) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[*KEY, "ends_sha256"])
            rows = []
    if current is not None:
        rows.append((*current, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[*KEY, "ends_sha256"])


def _endings(ends: DataFrame) -> DataFrame:
    """Per node the digest of the ids, ascending, of the conversations that end there."""
    lists = (ends.groupBy(*KEY, F.shiftright("conv_id", LISTED).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("listed")))
    return (lists.repartition(*KEY).sortWithinPartitions(*KEY, "part").select(*KEY, "listed")
            .mapInArrow(_hash_lists, "depth long, a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per node: conv_id (its smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves (childless
    nodes below it or itself), saved_tokens (words that its subtree need not store again: for each node the
    words of its last turn times all members but one) and ends_sha256 (of the ids that end there, joined by commas)."""
    ensure_checkpoint_dir(turns.sparkSession)
    blocks = turn_blocks(turns, block).checkpoint()
    ids = blocks.where("block = 0").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where(F.col("conv_id").isNotNull())).distinct()
    root_key = [F.lit(0).cast("long").alias(k) for k in KEY]
    lengths = blocks.where("ends").select("conv_id", F.element_at("turns", -1).alias("end"))
    words = ids.join(lengths, "conv_id", "left").select(
        "conv_id", F.coalesce("end.upto", F.lit(0)).alias("total"), *[F.coalesce(F.col("end")[k], F.lit(0)).alias(k) for k in KEY]).checkpoint()
    root = words.agg(
        F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("owner"), F.min_by("total", "conv_id").alias("owner_words"),
        F.sum("total").alias("all_words"), F.count_if(F.col("depth") == 0).alias("ended")).where("members > 0").select(
        *root_key, F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("upto"),
        *[F.lit(None).cast("long").alias(f"above_{k}") for k in KEY], "members", "owner", "owner_words", "all_words", "ended")

    path = Window.partitionBy("owner")
    nodes = trie_nodes(blocks).unionByName(root).withColumns({
        "own_words": F.sum("words").over(path), "own_leaf": F.sum((F.col("ended") == F.col("members")).cast("long")).over(path),
        "top": F.min("depth").over(path), "bottom": F.max("depth").over(path)}).checkpoint()

    # what every owner adds to the nodes above its own, all the way up
    tops = nodes.where("depth = top and depth > 0").select(
        F.col("owner").alias("conv_id"), "top", "own_words", "own_leaf")
    branch = (F.col("depth") == F.col("top") - 1).cast("long").alias("branches")
    shared = (blocks.select("conv_id", "turns").join(tops, "conv_id").where(F.col("turns")[0]["depth"] < F.col("top"))
              .select("top", "own_words", "own_leaf", F.explode("turns").alias("turn")).select("turn.*", "top", "own_words", "own_leaf")
              .where("depth < top").select(*KEY, "own_words", "own_leaf", branch))
    at_root = tops.select(*root_key, "own_words", "own_leaf", (F.col("top") == 1).cast("long").alias("branches"))
    below = shared.unionByName(at_root).groupBy(*KEY).agg(
        F.sum("own_words").alias("words_below"), F.sum("own_leaf").alias("leaves_below"), F.sum("branches").alias("branches"))

    parents = nodes.where("members > 1 and depth > 0").select(*[F.col(k).alias(f"above_{k}") for k in KEY], F.col("owner").alias("parent"))
    leaving = nodes.where("depth = top and depth > 1").join(parents, [f"above_{k}" for k in KEY]).select(*KEY, "parent")
    smallest = words.agg(F.min("conv_id")).first()[0]
    none = F.lit(0).cast("long")
    member_words = F.col("all_words") - F.col("members") * (F.col("upto") - F.col("words"))
    own_path = F.col("owner_words") - F.col("upto") + F.col("words")
    return (nodes.join(below, KEY, "left").join(_endings(words.select(*KEY, "conv_id")), KEY, "left")
            .join(leaving, KEY, "left")
            .select(F.col("owner").alias("conv_id"), "depth",
                    F.when(F.col("depth") > F.col("top"), F.col("owner")).when(F.col("depth") == 1, F.lit(smallest))
                    .otherwise(F.col("parent")).alias("parent_conv_id"),
                    F.col("members").alias("n_convs"),
                    (F.coalesce("branches", none) + (F.col("depth") < F.col("bottom")).cast("long")).alias("n_children"),
                    (F.coalesce("leaves_below", none) + F.col("own_leaf")).alias("n_leaves"),
                    (member_words - own_path - F.coalesce("words_below", none)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
