"""Sharding by fixed virtual slots, with the map from slots to shards kept apart from the data.

Every record is hashed by its id into one of SLOTS virtual slots, for good. Bytes are added up
per slot, and a small table says which shard holds each slot. Its first version deals the slots
out by size, the largest first, each to the lightest shard. Rebalancing edits it: only slots
that must leave an overfull or closed shard move. Versions are kept side by side, so a reader
can stay with the one it began with.

The slot table has SLOTS rows whatever the data; it is all that reaches the driver or is
broadcast. Null ids share a slot; a null text has no bytes. Equal rows are dealt out like any
others, and other columns are kept unless a new one has their name.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickseg.sources import versions

SLOTS = 8192


class Slot(NamedTuple):
    bytes: int
    records: int


def record_size(text: str = "text") -> Column:
    """Bytes of a record: its text in UTF-8 and eight for the id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def virtual_slot(key: str = "doc_id") -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def measure_slots(docs: DataFrame) -> list[Slot]:
    """Bytes and records of each of the SLOTS virtual slots."""
    rows = (docs.select(virtual_slot().alias("slot"), record_size().alias("size")).groupBy("slot")
            .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records")).collect())
    out = [Slot(0, 0)] * SLOTS
    for row in rows:
        out[row["slot"]] = Slot(row["bytes"], row["records"])
    return out


def place_slots(slots: list[Slot], shards: int, current: list[int] | None = None, slack: float = 0.001) -> list[int]:
    """The shard of every slot, balanced by bytes.

    With a `current` map a slot stays in its shard for as long as that exists and holds at
    most an equal part of the bytes and `slack` more; the rest go to the lightest shards.
    """
    fair = sum(s.bytes for s in slots) / shards * (1 + slack)
    load, placed = [0] * shards, [-1] * len(slots)
    by_size = sorted(range(len(slots)), key=lambda i: (-slots[i].bytes, i))
    for i in by_size if current else []:
        shard = current[i]
        if shard < shards and load[shard] + slots[i].bytes <= fair:
            placed[i] = shard
            load[shard] += slots[i].bytes
    lightest = [(bytes_, shard) for shard, bytes_ in enumerate(load)]
    heapq.heapify(lightest)
    for i in by_size:
        if placed[i] < 0:
            bytes_, placed[i] = lightest[0]
            heapq.heapreplace(lightest, (bytes_ + slots[i].bytes, placed[i]))
    return placed


def save_map(spark: SparkSession, slots: list[Slot], placed: list[int], path: str) -> str:
    """Publishes a new version of the slot map at `path` and returns its folder.

    Besides each slot's shard it holds `first`: the records that the shard has in earlier slots.
    """
    seen: dict[int, int] = {}
    first = []
    for slot, shard in zip(slots, placed):
        first.append(seen.get(shard, 0))
        seen[shard] = first[-1] + slot.records
    column = lambda values: F.split(F.lit(",".join(map(str, values))), ",")[F.col("id").cast("int")]
    table = spark.range(0, len(slots), 1, 1).select(
        F.col("id").cast("int").alias("virtual_slot"), column(placed).cast("int").alias("shard"),
        column(first).cast("long").alias("first"))
    return versions.publish(table, path)


def load_map(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int, first long").parquet(version)


def assign(docs: DataFrame, slot_map: DataFrame) -> DataFrame:
    """`docs` with virtual_slot, shard, and slot: the record's place in its shard, counted from 0.

    `slot_map` must have been measured on the same records, or places will have gaps.
    """
    within = Window.partitionBy("virtual_slot").orderBy("doc_id")
    placed = docs.withColumn("virtual_slot", virtual_slot()).withColumn("place", F.row_number().over(within) - 1)
    return (placed.join(F.broadcast(slot_map), "virtual_slot")
            .withColumn("slot", F.col("first") + F.col("place")).drop("first", "place"))
