"""Near-duplicate documents: fast similarity sketches, banding, exact verification.

A document's set is its distinct word shingles (A-Z lower-cased; words are runs of
characters other than ASCII white space); a text with fewer words than a shingle has
its whole word sequence as the only element, and a text without words has an empty set
that is linked with nothing. Documents are linked if their sets' Jaccard similarity
reaches the threshold, and the linked components are the groups.

1. Each set is sketched by rounds of hashed bin placement: in round i every element
   falls into a random bin with a value between i and i + 1, and the smallest value of a
   bin is its coordinate. From the round numbered by the sketch's size on, round by round
   one bin takes all elements, so every coordinate fills.
2. Documents with equal sets become one class, named by its smallest id; only classes go on.
3. Classes that agree in all rows of a band are candidates. At first every member of a
   bucket is compared with one leader, the member that shares most buckets, which settles
   groups of copies in linear work. Only buckets whose members are still in different
   components go on. Small ones compare the members of different components. In larger ones
   two members that are similar to each other, though not both to the leader, must differ
   from it in common elements, so they are matched by those (see `differences`).
4. Candidates are confirmed on the full shingle sets of their whole texts.

With 32 bands of 5 rows a pair at similarity 0.8 is missed with a chance of 3e-6.

Rows that share an id are one document to the grouping; each row gets its own result row.
A null text is an empty one. Extra columns are not read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickseg.llm import textbytes as tb
from clickseg.operators.components import connected_components
from clickseg.session import ensure_checkpoint_dir

BANDS, ROWS = 32, 5
SIZE = BANDS * ROWS
SMALL_BUCKET = 20
COMMON = 50
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_ROUNDS = tb.mix(np.arange(1, 2 * SIZE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BAND_SEEDS = tb.mix(np.arange(1, BANDS + 1, dtype=np.uint64))
_EMPTY = np.iinfo(np.uint64).max


def sketch(elements: np.ndarray) -> np.ndarray:
    """The SIZE coordinates of a non-empty set of 64-bit hashes."""
    out = np.full(SIZE, _EMPTY, np.uint64)
    first = 0
    while (out == _EMPTY).any():
        last = min(2 * SIZE, first + max(1, -(-6 * SIZE // len(elements))))
        numbers = np.arange(first, last, dtype=np.uint64)[:, None]
        placed = tb.mix(elements[None, :] ^ _ROUNDS[first:last, None])
        bins = np.where(numbers < SIZE, placed % np.uint64(SIZE), numbers - np.uint64(SIZE) * (numbers >= SIZE))
        np.minimum.at(out, bins.ravel().astype(np.int64), ((numbers << np.uint64(48)) | (placed >> np.uint64(16))).ravel())
        first = last
    return out


def shingle_rows(block: tb.Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every shingle, sorted by row."""
    data = tb.LOWER[block.data]
    starts, ends = tb.words(block)
    row, hashes = block.row_of(starts), tb.span_hashes(data, starts, ends)
    windows = tb.window_hashes(hashes, size)
    whole = row[:len(windows)] == row[size - 1:] if len(windows) else np.zeros(0, bool)
    count = np.bincount(row, minlength=block.rows)
    short = np.flatnonzero((count > 0) & (count < size))
    first = np.searchsorted(row, short)
    few = [tb.window_hashes(hashes[a:a + n], n)[0] + np.uint64(n) for a, n in zip(first, count[short])]
    rows = np.concatenate((row[:len(windows)][whole], short))
    values = np.concatenate((windows[whole], np.array(few, np.uint64)))
    order = np.argsort(rows, kind="stable")
    return rows[order], values[order]


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit name of the set (two longs), and the band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                rows, values = shingle_rows(block, size)
                bounds = np.searchsorted(rows, np.arange(block.rows + 1))
                n, low, high = (np.zeros(block.rows, np.int64) for _ in range(3))
                keys: list[np.ndarray] = []
                for i in range(block.rows):
                    if bounds[i] == bounds[i + 1]:
                        keys.append(np.zeros(0, np.int64))
                        continue
                    own = np.unique(values[bounds[i]:bounds[i + 1]])
                    n[i] = len(own)
                    low[i], high[i] = (tb.mix(own ^ np.uint64(s)).sum().astype(np.int64) for s in (0x5BD1E995, 0xC2B2AE35))
                    bands = sketch(own).reshape(BANDS, ROWS)
                    key = _BAND_SEEDS.copy()
                    for j in range(ROWS):
                        key = tb.mix(key ^ bands[:, j]) + np.uint64(j)
                    keys.append(key.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array(n), pa.array(low), pa.array(high),
                     pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "low", "high", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, low long, high long, bands array<long>")


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    found = _WORD.findall(text.lower())
    if len(found) < size:
        return {tuple(found)} if found else set()
    return set(zip(*(found[i:] for i in range(size))))


def confirm(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    both = (pairs.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
            .join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
            .select("a", "b", "text_a", "text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, set()
        for batch in batches:
            keep = []
            for text_a, text_b in zip(batch.column(2), batch.column(3)):
                text_a, text_b = text_a.as_py(), text_b.as_py()
                if text_a != last:  # pairs arrive sorted by a, so a leader's set is built once
                    last, left = text_a, shingle_set(text_a, size)
                right = shingle_set(text_b, size)
                common = len(left & right)
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def differences(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """For members (leader, doc_id, root) the elements by which to match them, as arrays `near` and `far`.

    Let x and y differ from the leader l in the sets dx and dy. They are similar enough if
    |dx| + |dy| - 2 |dx & dy| <= r (|x| + |y|), with r = (1 - t) / (1 + t) at threshold t. If x is
    not similar to l, |dx| > r (|x| + |l|), so dx and dy have more than half of dy in common. In
    any fixed order of the elements they then share one among the first few of each: those of
    x are in `far`, which is empty for members similar to the leader, and those of y in `near`.
    Elements in which many members differ from the leader come last, so that few pairs meet.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    both = (members.join(texts, "doc_id").join(texts.toDF("leader", "leader_text"), "leader")
            .select("leader", "doc_id", "root", "text", "leader_text"))
    ratio = (100 - percent) / (100 + percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, base = None, np.zeros(0, np.uint64)
        for batch in batches:
            changes, near, far, excess = [], [], [], []
            for text, leader_text in zip(batch.column(3), batch.column(4)):
                if leader_text != last:
                    last, base = leader_text, _elements(leader_text, size)
                own = _elements(text, size)
                differ = np.setxor1d(own, base, assume_unique=True).astype(np.int64)
                changes.append(differ)
                n, spare = len(differ), ratio * (len(base) - len(own))
                near.append(max(0, n - math.floor((n + spare) / 2 - 1e-9)))
                apart = n - ratio * (len(own) + len(base))
                excess.append(n - ratio * len(own))
                far.append(n - max(1, math.ceil(apart / 2 - 1e-9)) + 1 if apart > 1e-9 else 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(changes, pa.list_(pa.int64())), *(pa.array(x, pa.int32()) for x in (near, far)), pa.array(excess, pa.float64())],
                names=["leader", "doc_id", "root", "differ", "near", "far", "excess"])

    found = both.mapInArrow(run, "leader long, doc_id long, root long, differ array<long>, near int, far int, excess double").checkpoint()
    # the order decides only how many pairs meet, so some of the members are enough to find the common elements
    some = found.where(F.pmod(F.xxhash64("doc_id", "leader"), F.lit(16)) == 0).select("leader", "differ")
    n_members = some.groupBy("leader").agg(F.count(F.lit(1)).alias("n"))
    common = (some.select("leader", F.explode("differ").alias("element")).groupBy("leader", "element").count()
              .join(n_members, "leader").where((F.col("count") > 1) & (COMMON * F.col("count") > F.col("n")))
              .groupBy("leader").agg(F.sort_array(F.collect_list(F.struct("count", "element")))["element"].alias("common")))
    none = F.array().cast("array<long>")
    ordered = F.concat(F.array_except("differ", F.coalesce("common", none)), F.array_intersect(F.coalesce("common", none), "differ"))
    return found.join(common, "leader", "left").select(
        "leader", "doc_id", "root", "excess", F.size("differ").alias("n"),
        F.slice(ordered, 1, F.col("near")).alias("near"), F.slice(ordered, 1, F.col("far")).alias("far"))


def gather(apart: DataFrame) -> DataFrame:
    """Distinct (leader, doc_id, root) of bucket rows, in fewer and larger groups.

    Buckets of one crowd overlap, so its documents would be matched once for each of many
    leaders. A leader that is itself in the bucket of one with more members hands its own over.
    """
    sizes = apart.groupBy("leader").agg(F.count(F.lit(1)).alias("members"))
    heirs = (apart.join(sizes.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi").join(sizes, "leader")
             .groupBy(F.col("doc_id").alias("leader"))
             .agg((-F.max(F.struct("members", -F.col("leader")))["col2"]).alias("heir")))
    return (apart.join(heirs, "leader").where("doc_id <> heir")
            .select(F.col("heir").alias("leader"), "doc_id", "root").distinct())


def match_differences(members: DataFrame) -> DataFrame:
    """Pairs of members that share an element early enough to have all the others that they need in common."""
    x = members.select("leader", "doc_id", "root", "excess", "n", F.posexplode("far").alias("at", "element"))
    y = members.select("leader", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "root", "excess", "n")),
                       F.posexplode("near").alias("other_at", "element"))
    needed = F.col("excess") + F.col("other_excess") - 1e-6
    return x.join(y, ["leader", "element"]).where(
        (F.col("root") != F.col("other_root")) & (2 * (F.col("n") - F.col("at")) >= needed)
        & (2 * (F.col("other_n") - F.col("other_at")) >= needed)).select(*_pairs("doc_id", "other_doc_id"))


def _elements(text: pa.Scalar, size: int) -> np.ndarray:
    block = next(tb.blocks(pa.array([text.as_py().decode()], pa.string()), limit=1 << 62))
    return np.unique(shingle_rows(block, size)[1])


def _pairs(left: str, right: str) -> list:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest id of the group) and kept, for every row of `docs`."""
    ensure_checkpoint_dir(docs.sparkSession)
    drawn = sketches(docs, shingle_words).checkpoint()
    named = drawn.where("n_shingles > 0")
    classes = named.groupBy("low", "high").agg(F.min("doc_id").alias("class_id"))
    members = named.select("doc_id", "low", "high").join(classes, ["low", "high"]).select("doc_id", "class_id").distinct()
    heads = members.where("doc_id = class_id").select("doc_id")
    buckets = named.join(heads, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("key")).distinct()
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = buckets.join(shared, "key").checkpoint()

    weight = buckets.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    leaders = buckets.join(weight, "doc_id").groupBy("key").agg(
        (-F.max(F.struct("weight", -F.col("doc_id")))["col2"]).alias("leader"))
    buckets = buckets.join(leaders, "key").checkpoint()
    nodes = buckets.select(F.col("doc_id").alias("node")).distinct()
    # only documents with a candidate are compared; their texts are fetched once
    texts = docs.join(nodes, F.col("doc_id") == F.col("node"), "left_semi").select("doc_id", "text").checkpoint()
    pairs = buckets.where("doc_id <> leader").select(*_pairs("doc_id", "leader")).distinct()
    links = confirm(pairs, texts, shingle_words, percent).distinct().checkpoint()

    roots = connected_components(nodes, links).withColumnRenamed("node", "doc_id")
    placed = buckets.join(roots, "doc_id")
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = placed.join(mixed.select("key"), "key").select("key", "leader", "doc_id", "root", "n").checkpoint()
    few = apart.where(F.col("n") <= SMALL_BUCKET)
    others = few.select("key", F.col("doc_id").alias("other"), F.col("root").alias("other_root"))
    found = few.join(others, "key").where("root < other_root").select(*_pairs("doc_id", "other"))
    many = differences(gather(apart.where(F.col("n") > SMALL_BUCKET)), texts, shingle_words, percent)
    close = many.where(F.size("far") == 0).select(*_pairs("doc_id", "leader"))  # similar to a leader that they had not met
    found = found.unionByName(close).unionByName(match_differences(many))
    more = confirm(found.distinct().join(pairs, ["a", "b"], "left_anti"), texts, shingle_words, percent)

    roots = connected_components(nodes, links.unionByName(more)).withColumnsRenamed({"node": "class_id"})
    grouped = members.join(roots, "class_id", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("root", "class_id")).alias("component_id"))
    return (drawn.select("doc_id", "n_shingles").join(grouped, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))
