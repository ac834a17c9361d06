"""Approximate nearest neighbours by largest inner product: NN-descent builds a graph, queries walk it greedily.

Every step is a Spark join or grouping over rows of bounded size; no task holds the whole index.

1. Equal vectors become one node with its smallest ids, so a vector with a million copies is no hot key.
   Nodes carry an 8-bit code. One more component makes all codes equally long, which turns the
   largest inner product into the smallest distance; queries have 0 there.
2. First neighbours: nodes are sorted by the sides of random planes they lie on, a few times over with new
   planes, and every WINDOW rows in a row are compared with each other.
3. NN-descent: each node gathers a sample of its neighbours and of those that have it as one, and introduces
   them to each other; everyone keeps the best LINKS. One round for each doubling of the nodes beyond a window.
4. A query starts from the best of a few entry nodes, and from its own node if the index has one. Each round looks
   at the neighbours of the best nodes not yet looked at, until none of the best BEAM is left.
5. Scores of the best found are computed anew from the vectors themselves, in double precision.

Rows: vectors that are null, all zeros or hold a null or a number that is not finite take no part; shorter
ones count as filled up with zeros. Rows without an id take no part. Repeated ids are separate rows. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickseg.session import ensure_checkpoint_dir

LINKS = 24
WINDOW = 2048
ORDERS = 6
SAMPLE = 20
DEGREE = 32
ENTRIES = 1000
BEAM = 300
STEP = 100

_LINK = "struct<score: double, other: long>"


def usable(vectors: DataFrame, id_col: str) -> DataFrame:
    """(id, embedding) of the rows that take part."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & fine & F.exists("embedding", lambda x: x != 0)).select(
        F.col(id_col).alias("id"), F.col("embedding").cast("array<double>").alias("embedding"))


def _padded(rows: DataFrame, dims: int) -> DataFrame:
    return rows.withColumn("embedding", F.slice(
        F.concat("embedding", F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), F.lit(dims) - F.size("embedding")))), 1, dims))


def _matrix(codes: pa.Array) -> np.ndarray:
    """The 8-bit codes as rows of numbers whose products add up exactly."""
    _, ends, data = codes.cast(pa.large_binary()).buffers()
    ends = np.frombuffer(ends, np.int64)[codes.offset:codes.offset + len(codes) + 1]
    rows = np.frombuffer(data, np.int8)[ends[0]:ends[-1]].reshape(len(codes), -1)
    return rows.astype(np.float32 if rows.shape[1] <= 1000 else np.float64)


def _encoded(rows: DataFrame, longest: float | None, schema: str) -> DataFrame:
    """Adds code and scale to the rows; `longest` is the largest norm of the index, None for queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            rest = np.zeros(len(x)) if longest is None else np.sqrt(np.maximum(longest ** 2 - (x ** 2).sum(axis=1), 0))
            x = np.column_stack((x, rest))
            scale = np.abs(x).max(axis=1) / 127
            code = np.rint(x / scale[:, None]).astype(np.int8)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([r.tobytes() for r in code], pa.binary()), pa.array(scale)],
                                             names=[*batch.schema.names, "code", "scale"])

    return rows.mapInArrow(run, f"{schema}, embedding array<double>, code binary, scale double")


def _best(links: Column | str, n: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(links), asc=False), 1, n)


def _first_links(nodes: DataFrame, dims: int) -> DataFrame:
    """(node, links) from comparing nodes that are near in sorted orders of random plane sides."""
    planes = np.random.default_rng(11).normal(size=(ORDERS, dims + 1, 16)).astype(np.float32)

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("code"))
            for i, plane in enumerate(planes):
                side = ((x @ plane) > 0) @ (1 << np.arange(15, -1, -1))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), i)), pa.array(side), *batch.columns],
                                                 names=["turn", "side", *batch.schema.names])

    def compare(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        ids, x, scale = table.column("node").to_numpy(), _matrix(table.column("code").combine_chunks()), table.column("scale").to_numpy()
        score = (x @ x.T) * (scale[:, None] * scale)
        np.fill_diagonal(score, -np.inf)
        n = min(LINKS, len(ids) - 1)
        top = np.argpartition(-score, n - 1, axis=1)[:, :n] if n else np.zeros((len(ids), 0), np.int64)
        links = pa.StructArray.from_arrays([pa.array(np.take_along_axis(score, top, 1).ravel()), pa.array(ids[top].ravel())], ["score", "other"])
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * n, pa.int32()), links)],
                                          names=["node", "links"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, turn = [], 0, None
        for batch in batches:
            turns = batch.column("turn").to_numpy()
            start = 0
            while start < len(turns):
                if held and (size == WINDOW or turns[start] != turn):
                    yield compare(held)
                    held, size = [], 0
                turn = turns[start]
                end = min(start + WINDOW - size, int(np.searchsorted(turns, turn, "right")))
                held.append(batch.slice(start, end - start))
                size, start = size + end - start, end
        if held:
            yield compare(held)

    order = ["turn", "side", "node"]
    sorted_rows = (nodes.select("node", "code", "scale").mapInArrow(sides, "turn long, side long, node long, code binary, scale double")
                   .repartitionByRange(*order).sortWithinPartitions(*order))
    return (sorted_rows.mapInArrow(windows, f"node long, links array<{_LINK}>")
            .groupBy("node").agg(_best(F.flatten(F.collect_list("links")), LINKS).alias("links")))


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each row's group of nodes, the pairs that are better than the worst link the first one has."""
    for batch in batches:
        group = batch.column("group")
        flat = group.flatten()
        n = np.diff(group.offsets.to_numpy())
        if not len(flat):
            continue
        place = np.full((len(n), SAMPLE), len(flat))
        place[np.arange(SAMPLE) < n[:, None]] = np.arange(len(flat))
        ids, scale, worst = (np.append(flat.field(c).to_numpy(), end) for c, end in (("member", -1), ("scale", 0.0), ("worst", np.inf)))
        x = _matrix(flat.field("code"))
        x = np.concatenate((x, np.zeros((1, x.shape[1]), x.dtype)))
        for part in np.array_split(place, max(1, len(place) // 1000)):
            score = np.matmul(x[part], x[part].transpose(0, 2, 1)) * (scale[part][:, :, None] * scale[part][:, None, :])
            a, b = ids[part][:, :, None], ids[part][:, None, :]
            row, i, j = np.nonzero((score > worst[part][:, :, None]) & (a != b) & (part < len(flat))[:, None, :])
            yield pa.RecordBatch.from_arrays([pa.array(ids[part][row, i]), pa.array(score[row, i, j]), pa.array(ids[part][row, j])],
                                             names=["node", "score", "other"])


def _top_links(links: DataFrame, n: int) -> DataFrame:
    """(node, links): the n best of each node's (score, other), wherever they come from."""
    rank = F.dense_rank().over(Window.partitionBy("node").orderBy(F.desc("score"), F.desc("other")))
    return (links.withColumn("rank", rank).where(F.col("rank") <= n)
            .groupBy("node").agg(F.collect_set(F.struct("score", "other")).alias("links")))


def _pairs(graph: DataFrame) -> DataFrame:
    """(node, score, other) of every link, in both directions."""
    links = graph.select("node", F.explode("links").alias("link")).select("node", "link.score", "link.other")
    return links.unionByName(links.select(F.col("other").alias("node"), "score", F.col("node").alias("other")))


def _descend(graph: DataFrame, turn: int) -> DataFrame:
    draw = F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("node", "other", F.lit(turn))))
    members = graph.select(F.col("node").alias("other"), F.struct(
        F.col("node").alias("member"), "code", "scale",
        F.when(F.size("links") < LINKS, -math.inf).otherwise(F.array_min("links.score")).alias("worst")).alias("member"))
    groups = (_pairs(graph).withColumn("draw", draw).where(F.col("draw") <= SAMPLE).join(members, "other")
              .groupBy("node").agg(F.collect_list("member").alias("group")))
    better = _top_links(groups.select("group").mapInArrow(_introduce, "node long, score double, other long"), LINKS)
    return (graph.join(better.withColumnRenamed("links", "better"), "node", "left")
            .withColumn("links", _best(F.when(F.col("better").isNull(), F.col("links")).otherwise(F.concat("links", "better")), LINKS))
            .drop("better").checkpoint())


def build_graph(vectors: DataFrame, id_col: str = "vec_id", copies: int = 21) -> DataFrame:
    """One row per different vector: its smallest id `node`, embedding, code, scale, the `copies` smallest `ids`, and its links."""
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = usable(vectors, id_col)
    shape = rows.agg(F.max(F.size("embedding")), F.max(F.reduce("embedding", F.lit(0.0), lambda s, x: s + x * x)),
                     F.count(F.lit(1))).first()
    dims = shape[0] or 1
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("id"))
    nodes = (_padded(rows, dims).withColumn("place", first).where(F.col("place") <= copies)
             .groupBy("embedding").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids")))
    nodes = _encoded(nodes.select("node", "ids", "embedding"), math.sqrt(shape[1] or 0.0), "node long, ids array<long>").checkpoint()
    graph = nodes.join(_first_links(nodes, dims), "node", "left").withColumn(
        "links", F.coalesce("links", F.array().cast(f"array<{_LINK}>"))).checkpoint()
    for turn in range(max(0, math.ceil(math.log2(max(1, shape[2]) / WINDOW)))):
        graph = _descend(graph, turn)
    return graph


def _look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores of the neighbours in `near` for the query of each row, as far as they beat the worst of its beam."""
    for batch in batches:
        near = batch.column("near")
        row = np.repeat(np.arange(batch.num_rows), np.diff(near.offsets.to_numpy()))
        if not len(row):
            continue
        flat = near.flatten()
        query, scale = _matrix(batch.column("code")), batch.column("scale").to_numpy()
        score = np.einsum("ij,ij->i", query[row], _matrix(flat.field("code"))) * (scale[row] * flat.field("scale").to_numpy())
        good = score > batch.column("worst").to_numpy()[row]
        yield pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(row[good])), pa.array(score[good]),
                                          flat.field("node").filter(pa.array(good))], names=["query", "score", "other"])


def search(graph: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id") -> DataFrame:
    """The k rows of the index that each query finds nearest, without itself: query_id, rank from 1, vec_id and score.

    Equal scores are ranked by id. `graph` comes from build_graph with more than k copies.
    """
    spark = graph.sparkSession
    dims = len((graph.select("embedding").first() or [[0.0]])[0])
    queries = _padded(usable(queries, id_col), dims).withColumnRenamed("id", "query_id")
    codes = graph.select(F.col("node").alias("other"), F.struct("node", "code", "scale").alias("coded"))
    near = (_top_links(_pairs(graph), DEGREE).select("node", F.explode("links.other").alias("other")).join(codes, "other")
            .groupBy("node").agg(F.collect_list("coded").alias("near")).persist())
    entries = graph.orderBy(F.xxhash64("node")).limit(ENTRIES).select(F.struct("node", "code", "scale").alias("x"))
    entries = spark.createDataFrame([([r[0] for r in entries.collect()],)], "near array<struct<node: long, code: binary, scale: double>>")

    # each different query vector is searched once; its own node, if there is one, comes first
    asked = queries.groupBy("embedding").agg(F.min("query_id").alias("query"))
    asked = _encoded(asked.select("query", "embedding"), None, "query long").checkpoint()
    seeds = (asked.select("query", "code", "scale", F.lit(-math.inf).alias("worst")).join(F.broadcast(entries))
             .mapInArrow(_look, "query long, score double, other long"))
    own = asked.join(graph.select("embedding", F.col("node").alias("other")), "embedding").select(
        "query", F.lit(math.inf).alias("score"), "other")
    state = asked.join(_top_links(seeds.unionByName(own).withColumnRenamed("query", "node"), STEP)
                       .select(F.col("node").alias("query"), "links"), "query").select(
        "query", "code", "scale", F.sort_array("links", asc=False).alias("beam"), F.array().cast("array<long>").alias("seen")).checkpoint()
    while True:
        state = state.withColumn("next", F.slice(F.array_except("beam.other", "seen"), 1, STEP))
        worst = F.when(F.size("beam") < BEAM, -math.inf).otherwise(F.array_min("beam.score")).alias("worst")
        front = state.where(F.size("next") > 0).select("query", "code", "scale", worst, F.explode("next").alias("node"))
        if front.isEmpty():
            break
        found = _top_links(front.join(near, "node").select("query", "code", "scale", "worst", "near")
                           .mapInArrow(_look, "node long, score double, other long"), BEAM)
        state = (state.join(found.withColumnRenamed("node", "query"), "query", "left")
                 .withColumn("beam", _best(F.concat("beam", F.coalesce("links", F.array().cast(f"array<{_LINK}>"))), BEAM))
                 .select("query", "code", "scale", "beam", F.concat("seen", "next").alias("seen")).checkpoint())
    near.unpersist()

    product = F.reduce(F.zip_with("asked", "embedding", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    scored = (state.select("query", F.explode(F.slice("beam.other", 1, 3 * k)).alias("node")).distinct()
              .join(asked.select("query", F.col("embedding").alias("asked")), "query")
              .join(graph.select("node", "embedding", "ids"), "node")
              .select("query", product.alias("score"), F.explode("ids").alias("vec_id")))
    by_score = [F.desc("score"), F.col("vec_id")]
    best = (scored.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*by_score))).where(F.col("place") <= k + 1)
            .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found")))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (queries.join(asked.select("embedding", "query"), "embedding").join(best, "query")
            .select("query_id", F.posexplode(others).alias("rank", "x"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "x.vec_id", "x.score"))
