"""Records of CSV files as text, read in blocks however large the files are.

A quoted field may hold line breaks, so a line may be a record, several may be one, and a
block of a file may begin within a field. Three steps settle that:

1. Every block is asked whether it ends within a field, if it began outside one and if it
   began within one. Only lines with an odd number of quotes can change that.
2. From the first block of a file on, these answers tell how each block begins.
3. Every block joins the lines of its records. What a record has in other blocks is put
   together by a grouping of those few pieces.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A line that begins outside of a field in quotes and ends within one.
_OPENS = re.compile(r'(?:(?:"[^"]*(?:""[^"]*)*"(?!")[^,]*|[^",][^,]*)?,)*"[^"]*(?:""[^"]*)*\Z')


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, start, line) in blocks that are cut alike whenever the files are read.

    By default the size of blocks depends on the number of cores at that moment. The setting against
    that holds for these files alone, as they are read in a session of their own.
    """
    own, name = spark.newSession(), f"csv_lines_{uuid.uuid4().hex}"
    own.conf.set("spark.sql.files.minPartitionNum", "48")
    (own.read.text(path, lineSep="\n").select(F.xxhash64("_metadata.file_path").alias("file"),
                                             F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
     .createGlobalTempView(name))
    lines = spark.table(f"global_temp.{name}")
    spark.catalog.dropGlobalTempView(name)
    return lines


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """The parts of a batch that belong to one block, each with (file, start)."""
    file, start = batch.column("file").to_numpy(), batch.column("start").to_numpy()
    edges = np.flatnonzero(np.r_[True, (file[1:] != file[:-1]) | (start[1:] != start[:-1]), True]) if len(file) else []
    for begin, end in zip(edges[:-1], edges[1:]):
        yield (int(file[begin]), int(start[begin])), batch.slice(begin, end - begin)


def _odd(lines: pa.Array) -> pa.Array:
    """Which lines have an odd number of quotes."""
    return pc.equal(pc.bit_wise_and(pc.count_substring(lines, '"'), 1), 1)


def _ends_within(line: str, within: bool) -> bool:
    return bool(_OPENS.match(f'"{line}' if within else line))


def _block_ends(lines: DataFrame) -> dict[int, list[tuple[int, bool]]]:
    """{file: [(start, whether this block ends within a field)]} of files that have such blocks."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[bool, bool]] = {}
        for batch in batches:
            for block, part in _runs(batch):
                outside, within = found.get(block, (False, True))
                text = part.column("line")
                for line in text.filter(_odd(text)).to_pylist():
                    outside, within = _ends_within(line, outside), _ends_within(line, within)
                found[block] = outside, within
        yield pa.RecordBatch.from_pylist(
            [{"file": f, "start": s, "outside": a, "within": b} for (f, s), (a, b) in found.items()],
            pa.schema([("file", pa.int64()), ("start", pa.int64()), ("outside", pa.bool_()), ("within", pa.bool_())]))

    rows = lines.mapInArrow(ends, "file long, start long, outside boolean, within boolean").collect()
    out: dict[int, list[tuple[int, bool]]] = {}
    for r in sorted(rows):
        before = out.setdefault(r["file"], [])
        before.append((r["start"], r["within"] if before and before[-1][1] else r["outside"]))
    return {file: known for file, known in out.items() if any(within for _, within in known)}


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record): each record of the CSV files at `path` as text, without the header line of each file.

    Fields are split by commas, lines end in LF or CRLF, and a quote within quotes is doubled.
    """
    lines = _lines(spark, path)
    known = _block_ends(lines)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, within, headed, whole = None, [], False, False, True

        def out(records: pa.Array | list[str], opens: bool | None = None) -> pa.RecordBatch:
            n = len(records)
            file, start = (None, None) if opens is None else block
            return pa.RecordBatch.from_arrays(
                [pa.array(records, pa.string()), pa.array([file] * n, pa.int64()), pa.array([start] * n, pa.int64()),
                 pa.array([opens] * n, pa.bool_())], names=["record", "file", "start", "opens"])

        for batch in batches:
            for name, part in _runs(batch):
                if name != block:
                    if held:
                        yield out(["\n".join(held)], whole)
                    block, held, headed = name, [], name[1] > 0
                    ends = known.get(name[0], [])
                    at = bisect_left(ends, (name[1],))
                    within = at > 0 and ends[at - 1][1]
                    whole = not within  # whether what is held began in this block
                text = part.column("line")
                odd = _odd(text)
                if not within and not pc.any(odd).as_py():
                    records = text
                else:
                    records = []
                    for line, changes in zip(text.to_pylist(), odd.to_pylist()):
                        held.append(line)
                        within = _ends_within(line, within) if changes else within
                        if not within:
                            if whole:
                                records.append("\n".join(held))
                            else:
                                yield out(["\n".join(held)], False)
                            held, whole = [], True
                if not headed and len(records):
                    records, headed = records[1:], True
                yield out(records)
        if held:
            yield out(["\n".join(held)], whole)

    joined = lines.mapInArrow(join, "record string, file long, start long, opens boolean")
    records = joined.where(F.col("file").isNull()).select("record")
    if known:
        of_file = Window.partitionBy("file").orderBy("start", "opens")
        pieces = (joined.where(F.col("file").isNotNull()).withColumn("number", F.sum(F.col("opens").cast("int")).over(of_file))
                  .groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("start", "opens", "record"))).alias("pieces")))
        records = records.unionByName(pieces.select(F.array_join("pieces.record", "\n").alias("record")))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where(F.col("record") != "")
