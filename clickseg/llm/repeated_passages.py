"""Exact removal of passages that repeat across documents, from a common-prefix interval tree.

A byte is removed if it lies in a string of `length` bytes that also starts in a document
with a smaller id. Strings are compared on the whole input as UTF-8 bytes and never cross
documents; a null text is an empty one. Documents are dealt to chunks of bounded size by
their id and texts are shuffled once; what travels further is only what can repeat.

1. Anchors. Of the 20-byte grams in each `length`-byte window, the one with the smallest
   hash is its anchor, so equal windows have equal anchors wherever they stand. Each chunk
   reports its anchors' hashes; those seen in one document only can not begin a repeat.
2. Pieces. Neighbouring windows with one repeated anchor form a piece (at most 80 bytes for
   50-byte windows). A chunk sends each different piece once, with the smallest id that has
   it, so a passage that a million documents share costs one piece per chunk.
3. Repeat groups. All pieces of an anchor meet in one bucket. Their suffixes are sorted into
   an enhanced suffix array, whose common-prefix intervals are scanned with a stack; those
   with differing left neighbours are the maximal repeats, each with all its occurrences.
4. Each chunk marks the occurrences that have an earlier document and cuts them out.

Rows that share an id count as one document. Extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickseg.llm import textbytes as tb

RESULT = "n_bytes long, removed array<struct<start: long, end: long>>, kept "
GRAM = 20
CHUNK_BYTES = 8 << 20
# Working arrays cover so many bytes of a chunk, or pieces of a bucket, at a time.
STRIDE = 1 << 18
PIECES = 1 << 13
_LOW = np.uint64(0xFFFFFFFF)


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:]) if width > span else x


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first window, number of windows, anchor's 47-bit hash."""
    found = []
    for begin in range(0, max(0, len(data) - length + 1), STRIDE):
        part = data[begin:begin + STRIDE + length - 1]
        places = np.arange(len(part) - GRAM + 1)
        hashes = tb.span_hashes(part, places, places + GRAM)
        anchor = (_sliding_minimum((hashes & ~_LOW) | places.astype(np.uint64), length - GRAM + 1) & _LOW).astype(np.int64)
        crossing = np.zeros(len(anchor) + 1, np.int64)
        ends = offsets[1:-1][(offsets[1:-1] > begin) & (offsets[1:-1] < begin + len(part))] - begin
        np.add.at(crossing, np.minimum(np.maximum(ends - length + 1, 0), len(anchor)), 1)
        np.add.at(crossing, np.minimum(ends, len(anchor)), -1)
        inside = np.cumsum(crossing[:-1]) == 0
        first = inside.copy()
        first[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
        starts = np.flatnonzero(first)
        stops = np.append(first[1:] | ~inside[1:], True) & inside
        found.append((starts + begin, np.flatnonzero(stops) + 1 - starts, hashes[anchor[starts]] >> np.uint64(17)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _pack(codes: np.ndarray) -> bytes:
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _slices(keys: np.ndarray) -> list[tuple[int, slice]]:
    """(key, slice) of every run of equal sorted keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else []
    return [(int(keys[a]), slice(a, b)) for a, b in zip(starts, [*starts[1:], len(keys)])]


class Chunk:
    """The texts of one chunk and, once the repeated anchors are known, its different pieces.

    A shuffle may deliver rows in another order each time; they are sorted, for long runs are
    cut by place and pieces must come out the same in every pass.
    """

    def __init__(self, table: pa.Table, length: int):
        table = self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = table.column("doc_id")
        self.owner = self.ids.to_numpy() if not self.ids.null_count else self.ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        self.data, self.offsets = tb.byte_column(table.column("text"))
        self.length, self.width = length, 2 * length - GRAM
        self.start, self.windows, self.code = anchored_runs(self.data, self.offsets, length)
        self.doc = self.owner[np.searchsorted(self.offsets, self.start, "right") - 1] if len(self.start) else np.zeros(0, np.int64)

    def keep(self, repeated: np.ndarray) -> None:
        at = np.isin(self.code, repeated)
        self.start, self.windows, self.code, self.doc = self.start[at], self.windows[at], self.code[at], self.doc[at]
        names = np.zeros(len(self.start), np.uint64)
        for begin in range(0, len(self.data), STRIDE):
            own = slice(*np.searchsorted(self.start, (begin, begin + STRIDE)))
            start = self.start[own] - begin
            names[own] = tb.span_hashes(self.data[begin:begin + STRIDE + self.width], start, start + self.windows[own] + self.length - 1)
        _, self.first, self.piece = np.unique(names ^ tb.mix(self.code), return_index=True, return_inverse=True)
        self.piece_code = self.code[self.first]
        self.oldest, self.newest = _bounds(self.piece, self.doc, len(self.first))

    def pieces(self, which: np.ndarray) -> np.ndarray:
        """The bytes of some of the different pieces, filled up with zeros, each with its size behind them."""
        start, size = self.start[self.first[which]], self.windows[self.first[which]] + self.length - 1
        rows = np.zeros((len(which), self.width + 1), np.uint8)
        for i in range(self.width):
            inside = size > i
            rows[inside, i] = self.data[start[inside] + i]
        rows[:, -1] = size
        return rows


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different rows of a byte matrix in order, where each stands first, and which one every row is."""
    if not len(rows):
        return rows, np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = np.ascontiguousarray(rows).view(np.dtype((np.void, rows.shape[1]))).ravel()
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return rows[first], first, which.ravel()


def _bounds(group: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).min)
    np.minimum.at(low, group, values)
    np.maximum.at(high, group, values)
    return low, high


def maximal_repeats(pieces: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(piece, start, end, smallest owner) of every occurrence of every maximal repeat of `length` bytes or more.

    `pieces` are different byte rows padded with zeros. Suffixes are sorted with the longer of
    two equal paddings last, so that a common prefix never ends at a shorter piece between them.
    """
    width = pieces.shape[1]
    per_piece = sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), per_piece)
    start = (np.arange(len(piece)) - np.repeat(np.cumsum(per_piece) - per_piece, per_piece)).astype(np.int16)
    padded = np.concatenate((pieces, np.zeros((1, width), np.uint8))).ravel()
    place = piece * width + start

    # only windows whose first `length` bytes occur twice can belong to a repeat
    again = np.concatenate([tb.span_hashes(padded[begin * width:(begin + PIECES + 1) * width], own, own + length)
                            for begin in range(0, len(pieces), PIECES)
                            for own in [place[slice(*np.searchsorted(piece, (begin, begin + PIECES)))] - begin * width]]
                           or [np.zeros(0, np.uint64)])
    order = np.argsort(again)
    same = again[order][1:] == again[order][:-1]
    at = order[np.r_[False, same] | np.r_[same, False]]
    del again, order, same
    if not len(at):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    piece, start, place = piece[at], start[at].astype(np.int64), place[at]
    left_of = np.where(start > 0, padded[place - 1].astype(np.int64), -1)
    rest = sizes[piece] - start
    suffixes = np.zeros((len(at), width + 1), np.uint8)
    for i in range(width):
        inside = rest > i
        suffixes[inside, i] = padded[place[inside] + i]
    suffixes[:, -1] = rest
    array = np.argsort(suffixes.view(np.dtype((np.void, width + 1))).ravel())
    suffixes, rest = suffixes[array], rest[array]
    common = np.minimum(rest[1:], rest[:-1])
    for begin in range(0, len(common), PIECES):
        differ = suffixes[begin + 1:begin + PIECES + 1, :-1] != suffixes[begin:begin + PIECES, :-1][:len(common) - begin]
        common[begin:begin + PIECES] = np.minimum(common[begin:begin + PIECES], np.where(differ.any(axis=1), differ.argmax(axis=1), width))
    del suffixes
    piece, start, left_of = piece[array], start[array], left_of[array]

    # each stack entry: common prefix, first suffix, smallest owner, the left neighbour or -1 if they differ
    groups, stack = [], []
    owner, left = owners[piece].tolist(), left_of.tolist()
    low, before = owner[0], left[0]
    for i, prefix in enumerate([*common.tolist(), 0]):
        low, before, first = owner[i], left[i], i
        while stack and stack[-1][0] > prefix:
            depth, first, low_in, before_in = stack.pop()
            low, before = min(low, low_in), before if before == before_in else -1
            if before == -1:
                groups.append((depth, first, i + 1, low))
        if prefix >= length:
            if stack and stack[-1][0] == prefix:
                top = stack[-1]
                stack[-1] = (prefix, top[1], min(low, top[2]), before if before == top[3] else -1)
            else:
                stack.append((prefix, first, low, before))
    depth, first, last, low = np.array(groups, np.int64).reshape(-1, 4).T
    n = last - first
    member = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
    begin = start[member]
    return piece[member], begin, begin + np.repeat(depth, n), np.repeat(low, n)


def _bucket_rows(groups: pa.Table, length: int) -> pa.Table:
    """Spans of each chunk's pieces that an earlier document holds as well."""
    width = 2 * length - GRAM
    raw = [np.frombuffer(x.as_py(), np.uint8).reshape(-1, width + 1) for x in groups.column("pieces")]
    chunk = np.repeat(groups.column("chunk").to_numpy(), [len(x) for x in raw])
    joined = [np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in groups.column(c)]) for c in ("number", "oldest", "newest")]
    number, oldest, newest = joined
    rows, _, which = _distinct(np.concatenate(raw))
    owners, _ = _bounds(which, oldest, len(rows))
    sizes = rows[:, -1].astype(np.int64)
    piece, start, end, low = maximal_repeats(rows[:, :-1], sizes, owners, length)
    news = low < owners[piece]  # else the whole piece, added next, says as much
    piece = np.concatenate((np.arange(len(rows)), piece[news]))
    start = np.concatenate((np.zeros(len(rows), np.int64), start[news]))
    end, low = np.concatenate((sizes, end[news])), np.concatenate((owners, low[news]))

    # from different pieces back to every chunk's own
    by_piece = np.argsort(piece, kind="stable")
    first = np.searchsorted(piece[by_piece], np.arange(len(rows) + 1))
    n = (first[1:] - first[:-1])[which]
    own = np.repeat(np.arange(len(which)), n)
    span = by_piece[np.repeat(first[:-1][which] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
    useful = low[span] < newest[own]
    own, span = own[useful], span[useful]
    order = np.argsort(chunk[own], kind="stable")
    own, span = own[order], span[order]
    parts = _slices(chunk[own])
    spans = np.stack((number[own], start[span], end[span], low[span]), axis=1)
    return pa.table({"chunk": pa.array([k for k, _ in parts], pa.int64()),
                     "codes": pa.array([None] * len(parts), pa.binary()),
                     "spans": pa.array([spans[s].tobytes() for _, s in parts], pa.binary())})


def remove_repeats(docs: DataFrame, length: int = 50, keep: Sequence[str] = ("doc_id",), as_text: bool = False) -> DataFrame:
    """For every row of `docs`: its `keep` columns but the text, n_bytes, the removed spans (start, end), and
    what is kept, as bytes or, without characters that were cut in two, as text."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, -(-total // CHUNK_BYTES))
    buckets = 2 * chunks
    others = [c for c in dict.fromkeys(keep) if c not in ("text", "n_bytes", "removed", "kept")]
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"), "doc_id", "text",
        F.struct(F.lit(0).alias("row"), *others).alias("kept_columns")).groupBy("chunk")
    fields = [f for c in others for f in docs.schema if f.name == c]

    def report(table: pa.Table) -> pa.Table:
        own = Chunk(table, length)
        codes, which = np.unique(own.code, return_inverse=True)
        oldest, newest = _bounds(which, own.doc, len(codes))
        entry = codes << np.uint64(1) | (oldest != newest).astype(np.uint64)
        order = np.argsort(codes % np.uint64(buckets), kind="stable")
        parts = _slices((codes % np.uint64(buckets))[order])
        return pa.table({"bucket": pa.array([k for k, _ in parts], pa.int64()),
                         "chunk": pa.array([table.column("chunk")[0].as_py()] * len(parts), pa.int64()),
                         "codes": pa.array([_pack(entry[order][s]) for _, s in parts], pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        entries = [_unpack(x.as_py()) for x in table.column("codes")]
        codes, which, n = np.unique(np.concatenate(entries) >> np.uint64(1), return_inverse=True, return_counts=True)
        several = n > 1
        several[which[np.concatenate(entries) & np.uint64(1) == 1]] = True
        again = np.split(several[which], np.cumsum([len(e) for e in entries])[:-1])
        return pa.table({"chunk": table.column("chunk"),
                         "codes": pa.array([_pack(e[a] >> np.uint64(1)) for e, a in zip(entries, again)], pa.binary()),
                         "spans": pa.array([None] * len(entries), pa.binary())})

    def repeated_in(table: pa.Table) -> np.ndarray:
        found = [_unpack(x.as_py()) for x in table.column("codes") if x.is_valid]
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        own = Chunk(left, length)
        own.keep(repeated_in(right))
        bucket = (own.piece_code % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        parts = _slices(bucket[order])
        column = lambda x: pa.array([x[order[s]].tobytes() for _, s in parts], pa.binary())
        pieces = pa.array([own.pieces(order[s]).tobytes() for _, s in parts], pa.binary())
        return pa.table({"bucket": pa.array([k for k, _ in parts], pa.int64()),
                         "chunk": pa.array([left.column("chunk")[0].as_py()] * len(parts), pa.int64()),
                         "pieces": pieces, "number": column(np.arange(len(own.first))),
                         "oldest": column(own.oldest), "newest": column(own.newest)})

    def clean(left: pa.Table, right: pa.Table) -> pa.Table:
        own = Chunk(left, length)
        own.keep(repeated_in(right))
        spans = [np.frombuffer(x.as_py(), np.int64).reshape(-1, 4) for x in right.column("spans") if x.is_valid]
        marks = np.zeros(len(own.data) + 1, np.int32)
        if spans:
            found = np.concatenate(spans)
            found = found[np.argsort(found[:, 0], kind="stable")]
            first = np.searchsorted(found[:, 0], np.arange(len(own.first) + 1))
            n = (first[1:] - first[:-1])[own.piece]
            run = np.repeat(np.arange(len(own.piece)), n)
            span = found[np.repeat(first[:-1][own.piece] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            later = span[:, 3] < own.doc[run]
            np.add.at(marks, own.start[run[later]] + span[later, 1], 1)
            np.add.at(marks, own.start[run[later]] + span[later, 2], -1)
            del found, run, span, later
        removed = np.cumsum(marks[:-1], out=marks[:-1]) > 0
        start, end = tb.spans(removed, own.offsets)
        row = np.searchsorted(own.offsets, start, "right") - 1
        places = pa.StructArray.from_arrays([pa.array(x - own.offsets[row]) for x in (start, end)], ["start", "end"])
        marks[0] = 0
        np.cumsum(~removed, out=marks[1:])
        kept = marks[own.offsets]
        raw = own.data[~removed].tobytes()
        left_over = [raw[a:b] for a, b in zip(kept[:-1], kept[1:])]
        carried = own.table.column("kept_columns").combine_chunks()
        return pa.table({
            **{c: carried.field(c) for c in others}, "n_bytes": np.diff(own.offsets),
            "removed": pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(own.ids) + 1)), pa.int32()), places),
            "kept": pa.array([x.decode("utf-8", "ignore") for x in left_over], pa.string()) if as_text else pa.array(left_over, pa.binary())})

    answer = "chunk long, codes binary, spans binary"
    repeated = (texts.applyInArrow(report, "bucket long, chunk long, codes binary")
                .groupBy("bucket").applyInArrow(meet, answer))
    spans = (texts.cogroup(repeated.groupBy("chunk"))
             .applyInArrow(cut, "bucket long, chunk long, pieces binary, number binary, oldest binary, newest binary")
             .groupBy("bucket").applyInArrow(lambda table: _bucket_rows(table, length), answer))
    return texts.cogroup(repeated.unionByName(spans).groupBy("chunk")).applyInArrow(
        clean, StructType(fields + StructType.fromDDL(RESULT + ("string" if as_text else "binary")).fields))


def cut_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """`docs` with the repeated passages cut out of their texts; of a character cut in two nothing stays."""
    cleaned = remove_repeats(docs, length, keep=docs.columns, as_text=True)
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cleaned.select(*(new[c].alias(c) if c in new else c for c in docs.columns))
