"""Runs of words that repeat with a fixed period ("buy now buy now buy now ..."), and texts without the repeats.

A run is a stretch of consecutive words whose smallest period is q (words q apart are equal), that
is at least `shortest` words and `repeats` periods long, and that no neighbouring word extends.

Method, for each text alone:

1. Suffixes that share fewer than 16 words can not belong to a run worth reporting. Texts in which
   no 16 words occur twice, nearly all of them, are done after one pass over their words.
2. The suffixes of the other texts are sorted by prefix doubling, with the common prefix (LCP) of
   neighbours in that order.
3. Classes of suffixes are united by decreasing LCP, as Kruskal's algorithm would; each class keeps
   its positions in order. Two positions that become neighbours in a class at level l, no more than
   l words apart, start a repetition whose period is their distance; it ends l words after the
   second. A run's first position and the one a period later always become neighbours, so the
   smallest position of each (end, period) is where the run begins.

Null, empty and short texts have no run. Equal rows, repeated and null ids are treated like any
others, for rows do not meet. A text is never cut; memory grows with the longest one. A kept
column that has the name of a new one gives way to it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickseg.llm import textbytes as tb

SHORTEST = 24
REPEATS = 3
FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def least_common(shortest: int = SHORTEST, repeats: int = REPEATS) -> int:
    """Words that the first two periods' suffixes of every wanted run share at least."""
    return min(max(shortest, repeats * q) - q for q in range(1, shortest + 1))


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a sequence of small integers in order, and how many words each shares with the next one."""
    ranks, step, n = [np.unique(words, return_inverse=True)[1].astype(np.int32)], 1, len(words)
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - step)] = ranks[-1][step:] + 1
        key = ranks[-1].astype(np.int64) * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int32)
        rank[order] = np.cumsum(np.r_[0, key[order][1:] != key[order][:-1]])
        if rank[order[-1]] == n - 1:
            break
        ranks.append(rank)
        step *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for power in range(len(ranks) - 1, -1, -1):
        inside = (a < n) & (b < n)
        same = np.zeros(n - 1, bool)
        same[inside] = ranks[power][a[inside]] == ranks[power][b[inside]]
        for x in (a, b, common):
            x[same] += 1 << power
    return order, common


def find_runs(words: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of integers, in order."""
    if len(words) < shortest:
        return []
    order, common = sorted_suffixes(words)
    links = np.flatnonzero(common >= least_common(shortest, repeats))
    links = links[np.argsort(-common[links], kind="stable")]
    home = {p: [p] for p in np.unique(np.concatenate((order[links], order[links + 1]))).tolist()}
    following: dict[int, int] = {}
    first: dict[tuple[int, int], int] = {}
    edges = zip(common[links].tolist(), order[links].tolist(), order[links + 1].tolist())
    for level, group in groupby(edges, key=lambda edge: edge[0]):
        moved = []
        for _, a, b in group:
            large, small = home[a], home[b]
            if len(large) < len(small):
                large, small = small, large
            for p in small:
                insort(large, p)
                home[p] = large
            moved += small
        for p in moved:
            near = home[p]
            at = bisect_left(near, p)
            for left, right in zip(near[max(at - 1, 0):at + 1], near[max(at, 1):at + 2]):
                if following.get(left) == right:
                    continue
                following[left] = right
                period = right - left
                if period <= level and period + level >= max(shortest, repeats * period):
                    key = (right + level, period)
                    first[key] = min(left, first.get(key, left))
    return sorted((start, end - start, period) for (end, period), start in first.items())


def _repeating_rows(row: np.ndarray, codes: np.ndarray, size: int) -> np.ndarray:
    """Rows in which some `size` consecutive words occur twice."""
    windows = tb.window_hashes(codes, size)
    if not len(windows):
        return np.zeros(0, np.int64)
    inside = np.flatnonzero(row[:len(windows)] == row[size - 1:])
    keys = tb.mix(windows[inside] + tb.mix(row[inside].astype(np.uint64)))
    order = np.argsort(keys)
    return np.unique(row[inside[order[1:][keys[order][1:] == keys[order][:-1]]]])


def _measure(block: tb.Block, shortest: int, repeats: int) -> list[pa.Array | np.ndarray]:
    start, end = tb.words(block)
    row = block.row_of(start)
    codes = tb.span_hashes(block.data, start, end)
    first = np.searchsorted(row, np.arange(block.rows + 1))
    found, counts = [], np.zeros(block.rows + 1, np.int64)
    repeated = np.zeros(len(start) + 1, np.int64)
    for r in _repeating_rows(row, codes, least_common(shortest, repeats)).tolist():
        runs = find_runs(codes[first[r]:first[r + 1]], shortest, repeats)
        found += runs
        counts[r + 1] = len(runs)
        for at, length, period in runs:
            repeated[first[r] + at + period] += 1
            repeated[first[r] + at + length] -= 1
    kept = np.flatnonzero(np.cumsum(repeated[:-1]) == 0)

    # the kept words, each but a text's last with one space behind it in place of what was there
    last = np.r_[row[kept][1:] != row[kept][:-1], True] if len(kept) else np.zeros(0, bool)
    edge = np.zeros(len(block.data) + 1, np.int64)
    np.add.at(edge, start[kept], 1)
    np.add.at(edge, end[kept] + ~last, -1)
    taken = np.cumsum(edge[:-1]) > 0
    text = block.data.copy()
    text[end[kept[~last]]] = 0x20
    offsets = np.concatenate(([0], np.cumsum(block.per_row(taken))))
    collapsed = pa.LargeStringArray.from_buffers(block.rows, pa.py_buffer(offsets), pa.py_buffer(text[taken]))
    columns = np.array(found, np.int64).reshape(-1, 3).T
    runs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["start", "length", "period"])
    return [np.diff(first), pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), runs), collapsed.cast(pa.string())]


def word_runs(docs: DataFrame, shortest: int = SHORTEST, repeats: int = REPEATS, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The `keep` columns of every row, its number of words, its runs by start and period, and its `collapsed` text.

    Words are runs of characters other than ASCII white space, numbered from 0. The collapsed text
    keeps the first period of every run and drops its repeats; its words are joined by one space.
    """
    return tb.annotate(docs, FOUND, lambda block: _measure(block, shortest, repeats), keep)
