"""Benchmark items inside documents, found through an embedding of edit distance.

Texts are read as words: runs of letters and digits, A-Z lower-cased. In scripts that put no spaces
between words each character counts as one. A random walk over a word sequence writes the current
word at each step and moves on if a random bit, drawn from the step and the word, says so; two
sequences at a small edit distance soon walk in step again, so that their outputs differ in few
places. Some places are sampled from each walk and hashed: windows of a document that share such a
hash with an item are candidates. Walks are repeated until an item changed in `max_edits` of its
words is missed with a chance below one in a hundred. Candidates are confirmed by their exact edit
distance.

Walks drift apart over long texts, so items are looked up in parts of about PART_WORDS words. Some
part of a changed item is changed no more than the whole, so one part leads to the item, which is
then compared in full. A window is embedded only if it holds three words in a row of a part at the
place where the part has them, give or take its own edits; below the allowed distance there always
are some.

Items under `min_words` words must occur unchanged; items under SHORTEST words are phrases that any
text may hold, and match nothing. Neither do null ids and texts. Repeated items are reported each.
Items are taken in blocks of bounded size, each matched against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickseg.llm import textbytes as tb

SEED = 3
WALKS, SAMPLES, PLACES = 16, 4, 3
PART_WORDS = 50
SHORTEST = 5
ITEMS_PER_BLOCK, WORDS_PER_BLOCK = 20_000, 1_000_000
WINDOWS_AT_ONCE = 20_000

_WORD = np.zeros(256, bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


# Code points of scripts without spaces (Thai and Lao, Burmese, Khmer, kana, Han), and of punctuation beyond ASCII.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF))
PUNCTUATION = ((0x2000, 0x206F), (0x3000, 0x303F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20))


def _within(code: np.ndarray, ranges: Sequence[tuple[int, int]]) -> np.ndarray:
    return reduce(np.logical_or, [(code >= low) & (code <= high) for low, high in ranges])


def word_hashes(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word."""
    inside = _WORD[block.data]
    wide = np.flatnonzero((block.data >= 0xE0) & (block.data < 0xF0))  # characters of three bytes
    lead, second, third = (block.data[wide + i].astype(np.int32) for i in range(3))
    code = (lead & 15) << 12 | (second & 63) << 6 | third & 63
    single = _within(code, UNSPACED)
    inside[wide[single | _within(code, PUNCTUATION)][:, None] + np.arange(3)] = False
    starts, ends = tb.spans(inside, block.offsets)
    if single.any():
        starts, ends = np.concatenate((starts, wide[single])), np.concatenate((ends, wide[single] + 3))
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
    return block.row_of(starts), tb.span_hashes(tb.LOWER[block.data], starts, ends)


def embed(windows: np.ndarray, sizes: np.ndarray, walk: int) -> np.ndarray:
    """The walk over each row of `windows` (padded word hashes), two steps for each word."""
    steps = 2 * windows.shape[1]
    bits = tb.mix(np.arange(1, steps + 1, dtype=np.uint64) + np.uint64(walk << 32))
    at, rows = np.zeros(len(windows), np.int64), np.arange(len(windows))
    out = np.zeros((len(windows), steps), np.uint64)
    for step in range(steps):
        word = windows[rows, np.minimum(at, windows.shape[1] - 1)]
        word[at >= sizes] = 0
        out[:, step] = word
        at += (((word ^ bits[step]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(63)) == 1) & (at < sizes)
    return out


def sampled_keys(windows: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """For every walk and sample, a hash of the sampled places and the window's size."""
    draw = np.random.default_rng(11)
    rows = np.arange(len(windows))
    for walk in range(WALKS):
        out = embed(windows, sizes, walk)
        for _ in range(SAMPLES):
            key = tb.mix(sizes.astype(np.uint64))
            for share in draw.random(PLACES):
                key = tb.mix(key ^ out[rows, (share * 2 * sizes).astype(np.int64)])
            yield key


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """The fewest word edits that turn the item into some part of the text."""
    place = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        change = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate(([i], change)) - place) + place
    return int(row.min())


class ItemIndex:
    """A block of items: their parts, the word triples that lead to these, and their keys."""

    def __init__(self, ids: Sequence[int], words: list[np.ndarray], max_edits: float, min_words: int):
        self.ids, self.words, self.max_edits, self.min_words = ids, words, max_edits, min_words

    def __reduce__(self):
        return ItemIndex, (self.ids, self.words, self.max_edits, self.min_words)

    @cached_property
    def places(self) -> list[tuple[int, int, int]]:
        """(item, first word, end) of every part of the items that may be changed."""
        out = []
        for item, words in enumerate(self.words):
            if len(words) >= self.min_words:
                cuts = np.linspace(0, len(words), max(1, round(len(words) / PART_WORDS)) + 1).astype(int).tolist()
                out += [(item, a, b) for a, b in zip(cuts, cuts[1:])]
        return out

    @cached_property
    def parts(self) -> list[np.ndarray]:
        return [self.words[item][a:b] for item, a, b in self.places]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(w) for w in self.parts], np.int64)

    @cached_property
    def short(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """By length, the sorted hashes of the items that must occur unchanged, and these items."""
        found: dict[int, list[tuple[int, int]]] = {}
        for item, words in enumerate(self.words):
            if len(words) < self.min_words:
                found.setdefault(len(words), []).append((int(tb.window_hashes(words, len(words))[0]), item))
        return {n: (np.array([h for h, _ in sorted(f)], np.uint64), np.array([i for _, i in sorted(f)])) for n, f in found.items()}

    @cached_property
    def seeds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted triples with their place in a part and the part's size, each once."""
        found = {(int(h), place, len(w)) for w in self.parts for place, h in enumerate(tb.window_hashes(w, SEED))}
        hashes, places, sizes = zip(*sorted(found))
        return np.array(hashes, np.uint64), np.array(places), np.array(sizes)

    @cached_property
    def seed_filter(self) -> np.ndarray:
        out = np.zeros(1 << 20, bool)
        out[(self.seeds[0] & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        return out

    @cached_property
    def keys(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For every walk and sample, the sorted keys of the parts and the parts they belong to."""
        padded = np.zeros((len(self.parts), self.sizes.max()), np.uint64)
        for row, words in zip(padded, self.parts):
            row[:len(words)] = words
        orders = []
        for key in sampled_keys(padded, self.sizes):
            order = np.argsort(key, kind="stable")
            orders.append((key[order], order))
        return orders

    def windows(self, row: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and size of every window worth embedding."""
        triples = tb.window_hashes(words, SEED)
        at = np.flatnonzero(self.seed_filter[(triples & np.uint64((1 << 20) - 1)).astype(np.int64)])
        hashes, places, sizes = self.seeds
        first, last = (np.searchsorted(hashes, triples[at], side) for side in ("left", "right"))
        n = last - first
        seed = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        begin = np.repeat(at, n)
        start = np.maximum(begin - places[seed], np.searchsorted(row, row[begin]))  # not before the text
        found = np.unique(np.stack((start, sizes[seed]), axis=1), axis=0)
        return found[:, 0], found[:, 1]

    def unchanged(self, row: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """(row, item) of every short item that a row holds word for word."""
        for size, (known, items) in self.short.items():
            hashes = tb.window_hashes(words, size)
            first, last = (np.searchsorted(known, hashes, side) for side in ("left", "right"))
            for i in np.flatnonzero(last > first):
                if row[i] == row[i + size - 1]:
                    yield from ((int(row[i]), int(item)) for item in items[first[i]:last[i]])

    def candidates(self, row: np.ndarray, words: np.ndarray) -> dict[tuple[int, int], set[int]]:
        """By row and item, the places where the item may begin; these may lie before the row."""
        out: dict[tuple[int, int], set[int]] = {}
        starts, sizes = self.windows(row, words)
        ends = np.searchsorted(row, row[starts], "right") if len(starts) else starts
        padded = np.concatenate((words, np.zeros(self.sizes.max(), np.uint64)))
        for a in range(0, len(starts), WINDOWS_AT_ONCE):
            part = slice(a, a + WINDOWS_AT_ONCE)
            view = np.lib.stride_tricks.sliding_window_view(padded, self.sizes.max())[starts[part]]
            view[np.arange(view.shape[1]) >= (ends - starts)[part, None]] = 0
            for key, (known, owners) in zip(sampled_keys(view, sizes[part]), self.keys):
                first, last = (np.searchsorted(known, key, side) for side in ("left", "right"))
                for i in np.flatnonzero(last > first):
                    start = int(starts[a + i])
                    for owner in owners[first[i]:last[i]]:
                        item, offset, _ = self.places[owner]
                        out.setdefault((int(row[start]), item), set()).add(start - offset)
        return out

    def matches(self, block: tb.Block) -> list[tuple[int, int, int]]:
        """(row, item, edit distance) of every item that a row holds."""
        row, words = word_hashes(block)
        best = dict.fromkeys(self.unchanged(row, words), 0)
        for key, begins in (self.candidates(row, words) if self.parts else {}).items():
            item = self.words[key[1]]
            slack = int(self.max_edits * len(item))
            low, high = np.searchsorted(row, key[0]), np.searchsorted(row, key[0], "right")
            places = np.array(sorted(begins))
            # places close to each other are compared at once
            for near in np.split(places, np.flatnonzero(np.diff(places) > slack) + 1):
                text = words[max(low, near[0] - slack):min(high, near[-1] + len(item) + slack)]
                edits = edit_distance(item, text)
                if edits <= slack and edits < best.get(key, slack + 1):
                    best[key] = edits
        return sorted((r, i, d) for (r, i), d in best.items())


def item_blocks(items: DataFrame, max_edits: float, min_words: int) -> Iterator[ItemIndex]:
    """The items in blocks of bounded size, read one partition at a time."""
    ids: list[int] = []
    texts: list[np.ndarray] = []
    total = 0
    for r in items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").toLocalIterator():
        words = [h for block in tb.blocks(pa.array([r["text"]], pa.string())) for h in [word_hashes(block)[1]]][0]
        if len(words) >= SHORTEST:
            ids.append(r["item_id"])
            texts.append(words)
            total += len(words)
        if len(ids) == ITEMS_PER_BLOCK or total >= WORDS_PER_BLOCK:
            yield ItemIndex(ids, texts, max_edits, min_words)
            ids, texts, total = [], [], 0
    if ids:
        yield ItemIndex(ids, texts, max_edits, min_words)


FOUND = "leaks array<struct<item_id: long, edits: long>>"


def annotate_leaks(docs: DataFrame, index: ItemIndex, keep: Sequence[str]) -> DataFrame:
    """The `keep` columns of every row and the items of one block that it holds."""
    shared = docs.sparkSession.sparkContext.broadcast(index)  # one block of items

    def search(block: tb.Block) -> list[pa.Array]:
        out: list[list[dict]] = [[] for _ in range(block.rows)]
        for row, item, edits in shared.value.matches(block):
            out[row].append({"item_id": index_ids[item], "edits": edits})
        return [pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int64())])))]

    index_ids = index.ids
    return tb.annotate(docs, FOUND, search, keep)


def find_leaks(docs: DataFrame, items: DataFrame, max_edits: float = 0.2, min_words: int = 8) -> DataFrame:
    """doc_id, item_id and edits: every document with every item that it holds."""
    docs = docs.where("doc_id IS NOT NULL")
    found = [annotate_leaks(docs, index, ["doc_id"]).selectExpr("doc_id", "inline(leaks)")
             for index in item_blocks(items, max_edits, min_words)]
    none = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits long")
    return reduce(DataFrame.unionByName, found) if found else none


def drop_leaks(docs: DataFrame, items: DataFrame, max_edits: float = 0.2, min_words: int = 8) -> DataFrame:
    """The rows of `docs` that hold no item, with all their columns."""
    for index in item_blocks(items, max_edits, min_words):
        docs = annotate_leaks(docs, index, docs.columns).where("size(leaks) = 0").drop("leaks")
    return docs
