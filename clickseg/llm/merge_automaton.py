"""Byte-pair encoding and decoding by an automaton whose arcs are tokens.

The automaton starts with one state that has an arc for every byte. The merges are
compiled into it one after the other, each by the same gadget: where an arc `a` can be
followed by an arc `b`, the pair gets an arc of its own that leads where `b` led, and the
state behind `a` loses its arc `b`. What remains are the paths that the merges, applied
in order, can leave; each word has exactly one. A state is what has been lost since the
state it was copied from, so the whole automaton takes no more room than the merges.

Encoding walks a word from arc to arc, the longest label first, and steps back from a
dead end; arcs looked up once stay in a transition table, and so do words. Decoding
writes the labels of the arcs.

Texts are taken whole; a null text is an empty one and has no tokens. Rows are
encoded one by one, so repeated rows and ids get equal results, and extra columns are
not read.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickseg.llm import presplit
from clickseg.llm import textbytes as tb

CACHED_WORDS = 500_000
CACHED_BYTES = 64
NEVER = 1 << 62


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def cut(raw: bytes, starts: np.ndarray) -> list[bytes]:
    places = starts.tolist()
    return [raw[a:b] for a, b in zip(places, [*places[1:], len(raw)])]


class MergeAutomaton:
    """Token arcs compiled from a vocabulary's merges; sent to tasks as its plain tables."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]], special: dict[bytes, int],
                 classes: np.ndarray):
        self.labels, self.merges, self.special, self.classes = labels, merges, special, classes

    def __reduce__(self):
        return MergeAutomaton, (self.labels, self.merges, self.special, self.classes)

    @classmethod
    def load(cls, path: str) -> MergeAutomaton:
        """Compiles a byte-level `tokenizer.json`."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        names, ids = byte_names(), spec["model"]["vocab"]
        labels = {i: bytes(names[c] for c in token) for token, i in ids.items()}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        special = {x["content"].encode(): x["id"] for x in spec["added_tokens"]}
        labels |= {i: token for token, i in special.items()}
        return cls(labels, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special, presplit.character_classes())

    @cached_property
    def _gadgets(self) -> tuple[dict, dict, dict]:
        """When each state lost each arc, and what each merged arc was made of and when."""
        lost: dict[tuple[int, int], int] = {}
        made: dict[int, int] = {}
        parts: dict[int, tuple[int, int]] = {}
        for time, (a, b, merged) in enumerate(self.merges):
            lost[a, b] = time
            made[merged], parts[merged] = time, (a, b)
        return lost, made, parts

    @cached_property
    def table(self) -> dict[int, bool]:
        return {}

    def follows(self, state: int, arc: int) -> bool:
        """Whether the state behind one token has an arc for another."""
        key = state << 20 | arc
        known = self.table.get(key)
        if known is None:
            if len(self.table) > 500_000:
                self.table.clear()
            known = self.table[key] = self._has_arc(state, arc)
        return known

    def _has_arc(self, state: int, arc: int, now: int = NEVER) -> bool:
        """The state behind a merged arc is a copy, from the time of the merge, of the one behind its right part;
        a merged arc was added wherever its left part still was."""
        lost, made, parts = self._gadgets
        copied = now
        while True:
            needed, until = arc, now
            while True:
                time = lost.get((state, needed))
                if time is not None and time < copied and time <= until:
                    return False
                if needed not in parts:
                    break
                until, needed = made[needed], parts[needed][0]
            if state not in parts:
                return True
            copied, state = made[state], parts[state][1]

    @cached_property
    def arcs(self) -> dict[bytes, int]:
        """The arcs that exist: all bytes, and the merges whose two parts could follow each other in their time."""
        found = {i: label for i, label in self.labels.items() if len(label) == 1}
        for time, (a, b, merged) in enumerate(self.merges):
            if a in found and b in found and self._has_arc(a, b, time):
                found[merged] = self.labels[merged]
        return {label: i for i, label in found.items()}

    @cached_property
    def longest(self) -> dict[bytes, int]:
        """The length of the longest label that begins with each one or two bytes."""
        out: dict[bytes, int] = {}
        for label in self.arcs:
            start = label[:2]
            if len(label) > out.get(start, 0):
                out[start] = len(label)
        return out

    def encode_word(self, word: bytes) -> list[int]:
        """The only path of arcs whose labels spell the word."""
        arcs, table, longest, n = self.arcs, self.table, self.longest, len(word)
        path: list[int] = []
        ends, dead = [0], set()
        at = limit = 0
        state = None
        while at < n:
            end = limit or min(n, at + longest.get(word[at:at + 2], 1))
            while end > at:
                arc = arcs.get(word[at:end])
                if arc is not None and end not in dead and (
                        state is None or table.get(state << 20 | arc) or self.follows(state, arc)):
                    break
                end -= 1
            if end > at:
                path.append(arc)
                ends.append(end)
                state, at, limit = arc, end, 0
            else:  # a dead end: take a shorter arc one step before
                dead.add(at)
                limit = ends.pop() - 1
                path.pop()
                at, state = ends[-1], path[-1] if path else None
        return path

    @cached_property
    def words(self) -> _Words:
        return _Words(self)

    def word_places(self, data: np.ndarray, offsets: np.ndarray, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Where the words of all rows begin, special tokens included, and the places inside special tokens."""
        cuts, inside = offsets, [np.zeros(0, np.int64)]
        for token in self.special:
            found, at = [], raw.find(token)
            while at >= 0:
                whole = at + len(token) <= offsets[np.searchsorted(offsets, at, "right")]
                if whole:
                    found.append(at)
                at = raw.find(token, at + (len(token) if whole else 1))
            if found:
                places = np.array(found)
                cuts = np.concatenate((cuts, places, places + len(token)))
                inside += [places + k for k in range(1, len(token))]
        starts = presplit.word_starts(data, np.unique(cuts), self.classes)
        inner = np.concatenate(inside)
        return np.setdiff1d(starts, inner) if len(inner) else starts, inner

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The words of every row, and the first word of each row."""
        raw = data.tobytes()
        starts, _ = self.word_places(data, offsets, raw)
        return cut(raw, starts), np.searchsorted(starts, offsets)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.labels.__getitem__, ids.tolist()))


class _Words(dict):
    """Packed token ids of the words met so far."""

    def __init__(self, automaton: MergeAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: bytes) -> bytes:
        special = self.automaton.special.get(word)
        ids = self.automaton.encode_word(word) if special is None else [special]
        packed = pack("<%dI" % len(ids), *ids)
        if len(word) <= CACHED_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed


def encode(docs: DataFrame, automaton: MergeAutomaton, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The `keep` columns, n_tokens, the token ids as little-endian 32-bit integers, and the text decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)  # the vocabulary: a few megabytes

    def code(block: tb.Block) -> list[pa.Array]:
        machine = shared.value
        words, first = machine.split(block.data, block.offsets)
        packed = list(map(machine.words.__getitem__, words))
        ids = [b"".join(packed[a:b]) for a, b in zip(first[:-1], first[1:])]
        texts = [machine.decode(np.frombuffer(x, "<u4")).decode("utf-8", "replace") for x in ids]
        return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(texts, pa.string())]

    return tb.annotate(docs, "n_tokens long, ids binary, decoded string", code, keep)
