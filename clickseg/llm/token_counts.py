"""Token counts of whole texts from a compiled finite-state transducer.

The transducer reads a text byte by byte. Its states are the sets of token arcs that are
open after what it has read: for each, how far its label has been spelled, which token
went before, and how many fewer tokens that path had. Each transition carries the number
of tokens that its byte adds, which may be negative where tokens merge; the sum along a
text is its token count. States and transitions are compiled when first needed.

A text is cut into chunks. A chunk is read once, from its first word boundary on, which
gives its state map: whatever the state before it, the bytes ahead of that boundary lead
from there to a count, and the rest adds a fixed count and leaves a fixed state. The maps
are associative and are composed pairwise, level by level, in a parallel prefix scan;
so no chunk waits for the one before it, and a word may span any number of chunks.

A null text is an empty one and has no tokens. Rows are counted one by one; repeated rows
get equal results and extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickseg.llm import textbytes as tb
from clickseg.llm.merge_automaton import CACHED_BYTES, MergeAutomaton, cut

CHUNK_BYTES = 1 << 15
STATES = 300_000
CACHED_WORDS = 300_000
ZERO = 128


class StateMap(NamedTuple):
    """What a chunk does to any state: `head` is read from it; then, if `resets`, `count` and `state` hold."""

    head: bytes
    resets: bool
    count: int
    state: int


class Transducer:
    """Byte transitions annotated with the tokens they add, compiled from a merge automaton."""

    START = 0

    def __init__(self, automaton: MergeAutomaton):
        self.automaton = automaton
        self._forget()

    def __reduce__(self):
        return Transducer, (self.automaton,)

    def _forget(self) -> None:
        self.states = [((0, None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.next: dict[int, int] = {}  # state and byte to the next state and, above ZERO, the tokens added

    @cached_property
    def _trie(self) -> tuple[dict[int, int], dict[int, int], set[int]]:
        """Node reached from a node by a byte, the token spelled at a node, and the nodes that go on."""
        child: dict[int, int] = {}
        token: dict[int, int] = {}
        for label, i in self.automaton.arcs.items():
            node = 0
            for byte in label:
                node = child.setdefault(node << 8 | byte, len(child) + 1)
            token[node] = i
        return child, token, {key >> 8 for key in child}

    def _compile(self, state: int, byte: int) -> int:
        child, token, inner = self._trie
        follows = self.automaton.follows
        added, last, still = None, None, []
        for node, before, behind in self.states[state]:
            node = child.get(node << 8 | byte)
            if node is None:
                continue
            if node in inner:
                still.append((node, before, behind))
            arc = token.get(node)
            if added is None and arc is not None and (before is None or follows(before, arc)):
                added, last = behind + 1, arc  # the only token that can end here
        found = tuple((node, before, behind - added) for node, before, behind in still) + ((0, last, 0),)
        number = self.numbers.get(found)
        if number is None:
            number = self.numbers[found] = len(self.states)
            self.states.append(found)
        step = self.next[state << 8 | byte] = number << 8 | ZERO + added
        return step

    def read(self, state: int, text: bytes) -> tuple[int, int]:
        """The state after `text` and the tokens added on the way."""
        total, known = 0, self.next
        for byte in text:
            step = known.get(state << 8 | byte) or self._compile(state, byte)
            state = step >> 8
            total += step & 255
        return state, total - ZERO * len(text)

    @cached_property
    def words(self) -> _Counts:
        return _Counts(self)

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        """First `left`, then `right`."""
        if not left.resets:
            return right._replace(head=left.head + right.head)
        state, added = self.read(left.state, right.head)
        if right.resets:
            return StateMap(left.head, True, left.count + added + right.count, right.state)
        return StateMap(left.head, True, left.count + added, state)

    def count(self, maps: list[StateMap]) -> int:
        """The tokens of a text, from the maps of its chunks composed in pairs, level by level."""
        while len(maps) > 1:
            maps = [reduce(self.compose, maps[i:i + 2]) for i in range(0, len(maps), 2)]
        return self.compose(StateMap(b"", True, 0, self.START), maps[0]).count if maps else 0


class _Counts(dict):
    """The tokens that whole words add from the start state on."""

    def __init__(self, machine: Transducer):
        super().__init__()
        self.machine = machine

    def __missing__(self, word: bytes) -> int:
        n = 1 if word in self.machine.automaton.special else self.machine.read(Transducer.START, word)[1]
        if len(word) <= CACHED_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n
        return n


def count_block(machine: Transducer, block: tb.Block) -> list[int]:
    """Token counts of the block's rows."""
    if len(machine.states) > STATES:
        machine._forget()  # between blocks no state is held
    raw, special = block.data.tobytes(), machine.automaton.special
    starts, inner = machine.automaton.word_places(block.data, block.offsets, raw)
    chunks = -(-np.diff(block.offsets) // CHUNK_BYTES)
    first = np.cumsum(chunks) - chunks
    edges = np.repeat(block.offsets[:-1], chunks) + CHUNK_BYTES * (np.arange(chunks.sum()) - np.repeat(first, chunks))
    if len(inner):
        edges = np.setdiff1d(edges, inner)  # a special token stays in one chunk
    places = np.union1d(starts, edges)
    begins = np.isin(places, starts)
    pieces = cut(raw, places)
    total = np.concatenate(([0], np.cumsum(list(map(machine.words.__getitem__, pieces)), dtype=np.int64)))
    bounds = np.append(np.searchsorted(places, edges), len(places))
    maps = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        head = b"" if begins[a] else pieces[a]
        word = a if begins[a] else a + 1
        if word == b:
            maps.append(StateMap(head, False, 0, machine.START))
            continue
        last = pieces[b - 1]  # it may go on in the next chunk
        state, added = (machine.START, 1) if last in special else machine.read(machine.START, last)
        maps.append(StateMap(head, True, int(total[b - 1] - total[word]) + added, state))
    row = np.searchsorted(edges, block.offsets)
    return [machine.count(maps[a:b]) for a, b in zip(row[:-1], row[1:])]


def count_tokens(docs: DataFrame, automaton: MergeAutomaton, limit: int = 1024,
                 keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The `keep` columns of every row of `docs`, then n_bytes, n_tokens and over_limit."""
    shared = docs.sparkSession.sparkContext.broadcast(Transducer(automaton))  # the vocabulary: a few megabytes
    counted = tb.annotate(docs, "n_bytes long, n_tokens long", lambda block: [
        np.diff(block.offsets), pa.array(count_block(shared.value, block), pa.int64())], keep)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
