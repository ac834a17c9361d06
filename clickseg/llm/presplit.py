"""Splits whole texts into the words that byte-level merges never cross, by looking at neighbours only.

The word pattern is the common one of byte-level vocabularies: an English contraction
('s 't 're 've 'm 'll 'd); or letters, digits or other characters, each with one space
before; or white space, whose last character goes to the word after it where it can.
Whether a character begins a word depends on the three before it and the one after it,
so a text of any length is split in strides of bounded memory.
"""

from __future__ import annotations

import numpy as np
from tokenizers import pre_tokenizers

LETTER, DIGIT, OTHER, WHITE, BLANK = range(5)
STRIDE = 1 << 20
_MARGIN = 16
_WHITE = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def character_classes() -> np.ndarray:
    """The class of every code point, as the tokenizer library's version of Unicode has it."""
    split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
    out = np.full(0x110000, OTHER, np.uint8)
    fixed = {*_WHITE, 32, 39, *range(0xD800, 0xE000)}
    for begin in range(0, 0x110000, 1 << 14):
        points = np.array([c for c in range(begin, begin + (1 << 14)) if c not in fixed])
        for _, (a, b) in split("".join(map(chr, points))) if len(points) else []:  # each part is a run of one class
            first = chr(points[a])
            out[points[a:b]] = (LETTER if len(split("a" + first)) == 1 else DIGIT if len(split("1" + first)) == 1 else OTHER)
    out[_WHITE], out[32] = WHITE, BLANK
    return out


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and classes of the characters in UTF-8 bytes that may begin or end inside one."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    kind = classes[:128][np.minimum(lead, 127)]
    wide = np.flatnonzero(lead >= 0x80)
    if len(wide):
        place, first = at[wide], lead[wide].astype(np.int64)
        rest = np.concatenate((data, np.zeros(4, np.uint8))).astype(np.int64) & 0x3F if len(wide) * 4 > len(data) else None
        byte = (lambda k: rest[place + k]) if rest is not None else (
            lambda k: np.where(place + k < len(data), data[np.minimum(place + k, len(data) - 1)], 0).astype(np.int64) & 0x3F)
        two, three = (first & 0x1F) << 6 | byte(1), (first & 0x0F) << 12 | byte(1) << 6 | byte(2)
        four = (first & 0x07) << 18 | byte(1) << 12 | byte(2) << 6 | byte(3)
        point = np.where(first < 0xE0, two, np.where(first < 0xF0, three, four))
        kind[wide] = classes[np.minimum(point, 0x10FFFF)]
    return at, kind


def _starts(data: np.ndarray, cuts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    at, kind = _byte_classes(data, classes)
    n = len(at)
    if not n:
        return at
    char = data[at]
    edge = np.zeros(n + 1, bool)  # a text begins here
    edge[np.searchsorted(at, cuts)] = True
    edge[0] = edge[n] = True
    before = np.concatenate(([255], kind[:-1])).astype(np.uint8)
    before[edge[:-1]] = 255
    after_white = np.concatenate((kind[1:] >= WHITE, [True])) | edge[1:]
    white = kind >= WHITE
    # white space begins a word after anything else, and once more before the word that follows it
    start = np.where(white, (before < WHITE) | (before == 255) | ~after_white, (before != kind) & (before != BLANK))
    # contractions: an apostrophe that begins a word, and the letters after it
    mark = np.flatnonzero((char == ord("'")) & start)
    if len(mark):
        def ahead(k: int) -> np.ndarray:
            place = mark + k
            found = np.where(place < n, char[np.minimum(place, n - 1)], 0)
            for j in range(1, k + 1):
                found = np.where(edge[np.minimum(mark + j, n)], 0, found)
            return found
        one, two = ahead(1), ahead(2)
        short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        start[mark[short | long] + 1] = False
        ends = np.concatenate((mark[short] + 2, mark[long] + 3))
        start[ends[ends < n]] = True
    return at[start]


def word_starts(data: np.ndarray, cuts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the words begin in UTF-8 bytes; `cuts` are the sorted places where texts begin or end."""
    found = []
    for begin in range(0, len(data), STRIDE):
        low, high = max(0, begin - _MARGIN), min(len(data), begin + STRIDE + _MARGIN)
        near = cuts[(cuts >= low) & (cuts < high)] - low
        starts = _starts(data[low:high], near, classes) + low
        found.append(starts[(starts >= begin) & (starts < begin + STRIDE)])
    return np.concatenate(found) if found else np.zeros(0, np.int64)
