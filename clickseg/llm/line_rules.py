"""Line-first cleaning: drop bad lines, then reject documents that lose too much.

Every line is judged on seven kinds of evidence: navigation (cells parted by bars),
symbol noise, shouting, one word said over and over, boilerplate phrases (cookies,
newsletters, copyright), no end mark in its second half, and being a repeat of an earlier
line of its text. A line that was wrapped ends where its paragraph does. Lines that
fail are cut out of the text. A document is rejected if more than `max_lost` of
its word characters stood in failed lines, or if it fails the base limits: fewer
than `min_words` words, or over `max_repeated` per cent of them in 8-word windows that the
text holds more than once.

A null or blank text has no words and is rejected. Rows are judged one by one, so
repeated rows and ids get equal results; other columns are neither read nor needed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickseg.llm import textbytes as tb

WINDOW = 8
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
BARS = np.arange(256) == ord("|")
MARKS = SYMBOLS | (np.arange(256) == ord("!"))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
LOWER = (np.arange(256) >= 97) & (np.arange(256) <= 122)
WRAPPED_FROM = 40  # bytes of a line that may go on in the next one whatever that begins with
WORDS_PER_PHRASE = 20  # a line with fewer words for each boilerplate phrase fails

END_MARKS = [c.encode() for c in ".!?…。！？।؟۔"]
ALNUM = UPPER | LOWER | (np.arange(256) >= 48) & (np.arange(256) <= 57)
BOILERPLATE = re.compile((r"\b(?:" + "|".join([
    # English
    "(?:use|uses|accept|accept all|these|our) cookies", "cookie (?:policy|settings|notice)", "privacy policy", "terms of (?:use|service)",
    "terms and conditions", "all rights reserved", "copyright (?:©|\\(c\\)|[12][0-9]{3})", "subscribe to (?:our|the|this)",
    "(?:our|free|weekly|daily) newsletter", "sign up (?:for|to|now)", "(?:log|sign) in to", "click here", "read more", "share this",
    "follow us", "skip to (?:main )?content", "back to top", "powered by wordpress", "enable javascript", "lorem ipsum",
    # German
    "(?:verwendet|verwenden|nutzt|nutzen|akzeptieren) cookies", "alle rechte vorbehalten", "datenschutzerklärung", "newsletter (?:abonnieren|anmelden)",
    "unseren newsletter", "mehr lesen", "hier klicken",
    # French
    "(?:utilise|utilisons|accepter|accepter les|des) cookies", "tous droits réservés", "politique de confidentialité", "notre newsletter", "cliquez ici",
    "lire la suite",
    # Spanish
    "(?:utiliza|utilizamos|usamos|aceptar) cookies", "todos los derechos reservados", "política de privacidad", "nuestro boletín", "haga clic aquí",
    "leer más",
]) + r")|© ?[12][0-9]{3}").encode())

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, n_lines long, n_failed_lines long, lost_share double, clean_text string")


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks every key that occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def repeated_words(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Per row, the words inside windows of WINDOW words that its text holds twice or more."""
    windows = tb.window_hashes(hashes, WINDOW)
    whole = np.flatnonzero(row[:len(windows)] == row[WINDOW - 1:]) if len(windows) else np.zeros(0, np.int64)
    found = whole[_repeats(tb.mix(windows[whole] + row[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))]
    cover = np.zeros(len(row) + WINDOW, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + WINDOW, -1)
    return np.bincount(row[np.cumsum(cover)[:len(row)] > 0], minlength=rows)


def sentence_ends(data: np.ndarray, line_end: np.ndarray) -> np.ndarray:
    """Marks the last byte of every end mark that no letter or digit follows directly on its line."""
    followed = np.append(ALNUM[data[1:]], False)
    followed[line_end - 1] = False
    out = np.isin(data, [c[0] for c in END_MARKS if len(c) == 1]) & ~followed
    for mark in END_MARKS:
        if 1 < len(mark) <= len(data):
            last = np.flatnonzero(data[len(mark) - 1:] == mark[-1]) + len(mark) - 1
            for back in range(1, len(mark)):
                last = last[data[last - back] == mark[-1 - back]]
            out[last] = True
    return out


def finished(data: np.ndarray, line_row: np.ndarray, line_start: np.ndarray, line_end: np.ndarray,
             first_word: np.ndarray) -> np.ndarray:
    """Whether each line, or the wrapped paragraph that it is part of, ends with an end mark.

    A few words after the last finished sentence do no harm, up to half of the line.
    `first_word` is the place of each line's first word, -1 if it has none.
    """
    if not len(data):
        return np.zeros(len(line_start), bool)
    last = np.maximum.accumulate(np.where(sentence_ends(data, line_end), np.arange(len(data)), -1))
    size = line_end - line_start
    ended = (size > 0) & (2 * (last[line_end - 1] + 1 - line_start) > size)
    following = np.append(data, 0)[first_word + 1]
    lower = LOWER[data[first_word]] | (data[first_word] == 0xC3) & (following >= 0xA0)  # a-z, à-ÿ
    goes_on = np.zeros(len(line_start), bool)
    goes_on[:-1] = (~ended[:-1] & (line_row[1:] == line_row[:-1]) & (first_word[:-1] >= 0) & (first_word[1:] >= 0)
                    & (lower[1:] | (size[:-1] >= WRAPPED_FROM)))
    stop = np.where(goes_on, len(goes_on), np.arange(len(goes_on)))
    return ended[np.minimum.accumulate(stop[::-1])[::-1]]


def measure(block: tb.Block, max_lost: float, min_words: int, max_repeated: int) -> dict[str, np.ndarray | pa.Array]:
    data, rows = block.data, block.rows
    starts, ends = tb.words(block)
    row, hashes = block.row_of(starts), tb.span_hashes(data, starts, ends)
    in_word = ~tb.SPACE[data]
    chars = in_word & ((data & 0xC0) != 0x80)
    n_words = np.bincount(row, minlength=rows)
    n_repeat = repeated_words(row, hashes, rows)

    line_start, line_end = tb.lines(block)
    line_row = np.repeat(np.arange(rows), 1 + block.per_row(data == 0x0A))
    total = {name: np.concatenate(([0], np.cumsum(mask, dtype=np.int64))) for name, mask in (
        ("chars", chars), ("bars", BARS[data]), ("marks", MARKS[data]), ("upper", UPPER[data]), ("lower", LOWER[data]))}
    of_line = {name: t[line_end] - t[line_start] for name, t in total.items()}
    line_of_word = np.searchsorted(line_start, starts, "right") - 1
    line_words = np.bincount(line_of_word, minlength=len(line_start))
    again = np.zeros(len(row), bool)  # the same word as the one before it on the line
    again[1:] = (hashes[1:] == hashes[:-1]) & (line_of_word[1:] == line_of_word[:-1])
    line_again = np.bincount(line_of_word[again], minlength=len(line_start))
    full = line_words > 0

    keys = tb.mix(tb.span_hashes(data, line_start, line_end) ^ tb.mix(line_row.astype(np.uint64)))[full]
    seen = np.ones(len(keys), bool)
    seen[np.unique(keys, return_index=True)[1]] = False
    n_dup = np.bincount(line_row[full][seen], minlength=rows)
    repeat = np.zeros(len(line_start), bool)
    repeat[np.flatnonzero(full)[seen]] = True

    first_word = np.full(len(line_start), -1)
    first_word[line_of_word[::-1]] = starts[::-1]
    phrases = [m.start() for m in BOILERPLATE.finditer(tb.LOWER[data].tobytes())]
    line_phrases = np.bincount(np.searchsorted(line_start, phrases, "right") - 1, minlength=len(line_start))

    failed = full & (
        (of_line["bars"] * 4 >= line_words)                                       # navigation
        & (of_line["bars"] > 0)
        | (of_line["marks"] > line_words)                                         # symbol noise
        | (of_line["upper"] > 2 * of_line["lower"]) & (line_words >= 3)           # shouting
        | (2 * line_again > line_words) & (line_words >= 4)                       # one word over and over
        | (WORDS_PER_PHRASE * line_phrases > line_words)                          # boilerplate
        | ~finished(data, line_row, line_start, line_end, first_word)
        | repeat)
    word_chars = block.per_row(chars)
    lost = np.bincount(line_row[failed], of_line["chars"][failed], minlength=rows)
    lost_share = lost / np.maximum(word_chars, 1)
    base = (n_words < min_words) | (100 * n_repeat > max_repeated * n_words)
    raw = data.tobytes()
    text = [raw[a:b] for a, b in zip(block.offsets[:-1], block.offsets[1:])]
    first_line = np.searchsorted(line_row, np.arange(rows + 1))
    for i in np.unique(line_row[failed]):
        text[i] = b"\n".join(raw[line_start[k]:line_end[k]]
                             for k in range(first_line[i], first_line[i + 1]) if not failed[k])
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": block.per_row(SYMBOLS[data]),
        "n_dup_lines": n_dup, "n_repeat_words": n_repeat, "base_failed": base,
        "kept": ~base & (lost_share <= max_lost), "n_lines": np.bincount(line_row[full], minlength=rows),
        "n_failed_lines": np.bincount(line_row[failed], minlength=rows), "lost_share": lost_share,
        "clean_text": pa.array(text, pa.string()),
    }


def clean_lines(docs: DataFrame, max_lost: float = 0.3, min_words: int = 20,
                max_repeated: int = 30, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per row of `docs`: its `keep` columns, the counts, the verdict and the text without failed lines."""
    return tb.annotate(docs, COLUMNS, lambda block: list(measure(block, max_lost, min_words, max_repeated).values()), keep)
