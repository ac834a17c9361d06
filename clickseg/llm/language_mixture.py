"""Language identification as a mixture: which languages a text holds, and how much of each.

Byte trigrams of lower-cased letters give every segment of a text (about fifty
bytes) a likelihood under each learned language. Expectation maximisation finds
the document's language proportions; languages are then dropped, smallest first,
for as long as the penalised likelihood improves without them. The language with
the largest proportion is the prediction and that proportion its score.

Texts that are null or have no letter get `und` with score 0. Repeated rows and
extra columns make no difference; with no labelled row at all every text is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickseg.llm import textbytes as tb

BUCKETS = 1 << 15
SEGMENT = 50
UNKNOWN = "und"

# letters and bytes of non-ASCII characters count; all else parts words
_FOLD = np.where((tb.LOWER >= ord("a")) & (tb.LOWER <= ord("z")) | (tb.LOWER >= 0x80), tb.LOWER, 0x20).astype(np.uint32)

COLUMNS = "lang_pred string, score double, languages array<string>, shares array<double>"


def trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that starts at each byte; the last two bytes have none."""
    x = _FOLD[data]
    code = x[:-2] | (x[1:-1] << np.uint32(8)) | (x[2:] << np.uint32(16))
    return ((code * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)


def fit(labelled: DataFrame, per_language: int = 4000) -> tuple[list[str], np.ndarray]:
    """(languages, log likelihood of every bucket under each) from columns doc_id, text and lang.

    Uses a seeded sample of about `per_language` documents of each language, or all
    of them where there are fewer. A task adds up its counts, so what is shuffled
    and collected is one row per language and bucket, whatever the number of texts.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, BUCKETS), np.float32)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])[F.col("lang")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                own = total.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for block in tb.blocks(batch.column(1).filter(pc.equal(batch.column(0), lang))):
                    if len(block.data) > 2:
                        own += np.bincount(trigrams(block.data), minlength=BUCKETS)
        for lang, own in total.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(own[used])],
                                             names=["lang", "bucket", "n"])

    rows = (known.where(draw < share).select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sizes)
    counts = np.full((len(languages), BUCKETS), 0.5)
    at = {lang: i for i, lang in enumerate(languages)}
    counts[rows["lang"].map(at).to_numpy(np.int64), rows["bucket"].to_numpy(np.int64)] += rows["n"].to_numpy(float)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _expectation_maximisation(like: np.ndarray, row: np.ndarray, allowed: np.ndarray,
                              rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares (row x language) and log likelihood per row, for segments sorted by row."""
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    size = np.diff(np.r_[first, len(row)])[:, None]
    which = np.repeat(np.arange(len(first)), size[:, 0])
    top = like.max(axis=1, keepdims=True)
    scaled = np.exp(like - top)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        part = scaled * share[which]
        part /= part.sum(axis=1, keepdims=True) + 1e-300
        share = np.add.reduceat(part, first) / size
    found = np.log((scaled * share[which]).sum(axis=1) + 1e-300) + top[:, 0]
    return share, np.add.reduceat(found, first)


def _has_letter(block: tb.Block) -> np.ndarray:
    """Whether each row has a letter of any script."""
    found = block.per_row((tb.LOWER[block.data] >= ord("a")) & (tb.LOWER[block.data] <= ord("z"))) > 0
    for row in np.flatnonzero(~found & (block.per_row(block.data >= 0x80) > 0)):
        text = block.data[block.offsets[row]:block.offsets[row + 1]].tobytes().decode("utf-8", "replace")
        found[row] = any(map(str.isalpha, text))
    return found


def mixture(block: tb.Block, table: np.ndarray, rounds: int, penalty: float) -> np.ndarray:
    """Language shares of every row of the block, whatever rows stand beside it; zeros where a row is empty."""
    out = np.zeros((block.rows, len(table)))
    if not len(block.data) or not len(table):
        return out
    # segments begin every SEGMENT bytes of a row, so none spans two rows
    per_row = -(-np.diff(block.offsets) // SEGMENT)
    row = np.repeat(np.arange(block.rows), per_row)
    if not len(row):
        return out
    place = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    starts = block.offsets[:-1][row] + place * SEGMENT
    # two spaces behind every row, so that its last bytes are not read together with the next row's first
    place = np.arange(len(block.data)) + 2 * np.repeat(np.arange(block.rows), np.diff(block.offsets))
    spaced = np.full(len(block.data) + 2 * block.rows, 0x20, np.uint8)
    spaced[place] = block.data
    grams = trigrams(spaced)[place]
    like = np.stack([np.add.reduceat(t[grams], starts) for t in table], axis=1).astype(float)
    rows = np.unique(row)
    allowed = np.ones((len(rows), len(table)), bool)
    share, best = _expectation_maximisation(like, row, allowed, rounds)
    cost = penalty * np.log(np.maximum(per_row[rows], 2))
    for _ in range(len(table) - 1):
        smaller = allowed.copy()
        smaller[np.arange(len(rows)), np.where(allowed, share, np.inf).argmin(axis=1)] = False
        smaller[allowed.sum(axis=1) == 1] = allowed[allowed.sum(axis=1) == 1]
        new_share, found = _expectation_maximisation(like, row, smaller, rounds)
        better = (found + cost >= best) & (smaller != allowed).any(axis=1)
        if not better.any():
            break
        allowed[better], share[better], best[better] = smaller[better], new_share[better], found[better]
    out[rows] = share
    return out


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], rounds: int = 12, penalty: float = 3.0,
            keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per row of `docs`: its `keep` columns, the main language, its share, and every language found."""
    languages, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table)  # one float per language and bucket

    def identify(block: tb.Block) -> list[pa.Array]:
        share = mixture(block, shared.value, rounds, penalty)
        share[~_has_letter(block)] = 0
        found = [np.flatnonzero(s > 0)[np.argsort(-s[s > 0], kind="stable")] for s in share]
        return [pa.array([languages[f[0]] if len(f) else UNKNOWN for f in found], pa.string()),
                pa.array([min(1.0, float(s[f[0]])) if len(f) else 0.0 for f, s in zip(found, share)], pa.float64()),
                pa.array([[languages[i] for i in f] for f in found], pa.list_(pa.string())),
                pa.array([s[f].tolist() for f, s in zip(found, share)], pa.list_(pa.float64()))]

    return tb.annotate(docs, COLUMNS, identify, keep)
