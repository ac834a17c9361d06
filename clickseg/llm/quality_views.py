"""Document quality by co-training two classifiers that see different things.

One logistic regression sees the text (its words, lines, letters and symbols), the other only
the metadata (source, language and stated length). Both start from the labelled documents. In
each round either one labels all unlabelled documents that it is sure of, and the other learns
from them beside the labelled ones. Both are then calibrated on labelled rows that took no
part, and their log odds are added to score every document.

Only the labelled rows are sampled, to about `labelled` of them. The features of every other
document are stored once; each learning step reads them, and its tasks send sums, not rows.
The documents labelled by the other classifier weigh as much in all as the labelled ones, so
learning is alike at every size. Null texts and metadata count as empty. Without labels of
both classes every document scores 0.5. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickseg.llm import textbytes as tb
from clickseg.session import ensure_checkpoint_dir

_BYTES = np.arange(256)
_KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "stop": np.isin(_BYTES, np.frombuffer(b".,;:?", np.uint8)),
    "mark": np.isin(_BYTES, np.frombuffer(b"!#$%&*+/<=>@\\^_`{|}~", np.uint8)),
    "bar": _BYTES == ord("|"),
    "beyond": _BYTES >= 128,
}
TEXT_FEATURES = len(_KINDS) + 7
SOURCES, LANGUAGES = 32, 8


def text_features(block: tb.Block) -> np.ndarray:
    """One row of TEXT_FEATURES numbers for every text."""
    starts, ends = tb.words(block)
    row, hashes = block.row_of(starts), tb.span_hashes(block.data, starts, ends)
    n_bytes = np.maximum(np.diff(block.offsets), 1)
    n_words = np.bincount(row, minlength=block.rows)
    per_word = np.maximum(n_words, 1)
    own = np.unique(tb.mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    again = np.zeros(len(row), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    line_start, line_end = tb.lines(block)
    line_row = block.row_of(np.minimum(line_start, max(len(block.data) - 1, 0)))
    line_keys = tb.mix(tb.span_hashes(block.data, line_start, line_end) ^ tb.mix(line_row.astype(np.uint64)))
    n_lines = 1 + block.per_row(block.data == 0x0A)
    own_lines = np.bincount(line_row[np.unique(line_keys, return_index=True)[1]], minlength=block.rows)
    return np.stack([
        *(block.per_row(kind[block.data]) / n_bytes for kind in _KINDS.values()),
        np.log1p(n_words), np.bincount(row, ends - starts, minlength=block.rows) / per_word / 10,
        np.bincount(row[own], minlength=block.rows) / per_word, np.bincount(row[again], minlength=block.rows) / per_word,
        np.log1p(n_lines), own_lines / n_lines, n_words < 10], axis=1).astype(np.float64)


def _bucket(column: str, n: int) -> Column:
    return (F.crc32(F.coalesce(column, F.lit("")).cast("binary")) % n).cast("int")


def _metadata() -> list[Column]:
    """What the metadata classifier sees: buckets of source and language, the stated length, and whether it is missing."""
    return [_bucket("source", SOURCES).alias("source"), _bucket("lang", LANGUAGES).alias("lang"),
            (F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0))) / 10).alias("size"),
            F.col("n_chars").isNull().cast("int").alias("no_size")]


def metadata_features(source: np.ndarray, lang: np.ndarray, size: np.ndarray, no_size: np.ndarray) -> np.ndarray:
    """One column per source and language bucket, and two for the length."""
    return np.c_[source[:, None] == np.arange(SOURCES), lang[:, None] == np.arange(LANGUAGES), size, no_size].astype(float)


@dataclass
class Logistic:
    """Logistic regression on standardised columns, with a slope and a shift from calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Logistic:
        """Newton's method; both classes weigh the same."""
        spread = x.std(axis=0)
        model = cls(x.mean(axis=0), np.where(spread > 1e-3, spread, 1.0), np.zeros(x.shape[1] + 1))
        for _ in range(25):
            if model.step(x, y) < 1e-6:
                break
        return model

    def step(self, x: np.ndarray, y: np.ndarray, taught: Sequence[np.ndarray] = (), ridge: float = 1.0) -> float:
        """One step towards the labels y, and towards the `taught` sums of both classes; returns its size."""
        z = self.standard(x)
        p = _chance(z @ self.weights)
        share = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
        slope = z.T @ (share * (p - y)) + ridge * self.weights
        curve = (z * (share * p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(slope))
        if taught and min(sums[0] for sums in taught) > 0:  # one class alone would only shift the odds
            for sums in taught:
                weight = 0.5 * len(y) / sums[0]
                slope += weight * sums[1:len(slope) + 1] / (FINE * GRID)
                curve += weight * sums[len(slope) + 1:].reshape(curve.shape) / (FINE * GRID * GRID)
        change = np.linalg.solve(curve, slope)
        self.weights = self.weights - change
        return float(np.abs(change).max())

    def sums(self, x: np.ndarray, label: int) -> np.ndarray:
        """Number, slope and curvature of rows with one label, in whole numbers: their order changes no digit."""
        z = np.round(self.standard(x) * GRID)
        p = _chance(z @ self.weights / GRID)
        return np.concatenate(([len(x)], z.T @ np.round((p - label) * FINE),
                               ((z * np.round(p * (1 - p) * FINE)[:, None]).T @ z).ravel())).astype(np.int64)

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.c_[np.clip((x - self.mean) / self.scale, -128, 128), np.ones(len(x))]

    def odds(self, x: np.ndarray) -> np.ndarray:
        raw = (x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]
        return self.slope * raw + self.shift

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Fits slope and shift so that the odds hold on rows not learned from."""
        raw = replace(self, slope=1.0, shift=0.0).odds(x)
        fitted = Logistic.fit(raw[:, None], y)
        self.slope = max(0.0, fitted.weights[0] / fitted.scale[0])
        self.shift = fitted.weights[1] - self.slope * fitted.mean[0]


GRID, FINE = 64, 1 << 14  # steps per unit, of standardised features and of chances
SURE = 3.0  # log odds: surer than 95 in a hundred
VIEWS = ["features", "source", "lang", "size", "no_size"]


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The rows as the text classifier and as the metadata classifier see them."""
    features, *metadata = (batch.column(c) for c in VIEWS)
    return (features.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, TEXT_FEATURES),
            metadata_features(*(column.to_numpy(zero_copy_only=False) for column in metadata)))


def _features(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """What both classifiers see of every document, and its `keep` columns."""
    return tb.annotate(docs.select("text", *keep, *_metadata()), "features array<float>", lambda block: [
        pa.array(list(text_features(block).astype(np.float32)), pa.list_(pa.float32()))], [*keep, *VIEWS[1:]])


def taught_sums(others: DataFrame, teachers: Sequence[Logistic], pupils: Sequence[Logistic]) -> list[list[np.ndarray]]:
    """For each pupil, the sums of all documents that the other view's teacher is sure are bad, and are good."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            views = _views(batch)
            odds = [teacher.odds(view) for teacher, view in zip(teachers, views)]
            total = total + np.concatenate([
                pupil.sums(view[(taught > SURE) if label else (taught < -SURE)], label)
                for pupil, view, taught in zip(pupils, views, reversed(odds)) for label in (0, 1)])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "amount"])

    widths = [1 + n + n * n for n in (len(pupil.weights) for pupil in pupils) for _ in (0, 1)]
    total = np.zeros(sum(widths))
    for row in others.mapInArrow(run, "place int, amount long").groupBy("place").agg(F.sum("amount").alias("amount")).collect():
        total[row["place"]] = row["amount"]
    parts = np.split(total, np.cumsum(widths)[:-1])
    return [parts[:2], parts[2:]]


def co_train(views: tuple[np.ndarray, np.ndarray], y: np.ndarray, held: np.ndarray, others: DataFrame,
             rounds: int = 5, steps: int = 2) -> tuple[Logistic, Logistic]:
    """Both calibrated classifiers, from labelled rows and the features of all other documents.

    Labelled rows marked in `held` serve for calibration only.
    """
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held = np.zeros(len(y), bool)  # too few labels to hold any out
    check = held if held.any() else ~held
    models = [Logistic.fit(view[~held], y[~held]) for view in views]
    for _ in range(rounds):
        for model, view in zip(models, views):
            model.calibrate(view[check], y[check])
        teachers = [replace(model) for model in models]
        for _ in range(steps):
            for model, view, taught in zip(models, views, taught_sums(others, teachers, models)):
                model.step(view[~held], y[~held], taught)
    for model, view in zip(models, views):
        model.calibrate(view[check], y[check])
    return models[0], models[1]


def fit(docs: DataFrame, labels: DataFrame, labelled: int = 6000) -> tuple[Logistic, Logistic] | None:
    """Co-trains on labels (doc_id, quality 0 or 1); None if one of the classes has no label."""
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, labelled / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = (_features(docs.join(F.broadcast(known), "doc_id"), ["doc_id", "quality"])
            .groupBy("doc_id").agg(F.min(F.struct("quality", *VIEWS)).alias("seen")).select("doc_id", "seen.*")
            .collect())  # one row per id, so bounded by `labelled`
    rows.sort(key=lambda r: [(x is not None, x or 0) for x in r])  # so that the order of rows changes nothing
    y = np.array([r["quality"] for r in rows], float)
    if len(set(y.tolist())) < 2:
        return None
    views = (np.array([r["features"] for r in rows], float), metadata_features(*(np.array([r[c] for r in rows]) for c in VIEWS[1:])))
    held = np.array([crc32(str(r["doc_id"]).encode()) % 4 == 0 for r in rows])
    others = _features(docs.join(F.broadcast(known.select("doc_id")), "doc_id", "left_anti"), []).checkpoint()
    return co_train(views, y, held, others)


META = ["source", "lang", "n_chars"]


def score(docs: DataFrame, models: tuple[Logistic, Logistic] | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The `keep` columns of every row, its quality from 0 to 1, what each view says, and whether it is kept."""
    text = tb.annotate(docs, "text_odds double", lambda block: [
        models[0].odds(text_features(block)) if models else np.zeros(block.rows)], [*keep, *META])
    odds = _metadata_odds(models[1]) if models else F.lit(0.0)
    total = F.col("text_odds") + F.col("metadata_odds")
    return (text.withColumn("metadata_odds", odds).withColumn("quality_score", 1 / (1 + F.exp(-total)))
            .withColumn("kept", F.col("quality_score") >= 0.5)
            .select(*keep, "quality_score", "text_odds", "metadata_odds", "kept"))


def _metadata_odds(model: Logistic) -> Column:
    """The metadata classifier as a column expression: one weight per source and language bucket."""
    unit = model.weights[:-1] / model.scale
    base = model.slope * (model.weights[-1] - unit @ model.mean) + model.shift
    unit = model.slope * unit
    weight = lambda values, column, n: F.element_at(F.array(*map(F.lit, map(float, values))), (
        F.crc32(F.coalesce(column, F.lit("")).cast("binary")) % n + 1).cast("int"))
    return (F.lit(float(base)) + weight(unit[:SOURCES], F.col("source"), SOURCES)
            + weight(unit[SOURCES:SOURCES + LANGUAGES], F.col("lang"), LANGUAGES)
            + F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0))) / 10 * float(unit[-2])
            + F.col("n_chars").isNull().cast("int") * float(unit[-1]))
