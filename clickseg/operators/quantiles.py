"""Exact order statistics without sorting or gathering whole columns.

Interpolated quartiles need the values at two exact ranks. Sorting a column
of a hundred billion values for that is wasteful, and Spark's exact
`percentile` aggregate holds every distinct value of a group in one task.
Here each rank is found by distributed selection:

1. one aggregation gives every column's count and, from a
   `percentile_approx` sketch, a narrow value bracket around each target rank;
2. one counting pass verifies, exactly, that each bracket holds its rank
   (values below the bracket <= rank < values up to its top), and counts the
   values inside;
3. brackets that hold many values are narrowed again with a sketch restricted
   to the bracket, until they hold few or stop shrinking, which they do when
   repeated values fill them;
4. a bracket with equal ends is the answer; in the others the different values
   are counted and ranked by their running count, so that repeats cost nothing.

Only counts and bracket ends reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_INF = float("inf")


def _positions(n: int, probs: Sequence[float]) -> list[tuple[float, int, int, float]]:
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1) if pos > lo else lo
        out.append((p, lo, hi, pos - lo))
    return out


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    accuracy: int = 20000, few: int = 100_000,
                    max_rounds: int = 8) -> dict[str, dict[float, float | None]]:
    """Linearly interpolated quantiles of each column at position p·(n−1).

    NULLs are ignored. Returns {column: {p: value}}; a column without values
    gives None for every p.
    """
    cols = list(cols)
    if not cols:
        return {}
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aliases = {c: f"c{i}" for i, c in enumerate(cols)}
    data = data.toDF(*[aliases[c] for c in cols])

    delta = 3.0 / accuracy
    first = data.agg(*(
        [F.count(a).alias(f"n_{a}") for a in aliases.values()]
        + [F.percentile_approx(a, [max(0.0, min(1.0, x)) for p in probs
                                   for x in (p - delta, p + delta)], accuracy).alias(f"q_{a}")
           for a in aliases.values()])).first()

    # targets: (alias, p, lo, hi, frac) -> bracket state
    targets = {}
    result: dict[str, dict[float, float | None]] = {}
    for c, a in aliases.items():
        n = first[f"n_{a}"]
        result[c] = {}
        if n == 0:
            for p in probs:
                result[c][p] = None
            continue
        approx = first[f"q_{a}"]
        for i, (p, lo, hi, frac) in enumerate(_positions(n, probs)):
            targets[(a, p)] = {"lo": lo, "hi": hi, "frac": frac, "column": c,
                               "held": (-_INF, _INF, 0, n), "next": (approx[2 * i], approx[2 * i + 1])}

    pending = list(targets)
    for _ in range(max_rounds):
        # count how many values lie below and inside each proposed bracket
        exprs = []
        for j, key in enumerate(pending):
            low, high = targets[key]["next"]
            exprs += [F.count_if(F.col(key[0]) < F.lit(low)).alias(f"b{j}"),
                      F.count_if(F.col(key[0]) <= F.lit(high)).alias(f"u{j}")]
        counts = data.agg(*exprs).first() if pending else None
        refine = []
        for j, key in enumerate(pending):
            t = targets[key]
            below, upto = counts[f"b{j}"], counts[f"u{j}"]
            shrinks = upto - below < t["held"][3]
            if below <= t["lo"] and upto > t["hi"]:
                t["held"] = (*t["next"], below, upto - below)
                if shrinks and t["held"][3] > few and t["held"][0] < t["held"][1]:
                    refine.append(key)
        pending = refine
        if not pending:
            break
        # narrow the brackets with sketches over the values inside them
        exprs = []
        for j, key in enumerate(pending):
            t = targets[key]
            low, high, below, inside = t["held"]
            v = F.when((F.col(key[0]) >= F.lit(low)) & (F.col(key[0]) <= F.lit(high)), F.col(key[0]))
            ranks = [(t[end] - below) / max(inside - 1, 1) for end in ("lo", "hi")]
            exprs.append(F.percentile_approx(
                v, [max(0.0, ranks[0] - delta), min(1.0, ranks[1] + delta)], accuracy).alias(f"r{j}"))
        narrowed = data.agg(*exprs).first()
        for j, key in enumerate(pending):
            targets[key]["next"] = tuple(narrowed[f"r{j}"])

    open_ = [key for key, t in targets.items() if t["held"][0] < t["held"][1]]
    ends = {key: (t["held"][0], t["held"][0]) for key, t in targets.items() if key not in open_}
    if open_:
        items = [F.when((F.col(key[0]) >= F.lit(targets[key]["held"][0])) & (F.col(key[0]) <= F.lit(targets[key]["held"][1])),
                        F.struct(F.lit(j).alias("t"), F.col(key[0]).alias("v"))) for j, key in enumerate(open_)]
        counted = (data.select(F.explode(F.array(*items)).alias("x")).where(F.col("x").isNotNull())
                   .groupBy("x.t", "x.v").agg(F.count(F.lit(1)).alias("n")))
        upto = F.sum("n").over(Window.partitionBy("t").orderBy("v"))
        wanted = [F.struct(F.lit(t["lo"] - t["held"][2]).alias("lo"), F.lit(t["hi"] - t["held"][2]).alias("hi"))
                  for t in map(targets.get, open_)]
        rows = (counted.withColumn("upto", upto).withColumn("rank", F.array(*wanted)[F.col("t")])
                .groupBy("t").agg(F.min(F.when(F.col("upto") > F.col("rank.lo"), F.col("v"))).alias("lo"),
                                  F.min(F.when(F.col("upto") > F.col("rank.hi"), F.col("v"))).alias("hi")).collect())
        ends |= {open_[r["t"]]: (r["lo"], r["hi"]) for r in rows}
    for (a, p), t in targets.items():
        low, high = ends[a, p]
        result[t["column"]][p] = low + (high - low) * t["frac"] if t["frac"] else low
    return result
