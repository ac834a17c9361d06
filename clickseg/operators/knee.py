"""The sorted k-distance curve, its summary, and radii at its knee.

The knee follows Satopää et al. ("Finding a Kneedle in a Haystack", ICDCS
Workshops 2011) for a convex, increasing curve. The curve has one row per
user, so nothing here runs over it in one task: positions come from a range
sort, neighbours of a position from equi-joins on position ± 1, and the
"latest extremum so far" walk from windows inside position buckets plus a
small carry table with one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickseg.operators.neighbors import K_DISTANCE_SQL
from clickseg.operators.ordering import with_positions
from clickseg.operators.quantiles import exact_quantiles

SENSITIVITIES = (0.5, 1.0)


def k_distance_curve(k_distances: DataFrame) -> DataFrame:
    """(position, k_distance): the distances ascending, positions from 0."""
    kd = k_distances.select("k_distance").where(F.col("k_distance").isNotNull())
    return with_positions(kd, ["k_distance"]).select("position", "k_distance")


def k_distance_summary(k_distances: DataFrame, approximate: bool = False,
                       accuracy: int = 10000) -> DataFrame:
    """points, min, q25, q50, q75, max and mean of the k-distances."""
    spark = k_distances.sparkSession
    kd = k_distances.select("k_distance").where(F.col("k_distance").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"), F.min("k_distance").alias("lo"),
            F.max("k_distance").alias("hi"), F.avg("k_distance").alias("mean")]
    if approximate:
        aggs.append(F.percentile_approx("k_distance", [0.25, 0.5, 0.75], accuracy).alias("q"))
    s = kd.agg(*aggs).first()
    if approximate:
        q = s["q"] or [None] * 3
    else:
        qs = exact_quantiles(kd, ["k_distance"], (0.25, 0.5, 0.75))["k_distance"]
        q = [qs[0.25], qs[0.5], qs[0.75]]
    return spark.createDataFrame(
        [(s["n"], s["lo"], q[0], q[1], q[2], s["hi"], s["mean"])],
        "points bigint, min double, q25 double, q50 double, q75 double, max double, mean double")


def _running_last(df: DataFrame, order: str, value: str, out: str, bucket: int) -> DataFrame:
    """Adds the last non-NULL `value` at or before each row in `order`."""
    b = F.floor(F.col(order) / F.lit(bucket))
    df = df.withColumn("_b", b)
    within = F.last(value, ignorenulls=True).over(
        Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumn("_within", within)
    tail = df.groupBy("_b").agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))
                                .alias("_tail"))
    carry = tail.withColumn("_carry", F.last("_tail", ignorenulls=True).over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    return (df.join(F.broadcast(carry.select("_b", "_carry")), "_b", "left")
            .withColumn(out, F.coalesce("_within", "_carry"))
            .drop("_b", "_within", "_carry"))


def knee_radius(curve: DataFrame, sensitivities: Sequence[float] = SENSITIVITIES,
                bucket: int = 1 << 20) -> DataFrame:
    """(sensitivity, position, radius) at the knee of the sorted curve.

    With x ascending, y_j = (x_j − x_0)/(x_{n−1} − x_0) and
    d_i = (1 − y_{n−1−i}) − i/(n−1). From the first local maximum of d the
    walk keeps the latest maximum m and threshold T = d_m − S/(n−1), reset
    to 0 at a local minimum, and stops at the first i with d_{i+1} < T: the
    knee is position n−1−m. No stop, a flat curve or n < 3 gives NULLs.
    """
    spark = curve.sparkSession
    stats = curve.agg(F.count(F.lit(1)).alias("n"), F.min("k_distance").alias("x0"),
                      F.max("k_distance").alias("xn")).first()
    n, x0, xn = stats["n"], stats["x0"], stats["xn"]
    schema = "sensitivity double, position bigint, radius double"
    if n is None or n < 3 or xn == x0:
        return spark.createDataFrame([(float(s), None, None) for s in sensitivities], schema)
    span = float(xn - x0)
    d = curve.select(
        (F.lit(n - 1) - F.col("position")).alias("i"), F.col("k_distance").alias("x"),
        ((F.lit(1.0) - (F.col("k_distance") - F.lit(x0)) / F.lit(span))
         - (F.lit(n - 1) - F.col("position")) / F.lit(float(n - 1))).alias("d"))
    prev = d.select((F.col("i") + 1).alias("i"), F.col("d").alias("d_prev"))
    nxt = d.select((F.col("i") - 1).alias("i"), F.col("d").alias("d_next"))
    g = d.join(prev, "i", "left").join(nxt, "i", "left")
    inner = (F.col("i") > 0) & (F.col("i") < n - 1)
    g = (g.withColumn("is_max", inner & (F.col("d_prev") <= F.col("d")) & (F.col("d") >= F.col("d_next")))
         .withColumn("is_min", inner & (F.col("d_prev") >= F.col("d")) & (F.col("d") <= F.col("d_next"))))
    first_max = g.where("is_max").agg(F.min("i")).first()[0]
    if first_max is None:
        return spark.createDataFrame([(float(s), None, None) for s in sensitivities], schema)
    g = g.withColumn("_max", F.when(F.col("is_max"), F.struct(F.col("i").alias("m"), F.col("d").alias("dm"),
                                                                F.col("x").alias("xm"))))
    g = g.withColumn("_ext", F.when(F.col("is_max") | F.col("is_min"),
                                    F.struct(F.col("i").alias("e"), F.col("is_min").alias("reset"))))
    g = _running_last(g, "i", "_max", "last_max", bucket)
    g = _running_last(g, "i", "_ext", "last_ext", bucket)
    walk = g.where((F.col("i") >= first_max) & (F.col("i") <= n - 2))
    rows = []
    for s in sensitivities:
        threshold = F.when(F.col("last_ext.reset"), F.lit(0.0)).otherwise(
            F.col("last_max.dm") - F.lit(s / (n - 1)))
        stop = walk.where(F.col("d_next") < threshold).agg(
            F.min_by(F.struct("last_max.m", "last_max.xm"), F.col("i")).alias("k")).first()["k"]
        if stop is None:
            rows.append((float(s), None, None))
        else:
            rows.append((float(s), int(n - 1 - stop["m"]), float(stop["xm"])))
    return spark.createDataFrame(rows, schema)


# Cross-check SQL (DuckDB) over the brute-force k-distances.
def _over_k_distances(select: str) -> str:
    return f"WITH kd AS ({K_DISTANCE_SQL}) {select}"


K_DISTANCE_SUMMARY_SQL = _over_k_distances(
    "SELECT count(*) AS points, min(k_distance) AS min, quantile_cont(k_distance, 0.25) AS q25, "
    "quantile_cont(k_distance, 0.5) AS q50, quantile_cont(k_distance, 0.75) AS q75, "
    "max(k_distance) AS max, avg(k_distance) AS mean FROM kd")

K_DISTANCE_CURVE_SQL = _over_k_distances(
    "SELECT (row_number() OVER (ORDER BY k_distance) - 1)::BIGINT AS position, k_distance FROM kd")

KNEE_RADIUS_SQL = _over_k_distances("""
, xs AS (SELECT row_number() OVER (ORDER BY k_distance) - 1 AS j, k_distance AS x FROM kd),
st AS (SELECT count(*) AS n, min(x) AS x0, max(x) AS xn FROM xs),
d AS (SELECT n - 1 - j AS i, x, (1.0 - (x - x0) / (xn - x0)) - (n - 1 - j) / (n - 1.0) AS d, n
      FROM xs, st WHERE n >= 3 AND xn > x0),
g AS (SELECT *, lag(d) OVER (ORDER BY i) AS dp, lead(d) OVER (ORDER BY i) AS dn FROM d),
f AS (SELECT *, coalesce(i > 0 AND i < n - 1 AND dp <= d AND d >= dn, false) AS is_max,
                coalesce(i > 0 AND i < n - 1 AND dp >= d AND d <= dn, false) AS is_min FROM g),
first_max AS (SELECT min(i) AS i0 FROM f WHERE is_max),
w AS (SELECT f.*,
        last_value(CASE WHEN is_max THEN i END IGNORE NULLS)
          OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m,
        last_value(CASE WHEN is_max OR is_min THEN i END IGNORE NULLS)
          OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
      FROM f),
w2 AS (SELECT w.i, w.n, w.dn, w.m, fm.d AS dm, fm.x AS xm, fe.is_min AS e_min
       FROM w JOIN f fm ON fm.i = w.m JOIN f fe ON fe.i = w.e),
s AS (SELECT 0.5::DOUBLE AS sensitivity UNION ALL SELECT 1.0::DOUBLE),
stops AS (SELECT s.sensitivity, min(w2.i) AS stop_i FROM s, w2, first_max
          WHERE w2.i >= first_max.i0 AND w2.i <= w2.n - 2
            AND w2.dn < CASE WHEN w2.e_min THEN 0.0 ELSE w2.dm - s.sensitivity / (w2.n - 1) END
          GROUP BY s.sensitivity)
SELECT s.sensitivity, (w2.n - 1 - w2.m)::BIGINT AS position, w2.xm AS radius
FROM s LEFT JOIN stops ON stops.sensitivity = s.sensitivity LEFT JOIN w2 ON w2.i = stops.stop_i
""")
