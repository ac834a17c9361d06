"""Segment discovery without a model, and the whole exploration study.

segment_discovery: standard-scale every feature (population deviation),
project on three principal components, compute every user's exact 4th
nearest-neighbour distance, propose radii at the knee of the sorted curve,
sweep DBSCAN over them and keep the radius with the best silhouette on the
seeded evaluation sample. When the knee proposes nothing usable, the
k-distance quartiles are the candidates, and when no radius gives two
clusters the first candidate is used; the chosen radius is reported.

segment_study chains the exploration the study runs on an event log:
sampled profiles, features from all events, discovery, and segment profiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickseg.operators import knee as KN
from clickseg.operators import reports as R
from clickseg.operators import scaling as S
from clickseg.operators.evaluation import eps_sweep
from clickseg.operators.events import sample_events
from clickseg.operators.features import user_features
from clickseg.operators.neighbors import k_distance
from clickseg.operators.profiles import cluster_deviations, top_cluster_features
from clickseg.session import scratch_path
from clickseg.sources.tables import feature_columns, zero_filled_features


def standardised_points(features: DataFrame, k: int = 3) -> tuple[DataFrame, dict]:
    """(user_id, pc1..pc3) of standardised features and the fitted PCA."""
    cols = feature_columns(features)
    filled = zero_filled_features(features)
    params = S.standard_params(filled, cols)
    scaled = S.apply_scaling(filled, {c: params[c][0] for c in cols}, {c: params[c][1] for c in cols})
    pca = S.fit_pca(scaled, cols, k)
    return S.project(scaled, cols, pca["centre"], pca["axes"]), pca


def propose_radii(points: DataFrame, min_samples: int = 4) -> list[float]:
    kd = k_distance(points, k=min_samples).checkpoint(eager=True)
    curve = KN.k_distance_curve(kd)
    radii = [r["radius"] for r in KN.knee_radius(curve).collect()
             if r["radius"] is not None and r["radius"] > 0]
    if not radii:
        summary = KN.k_distance_summary(kd).first()
        radii = [q for q in (summary["q25"], summary["q50"], summary["q75"]) if q and q > 0]
    if not radii:
        raise ValueError("no usable density radius")
    return radii


def segment_discovery(features: DataFrame, candidates: Sequence[float] | None = None,
                      min_samples: int = 4) -> DataFrame:
    """(user_id, pc1, pc2, pc3, cluster, eps): a density segment per user."""
    spark = features.sparkSession
    points, _ = standardised_points(features)
    # Read back from a table, points have their true size. That of the feature table, whose columns compress
    # far better, would make joins send all points through the driver to every task.
    stored = scratch_path(spark, "points")
    points.where(F.col("user_id").isNotNull()).write.parquet(stored)
    points = spark.read.schema(points.schema).parquet(stored)
    radii = list(candidates) if candidates else propose_radii(points, min_samples)
    table, labels = eps_sweep(points, radii, min_samples)
    chosen = table.where("chosen").first()["eps"]
    return (points.join(labels[chosen], "user_id")
            .select("user_id", "pc1", "pc2", "pc3", "cluster", F.lit(chosen).alias("eps")))


def exploration_report(events: DataFrame) -> DataFrame:
    """The first look at an event log in one table: (section, item, value).

    Sections: events per type, conversion rates, buyers, purchases and revenue per day,
    and the missing share and different values of every column.
    """
    def rows(table: DataFrame, item: Column, **sections: str) -> DataFrame:
        figures = [F.struct(F.lit(s).alias("section"), item.cast("string").alias("item"),
                            F.col(c).cast("double").alias("value")) for s, c in sections.items()]
        return table.select(F.inline(F.array(*figures)))

    def items(section: str, table: DataFrame, *names: str) -> DataFrame:
        figures = [F.struct(F.lit(section).alias("section"), F.lit(n).alias("item"),
                            F.col(n).cast("double").alias("value")) for n in names]
        return table.select(F.inline(F.array(*figures)))

    parts = [
        rows(R.event_frequencies(events), F.col("event_type"), event_types="events"),
        items("funnel", R.funnel_rates(events), "view_to_cart", "cart_to_purchase", "view_to_purchase"),
        items("buyers", R.buyer_stats(events), "buyers", "purchases_per_buyer"),
        items("buyers", R.max_purchases(events), "max_per_user", "max_per_session"),
        rows(R.daily_purchases(events), F.col("event_date"), daily_purchases="purchases"),
        rows(R.daily_revenue(events), F.col("event_date"), daily_revenue="revenue"),
        rows(R.null_unique_profile(events), F.col("column"), missing_pct="null_pct", distinct_values="distinct_values"),
    ]
    return reduce(DataFrame.unionAll, parts)


def segment_study(events: DataFrame, fraction: float = 0.001, seed: int = 42,
                  candidates: Sequence[float] | None = None) -> DataFrame:
    """The study's findings as (section, cluster, item, value).

    First the sections of `exploration_report` on a seeded sample of the events, without
    a cluster; then, from all events, every segment's `users`, its `top_features` with their
    deviation from the overall mean, and the `radius` chosen.
    """
    sample = sample_events(events, fraction, seed).checkpoint(eager=True)
    none = F.lit(None).cast("int")
    first = exploration_report(sample).select("section", none.alias("cluster"), "item", "value")
    features = user_features(events, variant="study").checkpoint(eager=True)
    seg = segment_discovery(features, candidates)
    labels = seg.select("user_id", "cluster")
    top = top_cluster_features(cluster_deviations(features, labels))
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("users"))
    radius = seg.select("eps").limit(1)

    def found(table: DataFrame, section: str, cluster: Column, item: Column, value: str) -> DataFrame:
        return table.select(F.lit(section), cluster.cast("int"), item, F.col(value).cast("double"))

    return (first.unionAll(found(sizes, "users", F.col("cluster"), F.lit("users"), "users"))
            .unionAll(found(top, "top_features", F.col("cluster"), F.col("feature"), "deviation"))
            .unionAll(found(radius, "radius", none, F.lit("eps"), "eps")))
