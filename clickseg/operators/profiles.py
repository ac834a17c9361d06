"""Segment profiles: what distinguishes each density cluster.

Means are aggregated per cluster on the wide table first and unpivoted
afterwards, so the long output costs clusters × features rows, not
users × features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickseg.operators.dbscan import DBSCAN_CLUSTERS_SQL, NOISE
from clickseg.operators.scaling import FEATURES_LONG_SQL
from clickseg.sources.tables import feature_columns, zero_filled_features


def display_points(pts: DataFrame, labels: DataFrame, id_col: str = "user_id") -> DataFrame:
    """Points with their cluster and a plot group: 'grey' for noise, else 'cluster <n>'."""
    display = F.when(F.col("cluster") == NOISE, F.lit("grey")).otherwise(
        F.concat(F.lit("cluster "), F.col("cluster").cast("string")))
    return (pts.join(labels, id_col)
            .select(id_col, "pc1", "pc2", "pc3", "cluster", display.alias("display")))


def _labelled_features(features: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[str]]:
    filled = zero_filled_features(features)
    return filled.join(labels.select("user_id", "cluster"), "user_id"), feature_columns(features)


def unpivot(wide: DataFrame, keys: Sequence[str], cols: Sequence[str], value: str) -> DataFrame:
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("double").alias(value))
                      for c in cols])
    return wide.select(*keys, F.explode(items).alias("_u")).select(*keys, "_u.feature", f"_u.{value}")


def cluster_means(features: DataFrame, labels: DataFrame) -> DataFrame:
    """(cluster, feature, users, mean) over unscaled features, noise left out."""
    joined, cols = _labelled_features(features, labels)
    per = (joined.where(F.col("cluster") != NOISE).groupBy("cluster")
           .agg(F.count(F.lit(1)).alias("users"), *[F.avg(F.col(f"`{c}`")).alias(c) for c in cols]))
    return unpivot(per, ["cluster", "users"], cols, "mean").select("cluster", "feature", "users", "mean")


def cluster_deviations(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Cluster mean minus the mean over all joined users, noise included."""
    joined, cols = _labelled_features(features, labels)
    overall = joined.agg(*[F.avg(F.col(f"`{c}`")).alias(c) for c in cols])
    glob = unpivot(overall, [], cols, "global_mean")
    means = cluster_means(features, labels).select("cluster", "feature", F.col("mean").alias("cluster_mean"))
    return (means.join(F.broadcast(glob), "feature")
            .select("cluster", "feature", "cluster_mean", "global_mean",
                    (F.col("cluster_mean") - F.col("global_mean")).alias("deviation")))


def top_cluster_features(deviations: DataFrame, n: int = 10) -> DataFrame:
    """Per cluster, the n features with the largest absolute deviation."""
    order = Window.partitionBy("cluster").orderBy(F.desc(F.abs("deviation")), F.asc("feature"))
    return (deviations.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= n).select("cluster", "rank", "feature", "deviation"))


def centres_from_labels(pts: DataFrame, labels: DataFrame, id_col: str = "user_id") -> DataFrame:
    """(cluster, pc1, pc2, pc3, users): the mean point of each non-noise cluster."""
    return (pts.join(labels, id_col).where(F.col("cluster") != NOISE).groupBy("cluster")
            .agg(F.avg("pc1").alias("pc1"), F.avg("pc2").alias("pc2"), F.avg("pc3").alias("pc3"),
                 F.count(F.lit(1)).alias("users"))
            .select(F.col("cluster").cast("int").alias("cluster"), "pc1", "pc2", "pc3", "users"))


# Cross-check SQL (DuckDB) for segment profiles over the DBSCAN labels at eps 0.3.
def _profile_sql(body: str) -> str:
    return (f"WITH labels AS ({DBSCAN_CLUSTERS_SQL}), long AS ({FEATURES_LONG_SQL}), "
            "lf AS (SELECT l.cluster, f.user_id, f.feature, f.value FROM long f "
            "JOIN labels l USING (user_id)), "
            "cm AS (SELECT cluster, feature, count(*) AS users, avg(value) AS mean FROM lf "
            "WHERE cluster <> -1 GROUP BY cluster, feature), "
            "gm AS (SELECT feature, avg(value) AS global_mean FROM lf GROUP BY feature), "
            "dev AS (SELECT cm.cluster, cm.feature, cm.mean AS cluster_mean, gm.global_mean, "
            "cm.mean - gm.global_mean AS deviation FROM cm JOIN gm USING (feature)) " + body)


CLUSTER_MEANS_SQL = _profile_sql("SELECT cluster, feature, users, mean FROM cm")
CLUSTER_DEVIATIONS_SQL = _profile_sql(
    "SELECT cluster, feature, cluster_mean, global_mean, deviation FROM dev")
TOP_CLUSTER_FEATURES_SQL = _profile_sql(
    "SELECT cluster, rank, feature, deviation FROM (SELECT cluster, feature, deviation, "
    "(row_number() OVER (PARTITION BY cluster ORDER BY abs(deviation) DESC, feature))::INTEGER AS rank "
    "FROM dev) WHERE rank <= 10")


def _centres_sql() -> str:
    return (f"WITH labels AS ({DBSCAN_CLUSTERS_SQL}) "
            "SELECT cluster, avg(pc1) AS pc1, avg(pc2) AS pc2, avg(pc3) AS pc3, count(*) AS users "
            "FROM user_points JOIN labels USING (user_id) WHERE cluster <> -1 GROUP BY cluster")


SEGMENT_MODEL_FROM_LABELS_SQL = _centres_sql()
