"""Ready-to-run jobs: each takes a session and the folder holding the tables.

These are the named entry points a scheduler calls. Each reads the tables it
needs from `root` (Parquet, one folder per table), runs the operators, and
returns the result as a DataFrame. Jobs that write tables (ingest, feed
loads, model fitting) write below the shared work root of the session's
`spark.checkpoint.dir`.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickseg.operators import customers as CU
from clickseg.operators import evaluation as EV
from clickseg.operators import features as FE
from clickseg.operators import forecast as FO
from clickseg.operators import knee as KN
from clickseg.operators import profiles as PR
from clickseg.operators import reports as R
from clickseg.operators import scaling as S
from clickseg.operators import segments as SG
from clickseg.operators import significance as SI
from clickseg.operators.dbscan import dbscan
from clickseg.functions.numeric import money
from clickseg.operators.events import event_time_parts as _time_parts
from clickseg.operators.events import EVENT_TYPES, is_type, one_hot, valid_events
from clickseg.operators.events import sample_events as _sample
from clickseg.operators.neighbors import k_distance as _k_distance
from clickseg.plans import ingest as IN
from clickseg.plans import scoring as SC
from clickseg.plans import study as ST
from clickseg.session import ensure_checkpoint_dir, output_path
from clickseg.sources.tables import (
    feature_columns, read_table, table_path, write_table, zero_filled_features)

# The radius and density threshold of the study's standard clustering.
EPS = 0.3
MIN_SAMPLES = 4
SWEEP = (0.15, 0.3, 0.6)
# The end of the stored month; purchases after it are forecast.
FORECAST_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_events")


def _features(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_features")


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_points")


def _labels(spark: SparkSession, root: str, eps: float = EPS) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return dbscan(_points(spark, root), eps, MIN_SAMPLES).checkpoint(eager=True)


def _labelled_points(spark: SparkSession, root: str) -> DataFrame:
    return _points(spark, root).join(_labels(spark, root), "user_id")


# ------------------------------------------------------------- event reports

def event_time_parts(spark: SparkSession, root: str) -> DataFrame:
    return _time_parts(_events(spark, root))


def sample_events(spark: SparkSession, root: str) -> DataFrame:
    return _sample(_events(spark, root), 0.001, 42)


def distinct_category_count(spark: SparkSession, root: str) -> DataFrame:
    return R.distinct_category_count(_events(spark, root))


def describe_events(spark: SparkSession, root: str) -> DataFrame:
    return R.describe_events(_events(spark, root))


def approx_describe_events(spark: SparkSession, root: str) -> DataFrame:
    return R.describe_events(_events(spark, root), approximate=True)


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    return R.describe_table(_features(spark, root))


def event_type_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Every event with a flag per event type instead of its type."""
    return one_hot(_events(spark, root), "event_type", EVENT_TYPES)


def exploration_report(spark: SparkSession, root: str) -> DataFrame:
    """Event types, conversion, buyers, daily sales and missing values in one table."""
    return ST.exploration_report(_events(spark, root))


def column_info(spark: SparkSession, root: str) -> DataFrame:
    return R.column_info(_events(spark, root))


def null_unique_profile_events(spark: SparkSession, root: str) -> DataFrame:
    return R.null_unique_profile(_events(spark, root))


def approx_null_unique_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.null_unique_profile(_events(spark, root), approximate=True)


def null_unique_profile_features(spark: SparkSession, root: str) -> DataFrame:
    return R.null_unique_profile(_features(spark, root))


def event_type_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return R.event_frequencies(_events(spark, root))


def funnel_rates(spark: SparkSession, root: str) -> DataFrame:
    return R.funnel_rates(_events(spark, root))


def buyer_stats(spark: SparkSession, root: str) -> DataFrame:
    return R.buyer_stats(_events(spark, root))


def max_purchases(spark: SparkSession, root: str) -> DataFrame:
    return R.max_purchases(_events(spark, root))


def daily_purchases(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_purchases(_events(spark, root))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_revenue(_events(spark, root))


def daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_funnel(_events(spark, root))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    return CU.abandoned_carts(_events(spark, root))


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Cohorts over the stored month and the loads that followed it."""
    feed = read_table(spark, root, "event_feed").drop("loaded_at")
    return CU.retention_cohorts(_events(spark, root).unionByName(feed))


def cart_visit_groups(spark: SparkSession, root: str) -> DataFrame:
    return CU.cart_visit_groups(_events(spark, root))


def purchase_chi_square(spark: SparkSession, root: str) -> DataFrame:
    return SI.purchase_chi_square(_events(spark, root))


def purchase_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Who of the stored month's users buys in the loads that followed; model and quality are saved beside the forecast."""
    folder = f"{output_path(spark, 'purchase_forecast')}/{uuid.uuid4().hex}"
    examples = FO.forecast_examples(_events(spark, root), read_table(spark, root, "event_feed"), FORECAST_CUTOFF)
    examples.write.parquet(f"{folder}/examples")
    examples = spark.read.parquet(f"{folder}/examples")
    model = FO.train_forecast(examples)
    if model is not None:
        model.save(f"{folder}/model")
    FO.purchase_forecast(examples, model).write.parquet(f"{folder}/forecast")
    forecast = spark.read.parquet(f"{folder}/forecast")
    FO.forecast_quality(forecast).write.parquet(f"{folder}/quality")
    return forecast


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return R.duplicate_rows(_events(spark, root))


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    features = _features(spark, root)
    return R.correlation_matrix(features, feature_columns(features))


# ------------------------------------------------------- features and vocabulary

def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return FE.category_vocabulary(_events(spark, root))


def category_purchase_counts(spark: SparkSession, root: str) -> DataFrame:
    return FE.category_purchase_counts(_events(spark, root))


def vocabulary_drift(spark: SparkSession, root: str) -> DataFrame:
    return FE.vocabulary_drift(_features(spark, root), _events(spark, root))


def user_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The daily feature job: features of every user, written as a table."""
    version = write_table(FE.user_features(_events(spark, root)), output_path(spark, "user_feature_table"))
    return spark.read.parquet(version)


def feature_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every user's features at the end of each day of the log, written as a table."""
    return spark.read.parquet(write_table(FE.feature_history(_events(spark, root)), output_path(spark, "feature_history")))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the features of today's events have moved from the stored ones; categories have a report of their own."""
    stored = _features(spark, root).where("user_id IS NOT NULL")
    cols = [c for c in feature_columns(stored) if not c.startswith("cat_")]
    return SI.feature_drift(stored, FE.user_features(_events(spark, root)), cols)


def study_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The study's unrounded features of every user, categories named by rank."""
    return FE.by_rank(FE.user_features(_events(spark, root), variant="study"))


# ------------------------------------------------------------ scaling and PCA

# The columns that the feature job standardises for modelling; the others are ratios and shares already.
ZSCORE_COLUMNS = ("total_views", "total_cart", "total_purchase", "unique_categories",
                  "total_spent", "avg_basket", "recency_days", "peak_hour")


def zscore_features(spark: SparkSession, root: str) -> DataFrame:
    """The stored features with eight columns as z-scores, which come first, and the others as they are."""
    scaled = S.zscore_columns(_features(spark, root), ZSCORE_COLUMNS)
    first = ["user_id", *[f"{c}_scaled" for c in ZSCORE_COLUMNS]]
    return scaled.select(*first, *[c for c in scaled.columns if c not in first])


def standard_scale_features(spark: SparkSession, root: str) -> DataFrame:
    features = _features(spark, root)
    cols = feature_columns(features)
    filled = zero_filled_features(features)
    params = S.standard_params(filled, cols)
    scaled = S.apply_scaling(filled, {c: params[c][0] for c in cols}, {c: params[c][1] for c in cols})
    return S.to_long(scaled, cols)


def _robust_scale(spark: SparkSession, root: str, approximate: bool) -> DataFrame:
    features = _features(spark, root)
    cols = feature_columns(features)
    filled = zero_filled_features(features)
    params = S.robust_params(filled, cols, approximate=approximate)
    scaled = S.apply_scaling(filled, {c: params[c][1] for c in cols}, {c: params[c][3] for c in cols})
    return S.to_long(scaled, cols)


def robust_scale_features(spark: SparkSession, root: str) -> DataFrame:
    return _robust_scale(spark, root, approximate=False)


def approx_robust_scale(spark: SparkSession, root: str) -> DataFrame:
    return _robust_scale(spark, root, approximate=True)


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    points, _ = ST.standardised_points(_features(spark, root))
    return points


def pca_explained_variance(spark: SparkSession, root: str) -> DataFrame:
    _, pca = ST.standardised_points(_features(spark, root))
    return spark.createDataFrame(S.explained_variance(pca["eigenvalues"], 3),
                                 "component int, variance_ratio double, cumulative double")


def _model_path(spark: SparkSession, root: str) -> str:
    """Where the scoring model of these tables is kept; other tables have their own."""
    tags = [IN.source_tag(read_table(spark, root, t)) for t in ("user_features", "segment_model")]
    return output_path(spark, f"scoring_model-{'-'.join(tags)}")


def _saved_model(spark: SparkSession, root: str) -> SC.ScoringModel:
    ensure_checkpoint_dir(spark)
    return SC.ensure_model(_features(spark, root), read_table(spark, root, "segment_model"), _model_path(spark, root))[0]


def robust_scaler_params(spark: SparkSession, root: str) -> DataFrame:
    """The scaler with which users are scored, fitted on the first run and read back later."""
    return SC.scaler_table(spark, _saved_model(spark, root))


def pca_axes(spark: SparkSession, root: str) -> DataFrame:
    """The principal axes with which users are scored, fitted on the first run and read back later."""
    return SC.axes_table(spark, _saved_model(spark, root))


def scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stored feature row plus its segment, written as the scored table."""
    ensure_checkpoint_dir(spark)
    scored = SC.scoring_job(_features(spark, root), read_table(spark, root, "segment_model"), _model_path(spark, root))
    return spark.read.parquet(write_table(scored, output_path(spark, "scored_users")))


def daily_segment_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Takes in new loads, rebuilds all features, scores them with the saved model, and sets each user's segment beside the last one.

    The model and its categories stay as they were fitted, so that only behaviour moves a user.
    """
    ensure_checkpoint_dir(spark)
    stored = _features(spark, root).where("user_id IS NOT NULL")
    model, centres = SC.ensure_model(_features(spark, root), read_table(spark, root, "segment_model"), _model_path(spark, root))
    features = FE.user_features(feed_append(spark, root), FE.stored_vocabulary(stored))
    features = spark.read.parquet(write_table(features, output_path(spark, "refreshed_features")))
    scored = spark.read.parquet(write_table(SC.score_users(features, model, centres), output_path(spark, "refreshed_segments")))
    before = SC.score_users(stored, model, centres).select("user_id", F.col("cluster").alias("previous_cluster"))
    return before.join(scored.select("user_id", "cluster"), "user_id", "full_outer").select("user_id", "previous_cluster", "cluster")


def warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """Both scheduled jobs over catalog tables, with the stored events under the name of the raw ones."""
    ensure_checkpoint_dir(spark)
    tag = IN.source_tag(_events(spark, root))
    names = [f"{name}_{tag}" for name in ("raw_events", "features", "scored_users")]
    spark.sql(f"CREATE OR REPLACE VIEW {names[0]} AS SELECT * FROM parquet.`{table_path(root, 'shop_events')}`")
    return SC.warehouse_run(spark, *names, read_table(spark, root, "segment_model"), output_path(spark, "warehouse"))


def scored_segment_profile(spark: SparkSession, root: str) -> DataFrame:
    scored = scoring_job(spark, root)
    cols = [c for c in scored.columns if c not in ("user_id", "cluster")]
    per = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("users"),
                                        *[F.avg(F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0))).alias(c) for c in cols])
    return PR.unpivot(per, ["cluster", "users"], cols, "mean").select("cluster", "feature", "users", "mean")


def _segment_events(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    scored = scoring_job(spark, root).select("user_id", "cluster")
    return valid_events(_events(spark, root)), scored


def funnel_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Funnel per scored segment; events are summed per user before the join."""
    events, scored = _segment_events(spark, root)
    per_user = events.groupBy("user_id").agg(*R.type_counts())
    per = (per_user.join(scored, "user_id").groupBy("cluster")
           .agg(F.sum("views").alias("views"), F.sum("carts").alias("carts"),
                F.sum("purchases").alias("purchases")))
    return per.select("cluster", *R.funnel_columns())


def revenue_by_segment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per scored segment; events are summed per user and day first."""
    events, scored = _segment_events(spark, root)
    purchase = is_type("purchase")
    per_user_day = events.groupBy("user_id", "event_date").agg(
        F.count_if(purchase).alias("purchases"),
        F.sum(F.when(purchase, money(F.col("price")))).alias("revenue"))
    return (per_user_day.join(scored, "user_id").groupBy("event_date", "cluster")
            .agg(F.sum("purchases").alias("purchases"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue")))


# ------------------------------------------------------------ neighbours

def k_distance(spark: SparkSession, root: str) -> DataFrame:
    return _k_distance(_points(spark, root), k=MIN_SAMPLES)


def _kd(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return _k_distance(_points(spark, root), k=MIN_SAMPLES).checkpoint(eager=True)


def k_distance_curve(spark: SparkSession, root: str) -> DataFrame:
    return KN.k_distance_curve(_kd(spark, root))


def k_distance_summary(spark: SparkSession, root: str) -> DataFrame:
    return KN.k_distance_summary(_kd(spark, root))


def approx_k_distance_summary(spark: SparkSession, root: str) -> DataFrame:
    return KN.k_distance_summary(_kd(spark, root), approximate=True)


def knee_radius(spark: SparkSession, root: str) -> DataFrame:
    return KN.knee_radius(KN.k_distance_curve(_kd(spark, root)))


# ------------------------------------------------------------ density clusters

def dbscan_clusters(spark: SparkSession, root: str) -> DataFrame:
    return _labels(spark, root)


def cluster_display_points(spark: SparkSession, root: str) -> DataFrame:
    return PR.display_points(_points(spark, root), _labels(spark, root))


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    return EV.cluster_summary(_labels(spark, root))


def evaluation_sample(spark: SparkSession, root: str) -> DataFrame:
    return EV.evaluation_sample(_labelled_points(spark, root)).select(
        "user_id", "pc1", "pc2", "pc3", "cluster")


def _scored_sample(spark: SparkSession, root: str) -> DataFrame:
    return evaluation_sample(spark, root).checkpoint(eager=True)


def silhouette_sample(spark: SparkSession, root: str) -> DataFrame:
    return EV.silhouette(_scored_sample(spark, root))


def calinski_harabasz(spark: SparkSession, root: str) -> DataFrame:
    return EV.calinski_harabasz(_scored_sample(spark, root))


def davies_bouldin(spark: SparkSession, root: str) -> DataFrame:
    return EV.davies_bouldin(_scored_sample(spark, root))


def eps_sweep(spark: SparkSession, root: str) -> DataFrame:
    table, _ = EV.eps_sweep(_points(spark, root), SWEEP, MIN_SAMPLES)
    return table


def cluster_means(spark: SparkSession, root: str) -> DataFrame:
    return PR.cluster_means(_features(spark, root), _labels(spark, root))


def cluster_deviations(spark: SparkSession, root: str) -> DataFrame:
    return PR.cluster_deviations(_features(spark, root), _labels(spark, root))


def top_cluster_features(spark: SparkSession, root: str) -> DataFrame:
    return PR.top_cluster_features(cluster_deviations(spark, root))


def segment_model_from_labels(spark: SparkSession, root: str) -> DataFrame:
    """Centres of the density clusters, written as the stored segment model."""
    centres = PR.centres_from_labels(_points(spark, root), _labels(spark, root))
    path = output_path(spark, "segment_model_from_labels")
    write_table(SG.model_table(centres), path)
    return centres


def assign_segments(spark: SparkSession, root: str) -> DataFrame:
    return SG.assign_segments(_points(spark, root), read_table(spark, root, "segment_model"))


def segment_anova(spark: SparkSession, root: str) -> DataFrame:
    """Which stored features differ between the segments of the projected users."""
    features = _features(spark, root)
    segments = assign_segments(spark, root).select("user_id", "cluster")
    return SI.segment_anova(zero_filled_features(features).join(segments, "user_id"), feature_columns(features))


def train_segment_model(spark: SparkSession, root: str) -> DataFrame:
    """k-means warm-started from the stored model, written as a new model table."""
    trained = SG.train_kmeans(_points(spark, root), read_table(spark, root, "segment_model"))
    write_table(SG.model_table(trained), output_path(spark, "trained_segment_model"))
    return trained


def approx_silhouette_full(spark: SparkSession, root: str) -> DataFrame:
    return EV.approx_silhouette(_labelled_points(spark, root))


# ------------------------------------------------------------ pipelines

def segment_discovery(spark: SparkSession, root: str) -> DataFrame:
    return ST.segment_discovery(_features(spark, root))


def segment_study(spark: SparkSession, root: str) -> DataFrame:
    return ST.segment_study(_events(spark, root))


def events_ingest(spark: SparkSession, root: str) -> DataFrame:
    raw = IN.read_events(spark, f"{root}/shop_events.parquet")
    return IN.events_ingest(raw, output_path(spark, "clean_events"),
                            output_path(spark, "quarantined_events"))


def feed_append(spark: SparkSession, root: str) -> DataFrame:
    """Builds the event store from shop_events, then applies every feed load."""
    events = _events(spark, root)
    store = output_path(spark, f"event_store-{IN.source_tag(events)}")
    if not IN.store_exists(spark, store):
        IN.init_event_store(events, store)
    return IN.feed_append(spark, store, read_table(spark, root, "event_feed"))
