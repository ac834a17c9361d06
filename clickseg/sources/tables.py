"""Declared schemas and readers for the event, feature and model tables.

Raw inputs are read with declared schemas (no inference), so a bad file fails
loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickseg.sources.csv_records import csv_records
from clickseg.sources.versions import publish, read_latest

# The nine columns the shop tracker exports, in file order.
EVENT_COLUMNS = ("event_time", "event_type", "product_id", "category_id",
                 "category_code", "brand", "price", "user_id", "user_session")

RAW_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

FEED_SCHEMA = T.StructType(
    list(RAW_EVENTS_SCHEMA.fields) + [T.StructField("loaded_at", T.TimestampType())])

POINTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("pc1", T.DoubleType()),
    T.StructField("pc2", T.DoubleType()),
    T.StructField("pc3", T.DoubleType()),
])

CENTRES_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("pc1", T.DoubleType()),
    T.StructField("pc2", T.DoubleType()),
    T.StructField("pc3", T.DoubleType()),
])

# Fixed leading columns of the user feature table; the category share
# columns that follow are named by the data.
FEATURE_BASE_COLUMNS = (
    "total_views", "total_cart", "total_purchase", "unique_categories",
    "total_spent", "avg_basket", "conversion_rate", "recency_days",
    "morning", "afternoon", "evening", "night", "peak_hour")

SCHEMAS = {
    "shop_events": RAW_EVENTS_SCHEMA,
    "event_feed": FEED_SCHEMA,
    "user_points": POINTS_SCHEMA,
    "segment_model": CENTRES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the engine stored as Parquet under `root`.

    Tables with a declared schema are read with it; the feature table's
    width depends on its category vocabulary and is taken from the file.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_events_csv(spark: SparkSession, path: str,
                    schema: T.StructType | None = None) -> DataFrame:
    """Raw events from CSV files with a header line, under a declared schema.

    Text may hold commas, line breaks and outer white space if it is quoted, with a
    quote inside it doubled. Empty text is read as NULL. Large files are read by many
    tasks (see `clickseg.sources.csv_records`).
    """
    schema = schema or RAW_EVENTS_SCHEMA
    options = {"multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parsed = F.from_csv("record", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), options)
    return csv_records(spark, path).select(parsed.alias("event")).select("event.*")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Publish a new version of the table at `path`, schema included.

    The new version replaces the old one for every reader (`read_output`);
    nothing is deleted.
    """
    return publish(df, path, partition_by)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written with `write_table`."""
    return read_latest(spark, path)


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.replace("`", "").split("."))


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """A table by catalog name (in any case, with or without its database) or, if it has a slash, by path."""
    return read_output(spark, table) if "/" in table else spark.table(_quoted(table))


def write_named_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Replaces the table that the catalog knows as `name`, columns included, and reads it back by name.

    The rows are published as a new version below `folder`; then the view `name` is moved to it in one
    step. A reader sees the old table or the new one, and a run that stops half-way changes nothing. A
    table of that name that is not such a view is left alone, with an error.
    """
    version = publish(df, f"{folder.rstrip('/')}/{name.lower()}")
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {_quoted(name)} AS SELECT * FROM parquet.`{version}`")
    return scan_table(df.sparkSession, name)


def feature_columns(features: DataFrame) -> list[str]:
    """The feature columns of a user feature table: all but user_id."""
    return [c for c in features.columns if c != "user_id"]


def zero_filled_features(features: DataFrame) -> DataFrame:
    """user_id plus every feature as DOUBLE with NULL read as 0."""
    return features.select(
        "user_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in feature_columns(features)])
