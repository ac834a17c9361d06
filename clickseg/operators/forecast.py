"""Which users will buy soon, learned from how they behaved before a cutoff.

Users are described by their features as they stood at the cutoff, and a logistic regression
learns from those of the following purchases that it may see. Users whose id is a multiple of
HELD_OUT are kept out of the training, so that the forecast can be judged on them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickseg.functions.timeparse import parse_event_time
from clickseg.operators.events import is_type, valid_events
from clickseg.operators.features import PERIODS, user_features

HELD_OUT = 5
# Amounts and counts have long tails; a doubling should weigh the same for small and large ones.
LONG_TAILED = ("total_views", "total_cart", "total_purchase", "unique_categories", "total_spent", "avg_basket", "recency_days")


def forecast_examples(history: DataFrame, later: DataFrame, cutoff: datetime) -> DataFrame:
    """Features at the cutoff (a time with its zone), held_out and bought of every user known by then."""
    at = F.timestamp_seconds(F.lit(int(cutoff.timestamp())))
    known = user_features(history.where(parse_event_time(F.col("event_time")) < at), [], variant="study")
    buyers = valid_events(later).where((F.col("ts") >= at) & is_type("purchase")).select("user_id", F.lit(True).alias("bought")).distinct()
    return (known.join(buyers, "user_id", "left")
            .withColumns({"bought": F.coalesce("bought", F.lit(False)), "held_out": F.pmod("user_id", F.lit(HELD_OUT)) == 0}))


def train_forecast(examples: DataFrame) -> PipelineModel | None:
    """The model learned from all users not held out; None if these are all alike."""
    seen = examples.where("NOT held_out").withColumn("label", F.col("bought").cast("double"))
    if seen.select("label").distinct().count() < 2:
        return None
    inputs = ", ".join(f"ln(1 + {c}) AS ln_{c}" for c in LONG_TAILED)
    names = [*(f"ln_{c}" for c in LONG_TAILED), *PERIODS]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {inputs} FROM __THIS__"), VectorAssembler(inputCols=names, outputCol="behaviour"),
        LogisticRegression(featuresCol="behaviour", regParam=1e-3, maxIter=200, tol=1e-10)]).fit(seen)


def purchase_forecast(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """user_id, held_out, bought and the probability of buying; without a model, the share of buyers among users not held out."""
    cols = ["user_id", "held_out", "bought"]
    if model is None:
        seen = examples.where("NOT held_out").agg(F.coalesce(F.avg(F.col("bought").cast("double")), F.lit(0.0)))
        return examples.select(*cols, seen.scalar().alias("probability"))
    return model.transform(examples).select(*cols, vector_to_array("probability")[1].alias("probability"))


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """Mean log loss over the held-out users, beside that of giving each their overall share of buyers."""
    p = F.least(F.greatest("probability", F.lit(1e-12)), F.lit(1 - 1e-12))
    share = F.avg(F.col("bought").cast("double"))
    return (forecast.where("held_out")
            .agg(F.count(F.lit(1)).alias("users"), F.count_if("bought").alias("buyers"), F.avg("probability").alias("mean_probability"),
                 F.avg(-F.ln(F.when(F.col("bought"), p).otherwise(1 - p))).alias("log_loss"), share.alias("share"))
            .withColumn("share_log_loss", F.when(F.col("share").isin(0.0, 1.0), 0.0).otherwise(
                -F.col("share") * F.ln("share") - (1 - F.col("share")) * F.ln(1 - F.col("share")))))
