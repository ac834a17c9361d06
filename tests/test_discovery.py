"""Segment discovery over a feature table that compresses well."""

from pyspark.sql import functions as F

from clickseg.plans import study as ST


def test_points_have_their_true_size(spark, scratch_dir, monkeypatch):
    # three columns of random numbers and many that hold one value, made up for the test
    n = 20_000
    spark.range(n).select(F.col("id").alias("user_id"), *[F.randn(i).alias(f"f{i}") for i in range(3)],
                          *[F.lit(1.0).alias(f"same{i}") for i in range(20)]).write.parquet(f"{scratch_dir}/features")
    seen = []

    def sweep(points, radii, min_samples):
        seen.append(int(points._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        return spark.createDataFrame([(0.3, True)], "eps double, chosen boolean"), {0.3: points.select("user_id", F.lit(0).alias("cluster"))}

    monkeypatch.setattr(ST, "eps_sweep", sweep)
    found = ST.segment_discovery(spark.read.parquet(f"{scratch_dir}/features"), [0.3])
    assert found.count() == n
    assert seen[0] > n * 20  # three coordinates of 8 bytes; joins decide by this size what they send to every task
