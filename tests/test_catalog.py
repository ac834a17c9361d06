"""Tables by catalog name, and the jobs that read and write them."""

import pytest
from pyspark.sql import functions as F

from clickseg.operators.scaling import zscore_columns
from clickseg.plans import jobs
from clickseg.sources.tables import scan_table, write_named_table, write_table
from tests.oracle import assert_same


def test_a_name_moves_to_the_newest_table(spark, scratch_dir):
    first = write_named_table(spark.range(3), "Moving_Table", scratch_dir)
    assert first.count() == 3
    write_named_table(spark.range(5).select(F.col("id").alias("other"), F.lit("x").alias("more")), "moving_table", scratch_dir)
    assert scan_table(spark, "default.MOVING_TABLE").columns == ["other", "more"]
    assert first.count() == 3  # a reader stays with the table it began with

    def fail(batches):
        raise ValueError("stopped half-way")

    with pytest.raises(Exception):
        write_named_table(spark.range(9).mapInArrow(fail, "id long"), "moving_table", scratch_dir)
    assert scan_table(spark, "moving_table").count() == 5
    write_table(spark.range(2), f"{scratch_dir}/by_path")
    assert scan_table(spark, f"{scratch_dir}/by_path").count() == 2


ZSCORE_SQL = "SELECT user_id, " + ", ".join(
    f"round(({c} - avg({c}) OVER ()) / coalesce(nullif(stddev_samp({c}) OVER (), 0), 1), 4) AS {c}_scaled"
    for c in jobs.ZSCORE_COLUMNS) + f", * EXCLUDE (user_id, {', '.join(jobs.ZSCORE_COLUMNS)}) FROM user_features"


def test_zscores_of_the_stored_features(spark, odd):
    assert_same(jobs.zscore_features(spark, odd), odd, ZSCORE_SQL, digits=4, rel=1e-3)
    flat = zscore_columns(spark.createDataFrame([(1, 2.0), (2, 2.0), (3, None)], "id long, x double"), ["x"])
    assert [r.x_scaled for r in flat.orderBy("id").collect()] == [0.0, 0.0, None]


def test_laws_of_the_study_features(spark, odd):
    table = jobs.study_feature_table(spark, odd)
    assert [c for c in table.columns if c.startswith("cat_")] == [*[f"cat_{i}" for i in range(1, 21)], "cat_others"]
    shares = sum(F.col(c) for c in table.columns if c.startswith("cat_"))
    day = F.col("morning") + F.col("afternoon") + F.col("evening") + F.col("night")
    wrong = (F.abs(shares - F.signum("total_purchase")) > 1e-9) | (F.abs(day - 1) > 1e-9)
    assert table.count() > 0 and table.where(wrong).isEmpty()
    assert table.where(" or ".join(f"{c} is null" for c in table.columns)).isEmpty()
