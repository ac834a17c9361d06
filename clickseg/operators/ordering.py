"""Global positions in a sort order, computed without a one-partition window.

A window ordered over a whole table runs in a single task. Instead the
table is range-partitioned and sorted by Spark, each row takes the
monotonically increasing id of its partition, and a table with one row per
partition (bounded by the partition count, so safe to broadcast) supplies
each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickseg.session import ensure_checkpoint_dir

_LOW_BITS = 33


def with_positions(df: DataFrame, order_by: Sequence[Column | str],
                   out: str = "position") -> DataFrame:
    """Adds the 0-based position of each row in the given total order."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (df.orderBy(*order_by)
               .withColumn("_rid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_rid"), _LOW_BITS)
    sizes = ordered.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return (ordered.join(F.broadcast(offsets.select("_pid", "_off")),
                         part == F.col("_pid"))
            .withColumn(out, (F.col("_off") + local).cast("long"))
            .drop("_rid", "_pid", "_off"))


def dense_numbering(keys: DataFrame, key: str, out: str) -> DataFrame:
    """Numbers the distinct values of `key` 0, 1, ... in ascending order."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return with_positions(distinct, [key], out).withColumn(out, F.col(out).cast("int"))
