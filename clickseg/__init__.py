"""clickseg: clickstream analytics and customer segmentation on Spark.

The package turns raw shop events into per-user behavioural features, reports
on traffic and sales, scales and projects the features, and finds customer
segments with a distributed, automatically tuned DBSCAN. Every operator takes
and returns Spark DataFrames; only small parameter tables (scaler statistics,
principal axes, segment centres) are ever brought to the driver.
"""

from clickseg.session import build_session, work_root

__all__ = ["build_session", "work_root"]
