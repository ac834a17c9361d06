import pytest

from clickseg.operators import customers as CU
from clickseg.plans import jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", [(jobs.abandoned_carts, CU.ABANDONED_CARTS_SQL), (jobs.retention_cohorts, CU.RETENTION_COHORTS_SQL),
                                     (jobs.cart_visit_groups, CU.CART_VISIT_GROUPS_SQL)])
def test_customer_reports_match_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_cart_events_in_the_second_of_another(spark):
    # made up for the test
    at = "2025-03-01 10:00:00 UTC"
    rows = [(1, 1, "cart", at, 5.0), (1, 1, "cart", at, None), (1, 1, "cart", at, 7.0), (1, 2, "cart", at, 1.0), (1, 2, "purchase", at, 1.0),
            (1, 3, "cart", at, None), (1, 4, " cart", at, 2.0), (None, 1, "cart", at, 2.0)]
    events = spark.createDataFrame(rows, "user_id long, product_id long, event_type string, event_time string, price double")
    got = CU.abandoned_carts(events).collect()
    assert sorted((r.user_id, r.product_id, r.price) for r in got if r.price) == [(1, 1, 7.0)] and len(got) == 2
