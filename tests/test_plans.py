"""Plan properties: JVM-only expressions, narrow scans, partial aggregation."""

import os

from parcelflow.plans import revenue, wishlist


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_scan_reads_only_needed_columns(spark, data_root):
    plan = physical(revenue.cdc_customer_daily_totals(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("key" not in line.split("]")[0] and "timestampType" not in line
                         for line in scans)


def test_aggregations_combine_before_the_shuffle(spark, data_root):
    plan = physical(revenue.cdc_customer_daily_totals(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_sum" in plan
    plan = physical(wishlist.product_popularity(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_count" in plan
