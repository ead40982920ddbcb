"""Approximate aggregates against their exact counterparts, within the
allowed error."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from hitlake.functions import month_key
from hitlake.operators import approx, views
from hitlake.sources import Dataset


def _close(approx_n, exact_n):
    return abs(approx_n - exact_n) <= (2 if exact_n < 40 else 0.05 * exact_n)


def test_daily_reach_within_error(spark, sf001):
    bronze = Dataset(sf001).bronze(spark)
    exact = bronze.groupBy(F.to_date("_ingestion_time").alias("load_date")).agg(
        F.count_distinct("user_id").alias("users")
    )
    rows = approx.approx_daily_reach(bronze).join(exact, "load_date").collect()
    assert rows and all(_close(r.approx_users, r.users) for r in rows)


def test_quantiles_rank_within_one_percent(spark, sf001):
    view = views.silver_view(Dataset(sf001).silver(spark))
    paid = view.filter("param_price > 0").select(month_key("event_date").alias("m"), "param_price")
    ranked = paid.withColumn("lo", F.rank().over(Window.partitionBy("m").orderBy("param_price"))).withColumn(
        "hi", F.count(F.lit(1)).over(Window.partitionBy("m", "param_price")) + F.col("lo") - 1
    )
    spans = {}
    for r in ranked.select("m", "param_price", "lo", "hi").distinct().collect():
        spans.setdefault(r.m, []).append((r.param_price, r.lo, r.hi))
    for r in approx.approx_order_value_quantiles(view).collect():
        n = r.paid_hits
        tol = max(1, 0.01 * n)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            lo, hi = next((lo, hi) for p, lo, hi in spans[r.event_month] if p == v)
            assert lo - tol <= target <= hi + tol, (r.event_month, q)


def test_heavy_url_hitters_bounds(spark, sf001):
    view = views.silver_view(Dataset(sf001).silver(spark))
    n = view.count()
    exact = {r.url: r["count"] for r in view.groupBy("url").count().collect()}
    got = {r.url: r.approx_hits for r in approx.heavy_url_hitters(view).collect()}
    assert all(u in got for u, c in exact.items() if c >= 0.01 * n)
    assert all(exact[u] >= 0.005 * n and abs(h - exact[u]) <= 0.001 * n for u, h in got.items())


def test_visitors_of_small_groups_take_small_sketches(spark):
    # Made-up view: 500 campaigns of three visitors each, every hit twice.
    view = spark.range(3000).selectExpr(
        "DATE'2024-05-01' AS event_date", "'a' AS utm_source", "'b' AS utm_medium", "CAST(id % 500 AS STRING) AS utm_campaign", "id % 1500 AS user_id"
    )
    found = approx.approx_unique_users_mart(view)
    assert {(r.total_views, r.approx_unique_users) for r in found.collect()} == {(6, 3)}
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()  # not one fixed buffer for each group
