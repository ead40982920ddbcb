"""Approximate aggregates for dashboards over very large layers.

Distinct counts use HyperLogLog sketches and quantiles use Greenwald-
Khanna summaries; both merge map-side, so a group's state stays within a
fixed size however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlake.functions import month_key, normalize
from hitlake.operators.marts import CAMPAIGN

# Relative standard deviation of the distinct-count sketches (about 1 %);
# errors above 5 % are then vanishingly rare.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: 1 / 10,000 of the rows.
QUANTILE_ACCURACY = 10_000
# Registers (as a power of two) of the sketches for many small groups: 0.8 %.
# They grow with the visitors that a group has, up to 16 KB.
SKETCH_BITS = 14
# URLs taking at least this share of hits are heavy hitters.
HEAVY_SHARE = 0.01


def approx_unique_users_mart(view: DataFrame) -> DataFrame:
    """Marketing-mart groups with exact views and approximate distinct visitors.

    Most groups have few visitors, so the sketches are of the kind that starts
    small; a task holds few of them at a time and sorts its rows by group beyond.
    """
    return view.groupBy("event_date", *[normalize(c).alias(c) for c in CAMPAIGN]).agg(
        F.count(F.lit(1)).alias("total_views"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).alias("approx_unique_users"),
    )


def approx_daily_reach(bronze: DataFrame) -> DataFrame:
    """Rows and approximate distinct visitors per load day, robots included."""
    return bronze.groupBy(F.to_date("_ingestion_time").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("approx_users"),
    )


def approx_order_value_quantiles(view: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of paid hit amounts per month."""
    q = F.percentile_approx("param_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    grouped = (
        view.filter(F.col("param_price") > 0)
        .groupBy(month_key("event_date").alias("event_month"))
        .agg(F.count(F.lit(1)).alias("paid_hits"), q.alias("q"))
    )
    return grouped.select(
        "event_month",
        "paid_hits",
        *[F.col("q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def heavy_url_hitters(view: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """URLs holding at least `share` of all hits, with their hit counts.

    URLs can run to thousands of characters, so hits are counted per 96-bit
    fingerprint of the URL rather than per text: the shuffle moves fixed-
    width keys. At most 1 / share fingerprints can pass the threshold, a
    proven bound, so they are broadcast to recover their URL text in a
    second, shuffle-free scan.
    """
    fp = [F.xxhash64("url").alias("fp1"), F.hash("url").alias("fp2")]
    counts = view.select(*fp).groupBy("fp1", "fp2").agg(F.count(F.lit(1)).alias("approx_hits"))
    total = view.agg(F.count(F.lit(1)).alias("n"))
    heavy = (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("approx_hits") >= F.col("n") * F.lit(share))
        .select("fp1", "fp2", "approx_hits")
    )
    urls = view.select("url", *fp).join(F.broadcast(heavy), ["fp1", "fp2"]).dropDuplicates(["fp1", "fp2"])
    return urls.select("url", "approx_hits")
