"""Analytical reports over the merged clean view.

All are grouped aggregates with map-side partial aggregation, so a visitor
or campaign holding a large share of rows is combined inside each task
before the shuffle. Top-k reports rank already-aggregated groups; Spark
plans `rank() <= k` with a partial WindowGroupLimit before the shuffle, so
only k (plus ties) groups per task travel to the final ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlake.functions import month_key, normalize, percent
from hitlake.operators.marts import CAMPAIGN

FAKE_ORDER_IDS = ("", "0")


def rows() -> Column:
    return F.count(F.lit(1))


def top_k(df: DataFrame, measure: str, k: int, partition: list[str] | None = None) -> DataFrame:
    """Keep groups whose rank by `measure` (descending) is at most k.

    rank = 1 + the number of groups in the same partition with a strictly
    greater measure, so ties at the cut are all kept.
    """
    order = F.col(measure).desc()
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    return df.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)


def top_campaigns_by_revenue(view: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the k campaigns with the greatest revenue."""
    grouped = view.groupBy(
        month_key("event_date").alias("event_month"), *[normalize(c).alias(c) for c in CAMPAIGN]
    ).agg(F.sum("param_price").alias("total_revenue"), rows().alias("total_views"))
    return top_k(grouped, "total_revenue", k, ["event_month"])


def source_medium_bounce(view: DataFrame) -> DataFrame:
    """Bounce rate (unrounded) and reach per normalised source and medium."""
    grouped = view.groupBy(normalize("utm_source").alias("utm_source"), normalize("utm_medium").alias("utm_medium")).agg(
        rows().alias("hits"),
        F.count_if(F.col("is_not_bounce") == 0).alias("bounces"),
        F.count_distinct("user_id").alias("users"),
    )
    return grouped.withColumn("bounce_rate", percent("bounces", "hits"))


def top_referer_domains(view: DataFrame, k: int = 20) -> DataFrame:
    """Per month, the k most frequent referring hosts (case kept)."""
    grouped = (
        view.filter(F.col("referer_domain") != "")
        .groupBy(month_key("event_date").alias("event_month"), "referer_domain")
        .agg(rows().alias("hits"), F.count_distinct("user_id").alias("users"))
    )
    return top_k(grouped, "hits", k, ["event_month"])


def top_search_phrases(view: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent search phrases, compared as stored."""
    grouped = (
        view.filter(F.col("search_phrase") != "")
        .groupBy("search_phrase")
        .agg(rows().alias("hits"), F.count_distinct("user_id").alias("users"))
    )
    return top_k(grouped, "hits", k)


def url_domain_traffic(view: DataFrame) -> DataFrame:
    """Daily views, visitors and engaged views per site host ('' included)."""
    return view.groupBy("event_date", "url_domain").agg(
        rows().alias("views"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("is_not_bounce") == 1).alias("engaged"),
    )


def device_mix_daily(view: DataFrame) -> DataFrame:
    """Daily share of mobile hits, and distinct visitors overall and on mobile."""
    mobile = F.col("is_mobile") == 1
    grouped = view.groupBy("event_date").agg(
        rows().alias("hits"),
        F.count_if(mobile).alias("mobile_hits"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(mobile, F.col("user_id"))).alias("mobile_users"),
    )
    share = F.col("mobile_hits").cast("double") / F.col("hits").cast("double")
    return grouped.select("event_date", "hits", "mobile_hits", share.alias("mobile_share"), "users", "mobile_users")


def region_traffic(view: DataFrame) -> DataFrame:
    """Views, visitors, revenue and real orders per region."""
    real_order = F.when(~F.col("param_order_id").isin(*FAKE_ORDER_IDS), F.col("param_order_id"))
    return view.groupBy("region_id").agg(
        rows().alias("views"),
        F.count_distinct("user_id").alias("users"),
        F.sum("param_price").alias("revenue"),
        F.count_distinct(real_order).alias("orders"),
    )


def heavy_users(view: DataFrame, k: int = 100) -> DataFrame:
    """The k visitors with the most hits; exposes shared cookies and bots."""
    grouped = view.groupBy("user_id").agg(
        rows().alias("hits"),
        F.count_distinct("event_date").alias("active_days"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return top_k(grouped, "hits", k)


def order_revenue_once(view: DataFrame) -> DataFrame:
    """Daily orders and revenue with each order counted once.

    An order (a paid hit with a real order id) is counted on the date of its
    earliest hit, at its greatest price. hit_revenue is the per-hit sum the
    marketing mart uses, for comparison.
    """
    paid = view.filter(F.col("param_price") > 0)
    orders = (
        paid.filter(~F.col("param_order_id").isin(*FAKE_ORDER_IDS))
        .groupBy("param_order_id")
        .agg(
            F.min(F.struct("event_time", "event_date")).alias("first"),
            F.max("param_price").alias("price"),
        )
        .groupBy(F.col("first.event_date").alias("event_date"))
        .agg(rows().alias("orders"), F.sum("price").cast("decimal(28,2)").alias("revenue"))
    )
    per_hit = paid.groupBy("event_date").agg(F.sum("param_price").alias("hit_revenue"))
    return orders.join(per_hit, "event_date", "left")


def goal_conversions(view: DataFrame) -> DataFrame:
    """Daily hits and visitors reaching each goal; a hit counts once per goal."""
    goals = view.select(
        "event_date", "user_id", F.explode(F.array_distinct("goals_reached")).alias("goal_id")
    )
    return goals.groupBy("event_date", "goal_id").agg(
        rows().alias("hits"), F.count_distinct("user_id").alias("users")
    )


def campaign_daily_trend(mart: DataFrame) -> DataFrame:
    """Day-over-day change of views per campaign row of the mart.

    The window runs over mart rows (one per day and campaign), which are
    already aggregated; the previous row counts only if it is the day before.
    """
    w = Window.partitionBy(*CAMPAIGN).orderBy("event_date")
    prev_date = F.lag("event_date").over(w)
    prev_views = F.lag("total_views").over(w)
    out = mart.select(
        "event_date",
        *CAMPAIGN,
        "total_views",
        F.when(prev_date == F.date_sub("event_date", 1), prev_views).alias("prev_views"),
    )
    return out.withColumn("change", F.col("total_views") - F.col("prev_views"))


def traffic_source_mix(view: DataFrame) -> DataFrame:
    """Daily hits and visitors per traffic-source code."""
    return view.groupBy("event_date", "trafic_source_id").agg(
        rows().alias("hits"), F.count_distinct("user_id").alias("users")
    )


def daily_layer_reconciliation(bronze: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Rows per load day in each layer, from one shuffle of (day, layer) tags."""
    tagged = (
        bronze.select(F.to_date("_ingestion_time").alias("load_date"), F.lit("b").alias("layer"))
        .unionByName(silver.select(F.to_date("_processed_time").alias("load_date"), F.lit("s").alias("layer")))
        .unionByName(quarantine.select(F.to_date("_ingestion_time").alias("load_date"), F.lit("q").alias("layer")))
    )
    return tagged.groupBy("load_date").agg(
        F.count_if(F.col("layer") == "b").alias("bronze_rows"),
        F.count_if(F.col("layer") == "s").alias("silver_rows"),
        F.count_if(F.col("layer") == "q").alias("quarantine_rows"),
    )
