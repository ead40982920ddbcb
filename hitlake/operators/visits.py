"""Visits: a visitor's page views with no long pause between them.

Visits are cut in two steps, so that a cookie shared by a large share of all
hits never becomes one task: first inside each visitor's day, then the few
parts that are left are joined where a visit runs past midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlake.functions import normalize, utc_date
from hitlake.operators.marts import CAMPAIGN

PAUSE_SECONDS = 30 * 60  # a longer one starts a new visit


def _numbered(df: DataFrame, keys: list[str], order: list[str], start: str, end: str) -> DataFrame:
    """df with the running number of the visit that each row belongs to."""
    w = Window.partitionBy(*keys).orderBy(*order)
    pause = F.unix_micros(start) - F.unix_micros(F.lag(end).over(w))
    starts = F.when(pause > PAUSE_SECONDS * 1_000_000, 1).otherwise(0)
    return df.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(w))


def visitor_sessions(view: DataFrame) -> DataFrame:
    """One row per visit: its span, hits, entry and exit page, the campaign of
    its first hit, revenue, and whether every hit was a bounce.

    Hits of the same second are taken in the order of their ids.
    """
    slim = view.select("user_id", utc_date("event_time").alias("event_date"), "event_time", "watch_id", "url", *CAMPAIGN, "param_price", "is_not_bounce")
    hits = _numbered(slim, ["user_id", "event_date"], ["event_time", "watch_id"], "event_time", "event_time")
    hit = F.struct("event_time", "watch_id", "url", *[normalize(c).alias(c) for c in CAMPAIGN])
    parts = hits.groupBy("user_id", "event_date", "visit").agg(
        *_totals(F.min(hit), F.max(hit), F.count(F.lit(1)), F.sum("param_price"), F.every(F.col("is_not_bounce") == 0))
    )
    parts = parts.drop("visit").withColumns({"visit_start": F.col("first.event_time"), "visit_end": F.col("last.event_time")})
    visits = _numbered(parts, ["user_id"], ["visit_start"], "visit_start", "visit_end")
    visits = visits.groupBy("user_id", "visit").agg(
        *_totals(F.min("first"), F.max("last"), F.sum("hits"), F.sum("revenue"), F.every("bounced"))
    )
    return visits.select(
        "user_id",
        F.col("first.event_time").alias("visit_start"),
        F.col("last.event_time").alias("visit_end"),
        "hits",
        F.col("first.url").alias("entry_url"),
        F.col("last.url").alias("exit_url"),
        *[F.col(f"first.{c}").alias(c) for c in CAMPAIGN],
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        "bounced",
    )


def _totals(first: Column, last: Column, hits: Column, revenue: Column, bounced: Column) -> list[Column]:
    return [first.alias("first"), last.alias("last"), hits.alias("hits"), revenue.alias("revenue"), bounced.alias("bounced")]
