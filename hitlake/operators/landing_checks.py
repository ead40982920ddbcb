"""Per-file quality reports over landing files, before anything is loaded.

Each report is one grouped aggregate per landing file with map-side
partial aggregation, so a file holding a large share of all rows is
combined inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlake.functions import utc_date
from hitlake.schemas import TRACKER_COLUMNS

FILE = "landing_file"
EPOCH_DATE = "1970-01-01"
# Offset of the tracker's local clock from UTC (its EventDate is local).
TRACKER_UTC_OFFSET_HOURS = 3


def _rows():
    return F.count(F.lit(1))


def null_profile(landing: DataFrame) -> DataFrame:
    """NULL rows per file and tracker column, with the file's row count.

    One pass computes every column's NULL count; the wide row per file is
    then unpivoted to one row per (file, column).
    """
    wide = landing.groupBy(FILE).agg(
        _rows().alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in TRACKER_COLUMNS],
    )
    long = wide.unpivot([FILE, "rows"], TRACKER_COLUMNS, "column_name", "null_rows")
    return long.select(FILE, "column_name", "null_rows", "rows")


def duplicate_report(landing: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows over all columns, and repeated hit ids.

    NULL equals NULL when rows are compared. Hit ids count when non-NULL,
    non-zero and found on two or more rows of the same file.
    """
    per_file = landing.groupBy(FILE).agg(_rows().alias("rows"))
    distinct = landing.distinct().groupBy(FILE).agg(_rows().alias("distinct_rows"))
    ids = (
        landing.filter(F.col("WatchID").isNotNull() & (F.col("WatchID") != 0))
        .groupBy(FILE, "WatchID")
        .agg(_rows().alias("n"))
        .filter(F.col("n") >= 2)
        .groupBy(FILE)
        .agg(_rows().alias("repeated_watch_ids"))
    )
    out = per_file.join(distinct, FILE, "left").join(ids, FILE, "left")
    return out.select(
        FILE,
        "rows",
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
        (F.col("rows") - F.coalesce("distinct_rows", F.lit(0))).alias("repeated_rows"),
        F.coalesce("repeated_watch_ids", F.lit(0)).cast("bigint").alias("repeated_watch_ids"),
    )


def late_arrivals(landing: DataFrame) -> DataFrame:
    """Per file: how far events precede (or follow) their file's arrival.

    Timed rows have an EventTime whose UTC date is after 1970-01-01.
    """
    ev, landed = F.col("EventTime"), F.col("landed_at")
    timed = ev.isNotNull() & (utc_date(ev) > F.lit(EPOCH_DATE).cast("date"))
    day = F.make_dt_interval(F.lit(1))
    lateness = F.unix_seconds(landed) - F.unix_seconds(ev)
    return landing.groupBy(FILE).agg(
        _rows().alias("rows"),
        F.count_if(timed).alias("timed_rows"),
        F.count_if(timed & (ev < landed - day)).alias("late_rows"),
        F.count_if(timed & (ev < landed - F.make_dt_interval(F.lit(30)))).alias("very_late_rows"),
        F.count_if(timed & (ev > landed)).alias("ahead_rows"),
        F.max(F.when(timed, lateness)).cast("bigint").alias("max_lateness_s"),
    )


def event_date_mismatch(landing: DataFrame) -> DataFrame:
    """Per file: rows whose tracker date is not the UTC, or local, event date."""
    d, ev = F.col("EventDate"), F.col("EventTime")
    checked = d.isNotNull() & ev.isNotNull()
    local = utc_date(ev + F.make_dt_interval(F.lit(0), F.lit(TRACKER_UTC_OFFSET_HOURS)))
    return landing.groupBy(FILE).agg(
        F.count_if(checked).alias("checked_rows"),
        F.count_if(checked & (d != utc_date(ev))).alias("utc_mismatch"),
        F.count_if(checked & (d != local)).alias("local_mismatch"),
    )


def robot_share(landing: DataFrame) -> DataFrame:
    """Per file: share of hits the anti-fraud verdict flags (NULL is human)."""
    grouped = landing.groupBy(FILE).agg(
        _rows().alias("rows"), F.count_if(F.col("IsRobot") > 0).alias("robot_rows")
    )
    return grouped.withColumn(
        "robot_share", F.col("robot_rows").cast("double") / F.col("rows").cast("double")
    )


def watch_id_collisions(bronze_rows: DataFrame) -> DataFrame:
    """Hit ids (non-zero) carried by two or more distinct hit keys."""
    return (
        bronze_rows.filter(F.col("watch_id") != 0)
        .groupBy("watch_id")
        .agg(
            F.count_distinct("user_id", "event_time", "url").alias("keys"),
            _rows().alias("rows"),
        )
        .filter(F.col("keys") >= 2)
    )


def burst_features(hits: DataFrame) -> DataFrame:
    """Per load (landing_file, load_time): rows, robots, and how much of the load
    comes from one visitor or falls in one minute.

    Visitor id 0 and times of the epoch's day stand for missing values and don't
    count as a visitor or minute. Rows are first counted by visitor and by minute,
    so no load has to fit into one task.
    """
    load, n = ["landing_file", "load_time"], F.col("n")
    real_user, real_time = F.col("user_id") != 0, F.to_date("event_time") > F.lit("1970-01-01").cast("date")
    by_user = hits.groupBy(*load, "user_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_robot") > 0).alias("robots"))
    loads = by_user.groupBy(*load).agg(
        F.sum("n").alias("rows"),
        F.sum("robots").alias("robot_rows"),
        F.count_if(real_user).alias("users"),
        F.coalesce(F.max(F.when(real_user, n)), F.lit(0)).alias("top_user_rows"),
    )
    by_minute = hits.filter(real_time).groupBy(*load, F.date_trunc("minute", "event_time").alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    busiest = by_minute.groupBy(*load).agg(F.max("n").alias("top_minute_rows"))
    return loads.join(busiest, load, "left").select(
        *load,
        "rows",
        "robot_rows",
        (F.col("robot_rows") / F.col("rows")).alias("robot_share"),
        "users",
        "top_user_rows",
        F.coalesce("top_minute_rows", F.lit(0)).alias("top_minute_rows"),
    )
