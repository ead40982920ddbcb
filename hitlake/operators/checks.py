"""Data tests on the clean layer. Each returns failing rows or counts;
none raises, so a failing test is reported rather than stopping a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: NULL rows and whether there are none."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
    ).alias("t")
    return (
        counts.select(stacked)
        .select("t.*")
        .withColumn("passed", F.col("null_rows") == 0)
    )


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Values of `col` on more than one row, with their row counts."""
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def robot_leaks(silver_view: DataFrame, bronze_view: DataFrame) -> DataFrame:
    """Clean hit ids that also belong to a robot row in the raw layer.

    An inner join on the id only, one row per matching pair, so a human hit
    sharing an id with a quarantined robot is reported too. No broadcast
    hint: the robot side grows with the raw layer, and adaptive execution
    picks a broadcast only when the filtered side is measured to be small.
    """
    robots = bronze_view.filter(F.col("is_robot") != 0).select("watch_id")
    return silver_view.select("watch_id").join(robots, "watch_id", "inner")


def silver_data_tests(silver_view: DataFrame, bronze_view: DataFrame) -> DataFrame:
    """The four data tests of the clean view as one small report."""
    nulls = silver_view.agg(
        F.count_if(F.col("event_date").isNull()).alias("not_null_event_date"),
        F.count_if(F.col("watch_id").isNull()).alias("not_null_watch_id"),
    )
    dupes = check_unique(silver_view, "watch_id").agg(F.count(F.lit(1)).alias("unique_watch_id"))
    leaks = robot_leaks(silver_view, bronze_view).agg(F.count(F.lit(1)).alias("no_robots_in_silver"))
    one = nulls.crossJoin(dupes).crossJoin(leaks)
    names = ["not_null_event_date", "not_null_watch_id", "unique_watch_id", "no_robots_in_silver"]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("test_name"), F.col(n).alias("failures")) for n in names])
    ).alias("t")
    return (
        one.select(stacked)
        .select("t.*")
        .withColumn("passed", F.col("failures") == 0)
    )
