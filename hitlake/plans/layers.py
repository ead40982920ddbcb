"""Jobs over the raw, clean and reject layers: routing, views and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.operators import checks, conform, dedup, rules, views
from hitlake.operators.audit import recent_rows as _recent_rows
from hitlake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, LOAD, MONTH, QUARANTINE_COLUMNS, QUARANTINE_SCHEMA, with_partitions
from hitlake.session import new_work_dir, use_utc
from hitlake.sinks import RAW_SORT, new_load_id, write_by_month, write_hits
from hitlake.sources import Dataset, read_layer

# Load time used when routing raw rows outside a landing run.
ROUTING_TIME = dt.datetime(2024, 5, 1)


def _ds(spark: SparkSession, data_dir: str) -> Dataset:
    use_utc(spark)
    return Dataset(data_dir)


def valid_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows passing all twelve validity rules, unchanged."""
    return rules.valid_hits(_ds(spark, data_dir).bronze(spark))


def quarantined_hits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Appends the raw rows that meet any reject condition to a reject layer by
    event month, their traffic-source code wrapped to tinyint.

    Returns the reject layer as written.
    """
    rejects = rules.quarantined_hits(_ds(spark, data_dir).bronze(spark))
    out = out_dir or new_work_dir(spark, "quarantine")
    write_hits(rejects.withColumn(LOAD, new_load_id()), out, RAW_SORT)
    return read_layer(spark, out, with_partitions(QUARANTINE_SCHEMA, MONTH, LOAD)).select(*QUARANTINE_COLUMNS)


def unrouted_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that reach neither the clean nor the reject layer."""
    return rules.unrouted_hits(_ds(spark, data_dir).bronze(spark))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven free-text columns as the clean layer stores them."""
    bronze = _ds(spark, data_dir).bronze(spark)
    out = conform.normalize_text(bronze)
    return out.select("watch_id", "_ingestion_time", *conform.TEXT_COLUMNS)


def derive_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page and referrer hosts parsed from the raw URLs."""
    bronze = _ds(spark, data_dir).bronze(spark)
    return conform.derive_domains(bronze).select("url", "referer", "url_domain", "referer_domain")


def clean_to_silver(spark: SparkSession, data_dir: str, now: dt.datetime = ROUTING_TIME) -> DataFrame:
    """Clean-layer rows for the valid raw rows, stamped with `now`."""
    bronze = _ds(spark, data_dir).bronze(spark)
    return conform.to_silver(bronze, F.lit(now).cast("timestamp"))


def bronze_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed mirror of the raw layer with an eight-bit traffic-source code."""
    return views.bronze_view(_ds(spark, data_dir).bronze(spark))


def silver_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged clean view: newest version per key, then latest per hit id."""
    return views.silver_view(_ds(spark, data_dir).silver(spark))


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each clean hit key."""
    return dedup.latest_version(_ds(spark, data_dir).silver(spark))


def latest_per_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event per hit id in the stored clean layer."""
    return dedup.latest_per_watch(_ds(spark, data_dir).silver(spark))


def recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows loaded in the five minutes before the last load plus a minute."""
    bronze = _ds(spark, data_dir).bronze(spark)
    # As a subquery, the time is known before the scan, which can then skip older files.
    return _recent_rows(bronze, "_ingestion_time", last_load_plus_minute(bronze).scalar())


def last_load_plus_minute(bronze: DataFrame) -> DataFrame:
    """One row, one column `__now`: the latest raw load time plus 60 seconds."""
    return bronze.agg((F.max("_ingestion_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1))).alias("__now"))


def robot_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hit ids that belong to a robot hit in the raw layer."""
    ds = _ds(spark, data_dir)
    return checks.robot_leaks(views.silver_view(ds.silver(spark)), views.bronze_view(ds.bronze(spark)))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the clean view's event date and hit id."""
    view = views.silver_view(_ds(spark, data_dir).silver(spark))
    return checks.check_not_null(view, ["event_date", "watch_id"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit ids on more than one row of the stored clean layer."""
    return checks.check_unique(_ds(spark, data_dir).silver(spark), "watch_id")


def silver_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four data tests of the clean view, one row each."""
    ds = _ds(spark, data_dir)
    view = views.silver_view(ds.silver(spark)).select("event_date", "watch_id")
    return checks.silver_data_tests(view, views.bronze_view(ds.bronze(spark)))


def quarantine_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per broken rule, and rows breaking only that rule."""
    return rules.rule_breakdown(_ds(spark, data_dir).quarantine(spark))


def cluster_for_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw layer by event month, sorted by (event_date, user_id)
    inside each month, and return the written rows."""
    bronze = _ds(spark, data_dir).bronze(spark)
    out = out_dir or new_work_dir(spark, "bronze-clustered")
    write_by_month(bronze, out, RAW_SORT)
    stored = read_layer(spark, out, with_partitions(BRONZE_SCHEMA, MONTH))
    return stored.select(*BRONZE_COLUMNS, MONTH)
