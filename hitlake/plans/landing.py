"""Jobs over the landing zone: scanning, conforming and per-file checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.operators import conform, landing_checks
from hitlake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, LOAD, MONTH, with_partitions
from hitlake.session import new_work_dir, use_utc
from hitlake.sinks import RAW_SORT, new_load_id, write_hits
from hitlake.sources import Dataset, counted, landing_inventory, read_layer
from hitlake.sources import scan_landing as _scan


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return Dataset(data_dir).landing(spark)


def scan_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every loadable landing file, exactly as given."""
    return _scan(_landing(spark, data_dir))


def conform_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed raw rows of every loadable file, appended to a raw layer by month.

    Returns the raw layer as written.
    """
    raw = conform.conform_landing(_scan(_landing(spark, data_dir)))
    out = out_dir or new_work_dir(spark, "bronze")
    write_hits(raw.withColumn(LOAD, new_load_id()), out, RAW_SORT)
    stored = read_layer(spark, out, with_partitions(BRONZE_SCHEMA, MONTH, LOAD))
    return stored.select(*BRONZE_COLUMNS, MONTH)


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing key: loadable or not, rows, arrival time, load position."""
    return landing_inventory(_landing(spark, data_dir))


def landing_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per loadable file and tracker column."""
    return landing_checks.null_profile(_scan(_landing(spark, data_dir)))


def duplicate_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and repeated hit ids within each loadable file."""
    return landing_checks.duplicate_report(_scan(_landing(spark, data_dir)))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness of events relative to their file's arrival."""
    return landing_checks.late_arrivals(_scan(_landing(spark, data_dir)))


def event_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose tracker date disagrees with the UTC or local event date."""
    return landing_checks.event_date_mismatch(_scan(_landing(spark, data_dir)))


def robot_share_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of robot-flagged hits per loadable file."""
    return landing_checks.robot_share(_scan(_landing(spark, data_dir)))


def watch_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit ids the tracker reused for different hits across files."""
    raw = conform.conform_landing(_scan(_landing(spark, data_dir)))
    return landing_checks.watch_id_collisions(raw)


def robot_file_burst_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robot share and burst measures of each waiting file and each earlier raw load."""
    columns = ["landing_file", F.col("_ingestion_time").alias("load_time"), "user_id", "event_time", "is_robot"]
    waiting = conform.conform_landing(counted(_landing(spark, data_dir)), keep=["landing_file"]).select(*columns)
    earlier = Dataset(data_dir).bronze(spark).withColumn("landing_file", F.lit("")).select(*columns)
    return landing_checks.burst_features(waiting.unionByName(earlier))
