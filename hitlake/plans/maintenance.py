"""Upkeep of stored layers where they are stored: expiry, version merging, reset.

A narrow pass over keys and load times finds the months that hold anything to
drop; only those are rewritten, and `StoredTable` switches readers over in one
step. So a second run changes nothing, and an interrupted one loses no row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.functions import month_key
from hitlake.operators import dedup
from hitlake.plans.loads import RETENTION_NOW, Warehouse, load_files, within_retention
from hitlake.schemas import BATCH, HIT_KEY, LOAD, MONTH, QUARANTINE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from hitlake.session import new_work_dir, use_utc
from hitlake.sinks import CLEAN_SORT, RAW_SORT, write_hits
from hitlake.sources import Dataset
from hitlake.stored import StoredTable, store


def store_layer(spark: SparkSession, rows: DataFrame, table: StoredTable, sort: list[str]) -> None:
    """Stores hit rows by the month of their event date."""
    store(spark, rows.withColumn(MONTH, month_key("event_date")), table, sort)


def expire_months(spark: SparkSession, table: StoredTable, load_col: str, sort: list[str], now: dt.datetime) -> None:
    """Drops rows loaded three years or more before `now`."""
    kept = within_retention(load_col, now)
    months = [r[0] for r in table.read(spark).filter(~kept).select(MONTH).distinct().collect()]
    if months:
        store(spark, table.read(spark, months).filter(kept), table, sort, months)


def merge_months(spark: SparkSession, table: StoredTable) -> None:
    """Keeps only the newest version of each hit key in a stored clean layer."""
    versions = table.read(spark).groupBy(*HIT_KEY).agg(F.count(F.lit(1)).alias("n"), F.collect_set(MONTH).alias("months"))
    months = [r[0] for r in versions.filter("n > 1").select(F.explode("months")).distinct().collect()]
    if months:
        merged = dedup.latest_version(table.read(spark, months).select(*SILVER_COLUMNS))
        store(spark, merged.withColumn(MONTH, month_key("event_date")), table, CLEAN_SORT, months)


def _stored_layers(spark: SparkSession, data_dir: str, label: str) -> list[tuple[str, StoredTable, str, list[str]]]:
    """The clean and reject layers of a dataset, stored in a warehouse of their own."""
    use_utc(spark)
    ds, wh = Dataset(data_dir), Warehouse(new_work_dir(spark, label))
    layers = [
        ("silver", StoredTable(wh.path("silver"), SILVER_SCHEMA), "_processed_time", CLEAN_SORT),
        ("quarantine", StoredTable(wh.path("quarantine"), QUARANTINE_SCHEMA), "_ingestion_time", RAW_SORT),
    ]
    for (_, table, _, sort), rows in zip(layers, [ds.silver(spark), ds.quarantine(spark)]):
        store_layer(spark, rows, table, sort)
    return layers


def layer_maintenance(spark: SparkSession, data_dir: str, now: dt.datetime = RETENTION_NOW) -> DataFrame:
    """Expires rows of the stored clean and reject layers, merges the versions of
    clean hits, and reports each month's rows before and after."""
    reports = []
    for name, table, load_col, sort in _stored_layers(spark, data_dir, "maintenance"):
        before = table.read(spark).groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows_before"))
        expire_months(spark, table, load_col, sort, now)
        if name == "silver":
            merge_months(spark, table)
        after = table.read(spark).groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows_after"), F.min(load_col).alias("oldest_load"))
        report = before.join(after, MONTH, "left").na.fill(0, ["rows_after"])
        reports.append(report.select(F.lit(name).alias("layer"), MONTH, "rows_before", "rows_after", "oldest_load"))
    return reports[0].unionByName(reports[1])


def retention_sweep(spark: SparkSession, data_dir: str, now: dt.datetime = RETENTION_NOW) -> DataFrame:
    """Expires rows of the stored clean and reject layers three years after their
    load, and reports kept and expired rows per event month.

    Expiry goes by load time, never by event month; the raw layer never expires.
    """
    reports = []
    for name, table, load_col, sort in _stored_layers(spark, data_dir, "retention"):
        kept = within_retention(load_col, now)
        counts = [F.count_if(kept).alias("kept_rows"), F.count_if(~kept).alias("expired_rows")]
        reports.append(table.read(spark).groupBy(F.lit(name).alias("layer"), MONTH).agg(*counts))
        expire_months(spark, table, load_col, sort, now)
    return reports[0].unionByName(reports[1])


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacts the stored clean layer in place to the newest version of each hit
    key, and returns what its readers then find."""
    _, table, _, _ = _stored_layers(spark, data_dir, "compaction")[0]
    merge_months(spark, table)
    return table.read(spark).select(*SILVER_COLUMNS)


def raw_reset_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resets the stored raw layer, keeps the others, loads all landing files and
    reports the rows that each layer holds per event month."""
    use_utc(spark)
    ds, wh = Dataset(data_dir), Warehouse(new_work_dir(spark, "reset"))
    history = {BATCH: F.lit(0).cast("bigint"), LOAD: F.lit(0).cast("bigint")}  # the load of everything older
    write_hits(ds.bronze(spark).withColumns(history), wh.raw_path(spark), RAW_SORT)
    write_hits(ds.silver(spark).withColumns(history), wh.path("silver"), CLEAN_SORT)
    write_hits(ds.quarantine(spark).withColumns(history), wh.path("quarantine"), RAW_SORT)
    wh.reset_raw(spark)
    load_files(spark, ds.landing(spark), wh)
    layers = [
        ("bronze", wh.bronze(spark)),
        ("silver", dedup.latest_version_dates(wh.silver_runs(spark))),
        ("quarantine", wh.quarantine(spark)),
    ]
    reports = [
        rows.groupBy(F.lit(name).alias("layer"), month_key("event_date").alias(MONTH)).agg(F.count(F.lit(1)).alias("rows"))
        for name, rows in layers
    ]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
