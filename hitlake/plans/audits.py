"""Audit jobs: layer reconciliation, the quality gate and audit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.operators import audit, reports
from hitlake.schemas import AUDIT_COLUMNS, AUDIT_SCHEMA, LOAD, with_partitions
from hitlake.session import new_work_dir, use_utc
from hitlake.sinks import new_load_id, write_audit
from hitlake.sources import Dataset, read_layer

MANUAL_RUN_ID = "manual__audit"


def _ds(spark: SparkSession, data_dir: str) -> Dataset:
    use_utc(spark)
    return Dataset(data_dir)


def audit_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit the layers' recent rows as of the last raw load plus a minute,
    append the row to an audit table and return the table."""
    ds = _ds(spark, data_dir)
    bronze = ds.bronze(spark)
    now = bronze.agg(F.max("_ingestion_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1))).scalar()
    row = audit.audit_metrics(bronze, ds.silver(spark), ds.quarantine(spark), MANUAL_RUN_ID, now)
    out = out_dir or new_work_dir(spark, "audit")
    write_audit(row.withColumn(LOAD, new_load_id()), out)
    return read_layer(spark, out, with_partitions(AUDIT_SCHEMA, LOAD)).select(*AUDIT_COLUMNS)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table row counts of the three hit layers."""
    ds = _ds(spark, data_dir)
    return audit.layer_counts(ds.bronze(spark), ds.silver(spark), ds.quarantine(spark))


def layer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and clean rows as percentages of raw rows."""
    return audit.layer_shares(layer_counts(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of each audited run against the 5 % threshold."""
    return audit.quality_gate(_ds(spark, data_dir).audit(spark))


def gate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows whose invalid share breaks the threshold."""
    return audit.gate_failures(_ds(spark, data_dir).audit(spark))


def audit_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily history of load audits."""
    return audit.audit_run_history(_ds(spark, data_dir).audit(spark))


def daily_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per load day in the raw, clean and reject layers."""
    ds = _ds(spark, data_dir)
    return reports.daily_layer_reconciliation(ds.bronze(spark), ds.silver(spark), ds.quarantine(spark))
