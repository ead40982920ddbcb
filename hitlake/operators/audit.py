"""Load audit: layer counts, reconciliation rows and the quality gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlake.functions import percent, round_half_even
from hitlake.schemas import AUDIT_COLUMNS

MAX_INVALID_PERCENT = 5.0
LOOKBACK_MINUTES = 5
FALLBACK_FILE_NAME = "file_processed"


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def recent_rows(df: DataFrame, ts_col: str, now: dt.datetime | Column, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Rows loaded at or after now - `minutes`; there is no upper bound."""
    since = _ts(now) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    return df.filter(F.col(ts_col) >= since)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def layer_counts(bronze: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Whole-table row counts, one row. Each count is a partial aggregate."""
    return (
        _count(bronze, "bronze_rows")
        .crossJoin(_count(silver, "silver_rows"))
        .crossJoin(_count(quarantine, "quarantine_rows"))
    )


def layer_shares(counts: DataFrame) -> DataFrame:
    """Quarantine (perc) and clean (perc_2) rows as unrounded % of raw rows."""
    return counts.select(
        percent("quarantine_rows", "bronze_rows").alias("perc"),
        percent("silver_rows", "bronze_rows").alias("perc_2"),
    )


def audit_columns(b: Column, s: Column, d: Column) -> list[Column]:
    """Reconciliation measures from the three layers' row counts."""
    return [
        b.alias("b_rows"),
        s.alias("s_rows"),
        d.alias("d_rows"),
        (b - s - d).cast("bigint").alias("dropped_duplicates"),
        round_half_even(percent(s, b)).alias("valid_percent"),
        round_half_even(percent(d, b)).alias("invalid_percent"),
    ]


def audit_metrics(
    bronze: DataFrame,
    silver: DataFrame,
    quarantine: DataFrame,
    run_id: str,
    now: dt.datetime | Column,
    file_name: str | None = None,
) -> DataFrame:
    """One audit row from the rows each layer received in the look-back window.

    Counts blend when runs are close together, as any look-back audit does;
    pass one batch's rows instead for exact per-run figures.
    """
    counts = layer_counts(
        recent_rows(bronze, "_ingestion_time", now),
        recent_rows(silver, "_processed_time", now),
        recent_rows(quarantine, "_ingestion_time", now),
    )
    b, s, d = F.col("bronze_rows"), F.col("silver_rows"), F.col("quarantine_rows")
    return counts.select(
        F.lit(run_id).alias("run_id"),
        F.coalesce(F.lit(file_name).cast("string"), F.lit(FALLBACK_FILE_NAME)).alias("file_name"),
        *audit_columns(b, s, d),
        _ts(now).alias("processed_at"),
    ).select(*AUDIT_COLUMNS)


def gate_passed(invalid_percent: Column, max_invalid: float = MAX_INVALID_PERCENT) -> Column:
    """The 5 % gate on an already rounded share; NULL (empty load) passes."""
    return invalid_percent.isNull() | (invalid_percent <= F.lit(max_invalid))


def quality_gate(audit: DataFrame, max_invalid: float = MAX_INVALID_PERCENT) -> DataFrame:
    """Verdict per run: its latest audit row decides.

    A retried run has several rows; the latest processed_at wins and, among
    rows stamped at the same time, the greatest invalid share (NULL lowest).
    """
    w = Window.partitionBy("run_id").orderBy(
        F.col("processed_at").desc(), F.col("invalid_percent").desc_nulls_last()
    )
    latest = audit.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
    return latest.select(
        "run_id",
        "invalid_percent",
        gate_passed(F.col("invalid_percent"), max_invalid).alias("passed"),
    )


def gate_failures(audit: DataFrame, max_invalid: float = MAX_INVALID_PERCENT) -> DataFrame:
    """Audit rows whose invalid share breaks the threshold; NULL never fails."""
    return audit.filter(F.col("invalid_percent") > F.lit(max_invalid)).select(
        "run_id", "file_name", "processed_at", "invalid_percent"
    )


def audit_run_history(audit: DataFrame, max_invalid: float = MAX_INVALID_PERCENT) -> DataFrame:
    """Per UTC audit day: rows, runs, failed runs, empty loads, mean invalid share."""
    failed = F.when(F.col("invalid_percent") > F.lit(max_invalid), F.col("run_id"))
    return audit.groupBy(F.to_date("processed_at").alias("audit_date")).agg(
        F.count(F.lit(1)).alias("audit_rows"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(failed).alias("failed_runs"),
        F.count_if(F.col("b_rows") == 0).alias("empty_rows"),
        F.sum("b_rows").cast("bigint").alias("b_rows_total"),
        F.avg("invalid_percent").alias("avg_invalid_percent"),
    )
