"""Writers of the stored layers.

Every hit layer is Parquet partitioned by event month, so date filters
prune whole months, and rows are clustered by the layer's sort key so
Parquet min/max statistics skip row groups. Loads also partition by
`_load_id` and overwrite partitions dynamically: a replayed load replaces
exactly its own files instead of adding a second copy. The run of each row
(`_batch_id`, one per landing file) is a plain column, so loading many files
at once writes one folder per month, not one per month and file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlake.functions import month_key
from hitlake.schemas import LOAD, MONTH

# Sort keys of the layers inside a month.
RAW_SORT = ["event_date", "user_id"]
CLEAN_SORT = ["user_id", "event_time", "url"]


def cluster_for_write(df: DataFrame, keys: list[str], spread: list[str] | None = None, by_load: bool = False) -> DataFrame:
    """Lay rows out by month and sort key.

    Range partitioning on (month, keys, spread) gives each task a contiguous
    slice, so a month is written as few large files rather than one file per
    task. The `spread` columns split a hot key (one visitor can hold a large
    share of a day) across tasks without changing the sort order's prefix.
    Never partitions by month alone: a month would then be one task.
    """
    with_month = df if MONTH in df.columns else df.withColumn(MONTH, month_key("event_date"))
    extra = [c for c in (spread or ["event_time", "watch_id"]) if c not in keys]
    load = [LOAD] if by_load else []
    return with_month.repartitionByRange(MONTH, *load, *keys, *extra).sortWithinPartitions(MONTH, *load, *keys, *extra)


def new_load_id() -> Column:
    """An id that no earlier write has, for rows that are to be added."""
    return F.lit(uuid.uuid4().int >> 65).cast("bigint")


def write_hits(df: DataFrame, path: str, keys: list[str], by_load: bool = True) -> None:
    """Write hit rows partitioned by month (and load), replacing only the
    partitions present in `df`."""
    write_parts(cluster_for_write(df, keys, by_load=by_load), path, [MONTH, LOAD] if by_load else [MONTH])


def write_batch(df: DataFrame, path: str, keys: list[str]) -> None:
    """Like `write_hits`, for the few rows of a micro-batch, which carry their
    month and load: each task sorts and writes those it has. Laying them out by
    range would compute them twice and take longer than the write."""
    write_parts(df.sortWithinPartitions(MONTH, LOAD, *keys), path, [MONTH, LOAD])


def write_parts(rows: DataFrame, path: str, parts: list[str]) -> None:
    """Write rows as they lie in their tasks, replacing the partitions they have."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def write_audit(df: DataFrame, path: str) -> None:
    """Append audit rows; a replayed load overwrites its own rows.

    Audit rows number one per landing file, so one file per load suffices.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str, sort: list[str] | None = None) -> None:
    """Overwrite a small report table in full, optionally globally sorted."""
    out = df.orderBy(*sort) if sort else df
    out.write.mode("overwrite").parquet(path)


def write_by_month(df: DataFrame, path: str, keys: list[str]) -> None:
    """Write a layer by event month, replacing only the months in `df`."""
    write_hits(df, path, keys, by_load=False)
