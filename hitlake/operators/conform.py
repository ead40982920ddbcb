"""Landing rows to raw rows, and raw rows to clean rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlake.functions import host_of, month_key, normalize, utc_date, wrap_int8
from hitlake.operators.rules import is_valid
from hitlake.schemas import LANDING_COLUMNS, MONTH, PRICE, SILVER_COLUMNS, TEXT_COLUMNS

# Source-system tag the raw layer stores for rows loaded from the landing bucket.
DEFAULT_SOURCE_SYSTEM = "MinIO S3"


def _default(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, T.TimestampType):
        return F.lit("1970-01-01 00:00:00").cast("timestamp")
    if isinstance(dtype, T.ArrayType):
        return F.array().cast(dtype)
    return F.lit(0).cast(dtype)


def conform_landing(
    landing: DataFrame,
    load_time: Column | None = None,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    keep: list[str] | None = None,
) -> DataFrame:
    """Typed raw-layer rows from landing rows.

    CamelCase tracker columns map to snake_case in order; NULLs become the
    type's "missing" value (0, '', [] or the epoch), as the raw layer has no
    NULLs. ParamPrice keeps its number as decimal(18,2) without rescaling
    (1999 -> 1999.00). Ids, codes and text are kept as given. The load time
    defaults to the file's arrival time (`landed_at`); event_month is the
    partition key of the raw layer. `keep` names landing columns to carry
    along after the raw columns (such as `landing_file`).
    """
    cols = []
    for src, dst, dtype in LANDING_COLUMNS:
        c = F.col(src)
        if dst == "param_price":
            cols.append(F.coalesce(c.cast(PRICE), F.lit(0).cast(PRICE)).alias(dst))
        else:
            cols.append(F.coalesce(c.cast(dtype), _default(dtype)).alias(dst))
    when = F.col("landed_at") if load_time is None else load_time
    out = landing.select(
        *cols,
        when.cast("timestamp").alias("_ingestion_time"),
        F.lit(source_system).alias("_source_system"),
        *[F.col(c) for c in (keep or [])],
    )
    return out.withColumn(MONTH, month_key("event_date"))


def normalize_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """ASCII lower-case and space-trim the free-text columns in place."""
    return df.withColumns({c: normalize(c) for c in (cols or TEXT_COLUMNS)})


def derive_domains(df: DataFrame) -> DataFrame:
    """Replace the tracker's domain columns with hosts parsed from the URLs."""
    return df.withColumns({"url_domain": host_of("url"), "referer_domain": host_of("referer")})


def clean_columns(processed_time: Column) -> list[Column]:
    """The clean layer's columns, made from those of a valid raw row.

    event_date becomes the UTC date of event_time, hosts are derived from the
    URLs, text is normalised, the traffic-source code is narrowed to tinyint
    (always within -1..10 for valid rows), is_robot and _ingestion_time are
    dropped and _processed_time is stamped.
    """
    replaced = {
        "event_date": utc_date("event_time"),
        "url_domain": host_of("url"),
        "referer_domain": host_of("referer"),
        "trafic_source_id": wrap_int8("trafic_source_id"),
        "_processed_time": processed_time.cast("timestamp"),
    }
    replaced.update({c: normalize(c) for c in TEXT_COLUMNS})
    return [replaced.get(c, F.col(c)).alias(c) for c in SILVER_COLUMNS]


def to_clean_rows(bronze: DataFrame, processed_time: Column, keep: list[str] | None = None) -> DataFrame:
    """Clean-layer rows from raw rows that are already known to be valid.
    `keep` carries extra columns."""
    return bronze.select(*clean_columns(processed_time), *[F.col(c) for c in (keep or [])])


def to_silver(bronze: DataFrame, processed_time: Column) -> DataFrame:
    """Validate raw rows and turn the valid ones into clean rows (no merging)."""
    return to_clean_rows(bronze.filter(is_valid()), processed_time)
