"""The landing zone: tracker files waiting to be loaded.

Only keys ending in '.parquet' (case-sensitive) are loadable; in-flight
'.tmp' uploads and '.PARQUET' keys are skipped. Key names embed the arrival
second, so ascending name order is arrival order and is the load order.

Two physical forms are supported:

* a landing table, one row per hit with the carrying key in `landing_file`
  and the file's arrival time in `landed_at` (an export of the bucket);
* a landing zone folder of tracker files, where the key is the file path
  below the root and the arrival time is the file's modification time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlake.schemas import LANDING_SCHEMA, TRACKER_COLUMNS, TRACKER_SCHEMA

LOADABLE_SUFFIX = ".parquet"


class NoLandingFiles(RuntimeError):
    """Raised when the landing zone holds no loadable file."""


def is_loadable(key: Column) -> Column:
    """True for keys a load counts: ending in '.parquet', case-sensitive."""
    return key.endswith(LOADABLE_SUFFIX)


def counted(landing: DataFrame) -> DataFrame:
    """Rows of loadable files only; pushed down to the scan as a filter."""
    return landing.filter(is_loadable(F.col("landing_file")))


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a landing table, loadable or not, with the declared schema."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def read_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """Loadable tracker files below `root`, tagged with key and arrival time.

    The glob filter is applied while listing, so non-Parquet keys are never
    opened; the file metadata column supplies key and modification time.
    """
    df = (
        spark.read.schema(TRACKER_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*" + LOADABLE_SUFFIX)
        .parquet(root)
    )
    return with_file_tags(df, qualified(spark, root))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme and authority included),
    as file metadata reports it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toString().rstrip("/")


def with_file_tags(df: DataFrame, qualified_root: str) -> DataFrame:
    """Add landing_file (the path below the root) and landed_at (the file's
    modification time) from the file metadata column."""
    path = F.col("_metadata.file_path")
    key = F.substr(path, F.lit(len(qualified_root) + 2))
    return df.select(
        *TRACKER_COLUMNS,
        key.alias("landing_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def scan_landing(landing: DataFrame) -> DataFrame:
    """Rows of every loadable landing file, values exactly as given.

    Raises NoLandingFiles when no loadable file is present: an empty landing
    zone is an error for a load, not an empty result. The check reads one
    row of one column.
    """
    rows = counted(landing)
    if rows.select("landing_file").limit(1).isEmpty():
        raise NoLandingFiles("no '.parquet' file in the landing zone")
    return rows


def landing_inventory(landing: DataFrame) -> DataFrame:
    """One row per landing key: loadable or not, rows, arrival, load position.

    The position ranks loadable keys by name (code point order). The window
    runs over one row per key, not per hit; keys number in the thousands
    even for very large zones.
    """
    per_file = landing.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("landed_at")
    )
    flagged = per_file.withColumn("counted", is_loadable(F.col("landing_file")))
    w = Window.partitionBy("counted").orderBy(F.col("landing_file").asc())
    pos = F.when(F.col("counted"), F.row_number().over(w).cast("int"))
    return flagged.select("landing_file", "counted", "rows", "landed_at", pos.alias("load_position"))
