"""Loading landing files into the layers, and the jobs built on loads.

A load takes every waiting landing file as one run. Runs are not executed
one by one from a driver loop: all files go through the same Spark jobs,
and each row carries its run id (`_batch_id`, a 64-bit hash of the file
key), so per-run figures are grouped aggregates. Every layer is
partitioned by event month and by load (`_load_id`, a hash of the load's
file set), so a retried load overwrites exactly its own partitions, and a
load of many files writes one folder per month rather than one per month
and file.

Warehouse layout (Parquet folders below one root):

    bronze/      raw rows, by event_month and _load_id; bronze-<n> after n resets
    silver/      each run's clean rows, one per hit key, by event_month
                 and _load_id; readers merge versions (newest wins)
    quarantine/  rejected rows, by event_month and _load_id
    audit/       one row per run with its gate verdict, by _load_id
    consumed/    one row per loaded file, so no file loads twice
    gold/        the marketing mart

The stored clean history (loaded before this warehouse existed) stays
where it is and is merged on read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlake.functions import month_key, plus_years
from hitlake.operators import conform, dedup, marts, rules
from hitlake.operators.audit import audit_columns, gate_passed
from hitlake.schemas import (
    AUDIT_SCHEMA,
    BATCH,
    BRONZE_COLUMNS,
    BRONZE_SCHEMA,
    HIT_KEY,
    LOAD,
    MART_SCHEMA,
    MONTH,
    QUARANTINE_COLUMNS,
    QUARANTINE_SCHEMA,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    STRING,
    TIMESTAMP,
    with_partitions,
)
from hitlake.session import new_work_dir, use_utc
from hitlake.sinks import CLEAN_SORT, RAW_SORT, write_audit, write_batch, write_by_month, write_hits, write_parts, write_table
from hitlake.sources import Dataset, read_layer
from hitlake.sources.landing import NoLandingFiles, counted

RUN_PREFIX = "scheduled__"
RUN_SCHEMA = T.StructType([*AUDIT_SCHEMA, T.StructField("passed", T.BooleanType())])
CONSUMED_SCHEMA = T.StructType([T.StructField("landing_file", STRING), T.StructField("landed_at", TIMESTAMP)])
# Load time used when rebuilding layers from the raw layer.
BACKFILL_TIME = dt.datetime(2024, 5, 1)
# Clock of the retention sweep.
RETENTION_NOW = dt.datetime(2024, 7, 1)
RETENTION_YEARS = 3


def run_id_of(landing_file: Column) -> Column:
    """The run id (`_batch_id`) of a landing file: a stable 64-bit hash of its key."""
    return F.xxhash64(landing_file)


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _resets(self, spark: SparkSession) -> int:
        """How often the raw layer has been reset; each time leaves a numbered folder."""
        count = 0
        while path_exists(spark, self.path(f"bronze-{count + 1}")):
            count += 1
        return count

    def raw_path(self, spark: SparkSession) -> str:
        """Where the raw layer lies since its last reset."""
        count = self._resets(spark)
        return self.path(f"bronze-{count}" if count else "bronze")

    def reset_raw(self, spark: SparkSession) -> None:
        """Starts the raw layer anew, empty. The other layers stay, and so do the
        old raw rows' files, which nothing reads any more."""
        empty = spark.createDataFrame([], with_partitions(BRONZE_SCHEMA, BATCH, MONTH, LOAD))
        empty.write.parquet(self.path(f"bronze-{self._resets(spark) + 1}"))

    def bronze(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.raw_path(spark), with_partitions(BRONZE_SCHEMA, BATCH, MONTH, LOAD))

    def bronze_of(self, spark: SparkSession, loads: list[int]) -> DataFrame:
        """The raw rows of some loads, without a look at the folders of the others."""
        schema = with_partitions(BRONZE_SCHEMA, BATCH, MONTH, LOAD)
        path = self.raw_path(spark)
        folders = [f"{path}/{MONTH}=*/{LOAD}={load}" for load in loads]
        return spark.read.schema(schema).option("basePath", path).parquet(*folders)

    def silver_runs(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.path("silver"), with_partitions(SILVER_SCHEMA, BATCH, MONTH, LOAD))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.path("quarantine"), with_partitions(QUARANTINE_SCHEMA, BATCH, MONTH, LOAD))

    def audit(self, spark: SparkSession) -> DataFrame:
        """One row per run: its audit figures and whether it passed the quality gate."""
        return read_layer(spark, self.path("audit"), with_partitions(RUN_SCHEMA, BATCH, LOAD))

    def claimed(self, spark: SparkSession) -> DataFrame:
        """Every file that a load has begun to write, with that load's id."""
        return read_layer(spark, self.path("claimed"), with_partitions(CONSUMED_SCHEMA, BATCH, LOAD))

    def consumed(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.path("consumed"), with_partitions(CONSUMED_SCHEMA, BATCH, LOAD))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def waiting_files(spark: SparkSession, landing: DataFrame, wh: Warehouse, skip_consumed: bool = True) -> DataFrame:
    """Loadable files not yet consumed: (landing_file, landed_at, _batch_id).

    One row per file (a lazy plan; see `claim_files` for the check that
    something is waiting).
    """
    files = (
        counted(landing)
        .groupBy("landing_file")
        .agg(F.max("landed_at").alias("landed_at"))
        .withColumn(BATCH, run_id_of(F.col("landing_file")))
    )
    if skip_consumed and path_exists(spark, wh.path("consumed")):
        files = files.join(wh.consumed(spark).select(BATCH), BATCH, "left_anti")
    return files


@dataclass
class LoadResult:
    warehouse: Warehouse
    files: DataFrame
    runs: DataFrame
    loads: list[int]


def claim_files(spark: SparkSession, files: DataFrame, wh: Warehouse) -> tuple[DataFrame, list[int]]:
    """Waiting files with the id of the load that writes them, and those ids.

    The ids are recorded before anything is written. A file of a load that
    failed keeps its id, so the retry replaces what was written of it even if
    other files have arrived since; those get an id of their own. Raises
    NoLandingFiles when nothing is waiting.
    """
    if path_exists(spark, wh.path("claimed")):
        files = files.join(wh.claimed(spark).select(BATCH, LOAD), BATCH, "left")
    else:
        files = files.withColumn(LOAD, F.lit(None).cast("bigint"))
    new = F.col(LOAD).isNull()
    batch = F.when(new, F.col(BATCH))
    mixed = F.xxhash64(F.bit_xor(batch), F.sum(F.pmod(batch, F.lit(1 << 31))), F.count_if(new))
    total, fresh, load_id, loads = files.agg(F.count(F.lit(1)), F.count_if(new), mixed, F.collect_set(LOAD)).first()
    if total == 0:
        raise NoLandingFiles("no '.parquet' file is waiting in the landing zone")
    if fresh:
        write_audit(files.filter(new).select("landing_file", "landed_at", BATCH, F.lit(load_id).alias(LOAD)), wh.path("claimed"))
        loads = [*loads, load_id]
    return wh.claimed(spark).filter(F.col(LOAD).isin(loads)), loads


def load_files(
    spark: SparkSession,
    landing: DataFrame,
    wh: Warehouse,
    skip_consumed: bool = True,
    consume: bool = True,
) -> LoadResult:
    """Load every waiting landing file as one run into the warehouse.

    Per run: conformed rows are appended to bronze; its valid rows become
    clean rows, merged to one per hit key and upserted into silver; its
    rejected rows go to quarantine; one audit row is appended and the 5 %
    gate is evaluated after the run is written. A failed gate stops
    nothing. Finally the files are marked consumed (unless `consume` is
    False, as when a run fails between loading and consuming).
    """
    files, loads = claim_files(spark, waiting_files(spark, landing, wh, skip_consumed), wh)
    rows = counted(landing).withColumn(BATCH, run_id_of(F.col("landing_file")))
    raw = conform.conform_landing(rows.join(files.select(BATCH, LOAD), BATCH), keep=[BATCH, LOAD])

    write_hits(raw, wh.raw_path(spark), RAW_SORT)
    # The written raw rows are the durable input of everything downstream:
    # reading them back cuts the lineage to the landing scan.
    stored = wh.bronze_of(spark, loads)

    valid = stored.filter(rules.is_valid())
    clean = conform.to_clean_rows(valid, F.col("_ingestion_time"), keep=[BATCH, LOAD])
    versions = dedup.laid_out_versions(clean.withColumn(MONTH, month_key("event_date")), [MONTH, LOAD, *HIT_KEY, BATCH])
    # Both layers depend only on the stored raw rows.
    at_once(
        spark,
        lambda: write_parts(versions, wh.path("silver"), [MONTH, LOAD]),
        lambda: write_hits(rules.quarantined_hits(stored), wh.path("quarantine"), RAW_SORT),
    )
    of_loads = F.col(LOAD).isin(loads)
    runs = run_metrics(files, stored, wh.silver_runs(spark).filter(of_loads), wh.quarantine(spark).filter(of_loads))
    write_audit(runs.select(*RUN_SCHEMA.fieldNames(), BATCH, LOAD), wh.path("audit"))
    if consume:
        consumed = files.select("landing_file", "landed_at", BATCH, LOAD)
        write_audit(consumed, wh.path("consumed"))
    return LoadResult(wh, files, runs, loads)


def at_once(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Runs steps that don't depend on each other as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]:
            done.result()


def judged(landing: DataFrame) -> DataFrame:
    """Landing rows with all that a load needs of them: the raw row, its run,
    whether it is rejected, and its clean row, null unless it is valid.

    Made once for a whole stream, so that its micro-batches only have to be
    written.
    """
    rows = counted(landing).withColumn(BATCH, run_id_of(F.col("landing_file")))
    raw = conform.conform_landing(rows, keep=["landing_file", "landed_at", BATCH])
    clean = F.when(rules.is_valid(), F.struct(*conform.clean_columns(F.col("_ingestion_time"))))
    return raw.withColumns({"clean": clean, "rejected": rules.is_rejected()})


def load_batch(spark: SparkSession, batch: DataFrame, wh: Warehouse, alongside: Callable[[DataFrame, DataFrame], object] | None = None) -> None:
    """Writes a micro-batch of `judged` rows to all layers, as `load_files` does.

    Each file is a load of its own unless the rows carry their load. A retry brings
    exactly the same files and so replaces what was written of them before. So
    all layers can be written at once. `alongside` gets the clean rows and the
    audited runs meanwhile, and must bear being repeated.
    """
    if LOAD not in batch.columns:
        batch = batch.withColumn(LOAD, F.col(BATCH))
    clean = batch.filter("clean IS NOT NULL").select("clean.*", BATCH, LOAD)
    counts = batch.groupBy(BATCH, LOAD, "landing_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("b"),
        F.expr(f"count(DISTINCT if(clean IS NULL, NULL, struct({', '.join(HIT_KEY)})))").alias("s"),
        F.count_if("rejected").alias("d"),
    )
    runs = run_rows(counts)
    steps = [
        lambda: write_batch(batch.select(*BRONZE_COLUMNS, BATCH, MONTH, LOAD), wh.raw_path(spark), RAW_SORT),
        lambda: write_batch(per_run_latest(clean).withColumn(MONTH, month_key("event_date")), wh.path("silver"), CLEAN_SORT),
        lambda: write_batch(batch.filter("rejected").select(*rules.quarantine_columns(), BATCH, MONTH, LOAD), wh.path("quarantine"), RAW_SORT),
        lambda: write_audit(runs.select(*RUN_SCHEMA.fieldNames(), BATCH, LOAD), wh.path("audit")),
        lambda: write_audit(counts.select("landing_file", "landed_at", BATCH, LOAD), wh.path("consumed")),
    ]
    at_once(spark, *steps, *([lambda: alongside(clean.select(*SILVER_COLUMNS), runs)] if alongside else []))


def per_run_latest(clean: DataFrame) -> DataFrame:
    """Newest version of each hit key within each run."""
    return dedup.top1(clean, [BATCH, *HIT_KEY], dedup.version_order())


def run_metrics(files: DataFrame, raw: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """One audit row per run, with the gate verdict.

    b_rows, s_rows and d_rows count what the run has stored: its raw rows, its
    clean rows, one for each hit key, and its rejected rows. Percentages are
    rounded half to even.
    """
    for rows, name in [(raw, "b"), (clean, "s"), (rejected, "d")]:
        files = files.join(rows.groupBy(BATCH).agg(F.count(F.lit(1)).alias(name)), BATCH, "left")
    return run_rows(files.na.fill(0, ["b", "s", "d"]))


def run_rows(counted_files: DataFrame) -> DataFrame:
    """Audit rows of files with their raw, clean and rejected rows counted (b, s, d)."""
    b, s, d = F.col("b"), F.col("s"), F.col("d")
    out = counted_files.select(
        BATCH,
        LOAD,
        # Files may arrive in the same second, so the file's hash is part of the id.
        F.concat(F.lit(RUN_PREFIX), F.date_format("landed_at", "yyyy-MM-dd'T'HH:mm:ss"), F.lit("_"), F.lower(F.hex(BATCH))).alias("run_id"),
        F.col("landing_file").alias("file_name"),
        *audit_columns(b, s, d),
        F.col("landed_at").alias("processed_at"),
    )
    return out.withColumn("passed", gate_passed(F.col("invalid_percent")))


def runs_report(runs: DataFrame) -> DataFrame:
    """The per-file run table: figures and gate verdict."""
    return runs.select(
        F.col("file_name").alias("landing_file"),
        "b_rows",
        "s_rows",
        "d_rows",
        "dropped_duplicates",
        "valid_percent",
        "invalid_percent",
        "processed_at",
        "passed",
    )


def stored_runs(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The run table as recorded in the warehouse's audit log."""
    return runs_report(wh.audit(spark))


def merged_clean_layer(spark: SparkSession, history: DataFrame, wh: Warehouse) -> DataFrame:
    """The clean layer as readers see it: history plus runs, newest version per key."""
    runs = wh.silver_runs(spark).select(*SILVER_COLUMNS)
    return dedup.latest_version(history.select(*SILVER_COLUMNS).unionByName(runs))


def upsert_by_month(spark: SparkSession, history: DataFrame, wh: Warehouse, out: str) -> DataFrame:
    """Write the merged clean layer by event month, rewriting only months
    that received new rows; other months stay where and as they are.

    Returns the whole merged layer as readers see it: rewritten months plus
    untouched ones, one row per hit key.
    """
    runs = wh.silver_runs(spark).select(*SILVER_COLUMNS).withColumn(MONTH, month_key("event_time"))
    hist = history.select(*SILVER_COLUMNS).withColumn(MONTH, month_key("event_time"))
    months = F.broadcast(runs.select(MONTH).distinct())  # a few hundred at most
    touched = hist.join(months, MONTH, "left_semi")
    write_parts(dedup.laid_out_versions(touched.unionByName(runs), [MONTH, *HIT_KEY]), out, [MONTH])
    rewritten = read_layer(spark, out, with_partitions(SILVER_SCHEMA, MONTH))
    # Untouched months keep their files; readers still merge their versions
    # (a key never spans months, as its event time is part of it).
    untouched = dedup.latest_version(hist.join(months, MONTH, "left_anti").select(*SILVER_COLUMNS))
    return rewritten.select(*SILVER_COLUMNS).unionByName(untouched)


def _start(spark: SparkSession, data_dir: str, label: str) -> tuple[Dataset, Warehouse]:
    use_utc(spark)
    return Dataset(data_dir), Warehouse(new_work_dir(spark, label))


def landing_file_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each loadable landing file as one run and report every run."""
    ds, wh = _start(spark, data_dir, "runs")
    load_files(spark, ds.landing(spark), wh)
    return stored_runs(spark, wh)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files and merge their clean rows into the stored
    clean layer, keeping the newest version of each hit key."""
    ds, wh = _start(spark, data_dir, "upsert")
    load_files(spark, ds.landing(spark), wh)
    return upsert_by_month(spark, ds.silver(spark), wh, wh.path("silver_merged"))


def load_then_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files, then rebuild the mart over the merged history."""
    ds, wh = _start(spark, data_dir, "load-mart")
    load_files(spark, ds.landing(spark), wh)
    merged = upsert_by_month(spark, ds.silver(spark), wh, wh.path("silver_merged"))
    mart = marts.marketing_performance(dedup.latest_per_watch_of_merged(merged))
    write_table(mart, wh.path("gold"), sort=["event_date", "utm_source", "utm_medium", "utm_campaign"])
    return read_layer(spark, wh.path("gold"), MART_SCHEMA)


def _clean_keys_per_file(landing: DataFrame) -> DataFrame:
    raw = conform.conform_landing(counted(landing), keep=["landing_file"])
    return raw.filter(rules.is_valid()).select("landing_file", *HIT_KEY).distinct()


def upsert_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: clean hit keys that update existing clean rows, and new keys.

    A key updates when the stored history has it or an earlier file (by
    name) carried it. Computed with key joins, no load needed.
    """
    use_utc(spark)
    ds = Dataset(data_dir)
    fk = _clean_keys_per_file(ds.landing(spark))
    first = fk.groupBy(*HIT_KEY).agg(F.min("landing_file").alias("first_file"))
    hist = ds.silver(spark).select(*HIT_KEY).distinct().withColumn("in_history", F.lit(True))
    tagged = fk.join(first, HIT_KEY).join(hist, HIT_KEY, "left")
    update = F.coalesce(F.col("in_history"), F.lit(False)) | (F.col("landing_file") != F.col("first_file"))
    found = tagged.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("clean_keys"), F.count_if(update).alias("updates")
    )
    files = counted(ds.landing(spark)).select("landing_file").distinct()
    out = files.join(found, "landing_file", "left").na.fill(0)
    return out.withColumn("inserts", F.col("clean_keys") - F.col("updates"))


def _per_file_layer_rows(spark: SparkSession, wh: Warehouse, files: DataFrame) -> DataFrame:
    def per_batch(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(BATCH).agg(F.count(F.lit(1)).alias(name))

    out = files.select("landing_file", BATCH)
    for df, name in [
        (wh.bronze(spark), "bronze_rows"),
        (wh.silver_runs(spark), "silver_rows"),
        (wh.quarantine(spark), "quarantine_rows"),
        (wh.audit(spark), "audit_rows"),
    ]:
        out = out.join(per_batch(df, name), BATCH, "left")
    cols = ["bronze_rows", "silver_rows", "quarantine_rows", "audit_rows"]
    return out.na.fill(0, cols).select("landing_file", *cols)


def layer_rows_per_file(spark: SparkSession, wh: Warehouse, landing: DataFrame) -> DataFrame:
    """Rows each loadable file left in every warehouse layer."""
    files = counted(landing).select("landing_file").distinct().withColumn(BATCH, run_id_of(F.col("landing_file")))
    return _per_file_layer_rows(spark, wh, files)


def idempotent_file_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every file twice, as a retry after a failure between load and
    consumption would, and report what each file left in the layers."""
    ds, wh = _start(spark, data_dir, "replay")
    landing = ds.landing(spark)
    load_files(spark, landing, wh, consume=False)
    load_files(spark, landing, wh)
    return layer_rows_per_file(spark, wh, landing)


def bronze_backfill(spark: SparkSession, data_dir: str, now: dt.datetime = BACKFILL_TIME) -> DataFrame:
    """Rebuild the clean and reject layers from the whole raw layer.

    Clean rows are merged to one per hit key; rejects keep repeats; rows
    that are neither go nowhere. Reports rows written per layer and month.
    """
    ds, wh = _start(spark, data_dir, "backfill")
    bronze = ds.bronze(spark)
    clean = dedup.latest_version(conform.to_silver(bronze, F.lit(now).cast("timestamp")))
    write_by_month(clean, wh.path("silver"), CLEAN_SORT)
    write_by_month(rules.quarantined_hits(bronze), wh.path("quarantine"), RAW_SORT)
    silver = read_layer(spark, wh.path("silver"), with_partitions(SILVER_SCHEMA, MONTH))
    quarantine = read_layer(spark, wh.path("quarantine"), with_partitions(QUARANTINE_SCHEMA, MONTH))
    return (
        silver.select(F.lit("silver").alias("layer"), MONTH)
        .unionByName(quarantine.select(F.lit("quarantine").alias("layer"), MONTH))
        .groupBy("layer", MONTH)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def within_retention(load_col: str, now: dt.datetime) -> Column:
    """True for rows loaded less than three calendar years before `now`."""
    return plus_years(load_col, RETENTION_YEARS) > F.lit(now).cast("timestamp")
