"""Streaming loads: one landing file per micro-batch, progress in a checkpoint.

The file source lists the landing zone, takes new files in arrival
(modification-time) order, at most one per micro-batch, and records each
batch's files in the checkpoint's offset log before running it, so a
restart never reloads a committed file. Each micro-batch is one load run
through `foreachBatch`; the run's layer partitions are keyed by a hash of
its file, so a micro-batch replayed after a failure overwrites its own
output instead of adding to it. Late events are never dropped: there is no
watermark, rows land in their event month whatever their age.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hitlake.operators import conform, dedup
from hitlake.plans.loads import Warehouse, judged, load_batch
from hitlake.plans.clean_view import create_view, update_view, view_table
from hitlake.plans.marts_incremental import gold_table, refresh_gold, write_full_gold
from hitlake.schemas import AUDIT_SCHEMA, BATCH, HIT_KEY, LOAD, MONTH, SILVER_COLUMNS, SILVER_SCHEMA, TRACKER_SCHEMA, with_partitions
from hitlake.sinks import write_audit, write_parts
from hitlake.sources.landing import LOADABLE_SUFFIX, qualified, with_file_tags
from hitlake.sources.tables import read_layer

DEFAULT_PATTERN = "*" + LOADABLE_SUFFIX  # of file names, in folders at any depth
ADAPTIVE = "spark.sql.adaptive.enabled"
LISTED_BY_TASKS = "spark.sql.sources.parallelPartitionDiscovery.threshold"
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
STATE_CHANGES = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landing_stream(
    spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN, files_per_batch: int = 1
) -> DataFrame:
    """New loadable files below `root` as a stream of tagged tracker rows.

    The glob is case-sensitive, so '.tmp' and '.PARQUET' keys never enter.
    """
    src = (
        spark.readStream.schema(TRACKER_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .parquet(root.rstrip("/"))
    )
    return with_file_tags(src, qualified(spark, root))


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings of the session that hold while the block runs. A stream keeps
    those that it was started with."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Runs fn on each micro-batch that has rows, computed once and, if it has
    several files, marked as one load. Its id is that of one of its files, so a
    replay has the same. A single file isn't marked, as it is a load of its own:
    an id written into the plans would have Spark compile them anew each time.

    Late hits spread a file's few rows over many months, and opening the files of
    those takes most of the time, so the months are dealt to all cores.

    The jobs on a batch are small and many, so what counts is their start: they run
    in one go, in a task for each core, and the layers' folders are listed without
    jobs of their own.
    """

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch = batch.repartition(spark.sparkContext.defaultParallelism, MONTH).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            load_id, last = batch.agg(F.min(BATCH), F.max(BATCH)).first()
            if load_id is not None:
                settings = {ADAPTIVE: "false", SHUFFLE_TASKS: str(spark.sparkContext.defaultParallelism), LISTED_BY_TASKS: "10000"}
                with configured(spark, settings):
                    fn(batch if load_id == last else batch.withColumn(LOAD, F.lit(load_id)), epoch)
        finally:
            batch.unpersist()

    return run


def start_landing_load(
    stream: DataFrame,
    warehouse_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    alongside: Callable[[DataFrame, DataFrame], object] | None = None,
) -> StreamingQuery:
    """Start the file-by-file load of a landing stream into a warehouse.

    Each file of a micro-batch is one run: raw rows, clean upsert, rejects, audit
    row and gate. `alongside` gets the batch's clean rows and its audited runs
    while the layers are written, for example to refresh the mart. It may run
    again for a batch that was interrupted.
    """
    wh = Warehouse(warehouse_root)

    def load(batch: DataFrame, epoch: int) -> None:
        load_batch(batch.sparkSession, batch, wh, alongside)

    return (
        judged(stream)
        .writeStream.foreachBatch(_each_batch(load))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_landing_load(spark: SparkSession, landing_root: str, warehouse_root: str, checkpoint: str) -> None:
    """Load every waiting file through the stream and stop when none is left."""
    q = start_landing_load(landing_stream(spark, landing_root), warehouse_root, checkpoint)
    q.awaitTermination()


def run_mart_stream(
    spark: SparkSession,
    landing_root: str,
    history: DataFrame,
    warehouse_root: str,
    checkpoint: str,
) -> None:
    """Load files as they stream in and keep the gold table current, on top of
    the stored clean history.

    Each micro-batch updates the stored clean view and rebuilds the gold rows of
    the dates that it changed there.
    """
    wh = Warehouse(warehouse_root)
    view, gold = view_table(wh.path("clean_view")), gold_table(wh.path("gold"))
    if not view.exists(spark):
        create_view(spark, history, view)
    if not gold.exists(spark):
        write_full_gold(spark, view, gold)

    def refresh(clean: DataFrame, _runs: DataFrame) -> None:
        update_view(clean.sparkSession, view, clean)
        refresh_gold(clean.sparkSession, view, gold)

    q = start_landing_load(landing_stream(spark, landing_root), warehouse_root, checkpoint, alongside=refresh)
    q.awaitTermination()


ALERT_COLUMNS = ["landing_file", "b_rows", "d_rows", "invalid_percent", "processed_at"]


def run_alert_stream(spark: SparkSession, landing_root: str, warehouse_root: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Load files as they stream in, append every run that fails the quality
    gate to the warehouse's alerts, and return these.

    Each file is a run that is judged by itself, however many share a
    micro-batch. Many at once drain a full landing zone sooner, as a micro-batch
    costs far more than a file.
    Each run's verdict is stored with its audit row. Alerts are partitioned by
    load, and a micro-batch that is replayed has the same load id, so it replaces
    its own alerts. A failed gate stops nothing.
    """
    wh = Warehouse(warehouse_root)

    def alert(_clean: DataFrame, runs: DataFrame) -> None:
        failed = runs.filter(~F.col("passed"))
        write_audit(failed.withColumnRenamed("file_name", "landing_file").select(*ALERT_COLUMNS, LOAD), wh.path("alerts"))

    stream = landing_stream(spark, landing_root, files_per_batch=files_per_batch)
    start_landing_load(stream, warehouse_root, checkpoint, alongside=alert).awaitTermination()
    return read_alerts(spark, wh)


def read_alerts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per run that failed the quality gate in a stream."""
    types = {f.name: f.dataType for f in AUDIT_SCHEMA}
    fields = [T.StructField(c, types.get(c, T.StringType())) for c in ALERT_COLUMNS]
    return read_layer(spark, wh.path("alerts"), with_partitions(T.StructType(fields), LOAD)).select(*ALERT_COLUMNS)


def newest_versions(clean: DataFrame) -> DataFrame:
    """Streaming top-1 per hit key, kept in the state store with no expiry.

    The winner is the greatest (load time, watch_id, remaining columns)
    struct, the same order the batch merge uses.
    """
    order = ["_processed_time", "watch_id"]
    rest = [c for c in SILVER_COLUMNS if c not in HIT_KEY and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("v")
    return clean.groupBy(*HIT_KEY).agg(best).select(*HIT_KEY, "v.*").select(*SILVER_COLUMNS)


def run_dedup_stream(spark: SparkSession, landing_root: str, out: str, checkpoint: str) -> DataFrame:
    """Stream clean rows and keep the newest version per hit key.

    The per-key state lives in the streaming state store (RocksDB when the
    session has no provider set); each micro-batch emits the keys whose
    winner changed, appended under the batch's own partition so a replay
    overwrites itself. Readers take the newest emitted version per key.
    """
    clean = conform.to_silver(conform.conform_landing(landing_stream(spark, landing_root)), F.col("_ingestion_time"))

    def append(batch: DataFrame, epoch: int) -> None:
        # Written as the state's tasks emit them: another shuffle would update the state twice.
        write_parts(batch.withColumn(LOAD, F.lit(epoch).cast("bigint")), out, [LOAD])

    # Each batch opens and commits the state of every partition, so there is one for each core.
    settings = {SHUFFLE_TASKS: str(spark.sparkContext.defaultParallelism), STATE_CHANGES: "true"}
    if spark.conf.get(STATE_PROVIDER, None) is None:
        settings[STATE_PROVIDER] = STATE_STORE
    with configured(spark, settings):
        q = (
            newest_versions(clean)
            .writeStream.outputMode("update")
            .foreachBatch(append)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    q.awaitTermination()
    emitted = read_layer(spark, out, with_partitions(SILVER_SCHEMA, LOAD))
    return dedup.latest_version(emitted.select(*SILVER_COLUMNS))

