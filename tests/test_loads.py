"""Properties of loads, merges and data checks on the smallest dataset."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hitlake.operators import checks, dedup, rules, views
from hitlake.plans import audits, loads
from hitlake.plans import landing as landing_jobs
from hitlake.schemas import SILVER_COLUMNS
from hitlake.session import new_work_dir
from hitlake.sources import Dataset
from hitlake.sources.landing import NoLandingFiles


@pytest.fixture(scope="module")
def ds(sf0001):
    return Dataset(sf0001)


def test_routing_partitions_the_raw_layer(spark, ds):
    bronze = ds.bronze(spark)
    v, q, u = rules.valid_hits(bronze), rules.quarantined_hits(bronze), rules.unrouted_hits(bronze)
    assert v.count() + q.count() + u.count() == bronze.count()
    assert v.join(bronze.filter(rules.is_rejected()), bronze.columns, "inner").count() == 0


def test_merges_are_idempotent(spark, ds):
    silver = ds.silver(spark)
    once = dedup.latest_version(silver)
    assert once.exceptAll(dedup.latest_version(once)).count() == 0
    view = views.silver_view(silver)
    assert view.exceptAll(views.silver_view(view)).count() == 0
    assert view.groupBy("watch_id").count().filter("count > 1").count() == 0


def test_merge_does_not_depend_on_partitioning(spark, ds):
    silver = ds.silver(spark)
    a = views.silver_view(silver)
    b = views.silver_view(silver.repartition(7, "url"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_newer_version_wins(spark, ds):
    row = ds.silver(spark).limit(1)
    newer = row.withColumn("_processed_time", F.col("_processed_time") + F.expr("INTERVAL 1 HOUR")).withColumn(
        "is_not_bounce", F.lit(7).cast("smallint")
    )
    out = dedup.latest_version(row.unionByName(newer)).collect()
    assert len(out) == 1 and out[0].is_not_bounce == 7


def test_load_runs_replay_and_consumption(spark, ds):
    landing = ds.landing(spark)
    wh = loads.Warehouse(new_work_dir(spark, "test-load"))
    loads.load_files(spark, landing, wh, consume=False)
    first = {r.landing_file: r for r in loads.stored_runs(spark, wh).collect()}
    loads.load_files(spark, landing, wh)
    again = {r.landing_file: r for r in loads.stored_runs(spark, wh).collect()}
    assert first == again
    per_file = loads.layer_rows_per_file(spark, wh, landing).collect()
    counts = {r.landing_file: r.bronze_rows for r in per_file}
    expected = {
        r.landing_file: r["count"]
        for r in landing.filter(F.col("landing_file").endswith(".parquet")).groupBy("landing_file").count().collect()
    }
    assert counts == expected
    assert all(r.audit_rows == 1 for r in per_file)
    for r in again.values():
        assert r.dropped_duplicates == r.b_rows - r.s_rows - r.d_rows
        assert r.passed == (r.invalid_percent is None or r.invalid_percent <= 5.0)
    with pytest.raises(NoLandingFiles):
        loads.load_files(spark, landing, wh)


def test_checks_fail_on_bad_input(spark, ds):
    view = views.silver_view(ds.silver(spark))
    # Made-up defects: a NULL id, a repeated id, and a robot sharing a clean id.
    bad = view.limit(2).withColumn("watch_id", F.lit(None).cast("bigint"))
    nulls = {r.column_name: r.passed for r in checks.check_not_null(view.unionByName(bad), ["event_date", "watch_id"]).collect()}
    assert nulls == {"event_date": True, "watch_id": False}
    dup = view.unionByName(view.limit(1))
    assert checks.check_unique(dup, "watch_id").count() == 1
    bronze = views.bronze_view(ds.bronze(spark))
    one = view.select("watch_id").limit(1).first()[0]
    robot = bronze.limit(1).withColumn("watch_id", F.lit(one)).withColumn("is_robot", F.lit(1).cast("smallint"))
    assert checks.robot_leaks(view, bronze.unionByName(robot)).filter(F.col("watch_id") == one).count() >= 1


def test_retention_boundary(spark):
    from hitlake.plans.loads import within_retention

    # Made-up load times around the three-year boundary.
    df = spark.createDataFrame(
        [(dt.datetime(2021, 7, 1, 0, 0, 0),), (dt.datetime(2021, 7, 1, 0, 0, 1),)], "_processed_time timestamp"
    )
    kept = df.filter(within_retention("_processed_time", dt.datetime(2024, 7, 1))).collect()
    assert [r[0] for r in kept] == [dt.datetime(2021, 7, 1, 0, 0, 1)]


def test_upsert_result_has_one_row_per_key(spark, ds):
    out = loads.silver_upsert(spark, ds.root)
    assert out.groupBy("user_id", "event_time", "url").count().filter("count > 1").count() == 0
    assert out.columns == SILVER_COLUMNS


def test_retry_after_new_files_arrive_loads_each_row_once(spark, sf0001, tmp_path):
    landing = Dataset(sf0001).landing(spark)
    names = [r[0] for r in loads.counted(landing).select("landing_file").distinct().orderBy("landing_file").limit(3).collect()]
    wh = loads.Warehouse(str(tmp_path))
    loads.load_files(spark, landing.filter(landing.landing_file.isin(names[:2])), wh, consume=False)
    three = landing.filter(landing.landing_file.isin(names))
    loads.load_files(spark, three, wh)
    assert wh.bronze(spark).count() == three.count()
    assert wh.audit(spark).count() == wh.audit(spark).select("run_id").distinct().count() == 3


def test_repeated_appends_add_up(spark, sf0001, tmp_path):
    once = landing_jobs.conform_landing(spark, sf0001, str(tmp_path / "raw")).count()
    assert landing_jobs.conform_landing(spark, sf0001, str(tmp_path / "raw")).count() == 2 * once
    for n in (1, 2):
        assert audits.audit_metrics(spark, sf0001, str(tmp_path / "audit")).count() == n


def test_a_micro_batch_writes_what_a_load_does_in_few_jobs(spark, sf0001, tmp_path):
    landing = Dataset(sf0001).landing(spark)
    names = [r[0] for r in loads.counted(landing).select("landing_file").distinct().orderBy("landing_file").limit(2).collect()]
    landing = landing.filter(F.col("landing_file").isin(names))
    whole, batches = loads.Warehouse(str(tmp_path / "whole")), loads.Warehouse(str(tmp_path / "batches"))
    loads.load_files(spark, landing, whole)
    batch = loads.judged(landing).persist()
    spark.sparkContext.setJobGroup("micro-batch", "one micro-batch")
    loads.load_batch(spark, batch, batches)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("micro-batch")
    loads.load_batch(spark, batch, batches)  # again, as after an interruption
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) <= 12  # each takes time, however few rows there are
    for layer in ("bronze", "silver_runs", "quarantine", "audit", "consumed"):
        old, new = (getattr(wh, layer)(spark).drop("_load_id") for wh in (whole, batches))
        assert old.count() == new.count() > 0 and old.exceptAll(new).isEmpty()


def test_versions_are_merged_and_laid_out_in_one_shuffle(spark, ds):
    silver = ds.silver(spark).select(*SILVER_COLUMNS).unionByName(ds.silver(spark).select(*SILVER_COLUMNS))
    laid = dedup.laid_out_versions(silver, ["user_id", "event_time", "url"])
    merged = dedup.latest_version(silver)
    assert laid.exceptAll(merged).isEmpty() and merged.exceptAll(laid).isEmpty()
    assert laid._jdf.queryExecution().executedPlan().toString().count("Exchange rangepartitioning") == 1
    assert "Exchange hashpartitioning" not in laid._jdf.queryExecution().executedPlan().toString()


def test_reports_of_the_clean_view_move_only_their_columns_by_hit_id(spark, ds):
    plan = views.silver_view(ds.silver(spark)).select("event_date")._jdf.queryExecution().optimizedPlan().toString()
    by_id = next(line for line in plan.splitlines() if "Window [row_number() windowspecdefinition(watch_id" in line)
    assert "referer" not in by_id


def test_dates_of_merged_hits_are_found_without_their_other_columns(spark, ds):
    silver = ds.silver(spark)
    # Made up: newer versions of some hits, whose date is off by a day.
    moved = silver.filter("user_id % 2 = 0").withColumn("event_date", F.date_add("event_date", 1))
    versions = silver.unionByName(moved)
    dates, merged = dedup.latest_version_dates(versions), dedup.latest_version(versions).select("event_date")
    assert dates.exceptAll(merged).isEmpty() and merged.exceptAll(dates).isEmpty()
    scans = [line for line in dates._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in line]
    assert scans and not any("referer" in line for line in scans)
