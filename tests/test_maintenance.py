"""Upkeep of stored layers, raw resets, and landing zones that are emptied."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from hitlake.plans import layers, loads
from hitlake.schemas import MONTH, TRACKER_COLUMNS
from hitlake.sources import Dataset
from hitlake.streaming import run_alert_stream

NOW = dt.datetime(2024, 7, 1)


@pytest.fixture()
def zone(spark, sf0001, tmp_path):
    """A landing zone of three files of the dataset, one of them an unfinished upload."""
    rows = Dataset(sf0001).landing(spark)
    names = [r[0] for r in rows.select("landing_file").distinct().orderBy("landing_file").limit(3).collect()]
    root = tmp_path / "zone"
    for name, key in zip(names, ["a/one.parquet", "a/b/two.parquet", "three.tmp"]):
        made = tmp_path / f"made-{key.replace('/', '-')}"
        rows.filter(F.col("landing_file") == name).select(*TRACKER_COLUMNS).coalesce(1).write.parquet(str(made))
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        shutil.copy(next(made.glob("*.parquet")), root / key)
    return root


def present(root):
    return sorted(str(f.relative_to(root)) for f in root.rglob("*") if f.is_file() and not f.name.startswith("."))


def test_a_reset_empties_the_raw_layer_alone(spark, sf0001, tmp_path):
    wh = loads.Warehouse(str(tmp_path))
    landing = Dataset(sf0001).landing(spark)
    names = [r[0] for r in loads.counted(landing).select("landing_file").distinct().orderBy("landing_file").limit(2).collect()]
    one, both = landing.filter(landing.landing_file == names[0]), landing.filter(landing.landing_file.isin(names))
    loads.load_files(spark, one, wh)
    kept = wh.silver_runs(spark).count(), wh.quarantine(spark).count()
    wh.reset_raw(spark)
    assert wh.bronze(spark).isEmpty() and (wh.silver_runs(spark).count(), wh.quarantine(spark).count()) == kept
    loads.load_files(spark, both, wh)
    assert wh.bronze(spark).count() == both.count() - one.count()


def test_rejects_are_appended_to_their_layer(spark, sf0001, tmp_path):
    once = layers.quarantined_hits(spark, sf0001, str(tmp_path / "q")).count()
    assert layers.quarantined_hits(spark, sf0001, str(tmp_path / "q")).count() == 2 * once > 0
    assert list((tmp_path / "q").glob(f"{MONTH}=*"))


def test_alerts_survive_a_replayed_batch(spark, zone, tmp_path):
    wh, check = loads.Warehouse(str(tmp_path / "wh")), str(tmp_path / "check")
    bad = spark.read.parquet(str(zone / "a/one.parquet")).withColumn("RegionID", F.lit(0).cast("bigint"))
    bad.coalesce(1).write.parquet(str(tmp_path / "bad"))
    shutil.copy(next((tmp_path / "bad").glob("*.parquet")), zone / "a/bad.parquet")
    alerts = run_alert_stream(spark, str(zone), wh.root, check)
    runs = loads.stored_runs(spark, wh)
    expected = runs.filter("not passed").select(*alerts.columns).collect()
    assert "a/bad.parquet" in [r.landing_file for r in expected] and runs.count() == 3
    assert sorted(alerts.collect()) == sorted(expected)
    for file in (tmp_path / "check" / "commits").glob("*2*"):  # as if it had stopped before the last commit
        file.unlink()
    assert sorted(run_alert_stream(spark, str(zone), wh.root, check).collect()) == sorted(expected)


def test_files_that_share_a_micro_batch_are_one_load_and_judged_apart(spark, zone, tmp_path):
    wh, check = loads.Warehouse(str(tmp_path / "wh")), str(tmp_path / "check")
    for _ in range(2):
        run_alert_stream(spark, str(zone), wh.root, check, files_per_batch=64)
        runs = wh.audit(spark).select("file_name", "_load_id").collect()
        assert sorted(r.file_name for r in runs) == ["a/b/two.parquet", "a/one.parquet"]
        assert len({r._load_id for r in runs}) == 1
        written = [f.name.split("-")[1] for f in (tmp_path / "wh" / "bronze").rglob("part-*.parquet")]
        assert len(written) == 1 or len(set(written)) > 1  # months are written by several tasks
        for file in (tmp_path / "check" / "commits").glob("*0*"):  # as if it had stopped before the commit
            file.unlink()
