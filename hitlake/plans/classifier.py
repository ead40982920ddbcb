"""Robot-traffic classifier job: train on the raw layer, score landing hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.operators import conform, robot_model
from hitlake.session import use_utc
from hitlake.sources import Dataset, counted


def robot_traffic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on every raw-layer hit and score every loadable landing hit.

    Returns one row per scored landing hit: its file, ids and time, the
    tracker's own verdict, the robot probability and the predicted flag.
    """
    use_utc(spark)
    ds = Dataset(data_dir)
    model = robot_model.train(ds.bronze(spark))
    hits = conform.conform_landing(counted(ds.landing(spark)), keep=["landing_file"])
    scored = robot_model.score(model, hits)
    return scored.select(
        "landing_file",
        "watch_id",
        "user_id",
        "event_time",
        "is_robot",
        F.col("robot_probability").cast("double").alias("robot_probability"),
        "predicted_robot",
    )
