"""The robot classifier learns a real signal and scores every landing hit."""

from pyspark.sql import functions as F

from hitlake.operators import robot_model
from hitlake.plans.classifier import robot_traffic_classifier
from hitlake.sources import Dataset


def test_learns_a_separable_verdict(spark, sf001):
    # Made-up verdicts: hits from tiny screens without a referrer are robots.
    bronze = Dataset(sf001).bronze(spark)
    robot = (F.col("resolution_width") < 1000) & (F.col("referer") == "")
    labelled = bronze.withColumn("is_robot", F.when(robot, 1).otherwise(0).cast("smallint"))
    train, test = labelled.randomSplit([0.75, 0.25], seed=7)
    model = robot_model.train(train)
    assert robot_model.area_under_roc(model, test) > 0.9


def test_scores_every_loadable_landing_hit(spark, sf0001):
    out = robot_traffic_classifier(spark, sf0001)
    landing = Dataset(sf0001).landing(spark)
    assert out.count() == landing.filter(landing.landing_file.endswith(".parquet")).count()
    assert out.filter("robot_probability < 0 OR robot_probability > 1").count() == 0
