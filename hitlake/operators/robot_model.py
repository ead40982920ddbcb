"""A robot-traffic classifier trained on the anti-fraud verdict.

The raw layer carries the tracker's robot verdict (`is_robot` 1-4) on every
hit. A logistic regression learns it from per-hit features so hits can be
scored before the verdict arrives, or where it is missing. Features are
plain column expressions; training and scoring are Spark ML stages, so both
run distributed over the whole table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["os", "user_agent", "traffic_code"]
NUMERIC = [
    "is_mobile",
    "has_phone",
    "resolution_width",
    "resolution_height",
    "small_screen",
    "is_not_bounce",
    "has_referer",
    "has_search",
    "has_utm",
    "url_length",
    "goals",
    "paid",
    "hour",
]


def features(hits: DataFrame) -> DataFrame:
    """Per-hit feature columns from raw-layer rows (label kept if present)."""
    cols = {
        "os": F.col("os").cast("double"),
        "user_agent": F.col("user_agent").cast("double"),
        # Codes -1..10 shift to 0..11; anything else is one extra category.
        "traffic_code": F.when(F.col("trafic_source_id").between(-1, 10), F.col("trafic_source_id") + 1)
        .otherwise(12)
        .cast("double"),
        "is_mobile": F.col("is_mobile").cast("double"),
        "has_phone": (F.col("mobile_phone") != 0).cast("double"),
        "resolution_width": F.col("resolution_width").cast("double"),
        "resolution_height": F.col("resolution_height").cast("double"),
        "small_screen": ((F.col("resolution_width") <= 10) | (F.col("resolution_height") <= 10)).cast("double"),
        "is_not_bounce": F.col("is_not_bounce").cast("double"),
        "has_referer": (F.col("referer") != "").cast("double"),
        "has_search": (F.col("search_phrase") != "").cast("double"),
        "has_utm": (F.col("utm_source") != "").cast("double"),
        "url_length": F.log1p(F.length("url")).cast("double"),
        "goals": F.size("goals_reached").cast("double"),
        "paid": (F.col("param_price") > 0).cast("double"),
        "hour": F.hour("event_time").cast("double"),
    }
    out = hits.withColumns(cols)
    if "is_robot" in hits.columns:
        out = out.withColumn("label", (F.col("is_robot") > 0).cast("double"))
    return out


def pipeline() -> Pipeline:
    onehot = OneHotEncoder(
        inputCols=CATEGORICAL, outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assemble = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="raw_features", handleInvalid="keep"
    )
    scale = StandardScaler(inputCol="raw_features", outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01)
    return Pipeline(stages=[onehot, assemble, scale, model])


def with_balance_weights(labelled: DataFrame) -> DataFrame:
    """Weight robots up so both classes weigh the same in training.

    The class shares come from one small aggregate over the training rows.
    """
    share = labelled.agg(F.avg("label").alias("p"))
    return labelled.crossJoin(F.broadcast(share)).withColumn(
        "weight",
        F.when(F.col("label") == 1, 0.5 / F.greatest(F.col("p"), F.lit(1e-6))).otherwise(
            0.5 / F.greatest(1 - F.col("p"), F.lit(1e-6))
        ),
    ).drop("p")


def train(bronze: DataFrame) -> PipelineModel:
    """Fit the classifier on raw-layer hits labelled by their verdict."""
    return pipeline().fit(with_balance_weights(features(bronze)))


def score(model: PipelineModel, hits: DataFrame) -> DataFrame:
    """Hits with robot_probability and predicted_robot added."""
    scored = model.transform(features(hits))
    return scored.withColumn("robot_probability", vector_to_array("probability")[1]).withColumn(
        "predicted_robot", F.col("prediction") == 1
    )


def area_under_roc(model: PipelineModel, labelled: DataFrame) -> float:
    """Held-out quality of the model: area under the ROC curve."""
    scored = model.transform(features(labelled))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
