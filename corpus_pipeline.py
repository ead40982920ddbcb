"""Cleans a document table for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir), where docs is what the stages before
it kept and data_dir holds the labels and the benchmark. Every stage is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm import decontaminate, jaccard_groups, personal_data, segmentation, toxicity
from hitlake.llm.pieces import vocabulary
from hitlake.llm.tables import read
from hitlake.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are likelier toxic than the threshold allows."""
    model = toxicity.train(docs, read(spark, data_dir, "labels"))
    kept = toxicity.score(docs.select(F.struct("*").alias("doc"), "text"), model).filter(F.col("toxicity") < toxicity.THRESHOLD)
    return kept.select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, that of the smallest id, of each group whose members
    share at least 80 % of their runs of five words. Documents without an id
    stay, as do all without words."""
    groups = jaccard_groups.jaccard_components(docs, size=5, percent=80)
    gone = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    found = decontaminate.find_leaks(docs.select(F.struct("*").alias("doc"), "text"), read(spark, data_dir, "benchmark"))
    return found.filter(F.size("leaks.runs") == 0).select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts the kind of each piece of personal data in its place."""
    masked = docs.withColumn("text", personal_data.masked("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of each text, ready for training, and what its two next best
    segmentations change, for training on varied ones."""
    found = segmentation.encode(docs.select("doc_id", "text"), vocabulary(spark))
    return found.select("doc_id", F.col("encoded.n_pieces").alias("n_pieces"), F.col("encoded.pieces").alias("pieces"), F.col("encoded.others").alias("others"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of data_dir."""
    docs, folder = read(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
