"""Reading the stored layers.

Layers are read with their declared schema, never inferred: inference fails
on a layer that has no rows yet and would guess partition column types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hitlake.schemas import (
    AUDIT_SCHEMA,
    BRONZE_SCHEMA,
    LANDING_SCHEMA,
    QUARANTINE_SCHEMA,
    SILVER_SCHEMA,
)

SCHEMAS: dict[str, T.StructType] = {
    "landing_hits": LANDING_SCHEMA,
    "bronze_hits": BRONZE_SCHEMA,
    "silver_hits": SILVER_SCHEMA,
    "quarantine_hits": QUARANTINE_SCHEMA,
    "audit_log": AUDIT_SCHEMA,
}


def read_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with an explicit schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Dataset:
    """A folder holding one Parquet table per layer, named `<table>.parquet`."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_layer(spark, self.path(table), SCHEMAS[table])

    def landing(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "landing_hits")

    def bronze(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "bronze_hits")

    def silver(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "silver_hits")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "quarantine_hits")

    def audit(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "audit_log")
