"""Typed reporting views over the stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlake.functions import wrap_int8
from hitlake.operators.dedup import latest_per_watch_of_merged, latest_version
from hitlake.schemas import BRONZE_COLUMNS, SILVER_COLUMNS


def bronze_view(bronze: DataFrame) -> DataFrame:
    """All raw rows, with the traffic-source code wrapped to eight bits."""
    return bronze.select(
        *[wrap_int8(c).alias(c) if c == "trafic_source_id" else F.col(c) for c in BRONZE_COLUMNS]
    )


def silver_view(silver: DataFrame) -> DataFrame:
    """The merged clean view: newest version per key, then latest per hit id.

    The order matters: versions are merged first, then hit ids.
    """
    return latest_per_watch_of_merged(latest_version(silver.select(*SILVER_COLUMNS)))
