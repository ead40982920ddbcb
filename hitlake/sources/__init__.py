"""Readers for the landing zone and the stored layers."""

from hitlake.sources.landing import (
    counted,
    landing_inventory,
    read_landing_table,
    read_landing_zone,
    scan_landing,
)
from hitlake.sources.tables import Dataset, read_layer

__all__ = [
    "Dataset",
    "counted",
    "landing_inventory",
    "read_landing_table",
    "read_landing_zone",
    "read_layer",
    "scan_landing",
]
