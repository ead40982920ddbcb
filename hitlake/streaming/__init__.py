"""Structured Streaming loads over a landing zone of tracker files."""

from hitlake.streaming.ingest import (
    landing_stream,
    read_alerts,
    run_alert_stream,
    run_dedup_stream,
    run_landing_load,
    run_mart_stream,
    start_landing_load,
)

__all__ = [
    "landing_stream",
    "read_alerts",
    "run_alert_stream",
    "run_dedup_stream",
    "run_landing_load",
    "run_mart_stream",
    "start_landing_load",
]
