"""Boundary rows for every validity rule and routing decision.

All rows are made up for the tests: one valid hit, changed one field at a time.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hitlake.operators import conform, rules
from hitlake.schemas import BRONZE_SCHEMA, LANDING_SCHEMA

BASE = {
    "event_date": dt.date(2024, 5, 2),
    "event_time": dt.datetime(2024, 5, 2, 10, 0, 0),
    "watch_id": 11,
    "user_id": 22,
    "region_id": 5,
    "os": 1,
    "user_agent": 2,
    "is_mobile": 0,
    "mobile_phone": 0,
    "mobile_phone_model": "",
    "resolution_width": 1920,
    "resolution_height": 1080,
    "is_robot": 0,
    "trafic_source_id": 3,
    "utm_source": " Search ",
    "utm_medium": "CPC",
    "utm_campaign": "",
    "utm_content": "",
    "utm_term": "",
    "referer": "",
    "referer_domain": "stale",
    "search_phrase": " Buy ДОМ ",
    "url": "https://www.Shop.example.com/a",
    "url_domain": "stale",
    "is_not_bounce": 1,
    "goals_reached": [],
    "param_order_id": "",
    "param_price": Decimal("0.00"),
    "_ingestion_time": dt.datetime(2024, 5, 3),
    "_source_system": "MinIO S3",
}


def hits(spark, *changes):
    rows = [tuple({**BASE, **c}[f.name] for f in BRONZE_SCHEMA.fields) for c in changes]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def route(spark, change):
    df = hits(spark, change)
    return (
        rules.valid_hits(df).count(),
        rules.quarantined_hits(df).count(),
        rules.unrouted_hits(df).count(),
    )


VALID, REJECT, UNROUTED = (1, 0, 0), (0, 1, 0), (0, 0, 1)

CASES = [
    ({}, VALID),
    ({"is_robot": 1}, REJECT),
    ({"is_robot": 4}, REJECT),
    ({"region_id": 0}, REJECT),
    ({"user_id": 0}, REJECT),
    ({"watch_id": 0}, REJECT),
    ({"event_time": dt.datetime(1970, 1, 1, 23, 59, 59)}, REJECT),
    ({"event_time": dt.datetime(1970, 1, 2, 0, 0, 0)}, VALID),
    ({"url": ""}, REJECT),
    ({"url": " "}, VALID),
    ({"trafic_source_id": -2}, REJECT),
    ({"trafic_source_id": -1}, VALID),
    ({"trafic_source_id": 10}, VALID),
    ({"trafic_source_id": 11}, REJECT),
    ({"is_not_bounce": 2}, REJECT),
    ({"param_price": Decimal("-1.00")}, REJECT),
    ({"param_price": Decimal("1.00"), "param_order_id": ""}, REJECT),
    ({"param_price": Decimal("1.00"), "param_order_id": "0"}, REJECT),
    ({"param_price": Decimal("1.00"), "param_order_id": "o1"}, VALID),
    ({"is_mobile": 1, "mobile_phone": 0, "mobile_phone_model": "X"}, REJECT),
    ({"is_mobile": 1, "mobile_phone": 3, "mobile_phone_model": ""}, REJECT),
    ({"is_mobile": 1, "mobile_phone": 3, "mobile_phone_model": " "}, VALID),
    ({"is_mobile": 0, "mobile_phone": 0, "mobile_phone_model": ""}, VALID),
    ({"resolution_width": 10}, REJECT),
    ({"resolution_height": 10}, REJECT),
    ({"resolution_width": 11, "resolution_height": 11}, VALID),
    ({"is_mobile": 2}, UNROUTED),
    ({"is_mobile": 3, "is_robot": 1}, REJECT),
]


@pytest.mark.parametrize("change,expected", CASES)
def test_routing_boundaries(spark, change, expected):
    assert route(spark, change) == expected


def test_quarantine_wraps_traffic_code(spark):
    df = hits(spark, {"trafic_source_id": 300}, {"trafic_source_id": 256}, {"trafic_source_id": -129})
    codes = sorted(r[0] for r in rules.quarantined_hits(df).select("trafic_source_id").collect())
    assert codes == [0, 44, 127]
    assert dict(rules.quarantined_hits(df).dtypes)["trafic_source_id"] == "tinyint"


def test_clean_rows_normalise_text_and_hosts(spark):
    df = hits(spark, {"is_mobile": 1, "mobile_phone": 3, "mobile_phone_model": "  "})
    row = conform.to_silver(df, F.lit(dt.datetime(2024, 5, 4))).first()
    assert row.utm_source == "search"
    assert row.search_phrase == "buy ДОМ"
    assert row.mobile_phone_model == ""
    assert row.url_domain == "www.Shop.example.com"
    assert row.referer_domain == ""
    assert "is_robot" not in row.asDict()


def test_rule_breakdown_counts_alone_and_with_others(spark):
    df = rules.quarantined_hits(
        hits(spark, {"is_robot": 1}, {"is_robot": 2, "url": ""}, {"region_id": 0}, {"trafic_source_id": 256})
    )
    out = {r.rule_name: (r.rows, r.only_rows) for r in rules.rule_breakdown(df).collect()}
    assert out == {"robot": (2, 1), "url": (1, 0), "region": (1, 1), "none": (1, 1)}


def test_conform_fills_nulls_and_keeps_ids(spark):
    # Made-up landing rows: one all-null, one with a full 64-bit id and a price.
    null_row = tuple(None for _ in LANDING_SCHEMA.fields[:-2]) + ("a.parquet", dt.datetime(2024, 5, 1))
    full = list(null_row)
    names = LANDING_SCHEMA.fieldNames()
    full[names.index("WatchID")] = -9223372036854775807
    full[names.index("ParamPrice")] = 1999
    df = spark.createDataFrame([null_row, tuple(full)], LANDING_SCHEMA)
    out = conform.conform_landing(df).orderBy("param_price").collect()
    assert out[0].user_id == 0 and out[0].utm_source == "" and out[0].goals_reached == []
    assert out[0].event_date == dt.date(1970, 1, 1)
    assert out[0]._ingestion_time == dt.datetime(2024, 5, 1)
    assert out[1].watch_id == -9223372036854775807
    assert out[1].param_price == Decimal("1999.00")
    assert out[1].event_month == 197001
