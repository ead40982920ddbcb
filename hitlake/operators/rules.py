"""The twelve validity rules of a raw hit and the routing they drive.

Each rule has two predicates: when a row passes it, and when a row is
rejected by it. They are not complements of each other: a row with
`is_mobile` 2 or 3 passes no mobile test and fails no mobile test, so it is
neither valid nor rejected ("unrouted") and stays in the raw layer only.
Text compares exactly; nothing is trimmed or case-folded before judging.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlake.functions import utc_date, wrap_int8
from hitlake.schemas import BRONZE_COLUMNS, QUARANTINE_COLUMNS

EPOCH_DATE = "1970-01-01"


@dataclass(frozen=True)
class Rule:
    name: str
    valid: Column
    reject: Column


def _c(name: str) -> Column:
    return F.col(name)


def rules(traffic_source: Column | None = None) -> list[Rule]:
    """The rules, in order. `traffic_source` overrides the code column.

    The quarantine breakdown judges stored, already wrapped codes; routing
    judges the raw code.
    """
    tsi = _c("trafic_source_id") if traffic_source is None else traffic_source
    price = _c("param_price")
    fake_id = _c("param_order_id").isin("", "0")
    day = utc_date("event_time")
    epoch = F.lit(EPOCH_DATE).cast("date")
    return [
        Rule("robot", _c("is_robot") == 0, _c("is_robot") > 0),
        Rule("region", _c("region_id") != 0, _c("region_id") == 0),
        Rule("user", _c("user_id") != 0, _c("user_id") == 0),
        Rule("watch", _c("watch_id") != 0, _c("watch_id") == 0),
        Rule("epoch", day > epoch, day <= epoch),
        Rule("url", _c("url") != "", _c("url") == ""),
        Rule("traffic_source", tsi.between(-1, 10), (tsi < -1) | (tsi > 10)),
        Rule("bounce_flag", _c("is_not_bounce").isin(0, 1), ~_c("is_not_bounce").isin(0, 1)),
        Rule("negative_price", price >= 0, price < 0),
        Rule("fake_order", ~((price > 0) & fake_id), (price > 0) & fake_id),
        Rule(
            "mobile",
            (_c("is_mobile") == 0)
            | ((_c("is_mobile") == 1) & (_c("mobile_phone") != 0) & (_c("mobile_phone_model") != "")),
            (_c("is_mobile") == 1) & ((_c("mobile_phone") == 0) | (_c("mobile_phone_model") == "")),
        ),
        Rule(
            "screen",
            (_c("resolution_width") > 10) & (_c("resolution_height") > 10),
            (_c("resolution_width") <= 10) | (_c("resolution_height") <= 10),
        ),
    ]


def is_valid() -> Column:
    """True when a raw row passes all twelve rules."""
    return reduce(lambda a, b: a & b, [r.valid for r in rules()])


def is_rejected() -> Column:
    """True when a raw row meets any reject condition."""
    return reduce(lambda a, b: a | b, [r.reject for r in rules()])


def valid_hits(bronze: DataFrame) -> DataFrame:
    """Raw rows that pass every rule, unchanged, repeats kept."""
    return bronze.filter(is_valid())


def quarantine_columns() -> list[Column]:
    """The quarantine layer's columns, made from those of a raw row."""
    return [
        wrap_int8("trafic_source_id").alias(c) if c == "trafic_source_id" else F.col(c)
        for c in QUARANTINE_COLUMNS
    ]


def quarantined_hits(bronze: DataFrame) -> DataFrame:
    """Raw rows that meet any reject condition, in the quarantine layout.

    Rules are judged on the raw traffic-source code; the stored code is then
    wrapped to eight bits (300 -> 44).
    """
    extra = [c for c in bronze.columns if c not in BRONZE_COLUMNS]
    return bronze.filter(is_rejected()).select(*quarantine_columns(), *extra)


def unrouted_hits(bronze: DataFrame) -> DataFrame:
    """Raw rows that are neither valid nor rejected (only fault: is_mobile >= 2)."""
    return bronze.filter(~is_valid() & ~is_rejected())


# Names of the rules, in order.
RULE_NAMES = [
    "robot",
    "region",
    "user",
    "watch",
    "epoch",
    "url",
    "traffic_source",
    "bounce_flag",
    "negative_price",
    "fake_order",
    "mobile",
    "screen",
]


def rule_breakdown(quarantine: DataFrame) -> DataFrame:
    """Rows per broken rule, and rows breaking only that rule.

    Judged on stored values; the traffic-source code there is already
    wrapped. Rows breaking no rule count under 'none'. One pass over the
    table: each rule becomes a 0/1 flag, then a single aggregate with
    partial (map-side) combining, unpivoted to one row per rule.
    """
    rs = rules()
    flags = [F.when(r.reject, 1).otherwise(0).alias(f"f_{r.name}") for r in rs]
    flagged = quarantine.select(*flags)
    broken = reduce(lambda a, b: a + b, [F.col(f"f_{r.name}") for r in rs])
    aggs = []
    for r in rs:
        f = F.col(f"f_{r.name}") == 1
        aggs.append(F.count_if(f).alias(f"rows_{r.name}"))
        aggs.append(F.count_if(f & (broken == 1)).alias(f"only_{r.name}"))
    aggs.append(F.count_if(broken == 0).alias("rows_none"))
    aggs.append(F.count_if(broken == 0).alias("only_none"))
    totals = flagged.agg(*aggs)
    names = RULE_NAMES + ["none"]
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("rule_name"),
                    F.col(f"rows_{n}").alias("rows"),
                    F.col(f"only_{n}").alias("only_rows"),
                )
                for n in names
            ]
        )
    ).alias("r")
    return totals.select(stacked).select("r.*").filter(F.col("rows") > 0)
