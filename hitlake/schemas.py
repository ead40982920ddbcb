"""Schemas of the hit tables.

A hit is one page view: a wide, denormalised, timestamped row. It travels
through four shapes:

* landing  - the tracker's CamelCase export, one file per upload, every
             column nullable;
* bronze   - the raw layer: snake_case, typed, nulls filled with defaults,
             stamped with its load time and source system;
* silver   - the clean layer: validated, normalised, stamped with its
             processing time, without the robot verdict;
* quarantine - rejected raw rows, in the raw layout with the traffic-source
             code narrowed to eight bits.

Hit and visitor ids are signed 64-bit integers that use all 64 bits.
"""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
SMALLINT = T.ShortType()
TINYINT = T.ByteType()
STRING = T.StringType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()
PRICE = T.DecimalType(18, 2)
GOALS = T.ArrayType(T.LongType())

# Tracker columns of a landing file, in file order, with their raw-layer names.
LANDING_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("EventDate", "event_date", DATE),
    ("EventTime", "event_time", TIMESTAMP),
    ("WatchID", "watch_id", BIGINT),
    ("UserID", "user_id", BIGINT),
    ("RegionID", "region_id", BIGINT),
    ("OS", "os", SMALLINT),
    ("UserAgent", "user_agent", SMALLINT),
    ("IsMobile", "is_mobile", SMALLINT),
    ("MobilePhone", "mobile_phone", SMALLINT),
    ("MobilePhoneModel", "mobile_phone_model", STRING),
    ("ResolutionWidth", "resolution_width", INT),
    ("ResolutionHeight", "resolution_height", INT),
    ("IsRobot", "is_robot", SMALLINT),
    ("TraficSourceID", "trafic_source_id", SMALLINT),
    ("UTMSource", "utm_source", STRING),
    ("UTMMedium", "utm_medium", STRING),
    ("UTMCampaign", "utm_campaign", STRING),
    ("UTMContent", "utm_content", STRING),
    ("UTMTerm", "utm_term", STRING),
    ("Referer", "referer", STRING),
    ("RefererDomain", "referer_domain", STRING),
    ("SearchPhrase", "search_phrase", STRING),
    ("URL", "url", STRING),
    ("URLDomain", "url_domain", STRING),
    ("IsNotBounce", "is_not_bounce", SMALLINT),
    ("GoalsReached", "goals_reached", GOALS),
    ("ParamOrderID", "param_order_id", STRING),
    ("ParamPrice", "param_price", BIGINT),
]

TRACKER_COLUMNS = [c for c, _, _ in LANDING_COLUMNS]

# The tracker file as it lands; landing_file and landed_at describe the file.
TRACKER_SCHEMA = T.StructType([T.StructField(c, t) for c, _, t in LANDING_COLUMNS])
LANDING_SCHEMA = T.StructType(
    TRACKER_SCHEMA.fields
    + [T.StructField("landing_file", STRING), T.StructField("landed_at", TIMESTAMP)]
)


def _hit_fields(traffic_type: T.DataType) -> list[T.StructField]:
    fields = []
    for _, name, dtype in LANDING_COLUMNS:
        if name == "param_price":
            dtype = PRICE
        elif name == "trafic_source_id":
            dtype = traffic_type
        fields.append(T.StructField(name, dtype))
    return fields


BRONZE_SCHEMA = T.StructType(
    _hit_fields(SMALLINT)
    + [T.StructField("_ingestion_time", TIMESTAMP), T.StructField("_source_system", STRING)]
)
BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()

QUARANTINE_SCHEMA = T.StructType(
    _hit_fields(TINYINT)
    + [T.StructField("_ingestion_time", TIMESTAMP), T.StructField("_source_system", STRING)]
)
QUARANTINE_COLUMNS = QUARANTINE_SCHEMA.fieldNames()

SILVER_SCHEMA = T.StructType(
    [f for f in _hit_fields(TINYINT) if f.name != "is_robot"]
    + [T.StructField("_processed_time", TIMESTAMP), T.StructField("_source_system", STRING)]
)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()

# Key of a hit version in the clean layer: a re-sent hit keeps these.
HIT_KEY = ["user_id", "event_time", "url"]

# The seven free-text columns the clean layer stores normalised.
TEXT_COLUMNS = [
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "utm_term",
    "mobile_phone_model",
    "search_phrase",
]

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", STRING),
        T.StructField("file_name", STRING),
        T.StructField("b_rows", BIGINT),
        T.StructField("s_rows", BIGINT),
        T.StructField("d_rows", BIGINT),
        T.StructField("dropped_duplicates", BIGINT),
        T.StructField("valid_percent", T.DoubleType()),
        T.StructField("invalid_percent", T.DoubleType()),
        T.StructField("processed_at", TIMESTAMP),
    ]
)
AUDIT_COLUMNS = AUDIT_SCHEMA.fieldNames()

MART_SCHEMA = T.StructType(
    [
        T.StructField("event_date", DATE),
        T.StructField("utm_source", STRING),
        T.StructField("utm_medium", STRING),
        T.StructField("utm_campaign", STRING),
        T.StructField("unique_users", BIGINT),
        T.StructField("total_views", BIGINT),
        T.StructField("total_revenue", T.DecimalType(28, 2)),
        T.StructField("total_orders", BIGINT),
        T.StructField("bounce_rate", T.DoubleType()),
    ]
)
MART_COLUMNS = MART_SCHEMA.fieldNames()

# Columns of the stored layers beyond a row's own: the event month (a
# partition, for pruning), the run that loaded the row (one run per landing
# file) and the load that wrote it (a partition: one load writes one or more
# runs, and a replayed load overwrites only its own partitions).
MONTH = "event_month"
BATCH = "_batch_id"
LOAD = "_load_id"


def with_partitions(schema: T.StructType, *names: str) -> T.StructType:
    """Schema of a stored layer: the row schema plus its extra columns."""
    extra = {MONTH: INT, BATCH: BIGINT, LOAD: BIGINT}
    return T.StructType(schema.fields + [T.StructField(n, extra[n]) for n in names])
