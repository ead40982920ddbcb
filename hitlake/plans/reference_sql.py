"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is an independent, plain-SQL statement of one job's result
over the dataset tables registered as views under their own names
(landing_hits, bronze_hits, silver_hits, quarantine_hits, audit_log). The
test suite runs them in DuckDB and compares with the Spark jobs. They are
specifications, not an execution path: the jobs never run them.
"""

from __future__ import annotations

from hitlake.functions.urls import HOST_PATTERN
from hitlake.schemas import BRONZE_COLUMNS, HIT_KEY, QUARANTINE_COLUMNS, SILVER_COLUMNS, TEXT_COLUMNS, TRACKER_COLUMNS

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def norm(col: str) -> str:
    return f"trim(translate({col}, '{UPPER}', '{LOWER}'), ' ')"


def utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def month(date_col: str) -> str:
    return f"CAST(year({date_col}) * 100 + month({date_col}) AS INTEGER)"


def host(col: str) -> str:
    return f"regexp_extract({col}, '{HOST_PATTERN}', 1)"


def round2(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


def pct(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} <> 0 THEN CAST({part} AS DOUBLE) * 100 / {whole} END"


def wrap8(col: str) -> str:
    return f"CAST(((CAST({col} AS INTEGER) + 128) % 256 + 256) % 256 - 128 AS TINYINT)"


SILVER = ", ".join(SILVER_COLUMNS)
BRONZE = ", ".join(BRONZE_COLUMNS)


def _desc(cols: list[str]) -> str:
    return ", ".join(f"{c} DESC" for c in cols)


def _rest(first: list[str]) -> list[str]:
    return [c for c in SILVER_COLUMNS if c not in first]


def latest_version_of(src: str) -> str:
    order = ["_processed_time", "watch_id"]
    rest = [c for c in _rest(order) if c not in HIT_KEY]
    return (
        f"SELECT {SILVER} FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(HIT_KEY)} "
        f"ORDER BY {_desc(order + rest)}) AS rn FROM ({src})) WHERE rn = 1"
    )


def latest_per_watch_of(src: str) -> str:
    order = ["event_time", "_processed_time", "user_id", "url"]
    rest = [c for c in _rest(order) if c != "watch_id"]
    return (
        f"SELECT {SILVER} FROM (SELECT *, row_number() OVER (PARTITION BY watch_id "
        f"ORDER BY {_desc(order + rest)}) AS rn FROM ({src})) WHERE rn = 1"
    )


SILVER_VIEW = latest_per_watch_of(latest_version_of("SELECT * FROM silver_hits"))

_VALID = f"""
    is_robot = 0 AND region_id <> 0 AND user_id <> 0 AND watch_id <> 0
    AND {utc_date('event_time')} > DATE '1970-01-01' AND url <> ''
    AND trafic_source_id BETWEEN -1 AND 10 AND is_not_bounce IN (0, 1) AND param_price >= 0
    AND NOT (param_price > 0 AND param_order_id IN ('', '0'))
    AND (is_mobile = 0 OR (is_mobile = 1 AND mobile_phone <> 0 AND mobile_phone_model <> ''))
    AND resolution_width > 10 AND resolution_height > 10"""

_REJECT = f"""
    is_robot > 0 OR region_id = 0 OR user_id = 0 OR watch_id = 0
    OR {utc_date('event_time')} <= DATE '1970-01-01' OR url = ''
    OR trafic_source_id < -1 OR trafic_source_id > 10 OR is_not_bounce NOT IN (0, 1)
    OR param_price < 0 OR (param_price > 0 AND param_order_id IN ('', '0'))
    OR (is_mobile = 1 AND (mobile_phone = 0 OR mobile_phone_model = ''))
    OR resolution_width <= 10 OR resolution_height <= 10"""

VALID_HITS_SQL = f"SELECT {BRONZE} FROM bronze_hits WHERE {_VALID}"

_QUARANTINE_SELECT = ", ".join(
    wrap8(c) + " AS trafic_source_id" if c == "trafic_source_id" else c for c in QUARANTINE_COLUMNS
)
QUARANTINED_HITS_SQL = f"SELECT {_QUARANTINE_SELECT} FROM bronze_hits WHERE {_REJECT}"

UNROUTED_HITS_SQL = f"SELECT {BRONZE} FROM bronze_hits WHERE NOT ({_VALID}) AND NOT ({_REJECT})"

NORMALIZED_TEXT_SQL = (
    "SELECT watch_id, _ingestion_time, "
    + ", ".join(f"{norm(c)} AS {c}" for c in TEXT_COLUMNS)
    + " FROM bronze_hits"
)

DERIVED_DOMAINS_SQL = (
    f"SELECT url, referer, {host('url')} AS url_domain, {host('referer')} AS referer_domain FROM bronze_hits"
)


def _clean_select(processed: str) -> str:
    replaced = {
        "event_date": f"{utc_date('event_time')} AS event_date",
        "url_domain": f"{host('url')} AS url_domain",
        "referer_domain": f"{host('referer')} AS referer_domain",
        "trafic_source_id": f"{wrap8('trafic_source_id')} AS trafic_source_id",
        "_processed_time": f"{processed} AS _processed_time",
    }
    replaced.update({c: f"{norm(c)} AS {c}" for c in TEXT_COLUMNS})
    return ", ".join(replaced.get(c, c) for c in SILVER_COLUMNS)


_BACKFILL_TIME = "TIMESTAMPTZ '2024-05-01 00:00:00+00'"
CLEAN_ROWS_SQL = f"SELECT {_clean_select(_BACKFILL_TIME)} FROM bronze_hits WHERE {_VALID}"

BRONZE_VIEW_SQL = "SELECT " + ", ".join(
    wrap8(c) + " AS trafic_source_id" if c == "trafic_source_id" else c for c in BRONZE_COLUMNS
) + " FROM bronze_hits"

LATEST_VERSION_SQL = latest_version_of("SELECT * FROM silver_hits")
LATEST_PER_WATCH_SQL = latest_per_watch_of("SELECT * FROM silver_hits")
SILVER_VIEW_SQL = SILVER_VIEW


def _mart(view: str) -> str:
    return f"""
SELECT event_date, utm_source, utm_medium, utm_campaign,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(*) AS BIGINT) AS total_views,
       CAST(sum(param_price) AS DECIMAL(28, 2)) AS total_revenue,
       CAST(count(DISTINCT param_order_id) AS BIGINT) AS total_orders,
       {round2(pct('count_if(is_not_bounce = 0)', 'count(*)'))} AS bounce_rate
FROM (SELECT event_date, {norm('utm_source')} AS utm_source, {norm('utm_medium')} AS utm_medium,
             {norm('utm_campaign')} AS utm_campaign, user_id, param_price, param_order_id, is_not_bounce
      FROM ({view}))
GROUP BY event_date, utm_source, utm_medium, utm_campaign"""


MARKETING_MART_SQL = _mart(SILVER_VIEW)

MONTHLY_ROLLUP_SQL = f"""
SELECT event_month, utm_source,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(*) AS BIGINT) AS total_views,
       CAST(sum(param_price) AS DECIMAL(28, 2)) AS total_revenue,
       CAST(count(DISTINCT param_order_id) AS BIGINT) AS total_orders,
       {round2(pct('count_if(is_not_bounce = 0)', 'count(*)'))} AS bounce_rate
FROM (SELECT {month('event_date')} AS event_month, {norm('utm_source')} AS utm_source,
             user_id, param_price, param_order_id, is_not_bounce FROM ({SILVER_VIEW}))
GROUP BY event_month, utm_source"""

TOP_CAMPAIGNS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY event_month ORDER BY total_revenue DESC) AS INTEGER) AS rank
  FROM (SELECT {month('event_date')} AS event_month, {norm('utm_source')} AS utm_source,
               {norm('utm_medium')} AS utm_medium, {norm('utm_campaign')} AS utm_campaign,
               CAST(sum(param_price) AS DECIMAL(28, 2)) AS total_revenue, CAST(count(*) AS BIGINT) AS total_views
        FROM ({SILVER_VIEW}) GROUP BY 1, 2, 3, 4))
WHERE rank <= 10"""

SOURCE_MEDIUM_BOUNCE_SQL = f"""
SELECT utm_source, utm_medium, hits, bounces, users, {pct('bounces', 'hits')} AS bounce_rate FROM (
  SELECT {norm('utm_source')} AS utm_source, {norm('utm_medium')} AS utm_medium,
         CAST(count(*) AS BIGINT) AS hits, CAST(count_if(is_not_bounce = 0) AS BIGINT) AS bounces,
         CAST(count(DISTINCT user_id) AS BIGINT) AS users
  FROM ({SILVER_VIEW}) GROUP BY 1, 2)"""

TOP_REFERER_DOMAINS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY event_month ORDER BY hits DESC) AS INTEGER) AS rank
  FROM (SELECT {month('event_date')} AS event_month, referer_domain, CAST(count(*) AS BIGINT) AS hits,
               CAST(count(DISTINCT user_id) AS BIGINT) AS users
        FROM ({SILVER_VIEW}) WHERE referer_domain <> '' GROUP BY 1, 2))
WHERE rank <= 20"""

TOP_SEARCH_PHRASES_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (ORDER BY hits DESC) AS INTEGER) AS rank
  FROM (SELECT search_phrase, CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT user_id) AS BIGINT) AS users
        FROM ({SILVER_VIEW}) WHERE search_phrase <> '' GROUP BY 1))
WHERE rank <= 50"""

URL_DOMAIN_TRAFFIC_SQL = f"""
SELECT event_date, url_domain, CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count_if(is_not_bounce = 1) AS BIGINT) AS engaged
FROM ({SILVER_VIEW}) GROUP BY 1, 2"""

DEVICE_MIX_SQL = f"""
SELECT event_date, CAST(count(*) AS BIGINT) AS hits, CAST(count_if(is_mobile = 1) AS BIGINT) AS mobile_hits,
       CAST(count_if(is_mobile = 1) AS DOUBLE) / count(*) AS mobile_share,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT CASE WHEN is_mobile = 1 THEN user_id END) AS BIGINT) AS mobile_users
FROM ({SILVER_VIEW}) GROUP BY 1"""

REGION_TRAFFIC_SQL = f"""
SELECT region_id, CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(sum(param_price) AS DECIMAL(28, 2)) AS revenue,
       CAST(count(DISTINCT CASE WHEN param_order_id NOT IN ('', '0') THEN param_order_id END) AS BIGINT) AS orders
FROM ({SILVER_VIEW}) GROUP BY 1"""

HEAVY_USERS_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (ORDER BY hits DESC) AS INTEGER) AS rank
  FROM (SELECT user_id, CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT event_date) AS BIGINT) AS active_days,
               min(event_time) AS first_seen, max(event_time) AS last_seen
        FROM ({SILVER_VIEW}) GROUP BY 1))
WHERE rank <= 100"""

ORDER_REVENUE_ONCE_SQL = f"""
WITH v AS ({SILVER_VIEW}),
orders AS (
  SELECT param_order_id, arg_min(event_date, event_time) AS event_date, max(param_price) AS price
  FROM v WHERE param_price > 0 AND param_order_id NOT IN ('', '0') GROUP BY 1),
per_day AS (SELECT event_date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
            FROM orders GROUP BY 1),
hits AS (SELECT event_date, CAST(sum(param_price) AS DECIMAL(28, 2)) AS hit_revenue FROM v WHERE param_price > 0 GROUP BY 1)
SELECT p.event_date, p.orders, p.revenue, h.hit_revenue FROM per_day p LEFT JOIN hits h USING (event_date)"""

GOAL_CONVERSIONS_SQL = f"""
SELECT event_date, goal_id, CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM (SELECT event_date, user_id, unnest(list_distinct(goals_reached)) AS goal_id FROM ({SILVER_VIEW}))
GROUP BY 1, 2"""

CAMPAIGN_DAILY_TREND_SQL = f"""
WITH m AS ({_mart(SILVER_VIEW)})
SELECT a.event_date, a.utm_source, a.utm_medium, a.utm_campaign, a.total_views, b.total_views AS prev_views,
       a.total_views - b.total_views AS change
FROM m a LEFT JOIN m b ON a.utm_source = b.utm_source AND a.utm_medium = b.utm_medium
  AND a.utm_campaign = b.utm_campaign AND b.event_date = a.event_date - 1"""

TRAFFIC_SOURCE_MIX_SQL = f"""
SELECT event_date, trafic_source_id, CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM ({SILVER_VIEW}) GROUP BY 1, 2"""

CHECK_UNIQUE_SQL = """
SELECT watch_id, CAST(count(*) AS BIGINT) AS occurrences FROM silver_hits GROUP BY 1 HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = f"""
SELECT 'event_date' AS column_name, CAST(count_if(event_date IS NULL) AS BIGINT) AS null_rows,
       count_if(event_date IS NULL) = 0 AS passed FROM ({SILVER_VIEW})
UNION ALL
SELECT 'watch_id', CAST(count_if(watch_id IS NULL) AS BIGINT), count_if(watch_id IS NULL) = 0 FROM ({SILVER_VIEW})"""

ROBOT_LEAKS_SQL = f"""
SELECT s.watch_id FROM ({SILVER_VIEW}) s JOIN bronze_hits b ON s.watch_id = b.watch_id WHERE b.is_robot <> 0"""

SILVER_DATA_TESTS_SQL = f"""
WITH v AS ({SILVER_VIEW}), t AS (
SELECT 'not_null_event_date' AS test_name, CAST(count_if(event_date IS NULL) AS BIGINT) AS failures FROM v
UNION ALL SELECT 'not_null_watch_id', CAST(count_if(watch_id IS NULL) AS BIGINT) FROM v
UNION ALL SELECT 'unique_watch_id', CAST(count(*) AS BIGINT)
  FROM (SELECT watch_id FROM v GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'no_robots_in_silver', CAST(count(*) AS BIGINT)
  FROM v s JOIN bronze_hits b ON s.watch_id = b.watch_id WHERE b.is_robot <> 0)
SELECT test_name, failures, failures = 0 AS passed FROM t"""

QUALITY_GATE_SQL = """
SELECT run_id, invalid_percent, invalid_percent IS NULL OR invalid_percent <= 5.0 AS passed FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY processed_at DESC, invalid_percent DESC NULLS LAST) AS rn
  FROM audit_log) WHERE rn = 1"""

GATE_FAILURES_SQL = """
SELECT run_id, file_name, processed_at, invalid_percent FROM audit_log WHERE invalid_percent > 5.0"""

AUDIT_RUN_HISTORY_SQL = f"""
SELECT {utc_date('processed_at')} AS audit_date, CAST(count(*) AS BIGINT) AS audit_rows,
       CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
       CAST(count(DISTINCT CASE WHEN invalid_percent > 5.0 THEN run_id END) AS BIGINT) AS failed_runs,
       CAST(count_if(b_rows = 0) AS BIGINT) AS empty_rows, CAST(sum(b_rows) AS BIGINT) AS b_rows_total,
       avg(invalid_percent) AS avg_invalid_percent
FROM audit_log GROUP BY 1"""

LAYER_COUNTS_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM bronze_hits) AS bronze_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM silver_hits) AS silver_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM quarantine_hits) AS quarantine_rows"""

LAYER_SHARES_SQL = f"""
SELECT {pct('quarantine_rows', 'bronze_rows')} AS perc, {pct('silver_rows', 'bronze_rows')} AS perc_2
FROM ({LAYER_COUNTS_SQL})"""

DAILY_LAYER_RECONCILIATION_SQL = f"""
SELECT load_date, CAST(count_if(layer = 'b') AS BIGINT) AS bronze_rows, CAST(count_if(layer = 's') AS BIGINT) AS silver_rows,
       CAST(count_if(layer = 'q') AS BIGINT) AS quarantine_rows
FROM (SELECT {utc_date('_ingestion_time')} AS load_date, 'b' AS layer FROM bronze_hits
      UNION ALL SELECT {utc_date('_processed_time')}, 's' FROM silver_hits
      UNION ALL SELECT {utc_date('_ingestion_time')}, 'q' FROM quarantine_hits)
GROUP BY 1"""

_NOW = "(SELECT max(_ingestion_time) + INTERVAL 60 SECOND FROM bronze_hits)"

RECENT_ROWS_SQL = f"SELECT {BRONZE} FROM bronze_hits WHERE _ingestion_time >= {_NOW} - INTERVAL 5 MINUTE"

AUDIT_METRICS_SQL = f"""
WITH c AS (
  SELECT (SELECT count(*) FROM bronze_hits WHERE _ingestion_time >= {_NOW} - INTERVAL 5 MINUTE) AS b,
         (SELECT count(*) FROM silver_hits WHERE _processed_time >= {_NOW} - INTERVAL 5 MINUTE) AS s,
         (SELECT count(*) FROM quarantine_hits WHERE _ingestion_time >= {_NOW} - INTERVAL 5 MINUTE) AS d)
SELECT 'manual__audit' AS run_id, 'file_processed' AS file_name, CAST(b AS BIGINT) AS b_rows,
       CAST(s AS BIGINT) AS s_rows, CAST(d AS BIGINT) AS d_rows, CAST(b - s - d AS BIGINT) AS dropped_duplicates,
       {round2(pct('s', 'b'))} AS valid_percent, {round2(pct('d', 'b'))} AS invalid_percent,
       {_NOW} AS processed_at
FROM c"""

_LANDED = "SELECT * FROM landing_hits WHERE suffix(landing_file, '.parquet')"

SCAN_LANDING_SQL = _LANDED

LANDING_INVENTORY_SQL = """
SELECT landing_file, suffix(landing_file, '.parquet') AS counted, CAST(count(*) AS BIGINT) AS rows,
       max(landed_at) AS landed_at,
       CASE WHEN suffix(landing_file, '.parquet') THEN CAST(row_number() OVER (
         PARTITION BY suffix(landing_file, '.parquet') ORDER BY landing_file) AS INTEGER) END AS load_position
FROM landing_hits GROUP BY landing_file"""

ROBOT_SHARE_SQL = f"""
SELECT landing_file, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(IsRobot > 0) AS BIGINT) AS robot_rows,
       CAST(count_if(IsRobot > 0) AS DOUBLE) / count(*) AS robot_share
FROM ({_LANDED}) GROUP BY 1"""

EVENT_DATE_MISMATCH_SQL = f"""
SELECT landing_file,
       CAST(count_if(EventDate IS NOT NULL AND EventTime IS NOT NULL) AS BIGINT) AS checked_rows,
       CAST(count_if(EventDate <> {utc_date('EventTime')}) AS BIGINT) AS utc_mismatch,
       CAST(count_if(EventDate <> {utc_date("EventTime + INTERVAL 3 HOUR")}) AS BIGINT) AS local_mismatch
FROM ({_LANDED}) GROUP BY 1"""

_TIMED = f"EventTime IS NOT NULL AND {utc_date('EventTime')} > DATE '1970-01-01'"

LATE_ARRIVAL_SQL = f"""
SELECT landing_file, CAST(count(*) AS BIGINT) AS rows, CAST(count_if({_TIMED}) AS BIGINT) AS timed_rows,
       CAST(count_if({_TIMED} AND EventTime < landed_at - INTERVAL 1 DAY) AS BIGINT) AS late_rows,
       CAST(count_if({_TIMED} AND EventTime < landed_at - INTERVAL 30 DAY) AS BIGINT) AS very_late_rows,
       CAST(count_if({_TIMED} AND EventTime > landed_at) AS BIGINT) AS ahead_rows,
       CAST(max(CASE WHEN {_TIMED} THEN epoch(landed_at) - epoch(EventTime) END) AS BIGINT) AS max_lateness_s
FROM ({_LANDED}) GROUP BY 1"""

QUARANTINE_RULE_BREAKDOWN_SQL = f"""
WITH f AS (
  SELECT CAST(is_robot > 0 AS INT) AS robot, CAST(region_id = 0 AS INT) AS region, CAST(user_id = 0 AS INT) AS "user",
         CAST(watch_id = 0 AS INT) AS watch, CAST({utc_date('event_time')} <= DATE '1970-01-01' AS INT) AS epoch,
         CAST(url = '' AS INT) AS url, CAST(trafic_source_id < -1 OR trafic_source_id > 10 AS INT) AS traffic_source,
         CAST(is_not_bounce NOT IN (0, 1) AS INT) AS bounce_flag, CAST(param_price < 0 AS INT) AS negative_price,
         CAST(param_price > 0 AND param_order_id IN ('', '0') AS INT) AS fake_order,
         CAST(is_mobile = 1 AND (mobile_phone = 0 OR mobile_phone_model = '') AS INT) AS mobile,
         CAST(resolution_width <= 10 OR resolution_height <= 10 AS INT) AS screen
  FROM quarantine_hits),
g AS (SELECT *, robot + region + "user" + watch + epoch + url + traffic_source + bounce_flag + negative_price
                + fake_order + mobile + screen AS n FROM f),
u AS (UNPIVOT g ON robot, region, "user", watch, epoch, url, traffic_source, bounce_flag, negative_price,
      fake_order, mobile, screen INTO NAME rule_name VALUE hit)
SELECT rule_name, CAST(count_if(hit = 1) AS BIGINT) AS rows, CAST(count_if(hit = 1 AND n = 1) AS BIGINT) AS only_rows
FROM u GROUP BY 1 HAVING count_if(hit = 1) > 0
UNION ALL
SELECT 'none', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT) FROM g WHERE n = 0 HAVING count(*) > 0"""

SILVER_COMPACTION_SQL = LATEST_VERSION_SQL

RETENTION_SWEEP_SQL = f"""
SELECT 'silver' AS layer, {month('event_date')} AS event_month,
       CAST(count_if(_processed_time + INTERVAL 3 YEAR > TIMESTAMPTZ '2024-07-01 00:00:00+00') AS BIGINT) AS kept_rows,
       CAST(count_if(NOT (_processed_time + INTERVAL 3 YEAR > TIMESTAMPTZ '2024-07-01 00:00:00+00')) AS BIGINT) AS expired_rows
FROM silver_hits GROUP BY 2
UNION ALL
SELECT 'quarantine', {month('event_date')},
       CAST(count_if(_ingestion_time + INTERVAL 3 YEAR > TIMESTAMPTZ '2024-07-01 00:00:00+00') AS BIGINT),
       CAST(count_if(NOT (_ingestion_time + INTERVAL 3 YEAR > TIMESTAMPTZ '2024-07-01 00:00:00+00')) AS BIGINT)
FROM quarantine_hits GROUP BY 2"""

BRONZE_BACKFILL_SQL = f"""
SELECT 'silver' AS layer, {month('event_date')} AS event_month, CAST(count(*) AS BIGINT) AS rows
FROM ({latest_version_of(CLEAN_ROWS_SQL)}) GROUP BY 2
UNION ALL
SELECT 'quarantine', {month('event_date')}, CAST(count(*) AS BIGINT) FROM bronze_hits WHERE {_REJECT} GROUP BY 2"""

DUPLICATE_LOAD_REPORT_SQL = f"""
WITH l AS ({_LANDED}),
per_file AS (SELECT landing_file, CAST(count(*) AS BIGINT) AS rows FROM l GROUP BY 1),
dist AS (SELECT landing_file, CAST(count(*) AS BIGINT) AS distinct_rows FROM (SELECT DISTINCT * FROM l) GROUP BY 1),
ids AS (SELECT landing_file, CAST(count(*) AS BIGINT) AS repeated_watch_ids FROM (
          SELECT landing_file, WatchID FROM l WHERE WatchID IS NOT NULL AND WatchID <> 0
          GROUP BY 1, 2 HAVING count(*) >= 2) GROUP BY 1)
SELECT p.landing_file, p.rows, coalesce(d.distinct_rows, 0) AS distinct_rows,
       p.rows - coalesce(d.distinct_rows, 0) AS repeated_rows, coalesce(i.repeated_watch_ids, 0) AS repeated_watch_ids
FROM per_file p LEFT JOIN dist d USING (landing_file) LEFT JOIN ids i USING (landing_file)"""

LANDING_NULL_PROFILE_SQL = f"""
WITH l AS ({_LANDED})
SELECT landing_file, column_name, CAST(null_rows AS BIGINT) AS null_rows, rows FROM (
  SELECT landing_file, CAST(count(*) AS BIGINT) AS rows,
         {", ".join(f'count_if("{c}" IS NULL) AS "{c}"' for c in TRACKER_COLUMNS)}
  FROM l GROUP BY 1)
UNPIVOT (null_rows FOR column_name IN ({", ".join(f'"{c}"' for c in TRACKER_COLUMNS)}))"""

_CONFORMED_KEYS = f"""
SELECT landing_file, coalesce(WatchID, 0) AS watch_id, coalesce(UserID, 0) AS user_id,
       coalesce(EventTime, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS event_time, coalesce(URL, '') AS url
FROM ({_LANDED})"""

WATCH_ID_COLLISIONS_SQL = f"""
SELECT watch_id, CAST(count(DISTINCT (user_id, event_time, url)) AS BIGINT) AS keys, CAST(count(*) AS BIGINT) AS rows
FROM ({_CONFORMED_KEYS}) WHERE watch_id <> 0 GROUP BY 1 HAVING count(DISTINCT (user_id, event_time, url)) >= 2"""

# Landing rows of loadable files with the rule columns conformed (NULLs filled).
_CONFORMED = f"""
SELECT landing_file, landed_at, coalesce(IsRobot, 0) AS is_robot, coalesce(RegionID, 0) AS region_id,
       coalesce(UserID, 0) AS user_id, coalesce(WatchID, 0) AS watch_id,
       coalesce(EventTime, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS event_time, coalesce(URL, '') AS url,
       coalesce(TraficSourceID, 0) AS trafic_source_id, coalesce(IsNotBounce, 0) AS is_not_bounce,
       CAST(coalesce(ParamPrice, 0) AS DECIMAL(18, 2)) AS param_price, coalesce(ParamOrderID, '') AS param_order_id,
       coalesce(IsMobile, 0) AS is_mobile, coalesce(MobilePhone, 0) AS mobile_phone,
       coalesce(MobilePhoneModel, '') AS mobile_phone_model, coalesce(ResolutionWidth, 0) AS resolution_width,
       coalesce(ResolutionHeight, 0) AS resolution_height
FROM ({_LANDED})"""

LANDING_FILE_RUNS_SQL = f"""
WITH r AS (
  SELECT landing_file, max(landed_at) AS processed_at, count(*) AS b,
         count(DISTINCT CASE WHEN {_VALID} THEN (user_id, event_time, url) END) AS s,
         count_if({_REJECT}) AS d
  FROM ({_CONFORMED}) GROUP BY 1)
SELECT landing_file, CAST(b AS BIGINT) AS b_rows, CAST(s AS BIGINT) AS s_rows, CAST(d AS BIGINT) AS d_rows,
       CAST(b - s - d AS BIGINT) AS dropped_duplicates, {round2(pct('s', 'b'))} AS valid_percent,
       {round2(pct('d', 'b'))} AS invalid_percent, processed_at,
       ({round2(pct('d', 'b'))}) IS NULL OR ({round2(pct('d', 'b'))}) <= 5.0 AS passed
FROM r"""

UPSERT_MATCH_REPORT_SQL = f"""
WITH fk AS (SELECT DISTINCT landing_file, user_id, event_time, url FROM ({_CONFORMED}) WHERE {_VALID}),
first AS (SELECT user_id, event_time, url, min(landing_file) AS first_file FROM fk GROUP BY 1, 2, 3),
hist AS (SELECT DISTINCT user_id, event_time, url, true AS seen FROM silver_hits),
t AS (SELECT fk.landing_file, coalesce(h.seen, false) OR fk.landing_file <> f.first_file AS upd
      FROM fk JOIN first f USING (user_id, event_time, url) LEFT JOIN hist h USING (user_id, event_time, url))
SELECT landing_file, CAST(count(upd) AS BIGINT) AS clean_keys, CAST(count_if(upd) AS BIGINT) AS updates,
       CAST(count(upd) - count_if(upd) AS BIGINT) AS inserts
FROM (SELECT DISTINCT landing_file FROM ({_CONFORMED})) LEFT JOIN t USING (landing_file) GROUP BY 1"""


_ORDERS = f"""
SELECT param_order_id, arg_min(user_id, (event_time, watch_id)) AS user_id, min(event_time) AS event_time,
       arg_min(event_date, (event_time, watch_id)) AS event_date, max(param_price) AS price
FROM ({SILVER_VIEW}) WHERE param_price > 0 AND param_order_id NOT IN ('', '0') GROUP BY 1"""

ORDER_ATTRIBUTION_SQL = f"""
WITH t AS (SELECT user_id, event_time, watch_id, {norm('utm_source')} AS s, {norm('utm_medium')} AS m, {norm('utm_campaign')} AS c
           FROM ({SILVER_VIEW}) WHERE {norm('utm_source')} <> ''),
o AS (SELECT o.param_order_id, any_value(o.event_date) AS event_date, any_value(o.price) AS price,
             arg_max((s, m, c), (t.event_time, t.watch_id)) FILTER (s IS NOT NULL) AS hit
      FROM ({_ORDERS}) o LEFT JOIN t ON t.user_id = o.user_id AND t.event_time <= o.event_time GROUP BY 1)
SELECT {month('event_date')} AS event_month, coalesce(hit[1], '') AS utm_source, coalesce(hit[2], '') AS utm_medium,
       coalesce(hit[3], '') AS utm_campaign, CAST(count(*) AS BIGINT) AS orders, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
FROM o GROUP BY 1, 2, 3, 4"""

COHORT_RETENTION_SQL = f"""
WITH v AS (SELECT *, min(event_date) OVER (PARTITION BY user_id) AS first FROM ({SILVER_VIEW})),
c AS (SELECT {month('first')} AS cohort_month, count(DISTINCT user_id) AS cohort_users FROM v GROUP BY 1)
SELECT cohort_month, {month('event_date')} AS event_month,
       CAST(any_value((year(event_date) - year(first)) * 12 + month(event_date) - month(first)) AS INTEGER) AS months_since,
       count(DISTINCT user_id) AS users, any_value(cohort_users) AS cohort_users,
       count(DISTINCT user_id) / any_value(cohort_users) AS retention, CAST(sum(param_price) AS DECIMAL(28, 2)) AS revenue
FROM v JOIN c ON cohort_month = {month('first')} GROUP BY 1, 2"""

_LOADED = f"""
SELECT landing_file, landed_at AS load_time, user_id, event_time, is_robot FROM ({_CONFORMED})
UNION ALL SELECT '', _ingestion_time, user_id, event_time, is_robot FROM bronze_hits"""

BURST_FEATURES_SQL = f"""
WITH h AS (SELECT *, count(*) OVER (PARTITION BY landing_file, load_time, user_id) AS of_user,
                  count(*) OVER (PARTITION BY landing_file, load_time, date_trunc('minute', event_time)) AS of_minute
           FROM ({_LOADED}))
SELECT landing_file, load_time, count(*) AS rows, CAST(count_if(is_robot > 0) AS BIGINT) AS robot_rows,
       count_if(is_robot > 0) / count(*) AS robot_share, count(DISTINCT CASE WHEN user_id <> 0 THEN user_id END) AS users,
       coalesce(max(CASE WHEN user_id <> 0 THEN of_user END), 0) AS top_user_rows,
       coalesce(max(CASE WHEN {utc_date('event_time')} > DATE '1970-01-01' THEN of_minute END), 0) AS top_minute_rows
FROM h GROUP BY 1, 2"""
