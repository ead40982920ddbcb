"""Version merging of the clean layer.

The clean layer is append-only: a re-sent hit adds a newer version of the
same key instead of replacing it. Two top-1-per-group operators give the
merged view:

* latest_version: newest `_processed_time` per (user_id, event_time, url);
* latest_per_watch: latest `event_time` per watch_id, across all months.

Both are `row_number() == 1` windows. Spark plans them with a partial
WindowGroupLimit before the shuffle, so every map task forwards at most one
row per key: a key repeated a third of all rows still costs one row per
task downstream. Ties are broken on every column, so the result is fully
deterministic and the operators are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlake.schemas import HIT_KEY, MONTH, SILVER_COLUMNS

_RN = "__rn"


def _order(keys: list[str], first: list[str]) -> list[str]:
    return first + [c for c in SILVER_COLUMNS if c not in keys and c not in first]


def version_order() -> list[str]:
    """The columns by which the newest version of a hit key is chosen, greatest first."""
    return _order(HIT_KEY, ["_processed_time", "watch_id"])


def watch_order() -> list[str]:
    """The columns by which the latest row of a hit id is chosen, greatest first."""
    return _order(["watch_id"], ["event_time", "_processed_time", "user_id", "url"])


def top1(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the first row per `keys` ordered by `order`, all descending."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def latest_version(silver: DataFrame) -> DataFrame:
    """Newest version of each hit key, as a replacing merge would keep.

    Ties go to the greatest watch_id, then to the greatest remaining
    column values in table order; exact repeats collapse to one row. In rows
    that carry their event month the month is part of the key, which changes
    no result, as all versions of a hit share their event time, but lets a
    filter on months reach the scan.
    """
    month = [MONTH] if MONTH in silver.columns else []
    return top1(silver, [*month, *HIT_KEY], version_order())


def laid_out_versions(silver: DataFrame, keys: list[str]) -> DataFrame:
    """Newest version for each value of `keys`, which hold the hit key, laid out in
    their order.

    Rows are dealt by ranges of the keys, so all versions of a hit meet in one task,
    in the order in which they are written. Merging first and laying out afterwards
    would move and sort all columns twice.
    """
    return top1(silver.repartitionByRange(*keys), keys, version_order()).sortWithinPartitions(*keys)


def latest_version_dates(silver: DataFrame) -> DataFrame:
    """The event date of each row of `latest_version`. It is compared before all other
    columns but load time and hit id, so only these are moved with the hit key."""
    order = version_order()
    needed = order[: order.index("event_date") + 1]
    return top1(silver.select(*HIT_KEY, *needed), HIT_KEY, needed).select("event_date")


def latest_per_watch_of_merged(merged: DataFrame) -> DataFrame:
    """`latest_per_watch` of rows that have one version for each hit key. No two of
    them tie beyond the URL, so only the columns that the reader needs are moved."""
    return top1(merged, ["watch_id"], watch_order()[:4])


def latest_per_watch(silver: DataFrame) -> DataFrame:
    """Latest event per watch_id; ties by load time, user, URL, then the rest.

    It must see all months: a newer copy of a hit id may sit in another
    month, so no date filter may run before it.
    """
    return top1(silver, ["watch_id"], watch_order())
