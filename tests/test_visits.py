"""Visits against a plain walk through each visitor's hits."""

import datetime as dt
from decimal import Decimal
from itertools import groupby

from hitlake.operators import views
from hitlake.operators.visits import visitor_sessions
from hitlake.plans import gold
from hitlake.sources import Dataset

COLUMNS = (
    "user_id long, event_date date, event_time timestamp, watch_id long, url string, utm_source string, utm_medium string, "
    "utm_campaign string, param_price decimal(18,2), is_not_bounce int"
)


def test_pauses_midnight_and_ties(spark):
    # Made-up hits of one visitor.
    def hit(time: str, watch: int, engaged: int = 0) -> tuple:
        at = dt.datetime.fromisoformat(time)
        return (1, at.date(), at, watch, f"u{watch}", f" S{watch} ", "m", "c", Decimal(watch), engaged)

    rows = [hit("2024-03-01T23:50:00", 2), hit("2024-03-01T23:50:00", 1), hit("2024-03-02T00:20:00", 3, 1), hit("2024-03-02T00:50:01", 4)]
    found = visitor_sessions(spark.createDataFrame(rows, COLUMNS)).orderBy("visit_start").collect()
    assert [(r.hits, r.entry_url, r.exit_url, r.utm_source, int(r.revenue), r.bounced) for r in found] == [
        (3, "u1", "u3", "s1", 6, False),
        (1, "u4", "u4", "s4", 4, True),
    ]


def test_all_visits(spark, sf0001):
    hits = views.silver_view(Dataset(sf0001).silver(spark)).select("user_id", "event_time", "watch_id").collect()
    expected = []
    for user, own in groupby(sorted(hits), key=lambda r: r.user_id):
        last = None
        for r in own:
            if last is None or r.event_time - last > dt.timedelta(minutes=30):
                expected.append([user, r.event_time, r.event_time, 0])
            last = r.event_time
            expected[-1][2:] = [last, expected[-1][3] + 1]
    found = gold.visitor_sessions(spark, sf0001).select("user_id", "visit_start", "visit_end", "hits").collect()
    assert sorted(map(list, found)) == sorted(expected)
