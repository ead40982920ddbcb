"""Visitor reports against plain versions and their own laws."""

import random

from pyspark.sql import functions as F

from hitlake.operators import views
from hitlake.operators.visitors import connected
from hitlake.plans import gold
from hitlake.sources import Dataset


def smallest_reachable(links):
    above = {}

    def root(x):
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    first = {}
    for member, group in links:
        a, b = sorted((root(member), root(first.setdefault(group, member))))
        above[b] = a
    return {member: root(member) for member, _ in links}


def test_connected_members_match_a_plain_union_find(spark):
    # Made-up visitors and orders: a long chain, a widely shared order, and chance links.
    rng = random.Random(5)
    names = [rng.randrange(-(2**62), 2**62) for _ in range(900)]
    links = [(names[i + d], f"chain{i}") for i in range(200) for d in (0, 1)]
    links += [(names[i], "shared") for i in range(300, 600)]
    links += [(rng.choice(names[600:]), f"o{rng.randrange(250)}") for _ in range(300)]
    found = connected(spark.createDataFrame(links, 'member long, group string'))
    assert dict(found.collect()) == smallest_reachable(links)
    assert connected(spark.createDataFrame([], "member long, group string")).isEmpty()


def test_people_cover_all_visitors(spark, sf001):
    people = gold.visitor_identity_merge(spark, sf001).cache()
    view = views.silver_view(Dataset(sf001).silver(spark))
    assert people.count() == view.select("user_id").distinct().count()
    assert people.filter("person_id > user_id").isEmpty()
    paid = view.filter("param_price > 0 and param_order_id not in ('', '0')").select("user_id", "param_order_id").collect()
    expected = smallest_reachable([tuple(r) for r in paid])
    assert all(r.person_id == expected.get(r.user_id, r.user_id) for r in people.collect())
    sizes = people.groupBy("person_id").agg(F.count("*").alias("n"), F.max("person_users").alias("m"), F.min("person_users").alias("l"))
    assert sizes.filter("n != m or n != l").isEmpty()


def test_attributed_orders_add_up(spark, sf001):
    totals = [F.sum("orders"), F.sum("revenue")]
    assert gold.order_attribution(spark, sf001).agg(*totals).first() == gold.order_revenue_once(spark, sf001).agg(*totals).first()
