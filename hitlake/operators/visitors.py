"""Reports on who the visitors are, what brings them to order, and who comes back.

One cookie can hold a large share of all hits, so nothing here sorts or gathers a
visitor's hits as a whole: they are summed up by hour or month first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlake.functions import month_key, normalize
from hitlake.operators.marts import CAMPAIGN
from hitlake.operators.reports import FAKE_ORDER_IDS
from hitlake.schemas import MONTH
from hitlake.session import shared_dir


def order_hits(view: DataFrame) -> DataFrame:
    """Paid hits with a real order number."""
    return view.filter((F.col("param_price") > 0) & ~F.col("param_order_id").isin(*FAKE_ORDER_IDS))


def order_attribution(view: DataFrame) -> DataFrame:
    """Orders and revenue by the campaign that last brought the buyer.

    An order belongs to the visitor, time and month of its earliest hit and counts
    at its greatest price. It is credited to the visitor's latest hit up to that
    time that has a source tag; without one, to ''. That hit is looked for within
    the hour first, then among the last tagged hits of the visitor's earlier hours.
    """
    orders = order_hits(view).groupBy("param_order_id").agg(
        F.min(F.struct("event_time", "watch_id", "user_id", "event_date")).alias("first"), F.max("param_price").alias("price")
    )
    orders = orders.select("first.user_id", "first.event_time", F.struct(month_key("first.event_date").alias(MONTH), "price").alias("order"))
    tags = [normalize(c).alias(c) for c in CAMPAIGN]
    tagged = view.select("user_id", "event_time", "watch_id", *tags).filter("utm_source != ''")
    tagged = tagged.select("user_id", "event_time", F.struct("event_time", "watch_id", *CAMPAIGN).alias("hit"))
    both = tagged.withColumn("order", F.lit(None).cast(orders.schema["order"].dataType)).unionByName(
        orders.withColumn("hit", F.lit(None).cast(tagged.schema["hit"].dataType))
    )
    both = both.withColumn("hour", F.date_trunc("hour", "event_time"))
    # The default frame takes in all rows of the same time, whatever their order.
    within = both.withColumn("recent", F.max("hit").over(Window.partitionBy("user_id", "hour").orderBy("event_time")))
    hours = both.groupBy("user_id", "hour").agg(F.max("hit").alias("hit"))
    past = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select("user_id", "hour", F.max("hit").over(past).alias("earlier"))
    credited = within.filter("order is not null").join(earlier, ["user_id", "hour"])
    hit = F.coalesce("recent", "earlier")
    return credited.groupBy(F.col(f"order.{MONTH}").alias(MONTH), *[F.coalesce(hit[c], F.lit("")).alias(c) for c in CAMPAIGN]).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order.price").cast("decimal(28,2)").alias("revenue")
    )


def cohort_retention(view: DataFrame) -> DataFrame:
    """Visitors by month of first visit: how many have hits in each later month,
    as a share of the cohort, and the revenue of these hits."""
    active = view.groupBy("user_id", month_key("event_date").alias(MONTH)).agg(F.sum("param_price").alias("revenue"))
    active = active.withColumn("cohort_month", F.min(MONTH).over(Window.partitionBy("user_id")))
    cells = active.groupBy("cohort_month", MONTH).agg(F.count(F.lit(1)).alias("users"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))

    def months(key: str):
        return F.floor(F.col(key) / 100).cast("int") * 12 + F.col(key) % 100

    size = F.max(F.when(F.col(MONTH) == F.col("cohort_month"), F.col("users"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_users", size).select(
        "cohort_month",
        MONTH,
        (months(MONTH) - months("cohort_month")).cast("int").alias("months_since"),
        "users",
        "cohort_users",
        (F.col("users") / F.col("cohort_users")).alias("retention"),
        "revenue",
    )


def connected(links: DataFrame) -> DataFrame:
    """links: member, group. The smallest member that each member is connected to
    through shared groups, as (member, least).

    In every turn a group takes on the smallest member known to its members, each
    member the smallest of its groups, and then that one's own. So what is known
    spreads further with each turn, and a group is only ever summed up, however
    large it is.
    """
    shared_dir(links.sparkSession)
    links = links.distinct().checkpoint()
    known, before = links.select("member", F.col("member").alias("least")).distinct(), None
    while True:
        groups = links.join(known, "member").groupBy("group").agg(F.min("least").alias("least"))
        nearer = links.join(groups, "group").groupBy("member").agg(F.min("least").alias("least"))
        own = nearer.select(F.col("member").alias("least"), F.col("least").alias("next"))
        known = nearer.join(own, "least").select("member", F.col("next").alias("least")).checkpoint()
        # Members only ever get smaller ones, so an equal sum means that none has changed.
        total = known.agg(F.sum(F.col("least").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return known
        before = total


def visitor_identities(view: DataFrame) -> DataFrame:
    """The person behind each visitor id: ids that share an order number, directly
    or through others, are one person, named by the smallest of them."""
    orders = order_hits(view).select("user_id", "param_order_id")
    shared = orders.groupBy("param_order_id").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high")).filter("low < high")
    links = orders.join(shared, "param_order_id", "left_semi").select(F.col("user_id").alias("member"), F.col("param_order_id").alias("group"))
    people = connected(links)
    people = people.join(people.groupBy("least").agg(F.count(F.lit(1)).alias("person_users")), "least")
    people = people.select(F.col("member").alias("user_id"), F.col("least").alias("person_id"), "person_users")
    return view.select("user_id").distinct().join(people, "user_id", "left").select(
        "user_id", F.coalesce("person_id", "user_id").alias("person_id"), F.coalesce("person_users", F.lit(1)).alias("person_users")
    )
