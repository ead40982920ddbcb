"""Connected components of links between rows, without gathering them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlake.llm.tables import settled


def components(links: DataFrame) -> DataFrame:
    """links: a, b. Returns id and component, the smallest id reachable, for
    every row that has a link to another.

    Each turn hangs a row's larger neighbours, then its smaller ones, under
    the smallest it knows, until every component is a star around its
    smallest id. Their number grows with the logarithm of the longest chain.
    """
    pairs = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    state = None
    while (now := pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b")
        pairs = settled(down.union(least.select("a", F.col("low").alias("b"))).distinct())
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component"))


class Forest:
    """Links among the rows of one task, kept as a tree for each component."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def root(self, row: int) -> int:
        while (up := self.above.get(row, row)) != row:
            self.above[row] = self.above.get(up, up)
            row = up
        return row

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.above[max(a, b)] = min(a, b)

    def links(self) -> list[tuple[int, int]]:
        """One link fewer than rows for each component."""
        return [(row, self.root(row)) for row in list(self.above)]
