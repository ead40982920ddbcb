"""Groups of near-duplicate vectors.

Vectors are dealt to shards by the sides of random planes they lie on. Near
vectors rarely lie on different sides, and dealing is repeated until hardly a
link can have been parted each time, however large the table is. A table that
one shard can hold is compared as a whole, so none is lost. Shards are cut into
blocks of bounded size, and every two blocks of a shard are compared in a task
of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.components import components
from hitlake.llm.tables import read, settled

SHARD = 65_536  # distinct vectors, about
BLOCK = 8192  # vectors on each side of a comparison, about
BATCH = 256  # vectors compared with a block at once
MISSED = 0.001  # chance that a link at the threshold is parted in every dealing


def units(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.to_list(), dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def dealings(n: int, least: float) -> tuple[int, int]:
    """How many planes part n vectors into shards, and how often to deal."""
    planes = max(0, math.ceil(math.log2(max(1, n) / SHARD)))
    parted = 1 - (1 - math.acos(min(1.0, least)) / math.pi) ** planes
    return planes, 1 if parted <= MISSED else math.ceil(math.log(MISSED) / math.log(parted))


def find_links(pair: pd.DataFrame, least: float, turn: int) -> pd.DataFrame:
    """For each vector of two blocks (or one, with itself) that has a link
    there: the copies it links with, and one link that joins it to its
    component. Links that an earlier dealing had in one shard aren't counted."""
    pair = pair.sort_values("id", ignore_index=True)
    ids, copies, x = pair["id"].to_numpy(), pair["copies"].to_numpy(dtype=float), units(pair["vector"])
    before = np.array(pair["shards"].to_list(), dtype=np.int64)[:, :turn].T
    left, right = (np.flatnonzero(pair["block"] == pair[side]) for side in ("row", "column"))
    twice = pair["row"].iloc[0] == pair["column"].iloc[0]  # each link is met from both ends
    links, group = np.zeros(len(ids)), np.arange(len(ids))
    for start in range(0, len(left), BATCH):
        own = left[start : start + BATCH]
        linked = (x[own] @ x[right].T >= least) & (own[:, None] != right)
        some = linked.any(axis=0)
        linked, others = linked[:, some], right[some]
        for place, row in zip(own[linked.any(axis=1)], linked[linked.any(axis=1)], strict=True):
            names = np.append(group[others[row]], group[place])
            if names.min() != names.max():
                joined = np.zeros(len(ids), dtype=bool)
                joined[names] = True
                group[joined[group]] = names.min()
        for shard in before:
            linked &= shard[own][:, None] != shard[others]
        counted = linked.astype(float)
        links[own] += counted @ copies[others]
        if not twice:
            links[others] += copies[own] @ counted
    found = (links > 0) | (group != np.arange(len(ids)))
    return pd.DataFrame({"id": ids, "links": links.astype(np.int64), "joined": ids[group]})[found]


def compared(dealt: DataFrame, least: float, turn: int) -> DataFrame:
    """Links found within the shards of one dealing."""
    rows = dealt.withColumn("shard", F.col("shards")[turn])
    sizes = rows.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))  # a row for some ten thousand vectors
    rows = rows.join(F.broadcast(sizes), "shard").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.select("id", "vector", "copies", "shards", "shard", "block", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"))
    return settled(rows.groupBy("shard", "row", "column").applyInPandas(lambda pair: find_links(pair, least, turn), "id long, links long, joined long"))


def near_duplicates(vectors: DataFrame, least: float = 0.95, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row its id (vec_id), how many others it links with (n_links,
    cosine of at least `least`), the smallest id reachable by links
    (component_id), and whether that is its own (kept).

    Up to SHARD distinct vectors, every link is found; beyond, each with a
    chance of at least 1 - MISSED. Vectors that are null, empty, zero or hold a
    null or non-finite number link with nothing, nor do rows without an id. All
    valid vectors must have the same length. Equal vectors are searched for once.
    """
    number = F.col("vector")
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.transform(vector, lambda v: v.cast("double")).alias("vector"))
    sound = F.forall(number, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(number, lambda v: v != 0)
    rows = rows.withColumn("vector", F.when(sound & F.col("id").isNotNull(), number))
    distinct = settled(rows.dropna(subset=["vector"]).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    planes, turns = dealings(distinct.count(), least)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                x = units(rows["vector"])
                sides = x @ np.random.default_rng(0).normal(size=(x.shape[1], turns * planes)) >= 0
                yield rows.assign(shards=list(sides.reshape(len(x), turns, planes) @ (1 << np.arange(planes))))

    dealt = distinct.mapInPandas(deal, "vector array<double>, id long, copies long, shards array<long>")
    dealt = settled(dealt) if turns > 1 else dealt
    found = reduce(DataFrame.union, [compared(dealt, least, turn) for turn in range(turns)])
    linked = components(found.select(F.col("id").alias("a"), F.col("joined").alias("b")))
    counts = distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(linked, "id", "left")
    counts = counts.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(counts, "vector", "left").select(F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all stored embeddings."""
    return near_duplicates(read(spark, data_dir, "embeddings"))
