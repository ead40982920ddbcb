"""Hard negatives: rows of another label that score close to an anchor's positives.

Every anchor is compared with all rows, in blocks that Spark spreads over tasks.
Within a block the anchors form a minimum spanning tree. What a row scores with a
child differs from its score with the parent by at most the length of the edge
between them times the row's norm, so the parent's scores bound the child's, and
only rows whose bounds overlap the wanted window are scored anew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlake.llm.tables import settled

POSITIVES = 5  # for each anchor
NEGATIVES = 10  # for each positive
LOWEST, HIGHEST = 30, 90  # percent of the positive's score
SCALE = 256  # components are rounded down to this part of one
ANCHORS = 1024  # in a block, at most about
ROWS = 65_536  # in a block, at most about
TASKS = 32  # smaller tables are cut into about as many blocks
SLICE = 8192  # rows scored at once
FOUND = "anchor long, positive long, positive_score long, id long, score long"


def points(rows: pd.DataFrame) -> np.ndarray:
    return np.array(rows["vector"].to_list(), dtype=np.float64)


def spanning_tree(x: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Points of a minimum spanning tree from the first on, each with its parent
    and the length of the edge between them; the first is its own parent."""
    near, parent, left = np.full(len(x), np.inf), np.zeros(len(x), dtype=int), np.ones(len(x), dtype=bool)
    near[0] = 0
    for _ in range(len(x)):
        i = int(np.where(left, near, np.inf).argmin())
        yield i, int(parent[i]), float(near[i])
        left[i] = False
        away = np.linalg.norm(x - x[i], axis=1)
        closer = left & (away < near)
        near[closer], parent[closer] = away[closer], i


def scored(
    anchors: pd.DataFrame, rows: pd.DataFrame, window: Callable[[int], tuple[float, float]], same_label: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, by its place, the ids and scores of rows of its own label
    (or of others) among which are all that score within its window."""
    a = points(anchors)
    tree = list(spanning_tree(a))
    children = np.bincount([parent for _, parent, _ in tree], minlength=len(a))
    children[0] -= 1
    anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    for start in range(0, len(rows), SLICE):
        part = rows[start : start + SLICE]
        x, ids, labels = points(part), part["id"].to_numpy(), part["label"].to_numpy()
        norms = np.linalg.norm(x, axis=1)
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for i, parent, edge in tree:
            if i == parent:
                score, error = x @ a[i], np.zeros(len(x))
            else:
                score, error = bounds[parent][0].copy(), bounds[parent][1] + edge * norms
                children[parent] -= 1
                if not children[parent]:
                    del bounds[parent]
            low, high = window(i)
            slack = error * (1 + 1e-9) + 1e-6 * (error > 0)  # for rounding
            wanted = (labels == anchor_labels[i]) == same_label
            wanted &= (score + slack >= low) & (score - slack <= high) & (ids != anchor_ids[i])
            anew = np.flatnonzero(wanted & (error > 0))
            score[anew], error[anew] = x[anew] @ a[i], 0
            if children[i]:
                bounds[i] = score, error
            yield i, ids[wanted], np.rint(score[wanted]).astype(np.int64)
        children = np.bincount([parent for _, parent, _ in tree], minlength=len(a))
        children[0] -= 1


def first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores and their ids; equal ones by smaller id."""
    if len(ids) > k:
        some = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[some], scores[some]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def best(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The first positives of each anchor among some rows."""
    kept = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in range(len(anchors))]

    def window(i: int) -> tuple[float, float]:
        return (kept[i][1][-1] if len(kept[i][1]) == POSITIVES else -np.inf), np.inf

    for i, ids, scores in scored(anchors, rows, window, same_label=True):
        kept[i] = first(np.append(kept[i][0], ids), np.append(kept[i][1], scores), POSITIVES)
    return table([(anchor, None, None, *found) for anchor, found in zip(anchors["id"], kept)])


def hardest(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The first negatives among some rows for each positive of each anchor."""
    positives = [[(p["id"], p["score"]) for p in found] for found in anchors["positives"]]
    kept = {(i, p): (np.empty(0, np.int64), np.empty(0, np.int64)) for i, found in enumerate(positives) for p in found}

    def window(i: int) -> tuple[float, float]:
        scores = [score for _, score in positives[i] if score >= 0]  # below 0 no score is both
        return min((s * LOWEST / 100 for s in scores), default=np.inf), max((s * HIGHEST / 100 for s in scores), default=-np.inf)

    for i, ids, scores in scored(anchors, rows, window, same_label=False):
        for p in positives[i]:
            fits = (LOWEST * p[1] <= 100 * scores) & (100 * scores <= HIGHEST * p[1])
            if fits.any():
                old = kept[i, p]
                kept[i, p] = first(np.append(old[0], ids[fits]), np.append(old[1], scores[fits]), NEGATIVES)
    return table([(anchors["id"].iloc[i], *p, *found) for (i, p), found in kept.items()])


def table(found: list[tuple]) -> pd.DataFrame:
    rows = [(anchor, positive, score, i, s) for anchor, positive, score, ids, scores in found for i, s in zip(ids, scores)]
    return pd.DataFrame(rows, columns=["anchor", "positive", "positive_score", "id", "score"])


def compared(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """What `search` finds in each block of anchors and block of rows."""
    high, wide = blocks

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(other, every)

    def both(block: pd.DataFrame) -> pd.DataFrame:
        chosen = block["chosen"].to_numpy(dtype=bool)
        left, right = block[chosen].reset_index(drop=True), block[~chosen].reset_index(drop=True)
        return search(left, right) if len(left) and len(right) else table([])

    left, right = dealt(anchors, "high", high, "wide", wide), dealt(rows, "wide", wide, "high", high)
    block = left.withColumn("chosen", F.lit(True)).unionByName(right.withColumn("chosen", F.lit(False)), allowMissingColumns=True)
    return block.repartition(2 * high * wide, "high", "wide").groupBy("high", "wide").applyInPandas(both, FOUND)


def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchor: Column) -> DataFrame:
    """Mines hard negatives from rows (vec_id, embedding, label) for the rows that
    `anchor` names.

    A score is the inner product of two vectors whose components are rounded down
    to 1/SCALE, in units of its square. An anchor's positives are its POSITIVES
    best other rows of the same label. For each, returns the NEGATIVES best rows of
    another label that score LOWEST to HIGHEST percent of it: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score. Equal scores
    stand in the order of their ids.

    Rows without an id, a label or a vector take no part, nor do those with a null
    or non-finite component; of rows with the same id, that of the smallest label
    and vector does. All others must have the same length. Scores are exact below
    2**53.
    """
    number = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size("vector") > 0)
    valid = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), number.alias("vector"), anchor.alias("anchor"))
    valid = valid.dropna(subset=["id", "label", "vector"]).filter(sound)
    valid = valid.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    valid = settled(valid.withColumn("vector", F.transform("vector", lambda v: F.floor(v * SCALE).cast("double"))))
    anchors, rows = valid.filter("anchor").drop("anchor"), valid.drop("anchor")
    n, chosen = valid.count(), anchors.count()
    blocks = max(1, math.ceil(chosen / ANCHORS)), max(1, math.ceil(n / ROWS), min(TASKS, math.ceil(n / 1024)))
    positives = ranked(compared(anchors, rows, blocks, best), ["anchor"], POSITIVES)
    positives = positives.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = ranked(compared(settled(anchors.join(positives, "id")), rows, blocks, hardest), ["anchor", "positive"], NEGATIVES)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
