"""Documents that share most of their word sequences.

A document is the set of its runs of a few words. Sets that are likely alike
form groups, by their smallest hash. A matrix of tokens and groups stores the
union of the rarest tokens of each group's members. A partner shares several
of a document's rarest tokens, so only a group whose union holds as many can
have one; no set is sent to any other. In a group, the union of its whole sets
bounds again what a document can share with any member, and only a group that
passes is opened and compared set by set. No link is lost on the way; groups
of any size are worked on in blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.components import Forest, components
from hitlake.llm.rolling import PrefixHash, mix
from hitlake.llm.tables import read, release, settled, slices

SLICE = 2_000_000  # characters worked on at once
SLOT_BITS = 22  # of the table that tells common tokens from rare ones (16 MB)
SLOTS, SLOT_SHIFT = 1 << SLOT_BITS, np.uint64(64 - SLOT_BITS)
PARTS = 256  # of that table, to sum it in parallel
BLOCK = 128  # members, and documents that visit them, in one comparison


def shingle_sets(texts: pd.Series, size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of `size` words; of all its
    words if there are fewer; none without words. Words end at white space,
    and only A-Z lose their case."""
    found = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    counts = np.array([len(w) for w in found], dtype=np.int64)
    flat = [w for words in found for w in words]
    if not flat:
        return [np.empty(0, dtype=np.uint64)] * len(found)
    ends = np.cumsum(np.fromiter(map(len, flat), dtype=np.int64, count=len(flat)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    hashes = PrefixHash(np.frombuffer(b" ".join(flat), dtype=np.uint8))
    out, first = [], 0
    whole = hashes.ranges(starts[: max(0, len(flat) - size + 1)], ends[size - 1 :])
    for n in counts.tolist():
        if n >= size:
            out.append(np.unique(whole[first : first + n - size + 1]))
        else:
            out.append(hashes.ranges(starts[first : first + 1], ends[first + n - 1 : first + n]) if n else np.empty(0, dtype=np.uint64))
        first += n
    return out


def ceil_div(a: int, b: int) -> int:
    return -(-a // b)


class Join:
    """Settings of one join: words in a run, and percent that two sets share."""

    def __init__(self, size: int, percent: int) -> None:
        self.size, self.percent = size, percent

    def least_shared(self, n: int) -> int:
        """How many of its first tokens a set of n shares with any partner
        that isn't smaller. Fewer than it shares in all."""
        return 1 + self.percent * n // 4000

    def probes(self, n: int) -> int:
        """So many of a set's tokens, in any fixed order, hold `least_shared`
        that it shares with each partner that isn't larger."""
        return n - ceil_div(self.percent * n, 100) + self.least_shared(n)

    def indexed(self, n: int) -> int:
        """As probes, for partners that aren't smaller."""
        return n - ceil_div(2 * self.percent * n, 100 + self.percent) + self.least_shared(n)

    def summaries(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Size, signature and smallest hash of each set; and how many tokens
        fall in each slot, as PARTS rows without a document."""
        counts = np.zeros(SLOTS, dtype=np.int64)
        for rows in slices(batches, "text", SLICE):
            sets = shingle_sets(rows["text"], self.size)
            for s in sets:
                np.add.at(counts, s >> SLOT_SHIFT, 1)
            yield pd.DataFrame(
                {
                    "doc_id": rows["doc_id"].astype("Int64"),
                    "n": [len(s) for s in sets],
                    "signature": np.array([mix(s + np.uint64(7)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                    "lead": np.array([s[0] if len(s) else 0 for s in sets], dtype=np.uint64).view(np.int64),
                    "slots": None,
                }
            )
        if counts.any():
            yield pd.DataFrame({"doc_id": None, "n": range(-PARTS, 0), "signature": 0, "lead": 0, "slots": [zlib.compress(c.astype("<u4").tobytes(), 1) for c in np.split(counts, PARTS)]}).astype({"doc_id": "Int64"})

    def rare_tokens(self, batches: Iterator[pd.DataFrame], common: np.ndarray) -> Iterator[pd.DataFrame]:
        for rows in slices(batches, "text", SLICE):
            out: list[tuple] = []
            for doc, s in zip(rows["doc_id"], shingle_sets(rows["text"], self.size), strict=True):
                if n := len(s):
                    rank = common[s >> SLOT_SHIFT].astype(np.uint64) << np.uint64(32) | s & np.uint64(0xFFFFFFFF)
                    rare = s[np.argsort(rank, kind="stable")[: self.probes(n)]]
                    out.append((rare, doc, n, s[0], self.indexed(n)))
            if out:
                tokens, docs, n, lead, indexed = zip(*out, strict=True)
                sizes = [len(t) for t in tokens]
                yield pd.DataFrame(
                    {
                        "token": np.concatenate(tokens).view(np.int64),
                        "doc_id": np.repeat(docs, sizes),
                        "n": np.repeat(n, sizes),
                        "lead": np.repeat(np.array(lead).view(np.int64), sizes),
                        "indexed": np.concatenate([np.arange(k) < i for k, i in zip(sizes, indexed, strict=True)]),
                    }
                )

    def compare(self, block: pd.DataFrame) -> pd.DataFrame:
        """Links between a group's members and the documents visiting it."""
        sets = [np.frombuffer(s, dtype=np.uint64) for s in block["tokens"]]
        ids, visits = block["doc_id"].to_numpy(), block["visits"].to_numpy()
        members = np.flatnonzero(~visits)
        forest = Forest()
        if len(members):
            sizes = np.array([len(sets[m]) for m in members])
            tokens = np.concatenate([sets[m] for m in members])
            order = np.argsort(tokens, kind="stable")
            owner = np.repeat(np.arange(len(members)), sizes)[order]
            union, first, held = np.unique(tokens[order], return_index=True, return_counts=True)
            for q in np.flatnonzero(visits):
                n = len(sets[q])
                at = np.minimum(np.searchsorted(union, sets[q]), len(union) - 1)
                at = at[union[at] == sets[q]]
                if 100 * len(at) < self.percent * n:  # even all that the group holds of it is too little
                    continue
                count = held[at]
                ends = np.cumsum(count)
                shared = np.bincount(owner[np.repeat(first[at] - ends + count, count) + np.arange(ends[-1])], minlength=len(members))
                for m in np.flatnonzero(100 * shared >= self.percent * (n + sizes - shared)):
                    forest.link(int(ids[q]), int(ids[members[m]]))
        return pd.DataFrame(forest.links(), columns=["a", "b"])


def jaccard_components(docs: DataFrame, size: int = 4, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of docs its id (doc_id), the size of its set (n_shingles)
    and the smallest id reachable by links (component_id), where two documents
    link if their sets share at least `percent` of their union.

    Null, empty and blank texts have empty sets and link with nothing. Rows
    without an id are returned but link with nothing; rows that repeat an id
    are told apart by their texts.
    """
    join = Join(size, percent)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = settled(texts.mapInPandas(join.summaries, "doc_id long, n long, signature long, lead long, slots binary"))
    sets = found.filter("slots is null").drop("slots")

    # Equal sets are one from here on, that of the smallest id.
    alike = sets.filter("n > 0 and doc_id is not null").groupBy("signature", "n").agg(F.min("doc_id").alias("first"), F.first("lead").alias("lead"))
    alike = settled(alike)
    visits = candidate_groups(texts, join, found, alike)
    release(docs.sparkSession)  # the tokens' shuffle files, before whole sets are sent
    links = compared(texts, join, alike, visits)
    linked = components(links).withColumnsRenamed({"id": "first"})
    named = alike.join(linked, "first", "left").select("signature", "n", F.coalesce("component", "first").alias("component"))
    return sets.join(named, ["signature", "n"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def candidate_groups(texts: DataFrame, join: Join, found: DataFrame, alike: DataFrame) -> DataFrame:
    """Which groups (lead) each distinct set (doc_id) has to visit."""
    def summed(part: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(zlib.decompress(s), dtype="<u4").astype(np.int64) for s in part["slots"])
        return pd.DataFrame({"n": part["n"].iloc[:1], "slots": [np.minimum(counts, (1 << 32) - 1).astype("<u4").tobytes()]})

    parts = sorted(found.filter("slots is not null").groupBy("n").applyInPandas(summed, "n long, slots binary").collect())
    common = np.concatenate([np.frombuffer(p.slots, dtype="<u4") for p in parts] or [np.zeros(SLOTS, dtype="<u4")])
    held = texts.sparkSession.sparkContext.broadcast(common)

    tokens = texts.dropna().mapInPandas(lambda batches: join.rare_tokens(batches, held.value), "token long, doc_id long, n int, lead long, indexed boolean")
    matrix = tokens.filter("indexed").groupBy("token", "lead").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    visits = tokens.select("token", "doc_id", "n", F.col("lead").alias("own")).join(matrix, "token")
    visits = visits.filter((F.col("own") != F.col("lead")) & (F.col("least") <= F.col("n")) & (F.col("most") * 100 >= F.col("n") * join.percent))
    groups = alike.groupBy("lead").agg(F.count("*").alias("members")).filter("members > 1")
    own = alike.join(groups, "lead").select(F.col("first").alias("doc_id"), "lead")
    smallest = (F.col("n") * join.percent + 99 - (F.col("n") * join.percent + 99) % 100) / 100  # partner
    visits = visits.groupBy("doc_id", "n", "lead").agg(F.count("*").alias("shared")).filter(F.col("shared") >= 1 + F.floor(smallest * join.percent / 4000))
    others = visits.select("doc_id", "lead").distinct().join(alike.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    return settled(others.union(own))


def compared(texts: DataFrame, join: Join, alike: DataFrame, visits: DataFrame) -> DataFrame:
    """Links found in the visited groups, cut into blocks of BLOCK members and
    BLOCK visitors. Sets are made anew, only for documents that take part."""
    members = alike.select(F.col("first").alias("doc_id"), "lead")
    blocks = members.groupBy("lead").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("rows")).join(visits.groupBy("lead").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("columns")), "lead")

    def place(n: str) -> F.Column:
        return F.array(F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int"))

    def every(n: str) -> F.Column:
        return F.sequence(F.lit(0), F.col(n) - 1)

    def sent(rows: DataFrame, row: F.Column, column: F.Column, visits: bool) -> DataFrame:
        rows = rows.join(blocks, "lead").withColumn("row", F.explode(row)).withColumn("column", F.explode(column))
        return rows.select("doc_id", F.struct("lead", "row", "column", F.lit(visits).alias("visits")).alias("to"))

    where = sent(members, place("rows"), every("columns"), False).union(sent(visits, every("rows"), place("columns"), True))
    where = where.groupBy("doc_id").agg(F.collect_list("to").alias("to")).join(alike.select(F.col("first").alias("doc_id"), "signature"), "doc_id")

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches, "text", SLICE):
            sets = shingle_sets(rows["text"], join.size)
            same = [int(mix(s + np.uint64(7)).sum(dtype=np.uint64).view(np.int64)) == own for s, own in zip(sets, rows["signature"], strict=True)]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "to": rows["to"], "tokens": [s.tobytes() for s in sets]})[same]

    made = texts.join(where, "doc_id").mapInPandas(tokens, "doc_id long, to array<struct<lead:long,row:int,column:int,visits:boolean>>, tokens binary")
    made = made.select("doc_id", "tokens", F.explode("to").alias("to")).select("doc_id", "tokens", "to.*")
    return made.groupBy("lead", "row", "column").applyInPandas(lambda block: join.compare(block), "a long, b long")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return jaccard_components(read(spark, data_dir, "documents"))
