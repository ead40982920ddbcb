"""Benchmark questions and answers inside documents.

Texts are compared as words: letters in lower case, digits, and every
character beyond ASCII. All runs of ten words of the benchmark's items go
into one Aho-Corasick automaton, which finds them in a single pass over each
document's words; hits are mapped back to the original text.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.tables import on_columns, read, settled

WINDOW = 10  # words; a shorter item is one window
AUTOMATON_WINDOWS = 50_000  # about 100 MB; a larger benchmark takes several passes

LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")  # as in the original text, capitals included
HITS = "struct<n_words:long,runs:array<struct<first:int,last:int>>,items:array<string>>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()


def padded(found: list[bytes]) -> str:
    """Words between single spaces, a character for each byte."""
    return b" ".join([b"", *found, b""]).decode("latin-1")


class Windows:
    """Word runs of a bounded part of the benchmark, with their items."""

    def __init__(self, rows: list[tuple[str, list[str]]]) -> None:
        self.rows = rows
        self.automaton: ahocorasick.Automaton | None = None

    def __getstate__(self) -> dict:
        return {"rows": self.rows, "automaton": None}

    def search(self, text: str | None) -> dict:
        if self.automaton is None:  # built once in each worker process
            self.automaton = ahocorasick.Automaton()
            for run, items in self.rows:
                self.automaton.add_word(run, (run.count(" ") - 1, items))
            self.automaton.make_automaton()
        found = words(text)
        runs, items = [], set()
        if found and len(self.automaton):
            line, ends = padded(found), None
            for end, (size, names) in self.automaton.iter(line):
                if ends is None:
                    ends = np.flatnonzero(np.frombuffer(line.encode("latin-1"), dtype=np.uint8) == 32)
                last = int(np.searchsorted(ends, end)) - 1
                items.update(names)
                runs.append((last - size + 1, last))
        return {"n_words": len(found), "runs": merged(runs), "items": sorted(items)}


def merged(runs: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for first, last in sorted(runs):
        if out and first <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


@on_columns("array<string>")
def item_windows(texts: pd.Series) -> pd.Series:
    def runs(text: str | None) -> list[str]:
        w = words(text)
        return list({padded(w[i : i + WINDOW]) for i in range(max(1, len(w) - WINDOW + 1))}) if w else []

    return texts.map(runs, na_action=None)


def benchmark_windows(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """Each distinct window of the benchmark with the items that have it."""
    rows = benchmark.select(F.explode(item_windows(F.col(text))).alias("run"), F.col(item_id).cast("string").alias("item"))
    return rows.groupBy("run").agg(F.collect_set("item").alias("items"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", out: str = "leaks") -> DataFrame:
    """docs with a column `out`: the number of words, the runs of words that
    lie in a benchmark window (numbers of the first and last word), and the
    ids of the items whose windows occur. Null and empty texts have no words.
    Items without words match nothing; an item without an id gives hits but
    no id. `out` must be a name that docs doesn't have."""
    # Only a bounded part of the windows is held at a time, on the driver too.
    spark = docs.sparkSession
    windows = settled(benchmark_windows(benchmark, item_id, item_text))
    parts = max(1, -(-windows.count() // AUTOMATON_WINDOWS))
    for k in range(parts):
        part = windows.filter(F.pmod(F.xxhash64("run"), F.lit(parts)) == k) if parts > 1 else windows
        held = spark.sparkContext.broadcast(Windows([(r.run, r["items"]) for r in part.toLocalIterator()]))
        if k == 0:
            docs = docs.withColumn(out, searched(held)(F.col(text)))
        else:
            more = settled(docs.withColumn(f"{out}_more", searched(held)(F.col(text))))
            docs = more.withColumn(out, united(F.col(out), F.col(f"{out}_more"))).drop(f"{out}_more")
    return docs


def searched(held: Broadcast):
    @on_columns(HITS)
    def search(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([held.value.search(t) for t in texts], columns=["n_words", "runs", "items"])

    return search


def united(a: Column, b: Column) -> Column:
    """Hits of two parts of the benchmark in the same documents."""

    @on_columns("array<struct<first:int,last:int>>")
    def union(runs: pd.Series) -> pd.Series:
        return runs.map(lambda rs: merged([(r["first"], r["last"]) for r in rs]))

    return F.struct(a.n_words.alias("n_words"), union(F.concat(a.runs, b.runs)).alias("runs"), F.array_sort(F.array_union(a["items"], b["items"])).alias("items"))


@on_columns("array<string>")
def passages(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """The original text of each run of words that find_leaks returned."""

    def cut(text: str | None, found: list[dict]) -> list[str]:
        if not len(found):
            return []
        at = [m.span() for m in WORD.finditer(text)]
        return [text[at[r["first"]][0] : at[r["last"]][1]] for r in found]

    return pd.Series([cut(t, r) for t, r in zip(texts, runs, strict=True)], dtype=object)


def n_hit(leaks: Column) -> Column:
    return F.aggregate(leaks.runs, F.lit(0).cast("long"), lambda n, r: n + r.last - r.first + 1)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of the benchmark."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    leaks = F.col("leaks")
    return find_leaks(docs, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        leaks.n_words.alias("n_words"),
        n_hit(leaks).alias("n_hit"),
        F.size(leaks["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(leaks["items"], ","), 256).alias("items_sha256"),
        (F.size(leaks.runs) > 0).alias("contaminated"),
    )
