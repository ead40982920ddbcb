"""Long passages that stand more than once in a corpus.

A byte belongs to a repeat if some window of `length` bytes over it also
starts elsewhere, in the same document or another. Comparing every window of
every text would shuffle many times the corpus. Instead each window names an
anchor: of the shorter grams inside it, the one with the smallest hash. Equal
windows name the same gram, so only windows around repeated anchors can have
a copy, and neighbouring windows share an anchor, so most are settled at once:

1. For each anchor, one row with the hashes of its gram and of all text that
   its windows span. A span that repeats as a whole needs no closer look.
2. Where an anchor's gram repeats but some spans differ (at the edges of a
   repeated passage), one copy of each span gives its single windows.
3. What repeats is carried back to every document that has the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.rolling import PrefixHash, mix, sliding_min
from hitlake.llm.tables import on_columns, read, settled, slices, stored

SLICE = 2_000_000  # characters worked on at once
PLACE = np.uint64((1 << 24) - 1)  # low bits of a hash that make room for a place in a slice
PACK = 1 << 32  # a run of window starts is first * PACK + last


def joined(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each begins; the last
    entry is the end."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    return np.frombuffer(b"".join(raw), dtype=np.uint8), np.concatenate(([0], np.cumsum([len(r) for r in raw], dtype=np.int64)))


def anchors(data: np.ndarray, begins: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The anchors of all windows, in order: the text that each is in, its
    first and last window by their starts in that text, and both hashes."""
    gram = length * 3 // 5
    hashes = PrefixHash(data)
    grams = hashes.windows(gram)
    n = len(data) - length + 1
    wide = len(grams) > int(PLACE)  # one text may be longer than a slice
    place = np.arange(len(grams), dtype=np.uint64)
    low = PLACE if not wide else np.uint64((1 << 36) - 1)
    anchor = (sliding_min(grams & ~low | place, length - gram + 1)[:n] & low).astype(np.int64)
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))[:n]
    inside = np.arange(n) + length <= begins[owner + 1]
    change = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0) | np.diff(inside, prepend=~inside[0]))
    last = np.concatenate((change[1:], [n])) - 1
    first, last = change[inside[change]], last[inside[change]]
    at, text = anchor[first], owner[first]
    span = hashes.ranges(first, last + length) ^ mix((at - first).astype(np.uint64) + np.uint64(1))
    return {"text": text, "first": first - begins[text], "last": last - begins[text], "gram": grams[at].view(np.int64), "span": span.view(np.int64)}


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """texts: key, text. For each key, runs of window starts that repeat."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches, "text", SLICE):
            data, begins = joined(rows["text"])
            if len(data) >= length:
                found = anchors(data, begins, length)
                yield pd.DataFrame({"key": rows["key"].to_numpy()[found.pop("text")]} | found)

    with ExitStack() as kept:
        with stored(texts.mapInPandas(find, "key long, gram long, span long, first int, last int"), "anchors") as found:
            grams = found.groupBy("gram").agg(F.count("*").alias("copies")).filter("copies > 1").select("gram")
            found = kept.enter_context(stored(found.join(grams, "gram"), "repeated"))
        runs = settled(repeated_spans(texts, found, length))
        shifted = F.transform("runs", lambda run: run + F.col("first") * F.lit(PACK + 1))
        return settled(found.select("key", "span", "first").join(runs, "span").groupBy("key").agg(F.flatten(F.collect_list(shifted)).alias("runs")))


def repeated_spans(texts: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """Runs of windows, counted from a span's first, that repeat. found has the
    anchors whose gram repeats."""
    spans = found.groupBy("gram", "span").agg(F.count("*").alias("copies"), F.min(F.struct("key", "first", "last")).alias("one"))
    kinds = spans.groupBy("gram").agg(F.count("*").alias("kinds"))
    spans = settled(spans.join(kinds, "gram"))

    whole = spans.filter("copies > 1").select("span", F.array((F.col("one.last") - F.col("one.first")).cast("long")).alias("runs"))
    return whole.union(partly_repeated(texts, spans.filter("kinds > 1"), length))


def partly_repeated(texts: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """Runs of windows, counted from a span's first, that repeat in spans of
    which there is one copy."""
    wanted = spans.select(F.col("one.key").alias("key"), F.struct("span", "one.first", "one.last").alias("span")).groupBy("key").agg(F.collect_list("span.span").alias("spans"), F.collect_list(F.col("span.first") * F.lit(PACK) + F.col("span.last")).alias("runs"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches, "text", SLICE):
            data, begins = joined(rows["text"])
            counts = [len(r) for r in rows["runs"]]
            runs = np.concatenate(rows["runs"].to_list()).astype(np.int64)
            first, size = runs // PACK, runs % PACK - runs // PACK + 1
            ends = np.cumsum(size)
            at = np.arange(ends[-1]) - np.repeat(ends - size, size)
            start = at + np.repeat(first + np.repeat(begins[:-1], counts), size)
            yield pd.DataFrame({"window": PrefixHash(data).windows(length)[start].view(np.int64), "span": np.repeat(np.concatenate(rows["spans"].to_list()).astype(np.int64), size), "at": at.astype(np.int32)})

    single = spans.filter("copies = 1").select("span")
    with stored(texts.join(wanted, "key").mapInPandas(windows, "window long, span long, at int"), "windows") as found:
        repeated = found.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
        places = settled(found.join(repeated, "window").groupBy("span").agg(F.collect_set("at").alias("at")).join(single, "span"))
    low, high = F.array_min("at"), F.array_max("at")
    one_run = F.array(low.cast("long") * F.lit(PACK) + high)
    return places.select("span", F.when(high - low + 1 == F.size("at"), one_run).otherwise(F.transform("at", lambda a: a.cast("long") * F.lit(PACK) + a)).alias("runs"))


def without_repeats(docs: DataFrame, length: int = 200, text: str = "text", out: str = "unique") -> DataFrame:
    """docs with a struct `out`: the text's UTF-8 bytes without those covered
    by a repeated window (kept), how many bytes it has (n_bytes) and has lost
    (n_removed), and in how many runs (n_spans). All copies go, the first too,
    as seen in the texts before anything is removed. Null counts as empty;
    texts shorter than `length` bytes stay whole. Rows that repeat one another
    are copies like any others."""

    @on_columns("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for t, r in zip(texts, runs, strict=True):
            raw = (t or "").encode("utf-8", "surrogatepass")
            if r is None or not len(r):
                rows.append((len(raw), 0, 0, raw))
                continue
            r = np.asarray(r, dtype=np.int64)
            covers = np.bincount(r // PACK, minlength=len(raw) + 1)[: len(raw) + 1] - np.bincount(r % PACK + length, minlength=len(raw) + 1)
            gone = np.cumsum(covers)[: len(raw)] > 0
            kept = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()
            rows.append((len(raw), len(raw) - len(kept), int((np.diff(gone, prepend=False) & gone).sum()), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    columns = docs.columns
    keyed = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"), F.xxhash64(*columns).alias("key"))
    runs = repeated_windows(keyed.select("key", "text"), length)
    found = keyed.join(runs, "key", "left").withColumn("unique", cut("text", "runs"))
    return found.select(*[F.col("doc").getField(c).alias(c) for c in columns], F.col("unique").alias(out))


def unique_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes and more that stand
    elsewhere too."""
    found = without_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    unique = F.col("unique")
    return found.select("doc_id", unique.n_bytes.alias("n_bytes"), unique.n_removed.alias("n_removed"), unique.n_spans.alias("n_spans"), F.sha2(unique.kept, 256).alias("kept_sha256"))
