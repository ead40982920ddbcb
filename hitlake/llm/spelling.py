"""Spelling variants: which rare words are a frequent one with a single slip.

Letters are hashed to a few symbols, so words become short strings over a small
alphabet. All strings one edit away from such a reduced word can then be listed in
full, and a plain join of these lists with the reduced vocabulary, both as hashes,
finds every pair of words that may be one edit apart. The words themselves decide.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlake.llm.tables import on_columns, settled, slices

LETTERS = [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)]  # of Latin-1, with its two signs among them
# ASCII capitals become small letters, and all but letters a space.
FOLDED = bytes(c + 32 if c < 0x5B else c for c in LETTERS)
TABLE = bytes(dict(zip(LETTERS, FOLDED)).get(c, 32) for c in range(256))
SYMBOLS = np.random.default_rng(8).integers(1, 1 << 63, 8, dtype=np.uint64)
SYMBOL_OF = SYMBOLS[[zlib.crc32(bytes([c])) % len(SYMBOLS) for c in range(256)]]
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))
LETTERS_AT_ONCE = 10_000
LEAST_LENGTH = 6
LEAST_COUNT = 5
RATIO = 5  # a word's form is at least this much more frequent
TASK_WORDS = 200_000  # distinct words that a task counts before it hands them on


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n, its occurrences in all texts: runs of Latin letters with ASCII
    capitals in lower case. Null texts have none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for rows in slices(batches, "text", 4 << 20):
            text = "\n".join(rows["text"].dropna())
            found.update(text.encode("latin-1", "replace").translate(TABLE).split())
            if len(found) > TASK_WORDS:
                yield table(found)
                found.clear()
        yield table(found)

    def table(found: Counter[bytes]) -> pd.DataFrame:
        words = [(word.decode("latin-1"), n) for word, n in found.items() if len(word) >= least_length]
        return pd.DataFrame(words, columns=["word", "n"])

    counts = docs.select("text").mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def hashed(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length, the hash of each reduced word up to each of its
    letters, and its symbols. A hash is a polynomial, so an edit changes it by a sum."""
    letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)
    symbols = SYMBOL_OF[letters]
    sums = np.cumsum(symbols * powers(symbols.shape[1]), axis=1, dtype=np.uint64)
    return np.concatenate([np.zeros((len(words), 1), dtype=np.uint64), sums], axis=1), symbols


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, dtype=np.uint64), np.full(n - 1, BASE)]), dtype=np.uint64)


def one_edit_away(words: list[str]) -> list[np.ndarray]:
    """For words of one length, the hashes of the reduced word itself and of all
    strings of symbols one edit away from it, each once."""
    before, symbols = hashed(words)
    size = symbols.shape[1]
    whole, power = before[:, -1:], powers(size + 1)
    found = [before[:, :-1] + (whole - before[:, 1:]) * UNBASE]  # a letter less
    for symbol in SYMBOLS:
        found.append(before + symbol * power + (whole - before) * BASE)  # one more
        found.append(whole + (symbol - symbols) * power[:size])  # another one
    keys = np.sort(np.concatenate(found, axis=1), axis=1)
    first = np.concatenate([np.ones((len(words), 1), dtype=bool), keys[:, 1:] != keys[:, :-1]], axis=1)
    return [row[new].view(np.int64) for row, new in zip(keys, first, strict=True)]


def by_length(words: pd.Series) -> Iterator[pd.Series]:
    """Words of one length at a time, of about LETTERS_AT_ONCE letters in all."""
    for size, alike in words.groupby(words.str.len()):
        step = max(1, LETTERS_AT_ONCE // int(size))
        for start in range(0, len(alike), step):
            yield alike.iloc[start : start + step]


@on_columns("long")
def reduced_words(words: pd.Series) -> pd.Series:
    parts = [pd.Series(hashed(part.tolist())[0][:, -1].astype(np.int64), index=part.index) for part in by_length(words)]
    return pd.concat(parts).reindex(words.index) if parts else pd.Series([], dtype="int64")


@on_columns("array<long>")
def neighbourhoods(words: pd.Series) -> pd.Series:
    parts = [pd.Series(one_edit_away(part.tolist()), index=part.index, dtype=object) for part in by_length(words)]
    return pd.concat(parts).reindex(words.index) if parts else pd.Series([], dtype=object)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) one inserted, deleted or replaced letter apart, in
    both orders, with near_n, the occurrences of the second."""
    known = words.select(reduced_words("word").alias("key"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    around = words.select("word", F.explode(neighbourhoods("word")).alias("key"))
    return around.join(known, "key").filter(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def spelling_groups(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """For each word (word, n; both distinct and not null): form, the most frequent
    word one edit away (ties: the first in code-point order) if it occurs at least
    `ratio` times as often, else null; root, the last word that forms lead to;
    n_near, its words one edit away; and form_n."""
    words = settled(words)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(best, F.count("*").alias("n_near"))
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    fits: Column = F.col("form_n") >= ratio * F.col("n")
    found = settled(
        found.select("word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("form_n")).alias("form_n"))
    )
    # Each turn doubles the steps that a root is away. Counts grow with each step, so few turns do.
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = settled(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.select("word", "root")
        if further.filter("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
