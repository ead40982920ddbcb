"""The language of a text, by the pieces of its words.

Each language has a probability for every piece of a fixed public
vocabulary. A word's probability is the sum over all ways to cut it into
pieces, which a forward pass over the word gives without listing them. The
language under which a text's words are likeliest together is predicted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.pieces import CHUNK, Lattice, Vocabulary, WordTable, letter_words, split_long, vocabulary
from hitlake.llm.tables import on_columns, read, slices

SLICE = 4_000_000  # characters worked on at once
LONG = 24  # letters of a part that is summed in extended precision
BOOST = np.exp(5.0)  # for each character, so that products of a word stay in range
SMOOTHING = 0.5
UNKNOWN = "und"


def piece_counts(vocab: Vocabulary, words: Counter[bytes]) -> np.ndarray:
    """How often each piece stands anywhere in the words; at 0, characters
    without a piece."""
    out = np.zeros(vocab.size)
    types = list(words)
    for i in range(0, len(types), CHUNK):
        parts, owner = split_long(types[i : i + CHUNK])
        lattice = Lattice(parts, vocab)
        each = np.fromiter(map(words.__getitem__, types[i : i + CHUNK]), dtype=float)
        weight = np.repeat(each[owner[lattice.order]], lattice.lengths)
        for k, ids in lattice.ids.items():
            found = ids >= 0
            out += np.bincount(ids[found], weight[found], vocab.size)
            if k == 1:
                out[0] += weight[~found].sum()
    return out


class LanguageModel:
    def __init__(self, vocab: Vocabulary, languages: list[str], counts: np.ndarray) -> None:
        self.vocab, self.languages = vocab, languages
        smoothed = counts + SMOOTHING
        self.likely = smoothed / smoothed.sum(axis=0)  # piece x language
        self.table: WordTable | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"table": None}

    def log_likelihoods(self, words: list[bytes]) -> np.ndarray:
        """Word x language: the log of the sum over all segmentations."""
        parts, owner = split_long(words)
        out = np.empty((len(parts), len(self.languages)))
        long = np.array([len(part) > LONG for part in parts], dtype=bool)
        for some, number in ((~long, np.float64), (long, np.longdouble)):
            if some.any():
                out[some] = self.sums([parts[i] for i in np.flatnonzero(some)], number)
        return np.add.reduceat(out, np.flatnonzero(np.diff(owner, prepend=-1)), axis=0)

    def sums(self, parts: list[str], number: type) -> np.ndarray:
        """The same for parts of words. Chances of long ones are too small for usual numbers."""
        lattice = Lattice(parts, self.vocab)
        n, first = len(parts), lattice.starts + np.arange(len(parts))  # a place before each character and after the last
        forward = np.zeros((len(lattice.codes) + n, len(self.languages)), dtype=number)
        forward[first] = 1
        for j, many in lattice.steps():
            total = np.zeros((many, len(self.languages)), dtype=number)
            for k, ids in lattice.ids.items():
                if k > j:
                    break
                own = ids[lattice.starts[:many] + j - k]
                at = np.arange(many) if k == 1 else np.flatnonzero(own >= 0)  # a character without a piece is piece 0
                total[at] += forward[first[at] + j - k] * self.likely[np.maximum(own[at], 0)] * BOOST**k
            forward[first[:many] + j] = total
        out = np.empty((n, len(self.languages)))
        out[lattice.order] = np.log(forward[first + lattice.lengths]) - (np.log(BOOST) * lattice.lengths)[:, None]
        return out

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        self.table = self.table or WordTable(self.log_likelihoods)
        found = [letter_words(t) for t in texts]
        sizes = np.array([len(w) for w in found])
        langs, scores = np.full(len(found), UNKNOWN, dtype=object), np.zeros(len(found))
        some = np.flatnonzero(sizes)
        if len(some) and self.languages:
            each = self.table([w for ws in found for w in ws])
            total = np.add.reduceat(each, (np.cumsum(sizes) - sizes)[some], axis=0)
            total -= total.max(axis=1, keepdims=True)
            best = total.argmax(axis=1)
            langs[some] = np.array(self.languages, dtype=object)[best]
            scores[some] = 1 / np.exp(total).sum(axis=1)
        return pd.DataFrame({"lang": langs, "score": scores})


def train(docs: DataFrame, vocab: Broadcast, text: str = "text", lang: str = "lang", sample: int = 20_000) -> LanguageModel:
    """Piece counts by language, from about `sample` documents that have a text
    and a language (all, if there are fewer). What reaches the driver is one
    number for each piece and language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for rows in slices(batches, "text", SLICE):
            for name, own in rows.groupby("lang"):
                words = Counter(w for t in own["text"] for w in letter_words(t))
                totals[name] = totals.get(name, 0) + piece_counts(vocab.value, words)
        for name, counts in totals.items():
            piece = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": name, "piece": piece, "n": counts[piece]})

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    share = sample / max(sample, known.count())
    known = known.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    rows = known.mapInPandas(count, "lang string, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((vocab.value.size, len(languages)))
    counts[rows["piece"], np.searchsorted(languages, rows["lang"].to_numpy())] = rows["n"]
    return LanguageModel(vocab.value, languages, counts)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """docs with a struct `out` (lang, score). A null text, one without a
    letter, and any text if nothing was learnt is `und` with score 0. Of
    equally likely languages the first by name is taken."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @on_columns("struct<lang:string,score:double>")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        parts = [held.value.predict(rows["text"]) for rows in slices([texts.to_frame("text")], "text", SLICE)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang": [], "score": []})

    return docs.withColumn(out, predicted(F.col(text)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A fifth of them, by their id, is
    held out from training, so accuracy can be measured on it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = train(docs.filter(~held_out), vocabulary(spark))
    found = predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
