"""How toxic a text is, by two language models of its words' letters.

One model has the labelled toxic texts, the other the ordinary ones. Each
gives every letter a Kneser-Ney probability after the letters before it; what
a class has rarely seen falls back on counts that both share, so it speaks for
neither. The difference of a word's log-likelihoods, divided by its length,
says how much more the word belongs to toxic texts. A text is judged by that
of its words, by all together and by those that stand out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.pieces import codes, letter_words
from hitlake.llm.rolling import PrefixHash
from hitlake.llm.tables import on_columns, read, settled, slices

ORDER = 5  # letters, the predicted one included
DISCOUNT = 0.75
LETTERS = 500  # of the fallback's last resort, where all letters are alike
SLICE = 2_000_000  # characters worked on at once
CALIBRATION = 20_000  # labelled documents that fit the three weights at most
BROADCAST_LABELS = 2_000_000  # labels that every executor may hold, about 50 MB
BROADCAST_GRAMS = 4_000_000  # distinct grams whose ratios every worker may hold, 64 MB
KNOWN_WORDS = 500_000  # that a task remembers, so as not to cut them again
KNOWN_GRAMS = 2_000_000  # that a task remembers, so as not to send them again, 16 MB
OUTSTANDING = 0.5  # ratio from which a word stands out
THRESHOLD = 0.3
FEATURES = ("mean_ratio", "highest_ratio", "outstanding")
KEYS, CLASSES = ("gram", "context", "lower", "lower_context"), ("toxic", "ordinary")
COUNTED = "gram long, context long, lower long, lower_context long, toxic double, ordinary double"


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each letter with those before it, as rows (with ORDER - 1
    letters before it, those letters alone, and both without the first); the
    word that each belongs to, and the words' lengths."""
    parts = [" " * (ORDER - 1) + w.decode() + " " for w in words]
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    hashes = PrefixHash(codes("".join(parts)))
    owner = np.repeat(np.arange(len(parts)), sizes)
    start = np.flatnonzero(owner[: len(owner) - ORDER + 1] == owner[ORDER - 1 :])
    spans = ((0, ORDER), (0, ORDER - 1), (1, ORDER), (1, ORDER - 1))
    found = np.stack([hashes.ranges(start + a, start + b) for a, b in spans])
    return found.view(np.int64), owner[start], sizes - ORDER + 1


@dataclass
class ToxicityModel:
    """A row for each distinct gram of the labelled texts, and what the three
    features and the constant weigh."""

    counts: DataFrame
    weights: np.ndarray | None = None


def count_grams(labelled: DataFrame) -> DataFrame:
    """labelled: text, toxic. A row for each distinct gram with its counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches, "text", SLICE):
            words = [letter_words(t) for t in rows["text"]]
            flat = pd.Series([w for ws in words for w in ws], dtype=object)
            if not len(flat):
                continue
            place, types = pd.factorize(flat)
            toxic = np.repeat(rows["toxic"].to_numpy(dtype=bool), [len(w) for w in words])
            weights = [np.bincount(place[toxic == c], minlength=len(types)) for c in (True, False)]
            found, owner, _ = grams(list(types))
            _, first, same = np.unique(found[0], return_index=True, return_inverse=True)
            yield pd.DataFrame(dict(zip(("gram", "context", "lower", "lower_context"), found[:, first], strict=True)) | {k: np.bincount(same, w[owner]) for k, w in zip(("toxic", "ordinary"), weights, strict=True)})

    return labelled.mapInPandas(count, COUNTED).groupBy("gram", "context", "lower", "lower_context").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def word_hashes(words: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    return PrefixHash(np.frombuffer(b" ".join(words), dtype=np.uint8)).ranges(starts, ends).view(np.int64)


def new_words(batches: Iterator[pd.DataFrame]) -> Iterator[list[bytes]]:
    """Words of the texts that a task hasn't met before, or not lately."""
    seen: set[bytes] = set()
    for rows in slices(batches, "text", SLICE):
        new = {w for t in rows["text"] for w in letter_words(t)} - seen
        if len(seen) >= KNOWN_WORDS:
            seen.clear()
        seen |= new
        if new:
            yield list(new)


def new_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Grams of the texts that a task hasn't met before, or not lately. New words
    are mostly made of known grams."""
    sent = np.empty(0, dtype=np.int64)
    for words in new_words(batches):
        found = grams(words)[0]
        met, first = np.unique(found[0], return_index=True)
        new = np.isin(met, sent, assume_unique=True, invert=True)
        sent = np.union1d(sent, met[new]) if len(sent) < KNOWN_GRAMS else met[new]
        if new.any():
            yield pd.DataFrame(dict(zip(KEYS, found[:, first[new]], strict=True)))


def gram_ratios(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Toxic minus ordinary log-likelihood of each distinct gram of the texts
    (text). Grams that both classes leave to the shared counts say nothing
    and have no row."""

    contexts = counts.groupBy("context").agg(*[F.sum(e).alias(f"{c}_{n}") for c in CLASSES for n, e in (("seen", F.col(c)), ("kinds", (F.col(c) > 0).cast("int")))])
    asked = texts.mapInPandas(new_grams, "gram long, context long, lower long, lower_context long").distinct()
    asked = asked.join(contexts, "context").join(counts.select("gram", *CLASSES), "gram", "left")
    for key in ("lower", "lower_context"):  # distinct letters before a shorter gram
        asked = asked.join(counts.groupBy(key).agg(F.count("*").alias(f"n_{key}")), key, "left")
    asked = asked.fillna(0.0).fillna(0)
    shared = (F.col("n_lower") + 1 / LETTERS) / (F.col("n_lower_context") + 1)

    def likely(c: str) -> F.Column:
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"{c}_kinds") * shared
        return F.log(F.when(F.col(f"{c}_seen") > 0, own / F.col(f"{c}_seen")).otherwise(shared))

    return settled(asked.select("gram", (likely("toxic") - likely("ordinary")).alias("ratio")))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fits the counts on three quarters of the labelled documents and, on at
    most CALIBRATION of the others, what the features weigh. labels: doc_id,
    toxic (1 or 0; rows with a null count as unlabelled). Without both kinds
    among those others, the features aren't weighed."""
    known = labels.select(F.col("doc_id").alias("id"), "toxic").dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    n_known = known.count()
    sides = F.broadcast(known) if n_known <= BROADCAST_LABELS else known  # beyond that, the texts are shuffled
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropna().join(sides, "id").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 20)) / (1 << 20))
    counts = settled(count_grams(found.filter("part >= 0.25").select("text", "toxic")))
    model = ToxicityModel(counts)
    share = min(1.0, CALIBRATION / max(1, n_known / 4))
    rows = with_features(found.filter(F.col("part") < 0.25 * share), model, "text").select(*FEATURES, "doc.toxic").toArrow().to_pandas()
    if rows["toxic"].nunique() == 2:
        model.weights = fitted(rows[list(FEATURES)].to_numpy(dtype=float), rows["toxic"].to_numpy(dtype=float))
    return model


def fitted(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression and its constant, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


def with_features(docs: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    """The rows of docs (doc) with three features of the text: the mean of its
    words' ratios, the highest, and the sum of those that stand out, dampened.
    0 where there is no word."""
    ratios = gram_ratios(docs.select(F.col(text).alias("text")).dropna(), model.counts)
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    if ratios.count() > BROADCAST_GRAMS:
        return joined_features(rows, ratios)
    table = ratios.toArrow().to_pandas().sort_values("gram")
    held = docs.sparkSession.sparkContext.broadcast((table["gram"].to_numpy(), table["ratio"].to_numpy()))

    @on_columns("mean_ratio double, highest_ratio double, outstanding double")
    def features(texts: pd.Series) -> pd.DataFrame:
        parts = [text_features(part["text"], *held.value) for part in slices([texts.to_frame("text")], "text", SLICE)]
        return pd.DataFrame(np.concatenate([np.empty((0, 3)), *parts]), columns=list(FEATURES))

    return rows.select("doc", features("text").alias("found")).select("doc", "found.*")


def text_features(texts: pd.Series, known: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The three features of each text; known: sorted grams with their ratios."""
    words = [letter_words(t) for t in texts]
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    out = np.zeros((len(words), len(FEATURES)))
    if not len(known) or not sizes.any():
        return out
    place, types = pd.factorize(pd.Series([w for ws in words for w in ws], dtype=object))
    found, owner, lengths = grams(list(types))
    at = np.minimum(np.searchsorted(known, found[0]), len(known) - 1)
    each = np.bincount(owner, np.where(known[at] == found[0], ratios[at], 0.0), minlength=len(types)) / lengths
    each, filled = each[place], sizes > 0
    first = (np.cumsum(sizes) - sizes)[filled]
    out[filled, 0] = np.add.reduceat(each, first) / sizes[filled]
    out[filled, 1] = np.maximum.reduceat(each, first)
    out[filled, 2] = np.log1p(np.add.reduceat(np.maximum(each - OUTSTANDING, 0.0), first))
    return out


def joined_features(rows: DataFrame, ratios: DataFrame) -> DataFrame:
    """As with_features, for more grams than an executor may hold: ratios of
    grams are joined to distinct words, and those of words to the texts. Equal
    texts are known by their hash."""

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in new_words(batches):
            yield pd.DataFrame({"letters": words}, dtype=object)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches, "letters", SLICE):
            words = [bytes(w) for w in part["letters"]]
            found, owner, _ = grams(words)
            yield pd.DataFrame({"word": word_hashes(words)[owner], "gram": found[0]})

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches, "text", SLICE):
            words = [letter_words(t) for t in part["text"]]
            flat = pd.Series([w for ws in words for w in ws], dtype=object)
            if len(flat):
                place, types = pd.factorize(flat)
                pairs, n = np.unique(np.repeat(np.arange(len(words)), [len(w) for w in words]) * len(types) + place, return_counts=True)
                doc, word = np.divmod(pairs, len(types))
                yield pd.DataFrame({"text_hash": part["text_hash"].to_numpy()[doc], "word": word_hashes(list(types))[word], "n": n})

    texts = rows.select("text").dropna().withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["text_hash"])
    parts = texts.select("text").mapInPandas(distinct, "letters binary").distinct().mapInPandas(cut, "word long, gram long")
    words = parts.join(ratios, "gram", "left").groupBy("word").agg(F.avg(F.coalesce("ratio", F.lit(0.0))).alias("ratio"))
    found = texts.mapInPandas(tokens, "text_hash long, word long, n long").join(words, "word")
    outstanding = F.sum(F.col("n") * F.greatest(F.col("ratio") - OUTSTANDING, F.lit(0.0)))
    found = found.groupBy("text_hash").agg((F.sum(F.col("n") * F.col("ratio")) / F.sum("n")).alias("mean_ratio"), F.max("ratio").alias("highest_ratio"), F.log1p(outstanding).alias("outstanding"))
    return rows.select("doc", F.xxhash64("text").alias("text_hash")).join(found, "text_hash", "left").fillna(0.0, list(FEATURES)).drop("text_hash")


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """docs with the probability `out` that a text is toxic, in place of any
    column of that name. Null, empty and wordless texts get what an ordinary
    text of average words would. If the labelled documents didn't suffice to
    weigh the features, it is 0."""
    if model.weights is None:
        return docs.withColumn(out, F.lit(0.0))
    total = sum((F.col(name) * float(w) for name, w in zip(FEATURES, model.weights[:3], strict=True)), F.lit(float(model.weights[3])))
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name != out]
    return with_features(docs, model, text).select(*kept, (1 / (1 + F.exp(-total))).alias(out))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A quarter of them, by their id, is held out
    from training, so the scores can be measured on it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = train(docs.filter(~held_out), read(spark, data_dir, "labels"))
    scored = score(docs, model, out="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
