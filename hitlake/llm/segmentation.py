"""Encoding texts as pieces of a public SentencePiece vocabulary, and back.

A text is cut into words and signs, which no piece crosses. A forward Viterbi
pass over each distinct word gives its best segmentation and how far the next
one falls behind. The N best segmentations of a whole text differ from the
best in its closest calls only; for those words an A* search runs backward
from the word's end, with the forward scores as its exact estimate of what is
still to come, so it yields segmentations in order of their score.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from hitlake.llm.pieces import LONGEST, Lattice, Vocabulary, WordTable, vocabulary
from hitlake.llm.tables import on_columns, read, slices

# Words and runs of other signs, each with the spaces before it.
UNIT = re.compile(r" *[^\W_]+| *(?:[^\w \n]|_)+|\n| +")
SLICE = 1_000_000  # characters worked on at once
KEPT_BYTES = 64 << 20  # of words and their pieces that a worker keeps, roughly
WORD_BYTES = 200  # that a kept word takes beside its letters
ENCODED = "struct<pieces:binary,n_pieces:long,score:double,others:array<struct<score:double,edits:array<struct<first:int,n:int,pieces:array<int>>>>>,exact:boolean>"


def utf8(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of each code point in a row of four, and their number."""
    c = codes.astype(np.int64)
    size = 1 + (c >= 0x80) + (c >= 0x800) + (c >= 0x10000)
    out = np.zeros((len(c), 4), dtype=np.int64)
    for n, lead in ((1, 0), (2, 0xC0), (3, 0xE0), (4, 0xF0)):
        own = size == n
        for b in range(n):
            part = c[own] >> (6 * (n - 1 - b))
            out[own, b] = part | lead if b == 0 else part & 0x3F | 0x80
    return out, size


class Segmenter:
    """Best segmentations of the words of one vocabulary, kept once found."""

    def __init__(self, vocab: Vocabulary) -> None:
        self.vocab = vocab
        self.byte_score = float(vocab.scores[vocab.byte_ids[0]])
        self.table = WordTable(self.best)
        self.pool = np.empty(0, dtype=np.uint16)  # pieces of all words in the table
        self.pooled = 0
        self.kept = 0  # bytes
        self.alternatives = lru_cache(10_000)(self.n_best)
        self.raw = [t if isinstance(t, bytes) else t.encode() for t in vocab.texts]

    def best(self, words: list[str]) -> np.ndarray:
        """For each word: where its pieces begin in the pool, their number,
        their score, and the score lost by the second-best segmentation."""
        lattice, scores = Lattice(words, self.vocab), self.vocab.scores
        n, first = len(words), lattice.starts + np.arange(len(words))
        self.kept += WORD_BYTES * n + 4 * len(lattice.codes)
        one, two = np.full((2, len(lattice.codes) + n), -np.inf)
        one[first] = 0
        back = np.zeros(len(one), dtype=np.int64)
        single = lattice.ids[1]
        in_bytes, n_bytes = utf8(lattice.codes)
        for j, many in lattice.steps():
            at = first[:many] + j
            for k, ids in lattice.ids.items():
                if k > j:
                    break
                start = lattice.starts[:many] + j - k
                own = ids[start]
                here = np.arange(many) if k == 1 else np.flatnonzero(own >= 0)
                gain = scores[own[here]]
                if k == 1:
                    gain = np.where(own < 0, self.byte_score * n_bytes[start], gain)
                to = at[here]
                new, second = one[to - k] + gain, two[to - k] + gain
                two[to] = np.maximum(np.maximum(np.minimum(one[to], new), two[to]), second)
                back[to[new > one[to]]] = k
                one[to] = np.maximum(one[to], new)
        # Pieces from each word's end to its start, then put in order.
        left, word, places, found = lattice.lengths.copy(), np.arange(n), [], []
        while len(word):
            k = back[first[word] + left[word]]
            left[word] -= k
            places.append(lattice.starts[word] + left[word])
            found.append(k)
            word = word[left[word] > 0]
        place, k = np.concatenate(places), np.concatenate(found)
        order = np.argsort(place)
        place, k = place[order], k[order]
        pieces = np.empty(len(place), dtype=np.int64)
        for size, ids in lattice.ids.items():
            pieces[k == size] = ids[place[k == size]]
        size = np.where(pieces < 0, n_bytes[place], 1)
        ends = np.cumsum(size)
        flat = np.repeat(pieces, size)
        within = np.arange(len(flat)) - np.repeat(ends - size, size)
        raw = flat < 0
        flat[raw] = self.vocab.byte_ids[in_bytes[np.repeat(place, size)[raw], within[raw]]]
        counts = np.add.reduceat(size, np.searchsorted(place, lattice.starts))
        out = np.empty((n, 4))
        last = first + lattice.lengths
        out[lattice.order] = np.column_stack([self.pooled + np.cumsum(counts) - counts, counts, one[last], one[last] - two[last]])
        self.keep(flat)
        return out

    def keep(self, pieces: np.ndarray) -> None:
        if self.pooled + len(pieces) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.pooled], np.empty(self.pooled + len(pieces), dtype=np.uint16)])
        self.pool[self.pooled : self.pooled + len(pieces)] = pieces
        self.pooled += len(pieces)

    def n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """Up to n segmentations of a word, best first."""
        ids, longest = self.vocab.ids, max(self.vocab.tables)

        def edge(start: int, end: int) -> tuple[float, tuple[int, ...]] | None:
            piece = ids.get(word[start:end])
            if piece is not None:
                return float(self.vocab.scores[piece]), (piece,)
            if end - start == 1:
                raw = tuple(int(self.vocab.byte_ids[b]) for b in word[start:end].encode("utf-8", "surrogatepass"))
                return self.byte_score * len(raw), raw
            return None

        forward, edges = [0.0], []
        for end in range(1, len(word) + 1):
            edges.append([(start, *e) for start in range(max(0, end - longest), end) if (e := edge(start, end))])
            forward.append(max(forward[start] + gain for start, gain, _ in edges[-1]))
        # (-score of the best segmentation through here, order of arrival, place, score behind, pieces behind)
        heap, arrived, out = [(-forward[-1], 0, len(word), 0.0, ())], 1, []
        while heap and len(out) < n:
            _, _, at, behind, pieces = heapq.heappop(heap)
            if at == 0:
                flat: list[int] = []
                while pieces:
                    own, pieces = pieces
                    flat += own
                out.append((behind, tuple(flat)))
                continue
            for start, gain, own in edges[at - 1]:
                heapq.heappush(heap, (-(behind + gain + forward[start]), arrived, start, behind + gain, (own, pieces)))
                arrived += 1
        return out

    def others(self, units: list[str], rows: np.ndarray, n: int) -> list[dict]:
        """The second to n-th best segmentations of a text, as what they
        change: runs of the best one's pieces, and the pieces put there."""
        score, gaps = rows[:, 2].sum(), rows[:, 3]
        close = [int(i) for i in np.argsort(gaps, kind="stable")[: n - 1] if np.isfinite(gaps[i])]
        before = np.cumsum(rows[:, 1]) - rows[:, 1]
        ranked: list[tuple[float, tuple[dict, ...]]] = [(0.0, ())]
        for i in close:
            choices = (self.alternatives if len(units[i]) <= LONGEST else self.n_best)(units[i], n)
            mixed = [(lost + choices[0][0] - s, (*edits, {"first": int(before[i]), "n": int(rows[i, 1]), "pieces": list(p)}) if c else edits) for lost, edits in ranked for c, (s, p) in enumerate(choices)]
            ranked = sorted(mixed, key=lambda r: r[0])[:n]
        return [{"score": score - lost, "edits": sorted(edits, key=lambda e: e["first"])} for lost, edits in ranked[1:]]

    def text(self, pieces: Iterable[int]) -> bytes:
        return b"".join(map(self.raw.__getitem__, pieces))

    def exact(self, text: str | None, pieces: np.ndarray, others: list[dict]) -> bool:
        """Whether all segmentations of a text decode to it."""
        edits = [e for o in others for e in o["edits"]]
        return self.text(pieces.tolist())[1:] == (text or "").encode("utf-8", "surrogatepass") and all(self.text(pieces[e["first"] : e["first"] + e["n"]].tolist()) == self.text(e["pieces"]) for e in edits)

    def encode(self, texts: pd.Series, n: int) -> pd.DataFrame:
        if self.kept > KEPT_BYTES:
            self.table.clear()
            self.alternatives.cache_clear()
            self.pool, self.pooled, self.kept = np.empty(0, dtype=np.uint16), 0, 0
        found = [UNIT.findall(" " + t) if t else [] for t in texts]
        sizes = np.array([len(u) for u in found], dtype=np.int64)
        flat = [u for units in found for u in units]
        places = self.table.places(flat)
        rows = self.table.rows[places] if flat else np.empty((0, 4))
        count = rows[:, 1].astype(np.int64)
        ends = np.cumsum(count)
        pieces = self.pool[np.repeat(rows[:, 0].astype(np.int64) - ends + count, count) + np.arange(count.sum())]
        out = []
        for text, units, last, size in zip(texts, found, np.cumsum(sizes), sizes, strict=True):
            own = rows[last - size : last]
            stop = int(ends[last - 1]) if last else 0
            total = int(own[:, 1].sum())
            mine, others = pieces[stop - total : stop], self.others(units, own, n) if size and n > 1 else []
            out.append((mine.astype("<u2").tobytes(), total, float(own[:, 2].sum()), others, self.exact(text, mine, others)))
        return pd.DataFrame(out, columns=["pieces", "n_pieces", "score", "others", "exact"])


def encode(docs: DataFrame, vocab: Broadcast, n: int = 3, text: str = "text", out: str = "encoded") -> DataFrame:
    """docs with a struct `out`, in place of any column of that name: the
    text's pieces as 16-bit numbers (low byte first), how many they are, their
    log-probability, the next best segmentations as changes to the best, and
    whether all of them decode to the text. Fewer than n exist for some short
    texts. A null or empty text has no pieces."""
    docs = docs.select(F.col(text).alias("text"), F.struct(*[c for c in docs.columns if c != out]).alias("doc"))
    schema = StructType([docs.schema["doc"], StructField(out, StructType.fromDDL(f"x {ENCODED}")["x"].dataType)])
    kind = to_arrow_type(schema[out].dataType)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocab.value.__dict__.setdefault("segmenter", None) or Segmenter(vocab.value)
        vocab.value.segmenter = own
        for batch in batches:
            for rows in slices([batch.column("text").to_pandas().to_frame("text")], "text", SLICE):
                found = own.encode(rows["text"], n)
                parts = [pa.array(found[f.name].tolist(), f.type) for f in kind]
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(rows.index[0], len(rows)), pa.StructArray.from_arrays(parts, fields=list(kind))], names=["doc", out])

    return docs.mapInArrow(encoded, schema).select("doc.*", out)


def decoder(vocab: Broadcast):
    """A function of a column of pieces that gives their text back."""

    @on_columns("string")
    def decode(pieces: pd.Series) -> pd.Series:
        raw = [t if isinstance(t, bytes) else t.encode() for t in vocab.value.texts]
        return pd.Series([b"".join(map(raw.__getitem__, np.frombuffer(p, dtype="<u2").tolist()))[1:].decode("utf-8", "replace") for p in pieces], dtype=object)

    return decode


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every whole document, the scores of its three best
    segmentations, what the second and third change, and whether decoding each
    gives the text back."""
    encoded = F.col("encoded")
    docs = encode(read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary(spark))
    return docs.select("doc_id", encoded.n_pieces.alias("n_pieces"), encoded.pieces.alias("pieces"), F.concat(F.array(encoded.score), encoded.others.score).alias("scores"), encoded.others.edits.alias("others"), encoded.exact.alias("round_trip"))
