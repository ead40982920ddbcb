"""The pieces of a public vocabulary inside words, for many words at once."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count, islice

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from hitlake.llm.rolling import PrefixHash

MODEL = "piece_bpe_32k.model"
# Pieces that join letters or digits to other signs (the model has one) are
# left out, so that a text can be cut between the two kinds beforehand.
MIXED = re.compile(r"[^\W_](?![^\W_]).|(?![^\W_]).[^\W_]", re.S)
LONGEST = 80  # characters; a longer run of letters counts as several words
CHUNK = 50_000  # words worked on at once
CACHED = 1_000_000  # words whose results a worker keeps


class Vocabulary:
    """Pieces of a SentencePiece model, with plain spaces for its space mark,
    so that a text which holds the mark itself stays distinct."""

    def __init__(self, model: bytes) -> None:
        self.model = model
        sp = SentencePieceProcessor(model_proto=model)
        self.size = sp.GetPieceSize()
        self.byte_ids = np.zeros(256, dtype=np.int32)
        self.texts: list[str | bytes] = [""] * self.size
        self.ids: dict[str, int] = {}
        for i in range(self.size):
            piece = sp.IdToPiece(i)
            if sp.IsByte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.texts[i] = bytes([int(piece[3:5], 16)])
            elif not (sp.IsControl(i) or sp.IsUnknown(i) or sp.IsUnused(i)):
                self.texts[i] = piece.replace("▁", " ")
                if not MIXED.search(self.texts[i].strip(" ")):
                    self.ids[self.texts[i]] = i
        # Pieces stand in order of frequency; by Zipf's law that order gives
        # their probabilities. Bytes come before them and stand in for any
        # character without a piece, so they count as the rarest.
        weights = 1 / (np.arange(self.size) + 10.0)
        weights[[i for i, t in enumerate(self.texts) if not isinstance(t, str) or not t]] = weights[-1]
        self.scores = np.log(weights / weights.sum())
        self.tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length in sorted({len(t) for t in self.ids}):
            ids = [i for t, i in self.ids.items() if len(t) == length]
            found = np.array([PrefixHash(codes(self.texts[i])).windows(length)[0] for i in ids], dtype=np.uint64)
            order = np.argsort(found)
            seen = np.zeros(1 << 16, dtype=bool)
            seen[found >> np.uint64(48)] = True
            self.tables[length] = found[order], np.array(ids, dtype=np.int32)[order], seen

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.model,)


# ASCII letters stay, in lower case; other ASCII characters end a word.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """Words of a text in lower case, as UTF-8. Characters beyond ASCII count
    as letters here; a text without any letter has no words."""
    if text is None or not any(map(str.isalpha, text)):
        return []
    return text.lower().encode("utf-8", "replace").translate(LETTERS).split()


def split_long(words: list[bytes]) -> tuple[list[str], np.ndarray]:
    """Words as text after a space, as the vocabulary has them, in parts of
    bounded length; with the place in the list that each part belongs to."""
    parts = [" " + w.decode() for w in words]
    owner = np.arange(len(parts))
    if max(map(len, parts), default=0) > LONGEST:
        cut = [(p[i : i + LONGEST], k) for k, p in enumerate(parts) for i in range(0, len(p), LONGEST)]
        parts, owner = [p for p, _ in cut], np.array([k for _, k in cut])
    return parts, owner


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


class Lattice:
    """All pieces inside each of some words, longest words first.

    ids[k][i] is the piece of k characters that starts at character i of the
    joined words, or -1. order gives the words' places in the list.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary, longest: int = 1 << 30) -> None:
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = codes("".join([words[i] for i in self.order]))
        ends = np.repeat(self.starts + self.lengths, self.lengths)
        hashes = PrefixHash(self.codes)
        self.ids: dict[int, np.ndarray] = {}
        for k, (found, ids, seen) in vocabulary.tables.items():
            if k > min(longest, self.lengths[0]):
                break
            own = np.full(len(self.codes), -1, dtype=np.int32)
            h = hashes.windows(k)
            at = np.flatnonzero(seen[h >> np.uint64(48)] & (np.arange(len(h)) + k <= ends[: len(h)]))
            near = np.minimum(np.searchsorted(found, h[at]), len(found) - 1)
            hit = found[near] == h[at]
            own[at[hit]] = ids[near[hit]]
            self.ids[k] = own

    def steps(self) -> Iterator[tuple[int, int]]:
        """Each number of characters, with how many words have as many."""
        for j in range(1, int(self.lengths[0]) + 1):
            yield j, int(np.searchsorted(-self.lengths, -j, side="right"))


class WordTable:
    """Rows of numbers for words, worked out once for each distinct word."""

    def __init__(self, work: Callable[[list], np.ndarray]) -> None:
        self.work = work
        self.clear()

    def clear(self) -> None:
        self.place: defaultdict = defaultdict(count().__next__)  # numbers words as they come
        self.used = 0
        self.rows: np.ndarray | None = None

    def places(self, words: list) -> np.ndarray:
        """The row of each word; a word's row stays until clear()."""
        out = np.fromiter(map(self.place.__getitem__, words), dtype=np.int64, count=len(words))
        new = list(islice(reversed(self.place), len(self.place) - self.used))[::-1]
        for i in range(0, len(new), CHUNK):
            rows = self.work(new[i : i + CHUNK])
            if self.rows is None or self.used + len(rows) > len(self.rows):
                grown = np.empty((2 * self.used + len(rows), *rows.shape[1:]), dtype=rows.dtype)
                if self.used:
                    grown[: self.used] = self.rows[: self.used]
                self.rows = grown
            self.rows[self.used : self.used + len(rows)] = rows
            self.used += len(rows)
        return out

    def __call__(self, words: list) -> np.ndarray:
        if self.used > CACHED:
            self.clear()
        places = self.places(words)
        return self.rows[places]


def vocabulary(spark: SparkSession, folder: str | None = None) -> Broadcast:
    """The vocabulary file (0.5 MB) of a folder, by default that of the
    environment variable TOKENIZER_DIR, for all workers."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(Vocabulary(file.read()))
