"""Token ids in length-delimited binary records, with an index of their places.

A record is framed as in TensorFlow's record files:

    length of the content    8 bytes, little-endian
    checksum of the length   4 bytes
    content                  the document's id (8 bytes), the bytes of a token id (1 byte),
                             and its token ids, each little-endian in 2 or 4 bytes
    checksum of the content  4 bytes

Checksums are CRC-32C, rotated and offset so that the checksum of data which holds
checksums stays useful. The index is a Parquet table with the file, place and
length of each record, for readers that want records in shuffled order.

Files are written by tasks under names of their own, and the index, which Spark
commits as a whole, names only those of tasks that succeeded. So a lost executor
leaves at most files that nothing refers to.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hitlake.llm.tables import read, settled, slices
from hitlake.session import new_work_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1  # closes each document
FILE_BYTES = 128 << 20  # a new file begins after this many
KNOWN_BYTES = 256 << 20  # memory for words whose ids a worker remembers
AT_ONCE = 4096  # new words encoded together
READ_BYTES = 16 << 20
NO_ID = -(2**63)  # stands for a missing document id
INDEX = "part int, number int, file string, doc_id long, place long, length long, tokens long"
HEAD = 9  # bytes of a content before its token ids


class WordIds:
    """Token ids of texts, as little-endian bytes: two for each id if the vocabulary allows.

    The tokenizer's normaliser turns white space into spaces and its words never
    hold any, so each text is cut at spaces and each distinct part encoded once.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.mark = b"\0"  # a word of its own between others
        self.mark_id = self.encoded(self.mark)[0]
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def parts(self, text: str) -> list[bytes]:
        """A text cut at spaces. It is put into lower case as far as that can't make
        a special token of it; the tokenizer does so with the rest."""
        data = text.encode()
        return (data if b"<|" in data else data.lower()).replace(b"\n", b" ").split(b" ")

    def encoded(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, dtype=self.type)

    def of(self, texts: list[str]) -> list[bytes]:
        words = [self.parts(text) for text in texts]
        if self.size > KNOWN_BYTES:
            self.known, self.size = {}, 0
        new = list(set().union(*words) - self.known.keys())
        for start in range(0, len(new), AT_ONCE):
            # Encoded as one text with a mark after each: far quicker than one by one.
            part = [word for word in new[start : start + AT_ONCE] if self.mark not in word]
            ids = self.encoded(b"".join(word + b" \0 " for word in part))
            ends = np.flatnonzero(ids == self.mark_id)
            for word, first, end in zip(part, np.append(0, ends + 1), ends, strict=False):
                self.known[word] = ids[first:end].tobytes()
            self.size += ids.nbytes
        self.known.update((word, self.encoded(word).tobytes()) for word in new if self.mark in word)
        self.size += sum(200 + len(word) for word in new)
        return [b"".join(map(self.known.__getitem__, parts)) for parts in words]


@functools.cache
def word_ids(tokenizer: str) -> WordIds:
    """A worker's only instance, so that its tasks share the words they have met."""
    return WordIds(tokenizer)


def _after_zeros() -> list[np.ndarray]:
    """Tables that carry a CRC-32C register over 1, 2, 4 and so on zero bytes, for
    each of its four bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> 1) ^ np.where(one & 1, np.uint32(0x82F63B78), np.uint32(0))
    high = np.arange(256, dtype=np.uint32)
    tables = [np.stack([one, high, high << 8, high << 16])]
    for _ in range(40):
        tables.append(np.stack([_carried(tables[-1], part) for part in tables[-1]]))
    return tables


def _carried(table: np.ndarray, register: np.ndarray) -> np.ndarray:
    return table[0][register & 255] ^ table[1][register >> 8 & 255] ^ table[2][register >> 16 & 255] ^ table[3][register >> 24]


AFTER_ZEROS = _after_zeros()


def crc32c(contents: list[bytes]) -> np.ndarray:
    """The CRC-32C of each of some byte strings, all of at least 4 bytes.

    Strings of about the same length are worked on together: filled up in front
    with zeros, which don't change the result, then halved again and again.
    """
    lengths = np.array([len(c) for c in contents])
    sizes = np.array([max(4, 1 << (int(n) - 1).bit_length()) for n in lengths])
    out = np.zeros(len(contents), dtype=np.uint32)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for part in np.array_split(rows, max(1, len(rows) * int(size) >> 24)):
            data = np.frombuffer(b"".join(contents[r].rjust(size, b"\0") for r in part), dtype=np.uint8).reshape(len(part), size).copy()
            start = size - lengths[part]
            for byte in range(4):  # the register starts with all bits set
                data[np.arange(len(part)), start + byte] ^= 255
            # A register after 4 zero bytes holds what 4 data bytes leave in it.
            register = _carried(AFTER_ZEROS[2], data.view("<u4"))
            level = 2
            while register.shape[1] > 1:
                register = _carried(AFTER_ZEROS[level], register[:, ::2]) ^ register[:, 1::2]
                level += 1
            out[part] = ~register[:, 0]
    return out


def masked(checksums: np.ndarray) -> np.ndarray:
    return (checksums >> 15 | checksums << 17) + np.uint32(0xA282EAD8)


def framed(contents: list[bytes]) -> list[bytes]:
    """Contents as records."""
    heads = [struct.pack("<Q", len(c)) for c in contents]
    ends = masked(crc32c(heads)), masked(crc32c(contents))
    return [b"".join((h, a.tobytes(), c, b.tobytes())) for h, c, a, b in zip(heads, contents, *ends, strict=True)]


def unframed(data: bytes) -> tuple[list[bytes], int]:
    """The contents of all whole records at the start of some data, and the bytes
    that they take. Fails if a checksum is wrong."""
    heads, contents, sums, place = [], [], [], 0
    while place + 12 <= len(data):
        end = place + 16 + int.from_bytes(data[place : place + 8], "little")
        if end > len(data):
            break
        heads.append(data[place : place + 8])
        contents.append(data[place + 12 : end - 4])
        sums.append((data[place + 8 : place + 12], data[end - 4 : end]))
        place = end
    if contents:
        found = np.frombuffer(b"".join(a + b for a, b in sums), dtype="<u4").reshape(-1, 2)
        if (found != np.stack([masked(crc32c(heads)), masked(crc32c(contents))], axis=1)).any():
            raise ValueError("a record doesn't match its checksum")
    return contents, place


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path in it."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1) if ":" in folder else f"file://{os.path.abspath(folder)}")


def writer(folder: str, tokenizer: str, end_id: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that writes a task's documents and returns their index rows."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = opened(folder)
        words = word_ids(tokenizer)
        width, end = words.type.itemsize, np.array([end_id], dtype=words.type).tobytes()
        task, number, out = TaskContext.get().partitionId(), -1, None
        for rows in slices(batches, "text", 4 << 20):
            ids = rows["doc_id"].fillna(NO_ID).astype("int64")
            tokens = words.of([text or "" for text in rows["text"]])
            records = framed([struct.pack("<qB", i, width) + t + end for i, t in zip(ids, tokens, strict=True)])
            lengths = np.array([len(r) for r in records])
            if out is None or out.tell() > FILE_BYTES:
                if out:
                    out.close()
                number, name = number + 1, f"{task:06d}-{number + 1:04d}-{uuid.uuid4().hex}.records"
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            places = out.tell() + np.cumsum(lengths) - lengths
            out.write(b"".join(records))
            yield pd.DataFrame({"part": task, "number": number, "file": name, "doc_id": rows["doc_id"], "place": places, "length": lengths, "tokens": [len(t) // width + 1 for t in tokens]})
        if out:
            out.close()

    return write


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Writes the token ids of documents (doc_id, text) to record files in a shared
    folder, in ascending order of their ids, and returns the index, stored below it.

    tokenizer: the content of a tokenizer file. A null text counts as empty, and
    each document ends with `end_id`. Rows without an id come first; rows with the
    same id stand in the order of their texts. Other columns are ignored.
    """
    files, root = opened(folder)
    files.create_dir(root)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInPandas(writer(folder, tokenizer, end_id), INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Reads record files back, each by one task, and checks their checksums.

    Returns for each document doc_id, start (token ids of all documents before it),
    n_tokens, and ids_crc32 (CRC-32 of its ids in 4 bytes each, little-endian).
    """
    parts = settled(index.groupBy("part", "number", "file").agg(F.sum("tokens").alias("tokens")))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    parts = parts.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = opened(folder)
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rest = b""
                    while more := stream.read(max(READ_BYTES, len(rest))):
                        found, used = unframed(rest + more)
                        rest = (rest + more)[used:]
                        if found:
                            ids = pd.array([int.from_bytes(c[:8], "little", signed=True) for c in found], dtype="Int64")
                            tokens = [np.frombuffer(c, f"<u{c[8]}", offset=HEAD) for c in found]
                            counts = np.array([len(t) for t in tokens])
                            starts = start + np.cumsum(counts) - counts
                            sums = [zlib.crc32(t.astype("<u4").tobytes()) for t in tokens]
                            yield pd.DataFrame({"doc_id": ids, "start": starts, "n_tokens": counts, "ids_crc32": sums})
                            start += counts.sum()
                    if rest:
                        raise ValueError(f"{name} ends within a record")

    found = parts.repartition(max(1, parts.count())).mapInPandas(contents, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def tokenizer_file(folder: str | None = None) -> str:
    """The content of the public tokenizer in a folder, that of the environment
    variable TOKENIZER_DIR if none is given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def document_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents to record files and reads them back."""
    folder = new_work_dir(spark, "records")
    return read_records(write_records(read(spark, data_dir, "documents"), folder, tokenizer_file()), folder)
