"""Token records, spelling variants and hard negatives against plain versions, on
small rows made up for the tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hitlake.llm import hard_negatives, spelling, token_records

TEXTS = [None, "", "  \n", "One", "Don't STOP, ΟΔΟΣ! <|endoftext|> a<|endoftext|>b <|ENDOFTEXT|>", "one two\x85three\x1cfour", "é" * 5000, "same text", "same text"]


def slow_crc32c(data: bytes) -> int:
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def test_checksums_match_the_plain_algorithm():
    rng = random.Random(3)
    data = [b"123456789", *[rng.randbytes(n) for n in (4, 5, 8, 31, 32, 33, 64, 1000)]]
    assert token_records.crc32c(data).tolist() == [slow_crc32c(d) for d in data]
    assert token_records.crc32c(data)[0] == 0xE3069283


def test_records_hold_what_the_tokenizer_gives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_records, "FILE_BYTES", 1000)
    tokenizer = token_records.tokenizer_file()
    rows = [(i * 7 - 20, t, "x") for i, t in enumerate(TEXTS * 3)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string")
    index = token_records.write_records(docs, str(tmp_path / "out"), tokenizer)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_records.read_records(index, str(tmp_path / "out")).collect()}
    plain, start, expected = Tokenizer.from_str(tokenizer), 0, {}
    for i, t, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 1]
        expected[i] = start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    assert found == expected
    one = index.filter("doc_id = 1").first()  # a shuffled reader goes straight to a record
    with open(tmp_path / "out" / one.file, "rb") as file:
        file.seek(one.place)
        contents, used = token_records.unframed(file.read(one.length))
    assert used == one.length and int.from_bytes(contents[0][:8], "little") == 1


def test_a_damaged_record_is_noticed():
    data = bytearray(b"".join(token_records.framed([b"12345678abcd", b"12345678efgh"])))
    assert token_records.unframed(bytes(data)) == ([b"12345678abcd", b"12345678efgh"], len(data))
    assert token_records.unframed(bytes(data[:-1]))[0] == [b"12345678abcd"]
    data[15] ^= 1
    with pytest.raises(ValueError):
        token_records.unframed(bytes(data))


def test_no_documents_give_no_records(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = token_records.write_records(docs, str(tmp_path / "none"), token_records.tokenizer_file())
    assert token_records.read_records(index, str(tmp_path / "none")).isEmpty()


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    return a != b and any(a[:i] + a[i + (len(a) == len(b)) :] == b[:i] + b[i + 1 :] for i in range(len(b)))


def test_spelling_groups_match_comparing_all_words(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abéÿ", k=rng.randint(6, 8))): rng.choice([5, 5, 6, 25, 30, 125, 700]) for _ in range(250)}
    found = spelling.spelling_groups(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    form = {}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    for w in words:
        top = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = top if top and words[top] >= 5 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    assert {tuple(r) for r in found} == {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert len({r.root for r in found}) < len(words)


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Wörter wörter WÖRTER", "wörter-wörterbuch wörter 中wörterĀwörter short", "×÷×÷×÷ " * 5, "wörterb" * 3000]
    counted = spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), least_count=1)
    assert dict(counted.collect()) == {"wörter": 6, "wÖrter": 1, "wörterbuch": 1, "×÷×÷×÷": 5, "wörterb" * 3000: 1}
    assert spelling.spelling_groups(counted.filter("n > 100")).isEmpty()


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    out = set()
    scores = {(a, b): sum(int(x * 256 // 1) * int(y * 256 // 1) for x, y in zip(v, w)) for a, v, _ in rows for b, w, _ in rows}
    labels = {i: label for i, _, label in rows}
    for a in labels:
        if a % every == 0:
            order = sorted((b for b in labels if b != a), key=lambda b: (-scores[a, b], b))
            for p in [b for b in order if labels[b] == labels[a]][:5]:
                fits = [b for b in order if labels[b] != labels[a] and 30 * scores[a, p] <= 100 * scores[a, b] <= 90 * scores[a, p]]
                out |= {(a, p, r + 1, b, scores[a, p], scores[a, b]) for r, b in enumerate(fits[:10])}
    return out


def test_hard_negatives_match_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5))
    rows = [(i, [float(v) for v in np.round(centres[i % 6] + rng.normal(size=5) / 3, 2)], int(rng.integers(3))) for i in range(300)]
    rows += [(300 + i, rows[5][1], i % 2) for i in range(40)]  # copies, so equal scores
    odd = [(900, None, 1), (905, [1.0, None, 1.0, 1.0, 1.0], 1), (910, [float("nan")] * 5, 1), (915, [1.0] * 5, None), (None, [1.0] * 5, 1), (920, [], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:3]], "vec_id long, embedding array<double>, label int, rank string")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    expected = plain_negatives(rows, 5)
    assert Counter(map(tuple, found.collect())) == Counter(expected) and len(expected) > 500
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).isEmpty()


def test_the_tree_spares_most_scores():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(8, 16))[np.arange(400) % 8] * 10 + rng.normal(size=(400, 16)) / 100
    tree = list(hard_negatives.spanning_tree(x))
    assert sorted(i for i, _, _ in tree) == list(range(400))
    assert sum(edge > 1 for _, _, edge in tree) == 7


def test_neighbours_of_very_long_words_take_little_memory():
    word = "wörterb" * 3000  # written out, they would take 7 GB
    (around,) = spelling.one_edit_away([word])
    for near, found in [(word, True), (word[:9000] + word[9001:], True), (word[:9000] + "x" + word[9000:], True), (word[2:], False)]:
        assert (spelling.hashed([near])[0][0, -1].astype("int64") in around) == found
    assert around.nbytes < 4_000_000
