"""Text operators against plain versions of what they compute, on small rows
made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from hitlake.llm import decontaminate, embedding_graph, host_reputation, jaccard_groups, language_id, main_text, personal_data, repeated_text, segmentation, toxicity
from hitlake.llm.pieces import Vocabulary, vocabulary

WORDS = [a + b for a in ("ka", "lo", "mi", "re", "su", "ti") for b in ("na", "do", "ve", "po", "xa")]


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def odd_texts() -> list[str | None]:
    base = text(1, 120)
    return [None, "", "  \n", "One", base, base, base.replace("kana", "other", 1), base.upper(), text(2, 5000), text(3, 90), text(3, 90) + " more", "é" * 300, "é" * 300 + "!"]


def components(n: int, links: list[tuple[int, int]]) -> list[int]:
    out = list(range(n))
    for _ in range(n):
        for a, b in links:
            out[a] = out[b] = min(out[a], out[b])
    return out


def test_personal_data_spans():
    found = personal_data.spans("Mail x.y@mail.example.com or +1 (366) 555-9807, 42.144.35.254 not 1.2.3.999. Card 4111 1111 1111 1111; 4111 1111 1111 1112. a@b c@@d.e")
    assert [s["kind"] for s in found] == ["email", "phone", "ip", "card"]
    assert [s["kind"] for s in personal_data.spans("account GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32")] == ["iban"]
    assert personal_data.spans(None) == personal_data.spans("1" * 50_000 + "@" * 50_000) == []
    assert [s["kind"] for s in personal_data.spans("ssn 123-45-6789")] == ["national_id"] and personal_data.spans("part 123-45-6789") == []


def test_email_matches_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(5)
    for _ in range(3000):
        t = "".join(rng.choices("ab1.@-_ %", k=25))
        assert [(a, b) for _, a, b in personal_data.emails(t)] == [m.span() for m in plain.finditer(t)], t


def test_main_text():
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy</div>"
        "<article><h1>A &amp; B</h1><p>One\n two<br>three<p><b>Four</b></p><div class='comments'><p>First!</p></div></article><footer>&copy;</footer></body>"
    )
    assert main_text.main_text(page) == "A & B\nOne two three\nFour"
    plain = "<ul><li><a href=a>Menu</a><li><a href=b>More</a></ul>" + "<p>" + "long text " * 20 + "</p><p>" + "and more " * 20 + "</p><ul><li><a href=c>Up</a></ul>"
    assert main_text.main_text(plain) == ("long text " * 20).strip() + "\n" + ("and more " * 20).strip()
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p>") == ""


def edited_texts() -> list[str]:
    """Families of texts whose members share about as much as a link needs,
    and a passage that all families share."""
    rng, out = random.Random(5), []
    for family in range(12):
        words = (text(family + 50, 400) + " " + text(49, 60)).split()
        for _ in range(12):
            own = list(words)
            for at in rng.sample(range(400), rng.randint(4, 14)):
                own[at] = f"edit{rng.random()}"
            out.append(" ".join(own[: rng.randint(420, 460)]))
    return out


@pytest.mark.parametrize("made", [odd_texts, edited_texts])
def test_jaccard_components_match_all_pairs(spark, made):
    texts = made()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups.jaccard_components(rows).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, components(len(sets), links), strict=True))}
    assert jaccard_groups.jaccard_components(rows.limit(0)).count() == 0


def test_repeats_match_all_windows(spark):
    texts = odd_texts()
    raw = [(t or "").encode() for t in texts]
    windows = [w[i : i + 200] for w in raw for i in range(len(w) - 199)]
    many = {w for w, n in Counter(windows).items() if n > 1}
    expected = {}
    for i, w in enumerate(raw):
        gone = {p for s in range(len(w) - 199) if w[s : s + 200] in many for p in range(s, s + 200)}
        expected[i] = (len(gone), hashlib.sha256(bytes(b for p, b in enumerate(w) if p not in gone)).hexdigest())
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_text.without_repeats(rows).collect()
    assert {r.doc_id: (r.unique.n_removed, hashlib.sha256(r.unique.kept).hexdigest()) for r in found} == expected


def test_leaks_match_word_windows(spark, monkeypatch):
    items = [(1, text(7, 14)), (2, "Short one"), (3, ""), (None, text(8, 10)), (10, text(7, 14))]
    docs = [(0, text(9, 20) + ", " + text(7, 14).upper() + "! " + text(8, 9)), (1, "a short, ONE."), (2, None), (3, text(8, 10))]
    rows, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for held in (50_000, 3):
        monkeypatch.setattr(decontaminate, "AUTOMATON_WINDOWS", held)
        found = {r.doc_id: ([(x.first, x.last) for x in r.leaks.runs], r.leaks["items"]) for r in decontaminate.find_leaks(rows, bench).collect()}
        assert found == {0: ([(20, 33)], ["1", "10"]), 1: ([(1, 2)], ["2"]), 2: ([], []), 3: ([(0, 9)], [])}


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = random.Random(3)
    base = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(60)]
    vectors = [v for b in base for v in (b, [x + rng.gauss(0, 0.01) for x in b])] + [base[0], [0.0] * 8, None, [math.nan] * 8, [None] * 8]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")

    def linked(a: list | None, b: list | None) -> bool:
        if not a or not b or None in a + b or not any(a) or not any(b):
            return False
        return sum(x * y for x, y in zip(a, b, strict=True)) >= 0.95 * math.hypot(*a) * math.hypot(*b)

    links = [(a, b) for a, b in combinations(range(len(vectors)), 2) if linked(vectors[a], vectors[b])]
    counts = [sum(i in pair for pair in links) for i in range(len(vectors))]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_graph.near_duplicates(rows).collect()}
    assert found == dict(enumerate(zip(counts, components(len(vectors), links), strict=True)))


def test_links_of_a_large_vector_group_are_complete(spark):
    rng = random.Random(4)
    rows = [(i, [1 + rng.gauss(0, 0.02) for _ in range(8)]) for i in range(6000)]
    found = embedding_graph.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert [tuple(r) for r in found.select("n_links", "component_id").distinct().collect()] == [(5999, 0)]


def test_vector_links_across_shards_and_blocks(spark, monkeypatch):
    rng = random.Random(6)
    base = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(40)]
    vectors = [[x + rng.gauss(0, 0.1) for x in b] for b in base for _ in range(10)]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = sorted(embedding_graph.near_duplicates(rows).collect())
    monkeypatch.setattr(embedding_graph, "BLOCK", 30)
    assert sorted(embedding_graph.near_duplicates(rows).collect()) == whole
    monkeypatch.setattr(embedding_graph, "SHARD", 100)
    assert sorted(embedding_graph.near_duplicates(rows).collect()) == whole


def test_n_best_segmentations_in_order():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        segmenter = segmentation.Segmenter(Vocabulary(file.read()))
    for word in (" toast", "ñandú", "▁x", " 12"):
        scores: list[float] = []

        def cut(rest: str, score: float) -> None:
            if not rest:
                scores.append(score)
            for k in range(1, len(rest) + 1):
                piece = segmenter.vocab.ids.get(rest[:k])
                if piece is not None:
                    cut(rest[k:], score + segmenter.vocab.scores[piece])
                elif k == 1:
                    cut(rest[1:], score + segmenter.byte_score * len(rest[0].encode()))

        cut(word, 0.0)
        assert [s for s, _ in segmenter.n_best(word, 5)] == pytest.approx(sorted(scores, reverse=True)[:5])
        best = segmenter.best([word])[0]
        assert best[2] == pytest.approx(max(scores)) and best[3] == pytest.approx(max(scores) - sorted(scores)[-2] if len(scores) > 1 else math.inf)


def test_pieces_round_trip(spark):
    vocab = vocabulary(spark)
    texts = [*odd_texts(), " lead", "a  b\n\n c\t▁ \U0001f600 ²."]
    docs = spark.createDataFrame([(i, t, "old", [i]) for i, t in enumerate(texts)], "i long, text string, encoded string, doc array<long>")
    rows = segmentation.encode(docs, vocab)
    found = rows.select("i", "text", "doc", "encoded", segmentation.decoder(vocab)("encoded.pieces").alias("back")).collect()
    assert {r.i: r.back for r in found} == {i: t or "" for i, t in enumerate(texts)}
    assert all(r.encoded.exact and r.doc == [r.i] and r.text == texts[r.i] for r in found)
    assert segmentation.encode(docs.limit(0), vocab).count() == 0
    for r in found:  # each other segmentation, put together from its changes
        for other in r.encoded.others:
            pieces = np.frombuffer(r.encoded.pieces, dtype="<u2").tolist()
            for e in reversed(other.edits):
                pieces[e.first : e.first + e.n] = e.pieces
            joined = np.array(pieces, dtype="<u2").tobytes()
            assert joined != r.encoded.pieces and other.score <= r.encoded.score
            raw = b"".join(t if isinstance(t, bytes) else t.encode() for t in map(vocab.value.texts.__getitem__, pieces))
            assert raw.decode()[1:] == r.text


def test_long_pieces_count_for_languages():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocab = Vocabulary(file.read())
    assert language_id.piece_counts(vocab, Counter({b"function": 3}))[vocab.ids[" function"]] == 3


def test_languages_and_toxicity_held_out(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    found = language_id.document_languages(spark, data).filter("held_out").join(docs, "doc_id")
    assert found.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.1"  # the smaller tables label too few toxic texts
    labels = spark.read.parquet(f"{data}/labels.parquet")
    scored = toxicity.document_toxicity(spark, data).filter("held_out").join(labels, "doc_id")
    assert scored.selectExpr("avg(int(predicted = toxic))").first()[0] > 0.95


def test_toxicity_counts_grams_exactly(spark):
    # Made-up words: so many distinct grams that a table of bounded size would mix them up.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(60_000)]
    docs = [(i, " ".join(words[i * 300 : i * 300 + 300])) for i in range(200)]
    labelled = spark.createDataFrame([(t, i % 2) for i, t in docs], "text string, toxic int")
    counts = toxicity.count_grams(labelled)
    letters = [" " * 4 + w + " " for w in words]
    grams = {w[i : i + 5] for w in letters for i in range(len(w) - 4)}
    assert counts.count() == len(grams) > 500_000
    word = words[0]
    own = [Counter(), Counter()]
    for k, w in enumerate(letters):
        own[k // 300 % 2].update(w[i : i + 5] for i in range(len(w) - 4))
    seen, kinds = [Counter(), Counter()], [Counter(), Counter()]
    for c in (0, 1):
        for g, n in own[c].items():
            seen[c][g[:4]] += n
            kinds[c][g[:4]] += 1
    lower, lower_context = Counter(g[1:] for g in grams), Counter(g[1:4] for g in grams)
    total = 0.0
    for g in (letters[0][i : i + 5] for i in range(len(word) + 1)):
        shared = (lower[g[1:]] + 1 / 500) / (lower_context[g[1:4]] + 1)
        logs = [math.log((max(own[c][g] - 0.75, 0) + 0.75 * kinds[c][g[:4]] * shared) / seen[c][g[:4]] if seen[c][g[:4]] else shared) for c in (0, 1)]
        total += logs[1] - logs[0]
    found = toxicity.with_features(spark.createDataFrame([(word,)], "text string"), toxicity.ToxicityModel(counts), "text").collect()
    assert [r.mean_ratio for r in found] == pytest.approx([total / (len(word) + 1)])


def test_token_files_are_released_before_sets_are_sent(spark, monkeypatch):
    steps = []
    for name in ("candidate_groups", "release", "compared"):
        step = getattr(jaccard_groups, name)
        monkeypatch.setattr(jaccard_groups, name, lambda *args, name=name, step=step: (steps.append(name), step(*args))[1])
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, "g h i j k")], "doc_id long, text string")
    found = jaccard_groups.jaccard_components(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (3, 3)]
    assert steps == ["candidate_groups", "release", "compared"]


def test_a_task_asks_for_each_gram_once():
    texts = ["some words and others", "other words are some", "another word", "words"]
    batches = [pd.DataFrame({"text": [t]}) for t in texts]
    found = pd.concat(toxicity.new_grams(iter(batches)))
    assert found["gram"].is_unique
    words = sorted({w for t in texts for w in toxicity.letter_words(t)})
    assert set(found["gram"]) == set(toxicity.grams(words)[0][0])


def test_toxicity_is_the_same_with_grams_joined(spark, monkeypatch):
    labelled = spark.createDataFrame([(text(i, 50) + " vile" * (i % 2), i % 2) for i in range(40)], "text string, toxic int")
    model = toxicity.ToxicityModel(toxicity.count_grams(labelled), np.array([1.0, 0.5, 2.0, -1.0]))
    docs = spark.createDataFrame([(i, t, "kept", 7.0) for i, t in enumerate([*odd_texts(), "vile vile kana", "12 %"])], "doc_id int, text string, text_hash string, mean_ratio double")
    small = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    monkeypatch.setattr(toxicity, "BROADCAST_GRAMS", 0)
    large = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert len(small) == docs.count() and all(r.text_hash == "kept" and r.mean_ratio == 7 for r in small.values())
    assert [small[i].toxicity for i in sorted(small)] == pytest.approx([large[i].toxicity for i in sorted(large)])
    assert small[13].toxicity > small[8].toxicity and small[0].toxicity == small[14].toxicity


def test_documents_stay_if_no_label_helps(spark, tmp_path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts())], "doc_id long, text string")
    for name, labels in (("empty", []), ("null", [(1, None)]), ("others", [(900, 1), (901, 0)])):
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{name}").count() == docs.count()


def test_unmarked_article_keeps_the_list_in_its_middle():
    parts = [text(11, 60), text(12, 40), "One egg", "Two pears", "Salt", "Some milk", "Flour", text(13, 50), text(14, 30)]
    page = "<body><div><a href=/>Home</a></div>" + "".join(f"<p>{p}</p>" for p in parts) + "<div><a href=/x>Next</a></div></body>"
    assert main_text.main_text(page) == "\n".join(parts)


def test_page_rules_and_hosts(spark):
    urls = ["http://www.EXAMPLE.com/en/1?x", "https://a.example.com/en/", "http://b.net/es/x", "http://bad.org/a", "http://good.org", None, "no scheme"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", 0)] * 40 + [("good.org", 1)] * 40, "host string, good int")
    found = {r.page.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge_pages(pages, outcomes).collect()}
    assert found[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[1] == ("a.example.com", "/en/", "example.com/en/", "block")
    assert found[2][2:] == ("net/es/", "block") and found[3][2:] == (None, "block") and found[4] == ("good.org", "", None, "allow")
    assert found[5][:3] == found[6][:3] == ("", "", None)


def test_pipeline_keeps_clean_documents(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    out = corpus_pipeline.run(spark, data)
    assert 700 < out.count() < 1000


def test_addresses_with_thousands_of_zeros():
    assert [s["kind"] for s in personal_data.spans("0" * 5000 + "1.2.3.4 and 1.2.3." + "0" * 5000 + "256")] == ["ip"]


def test_an_article_keeps_its_title_and_what_follows_an_icon():
    page = "<main><div class='entry-header'><h1>Title</h1><svg width=1 /></div><p>One</p><svg><text>x</text></svg><p>Two</p></main>"
    assert main_text.main_text(page) == "Title\nOne\nTwo"


def test_long_runs_of_an_unseen_script_have_a_score():
    vocab = vocabulary_without_spark()
    counts = np.random.default_rng(1).integers(1, 20_000, (vocab.size, 3)).astype(float)
    counts[[i for t, i in vocab.ids.items() if not t.isascii()]] = 0
    found = language_id.LanguageModel(vocab, ["a", "b", "c"], counts).predict(pd.Series(["ก" * 90, "ሀለ" * 45, "word", "中" * 3000]))
    assert found["score"].between(0, 1).all() and found["score"].notna().all()


def vocabulary_without_spark() -> Vocabulary:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return Vocabulary(file.read())
