"""Training-data operators on small made-up rows: nulls, empty and long texts, repeated rows, ties, clashing columns.

Results are held against plain versions written here, exact round trips or held-out labels.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from math import isclose, log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbside.llm import hashed_logit
from kerbside.llm.chat import escape, format_conversations, unescaped
from kerbside.llm.common import key_remainder
from kerbside.llm.decontamination import benchmark_overlaps, drop_contaminated
from kerbside.llm.html_text import extract_text, visible_text
from kerbside.llm.packing import VOCABULARY_FILE, WordIds, pack
from kerbside.llm.quality import fit_quality
from kerbside.llm.queries import page_verdicts
from kerbside.llm.simhash import drop_near_duplicates, near_duplicates, text_fingerprint
from kerbside.llm.suffix_tree import score_texts
from kerbside.llm.topk import top_k
from kerbside.llm.toxicity import fit_toxicity
from kerbside.llm.url_filter import filter_urls

WORDS = "river stone garden winter letter music table window paper summer bridge forest candle harbour mountain field".split()
# Made-up texts; the columns after the text clash with names the operators use themselves.
EXTRA = ", word string, score double, component_id string, part int, text_hash long"
NO_MORE = (None,) * 5


def documents(spark, texts):
    return spark.createDataFrame([(k, t, *NO_MORE) for k, t in texts], "doc_id long, text string" + EXTRA)


def prose(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def odd_texts():
    near = prose(1, 4000)
    return [(1, None), (2, ""), (3, " \t\n"), (4, prose(4)), (4, prose(4)), (None, prose(5)), (6, "one"), (7, near),
            (8, near.replace("river stone", "river pebble", 1)), (9, "x" * 200_000), (10, "Été naïve İstanbul 12ab!? it's a\x1cb")]


def test_fingerprints_and_groups_match_all_pairs(spark, odd_texts):
    # One hundred variants of one long text fill a block that is too large to compare pair by pair.
    base = prose(2, 3000).split()
    texts = odd_texts + [(100 + k, " ".join([*base[:k * 29], "changed", *base[k * 29 + 1:]])) for k in range(100)]
    prints = [text_fingerprint(t) for _, t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((t[0] for t, h in zip(texts, group) if h == g and t[0] is not None), default=None) for g in group}
    expected = Counter((t[0], p, least[g]) for t, p, g in zip(texts, prints, group))
    got = near_duplicates(documents(spark, texts)).collect()
    assert Counter((r[0], r[1] % (1 << 64), r[2]) for r in got) == expected
    kept = drop_near_duplicates(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({v for v in least.values() if v is not None} | {None})


def test_other_texts_under_a_repeated_id_stay(spark):
    texts = [(1, prose(1)), (5, prose(1)), (5, prose(2))]
    assert sorted((r.doc_id, r.text) for r in drop_near_duplicates(documents(spark, texts)).collect()) == [texts[0], texts[2]]


def test_benchmark_passages_survive_replaced_words(spark):
    item = [f"w{k}" for k in range(30)]
    changed = [w if k % 8 else "other" for k, w in enumerate(item)]
    texts = [(1, prose(1)), (2, prose(2) + " " + " ".join(item).upper()), (3, " ".join(changed) + ", " + prose(3)), (4, None), (5, ""),
             (None, " ".join(item)), (7, " ".join(item[:6]))]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, ", ".join(item)), (7, None), (6, "too short")], "item_id long, text string")
    found = benchmark_overlaps(documents(spark, texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 8), (3, 8), (None, 8)}
    assert {r.doc_id for r in drop_contaminated(documents(spark, texts), benchmark).collect()} == {1, 4, 5, 7}


def test_classifiers_hold_out(spark):
    insults = ["grumbold", "snarkwit"]  # made up for the test
    texts = [(k, prose(k) + (" " + insults[k % 8 // 4] if k % 4 == 0 else "")) for k in range(600)]
    frame = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 > 0), int(k % 4 == 0)) for k, _ in texts] + [(None, 1, 1), (5, None, None)],
                                   "doc_id long, quality int, toxic int")
    held_out = key_remainder("doc_id", 5) == 0
    disguised = [(2, "s n a r k w i t"), (3, "snaaaarkwit"), (4, "5narkw1t")]
    tests = documents(spark, [(k, f"{prose(900 + k)} {w} {prose(950 + k)}") for k, w in disguised] + [(0, prose(999)), (10, None), (11, "")])
    model = fit_toxicity(frame, labels, held_out=held_out)
    wrong = frame.where(held_out).where((model.score(F.col("text")) >= 0.5) != (F.col("doc_id") % 4 == 0))
    assert wrong.count() == 0
    scores = {r[0]: r[1] for r in tests.select("doc_id", model.score(F.col("text"))).collect()}
    assert min(scores[k] for k in (2, 3, 4)) >= 0.5 > scores[0]
    assert scores[10] == scores[11]


def test_quality_holds_out(spark):
    # Made-up junk of two kinds: symbols after words, and words said over and over.
    junk = [lambda t: t.replace(" ", "%%% "), lambda t: " ".join(w for w in t.split()[:9] for _ in range(7))]
    frame = documents(spark, [(k, prose(k) if k % 4 else junk[k % 8 // 4](prose(k))) for k in range(600)] + [(None, None), (601, "")])
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(600)] + [(5, None)], "doc_id long, quality int")
    held_out = key_remainder("doc_id", 5) == 0
    score = fit_quality(frame, labels, held_out=held_out).score(F.col("text"))
    assert frame.where(held_out & (F.col("doc_id") < 600)).where((score >= 0.5) != (F.col("doc_id") % 4 > 0)).count() == 0
    assert frame.where("text is null or text = ''").select(score).distinct().count() == 1
    untrained = fit_quality(frame, labels.limit(0)).score(F.col("text"))
    assert [r[0] for r in frame.select(untrained).distinct().collect()] == [0.5]


@pytest.mark.parametrize("fit, label", [(fit_toxicity, "toxic"), (fit_quality, "quality")])
def test_classifiers_learn_from_every_labelled_text(spark, monkeypatch, fit, label):
    # So few features at a time that a task goes over its rows in several turns.
    monkeypatch.setattr(hashed_logit, "HELD_FEATURES", 2000)
    frame = spark.range(45_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "bitter winter").otherwise("river stone").alias("text"))
    model = fit(frame, frame.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias(label)), held_out=F.col("doc_id") % 5 == 0)
    assert model.rows == 36_000
    assert frame.where((model.score(F.col("text")) >= 0.5) != (F.col("doc_id") % 3 == 0)).count() == 0


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in np.round(rng.normal(0, 0.3, 40), 1)]) for k in range(300)]
    rows += [(300 + k, rows[0][1]) for k in range(20)]  # ties
    bad = [(400, None), (401, [None] * 40), (402, [float("nan")] * 40), (403, [float("inf")] * 40), (None, rows[1][1])]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    m = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int)
    scores = m @ m.T
    expected = {(q, r + 1, k, -s) for q in range(0, 320, 50)
                for r, (s, k) in enumerate(sorted((-int(scores[q, k]), k) for k in range(320) if k != q)[:5])}
    assert {tuple(r) for r in top_k(frame, F.col("vec_id") % 50 == 0, 5).collect()} == expected
    assert top_k(frame.limit(0), F.lit(True)).count() == 0


def test_text_scores(spark, odd_texts):
    # Made-up language in which the next word follows from the last.
    chain = [(50 + k, " ".join(WORDS[(k + i) % 16] for i in range(200))) for k in range(40)]
    texts = odd_texts + chain
    frame = documents(spark, texts).withColumn("learn", F.col("doc_id") % 2 == 0)
    words = lambda t: (t or "").encode().lower().split() + [None]
    count = Counter(w for k, t in texts if k is not None and k % 2 == 0 for w in words(t))
    total = sum(count.values()) + len(count) + 1
    expected = sorted((len(words(t)), sum(w in count for w in words(t)), round(sum(log10((count[w] + 1) / total) for w in words(t)), 6)) for _, t in texts)
    got = score_texts(frame, F.col("learn")).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == expected
    held_out = [r for r in got if r.doc_id and r.doc_id >= 50 and r.doc_id % 2]
    assert sum(r.score for r in held_out) > 0.5 * sum(r.base_score for r in held_out)
    assert score_texts(frame.limit(0), F.lit(True)).count() == 0


def test_rare_contexts_predict(spark):
    # Made-up language of 3,000 equally rare words, each always followed by the same one.
    word = [f"{k * 2654435761 % 2**32:08x}" for k in range(3000)]
    texts = [(k, " ".join(word[(k * 97 + i) % 3000] for i in range(300))) for k in range(240)]
    held_out = [r for r in score_texts(documents(spark, texts), F.col("doc_id") % 6 > 0).collect() if r.doc_id % 6 == 0]
    assert len(held_out) == 40 and all(0.2 * r.base_score < r.score < 0 for r in held_out)


def test_packed_ids_are_the_tokenizers(spark, odd_texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    expected = Counter((k, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [1])) for k, t in odd_texts)
    pieces = sorted(pack(documents(spark, odd_texts), window=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    assert [(r.sequence_id * 64 + r.offset, r.length > 0) for r in pieces] == [
        (sum(p.length for p in pieces[:i]), True) for i in range(len(pieces))]
    found, ids = Counter(), []
    for r in pieces:
        ids = ids * (r.start > 0) + np.frombuffer(r.ids, "<u4").tolist()
        if len(ids) == r.doc_tokens:
            found[r.doc_id, tuple(ids)] += 1
    assert found == expected
    assert pack(documents(spark, [])).count() == 0


def test_letters_between_symbols_need_no_splitting():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        words = WordIds(f.read())
    tokenizer = words.tokenizer
    ids = lambda text: np.frombuffer(words.encode(text), "<u4").tolist()
    for text in ("<|endoftext|> x<|endoftext|>, (<|endoftext|>)", "it's 'll' $5 a_b <|x|>"):
        assert ids(text) == tokenizer.encode(text, add_special_tokens=False).ids
    text = '"River" (river) river*** élan### ,;$% [Élan].'
    ids("Élan élan")
    words.tokenizer = None
    assert ids(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_conversations_round_trip(spark):
    # Made-up turns that quote control strings, broken ones included.
    said = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>", "<<SYS>>\n[", "", None, "<"]
    rows = [(1, k, role, t) for k, (role, t) in enumerate(zip(["system", "user", "assistant", None, "user", "assistant"], said))]
    frame = spark.createDataFrame(rows + [(None, 0, "user", "x"), (2, None, "assistant", "y")], "conv_id long, turn long, role string, text string")
    text = F.transform("turns", lambda t: unescaped(F.substring("text", t["text_start"] + 1, t["text_end"] - t["text_start"])))
    got = {r[0]: (r[1], r[2]) for r in format_conversations(frame).select("conv_id", text, "rewritten").collect()}
    assert got == {1: ([t or "" for t in said], False), None: (["x"], False), 2: (["y"], False)}
    assert "</s>" not in escape(said[0])
    only_last = lambda turns: turns[-1][1] + "." if turns else ""
    assert [r.rewritten for r in format_conversations(frame.where("conv_id = 1"), only_last).collect()] == [True]


def test_urls(spark):
    pages = spark.createDataFrame([(1, "http://a.B.org/x?q"), (2, "https://b.org/y/z#t"), (3, None), (4, "no scheme"), (5, "http://bad.net/"),
                                   (6, "http://once.com"), (7, "http://notb.org/y")], "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.net", 1)] * 200 + [("fine.com", 0)] * 2000 + [("once.com", 1), ("", None)], "host string, bad int")
    rules = [("org", "/", "allow"), ("b.org", "/y/", "block")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, outcomes, rules).collect()}
    assert got == {1: ("a.b.org", "/x", "org/", "allow"), 2: ("b.org", "/y/z", "b.org/y/", "block"), 3: ("", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("bad.net", "/", None, "block"), 6: ("once.com", "", None, "allow"),
                   7: ("notb.org", "/y", "org/", "allow")}


def test_verdicts_of_the_url_rules(spark):
    expected = {"http://a.org/en/2": ("org/", "allow"), "http://example.org/es/1": ("example.org/es/", "block"), "http://www.example.org/en/12": ("example.org/en/1", "block"),
                "http://a.com/fr/1": ("com/fr/", "allow"), "http://a.com/de/1": ("com/de/", "block"), "http://a.net/de/1": (None, "allow")}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(k, url, "<p>text</p>") for k, url in enumerate(expected)], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    got = {r.page_id: (r.rule, r.verdict) for r in page_verdicts(spark, folder).collect()}
    assert got == dict(enumerate(expected.values()))


@pytest.mark.parametrize("source, text", [
    (None, ""), ("", ""), ("a < b &amp; c", "a < b & c"), ("<p>one<p>two<br>three</div>", "one\n\ntwo\nthree"),
    ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n  1. c"), ("x<script>var a='</p>'</script><b hidden>y</b><i style='display:none'>z</i>w", "xw"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>1</table>", "name       n\nlong name  1"), ("<td>lone", "lone"),
    ('<P HIDDEN>a</P><DIV STYLE="display:none">b</DIV>c', "c"), ("<TABLE><TR><TD COLSPAN=2>a<TD>b<TR><TD>c<TD>d<TD>e</TABLE>", "a     b\nc  d  e"),
    ("<pre>a  b\n c</pre>", "a  b\n c"), ("<div>" * 5000 + "deep", "deep"), ("<!-- never closed", "")])
def test_visible_text(source, text):
    assert visible_text(source) == text


def test_pages_keep_their_rows(spark):
    frame = spark.createDataFrame([(1, "<b>a</b>", "z"), (1, "<b>a</b>", "z"), (None, None, None)], "page_id long, html string, text string")
    assert Counter(map(tuple, extract_text(frame).collect())) == {(1, "a"): 2, (None, ""): 1}


def test_scores_are_probabilities(spark):
    frame = spark.createDataFrame([(k, "a b a b") for k in range(10)], "doc_id long, text string")
    row = score_texts(frame, F.lit(True)).first()
    assert row.score <= 0 and isclose(row.base_score, 4 * log10(21 / 54) + log10(11 / 54), abs_tol=1e-9)
