"""Archives, packing, scores, fingerprints and extraction, on small made-up rows."""

import hashlib
import os
import random
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import toxicity, warc
from tidemark.llm.contamination import find_benchmark_passages
from tidemark.llm.fingerprints import edited_fingerprints
from tidemark.llm.language_model import score_texts
from tidemark.llm.packing import pack, tokenise
from tidemark.llm.pages import extract_main_text, main_text
from tidemark.llm.toxicity import fit_toxicity, with_toxicity
from tidemark.session import checkpoint_root
from tidemark.sources.tables import written

DOCS = "doc_id long, text string, score string, length string"


def test_archives_give_back_every_page(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 9000
    rows = [(1, "http://a.example/ x\n", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "")]
    path = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {k: (r.kind, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 2), **{k: ("response", None) for k in range(2, 7)}}
    for page, _, html in rows[1:]:
        assert bytes(got[page].payload) == (html or "").encode()
        assert got[page].digest == hashlib.sha1((html or "").encode()).hexdigest()


def test_a_lost_segment_is_noticed():
    import pyarrow as pa
    rows = [{"kind": "response", "page_id": 1, "refers_to": None, "origin": "o", "number": n, "total": t, "digest": "", "block": b"ab"}
            for n, t in ((1, None), (3, 6))]
    with pytest.raises(ValueError, match="segments"):
        warc._reassembled(pa.Table.from_pylist(rows))


def test_packing_is_gapless_and_keeps_all_ids(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, draw = Tokenizer.from_file(path), random.Random(3)
    texts = [" ".join(draw.choice(["Sonne", "l'été", "don't", "x1", "…"]) for _ in range(draw.randrange(300))) for _ in range(60)] + [None, "", " "]
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)]
    pieces = written(tokenise(spark.createDataFrame(rows, DOCS), path, 64))
    got = sorted(pack(pieces, 64).collect(), key=lambda r: (r.sequence_id, r.offset))
    ids, end = {}, {}
    for r in got:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
        ids[r.doc_id, r.piece] = np.frombuffer(r.ids, "<u4").tolist()
    assert max(end.values()) <= 64 and len(end) <= sum(end.values()) / 64 * 1.1 + 1
    for i, text in enumerate(texts):
        own = [x for k in sorted(k for k in ids if k[0] == i) for x in ids[k]]
        assert own == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_benchmark_passages(spark):
    item = "What is the Name of the largest lake in upper Sunland, by area?"
    docs = [(1, f"so. {item.upper()} it is", "", ""), (2, "largest lake in upper Sunland", "", ""), (3, "short  Item!", "", ""), (4, None, "", ""), (5, "", "", "")]
    bench = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (None, "short item"), (10, "?!")], "item_id long, text string")
    for size in (1 << 20, 20):
        got = {r.doc_id: ([tuple(h) for h in r.hits], r["items"]) for r in find_benchmark_passages(spark.createDataFrame(docs, DOCS), bench, pass_bytes=size).collect()}
        assert got == {1: ([(1, 14)], ["7"]), 2: ([], []), 3: ([(0, 2)], ["8"]), 4: ([], []), 5: ([], [])}
    assert all(not r.hits for r in find_benchmark_passages(spark.createDataFrame(docs, DOCS), bench.limit(0)).collect())


def test_language_model_learns_and_is_a_distribution(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choice(["abab", "cdcd", "efef"]) for _ in range(30)), "", "") for i in range(60)] + [(61, None, "", ""), (None, "", "", "")]
    got = score_texts(spark.createDataFrame(rows, DOCS)).collect()
    for r in got:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 10 == 0)
        if r.n_tokens > 1:
            assert r.bits_per_byte < 0.6 and r.base_score < 0
    assert any(r.held_out for r in got)
    assert score_texts(spark.createDataFrame([], DOCS)).collect() == []


def test_toxicity_sees_through_disguise(spark):
    """The insults are made-up words."""
    draw = random.Random(7)
    plain = lambda n: [draw.choice(["tree", "river", "walks", "green", "over", "the", "stone"]) for _ in range(n)]
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        words = plain(20) + ([draw.choice(["gromlit", "dastorn"])] if toxic else []) + [f"u{i}"]
        rows.append((i, " ".join(draw.sample(words, len(words))), "", ""))
        labels.append((i, int(toxic)))
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    held = {r.doc_id: r.toxicity for r in with_toxicity(docs, model).collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 0}
    assert all((score >= 0.5) == (doc % 4 == 0) for doc, score in held.items())
    odd = ["you gr0mlit", "such a g r o m l i t", "d@st0rn!", "GROMLLLIT", "a stone over the river", "", None]
    got = with_toxicity(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(odd)], DOCS), model).orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in got] == [True] * 4 + [False] * 3
    blank = fit_toxicity(docs, labels.limit(0))
    assert {r.toxicity < 0.5 for r in with_toxicity(docs, blank).collect()} == {True}


def test_texts_are_shuffled_to_very_many_labels_only(spark, monkeypatch):
    texts = spark.range(9).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    labels = spark.range(4).select((F.col("id") * 3).alias("doc_id"), F.lit(1).alias("toxic"))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for most, join in ((4, "BroadcastHashJoin"), (3, "SortMergeJoin")):
            monkeypatch.setattr(toxicity, "SENT_LABELS", most)
            found = toxicity._labelled(texts, labels)
            assert join in found._jdf.queryExecution().executedPlan().toString()
            assert sorted(r.doc_id for r in found.collect()) == [0, 3, 6]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_toxicity_finds_words_among_single_letters_and_signs(spark):
    """The insults are mild or made-up words."""
    draw = random.Random(11)
    plain = ["tree", "river", "you", "are", "an", "such", "a", "the", "as", "class", "glass", "assess", "stone", "of", "dog"]
    long = "gromlitastorn" * 3
    rows, labels = [], []
    for i in range(500):
        words = draw.choices(plain, k=20) + ([draw.choice(["idiot", "ass", "gromlit", long])] if i % 3 == 0 else []) + [f"u{i}"]
        rows.append((i, " ".join(draw.sample(words, len(words))), "", ""))
        labels.append((i, int(i % 3 == 0)))
    model = fit_toxicity(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int"))
    toxic = ["y o u a r e a n i d i o t", "the river Y O U 1 D 1 0 T D O G stone", "you @$$", "such an a$$!", "s u c h a g r o m l i t y o u a r e", " ".join("suchadog" + long + "youare")]
    clean = ["a s s e s s t h e g l a s s", "y o u a r e a d o g", "it costs $455 or (455) or 4,455", "### $$$ !!! |---|", "1 2 3 4 0 0 1 0", "a " * 9000]
    got = with_toxicity(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(toxic + clean)], DOCS), model).orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in got] == [True] * len(toxic) + [False] * len(clean)


def test_toxicity_learns_all_words_with_evidence(spark):
    """The insults are random letters."""
    draw = random.Random(13)
    bad, plain = ({"".join(draw.choices("bcdfghklmnprstvz", k=9)) for _ in range(700)} for _ in range(2))
    texts = [" ".join(draw.sample(sorted(bad if i % 2 else plain), 70)) for i in range(1000)]
    model = fit_toxicity(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DOCS),
                         spark.createDataFrame([(i, i % 2) for i in range(1000)], "doc_id long, toxic int"))
    assert len(model.words) >= len(bad)


def test_toxicity_learns_from_all_labels(spark):
    """No word tells these texts apart, so each gets the share of toxic ones among all that have labels to learn from."""
    n = 26_000
    docs = spark.range(n).selectExpr("id doc_id", "'a tree' text")
    model = fit_toxicity(docs, spark.range(n).selectExpr("id doc_id", "int(id % 5 = 0) toxic"))
    learnt = [i for i in range(n) if zlib.crc32(str(i).encode()) % 5]
    assert model.rest == (sum(i % 5 == 0 for i in learnt) + 1) / (len(learnt) + 3)


def test_fingerprints(spark):
    long = " ".join(f"w{i}" for i in range(2000))
    rows = [(10, long, "", ""), (20, long, "", ""), (30, " ".join(f"v{i}" for i in range(50)), "", ""), (40, None, "", ""), (50, "a", "", "")]
    got = {r.doc_id: r for r in edited_fingerprints(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[10].fingerprint == got[20].fingerprint and got[10].near_next == 1 and got[20].near_next == 0
    assert 0.4 < got[20].near_edited < 1
    edited = {20: long[:len(long) - len(long) // 2] + rows[2][1][:len(long) // 2], 40: "", 50: "a"}
    for doc, text in edited.items():
        assert got[doc].edited_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_main_text(spark):
    body = "<p>First &amp; long paragraph of the article, with <a href=x>one link</a> and more.<p>Second<br>one   here.</p><p>Ok.</p>"
    html = (f"<html><head><title>T</title><script>if (a<b) c()</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            f"<div class='cookie-notice'>We use cookies.</div><article><h1>Head</h1>{body}</article>"
            "<div id=comments><p>A reader says something rather long about all of this, again and again.</p></div><footer>&copy; 2024</footer>")
    want = "Head\nFirst & long paragraph of the article, with one link and more.\nSecond one here.\nOk."
    assert main_text(html) == want
    assert main_text(html.replace("article>", "div>")).endswith(want[5:])
    rows = [(1, "u", html, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<nav>only</nav>", "x"), (5, "u", "plain & simple &lt;", "x"), (1, "u", html, "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, want), (1, want), (2, ""), (3, ""), (4, ""), (5, "plain & simple <")]
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


def test_names_alone_make_no_aside_of_an_article():
    """The page is made up for the test."""
    say = lambda what: f"<p>This paragraph is about {what} and is as long as others of the article.</p>"
    told = lambda what: f"This paragraph is about {what} and is as long as others of the article."
    parts = (f"<h1>Head</h1>{say('trees')}<section id='related-work'><h2 id=related-work-1>Related work</h2>{say('rivers')}</section>"
             f"<h2 id='social-impact'>Social <span id=share>impact</span></h2>{say('stones')}<div class='share-of-trade'>{say('dangers')}</div>"
             "<div class='share'>Share this</div><div class='related'><ul><li><a href=/a>Another article with a rather long title, to be read next</a></ul></div>"
             f"<div class='ad'>{say('adverts')}</div><div id='comments'>{say('opinions')}</div>")
    want = ["Head", told("trees"), "Related work", told("rivers"), "Social impact", told("stones"), told("dangers")]
    for page in (f"<body id=social><nav><a href=/>Home</a></nav><article>{parts}</article></body>", f"<body><main id=comments><div>{parts}</div></main></body>"):
        assert main_text(page).split("\n") == want


@pytest.mark.parametrize("name", ["sidebar", "notice", "cookie-notice", "newsletter", "col-4 sidebar"])
def test_named_sidebars_and_notices_are_left_out_inside_and_outside_an_article(name):
    """The page is made up for the test."""
    say = lambda what: f"<p>This paragraph is about {what} and is as long as others of the article.</p>"
    aside = f"<div class='{name}'>{say('something else')}</div>"
    want = [say(x)[3:-4] for x in ("trees", "rivers", "stones")]
    for page in (f"<article>{say('trees')}{aside}{say('rivers')}{say('stones')}</article>", f"<article>{say('trees')}{say('rivers')}{say('stones')}</article>{aside}"):
        assert main_text(f"<body>{page}</body>").split("\n") == want
