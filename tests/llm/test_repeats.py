"""Repeated passages, strings and near duplicates agree with brute force on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import neardup
from tidemark.llm.neardup import link_near_duplicates
from tidemark.llm.passages import remove_repeated_passages
from tidemark.llm.substrings import remove_repeated_substrings

SCHEMA = "doc_id long, text string, chunk string, kept string, n_words int"


def made_up(seed: int) -> list[tuple]:
    """Random words with copies, shared passages, edits, runs of one word, and odd rows."""
    draw = random.Random(seed)
    words = [a + b for a in "mirosatelu" for b in "nakévopu"]
    some = lambda n: [draw.choice(words) for _ in range(n)]
    shared = some(40)
    texts = [some(draw.randrange(1, 150)) for _ in range(25)]
    texts += [some(20) + shared + some(15) for _ in range(6)] + [["na"] * 90, ["na"] * 33]
    for t in list(texts[:8]):
        texts += [t, [w if draw.random() > 0.01 else "edited" for w in t]]
    texts.append(some(4000) + shared)
    joined = ["  ".join(t[:3]) + "\n" + " ".join(t[3:]) for t in texts] + [None, "", " \t\n", "one", "One"]
    return [(3 * i, t, "x", "y", 1) for i, t in enumerate(joined)]


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return made_up(request.param)


def test_passages(spark, rows):
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    seen = set()
    for doc, text, *_ in rows:
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), sum(gone))
        assert got[doc].kept_text == " ".join(w for w, g in zip(words, gone) if not g)


def test_strings(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in remove_repeated_substrings(frame, 120).collect()}
    whole = {r.doc_id: r for r in remove_repeated_substrings(frame, 120, whole_characters=True, carried=("chunk", "kept")).collect()}
    texts = {doc: (text or "").encode() for doc, text, *_ in rows}
    count = Counter(t[i:i + 120] for t in texts.values() for i in range(len(t) - 119))
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 119):
            if count[text[i:i + 120]] > 1:
                gone[i:i + 120] = b"\1" * 120
        assert [(s.start, s.end) for s in got[doc].spans] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        assert bytes(got[doc].kept) == bytes(c for c, g in zip(text, gone) if not g)
        assert len(bytes(whole[doc].kept).decode()) >= len(got[doc].kept.decode(errors="ignore"))
        assert tuple(whole[doc].carried) == ("x", "y")


@pytest.mark.parametrize("tree_docs", [8000, 3])
def test_near_duplicates(spark, rows, tree_docs, monkeypatch):
    monkeypatch.setattr(neardup, "TREE_DOCS", tree_docs)
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} - {()}
    near = defaultdict(set)
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                near[a].add(b)
    for r in link_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect():
        reached, todo = {r.doc_id}, [r.doc_id]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), min(reached))


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    frame = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(frame).collect()) == [0, 0, 30, 30]
    assert sorted(len(r.spans) for r in remove_repeated_substrings(frame, 40).collect()) == [0, 1, 1, 1]
    assert sorted(str(r.component_id) for r in link_near_duplicates(frame).collect()) == ["1", "1", "None", "None"]
    for operator in (remove_repeated_passages, remove_repeated_substrings, link_near_duplicates):
        assert operator(frame.limit(0)).collect() == []
