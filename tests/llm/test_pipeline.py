"""Stages of the corpus pipeline, on small made-up rows with repeated and null ids."""

import uuid

import corpus_pipeline
from tidemark.session import checkpoint_root

DOCS = "doc_id long, text string, lang string"


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    text, other = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    rows = [(None, text, "x"), (7, text, "x"), (7, text, "x"), (3, text + " end", "x"), (None, other, "x"), (None, other, "x"),
            (7, "quite another text under the same id", "x"), (8, "", "x"), (9, None, "x")]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[3], rows[4], *rows[6:]], key=str)


def test_leaks_go_whatever_the_ids(spark):
    folder = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    spark.createDataFrame([(1, "name the largest lake")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(None, "Name the largest lake!", "x"), (2, "so name the largest lake", "x"), (2, "a clean text", "x"), (None, "clean", "x"), (None, None, "x")]
    got = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, DOCS), folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows[2:], key=str)


def test_the_whole_pipeline_packs_what_it_keeps(spark, sf01):
    # Fewer documents have too few labels to learn from.
    packed = corpus_pipeline.run(spark, sf01).select("doc_id", "sequence_id", "offset", "length").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()}
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    toxic = set(texts) - {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, sf01).select("doc_id").collect()}
    kept = {r.doc_id for r in packed}
    assert kept <= set(texts) and len(kept) > len(texts) / 2
    assert toxic and not kept & toxic
    # No text of at least one word stays in two copies.
    whole = [texts[i] for i in kept if texts[i] and texts[i].split()]
    assert len(whole) == len(set(whole))
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
