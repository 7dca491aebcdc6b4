"""Token ids equal those of the sentencepiece library, on made-up texts."""

import os
import random

from tidemark.llm.subwords import encode_texts


def test_ids_and_texts_are_those_of_the_library(spark):
    from sentencepiece import SentencePieceProcessor
    path, draw = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), random.Random(1)
    parts = ["a", "e", "the", "ing", " ", "  ", "\n", "\t", "é", "ß", "日本", "😀", "▁", "...", "23", "\0", "\r\n", "don't", '"', "ا", "</s>", "<0x41>", "что"]
    texts = [None, "", " ", "\n", "▁", "aaaa" * 40, " " * 300, "ab" * 5000, *("".join(draw.choices(parts, k=draw.randrange(1, 90))) for _ in range(500))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(5, "aaaa" * 40, "x", 1), (None, "a", "x", 1)]
    got = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string, agrees int"), path).collect()
    library, given = SentencePieceProcessor(model_file=path), {i: t or "" for i, t, *_ in rows}
    assert len(got) == len(rows)
    for r in got:
        assert r.agrees and r.ids == library.encode(given[r.doc_id]) and r.decoded == library.decode(r.ids)
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
