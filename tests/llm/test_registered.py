"""The queries over whole tables, against plain versions in Python."""

import hashlib
from collections import Counter
from itertools import groupby

from tidemark.llm.substrings import repeated_substrings


def test_repeated_strings_of_400_bytes(spark, sf001):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    seen = Counter(hash(t[i:i + 400]) for t in texts.values() for i in range(len(t) - 399))
    want = {}
    for doc, text in texts.items():
        gone, until = bytearray(len(text)), 0
        for i in range(len(text) - 399):
            if seen[hash(text[i:i + 400])] > 1:
                gone[max(i, until):i + 400] = b"\1" * (i + 400 - max(i, until))
                until = i + 400
        kept = bytes(b for b, x in zip(text, gone) if not x)
        want[doc] = (len(text), sum(gone), sum(x for x, _ in groupby(gone)), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_substrings(spark, sf001).collect()}
    assert got == want and any(n for _, n, *_ in want.values())
