"""Removal of word passages that an earlier place of the corpus already holds.

Every text is cut into non-overlapping reference blocks of half a window.  Two
equal windows always share such a block, so the blocks serve as anchors: they
are indexed, every rolling run of words of the same length probes the index,
and only around hits are whole windows compared.  Windows that match chain up
to the maximal exact repeats.  Windows count as equal when their 64-bit hashes
are; with n windows around hits, n*n/2**65 of them are expected to be mistaken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunks import chunked, dealt, first_seen, joined, pack, packed, unpack
from tidemark.llm.textscan import Words, contains, covered, text_bytes

WINDOW_WORDS = 20


def _by_id(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a chunk in order of their id; a null id comes last."""
    ids = table["doc_id"].combine_chunks().fill_null(2**63 - 1).to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return table.take(pa.array(order)), ids[order]


def _blocks_and_probes(block: int, bits: int):
    def of_chunk(table: pa.Table) -> pa.Table:
        words = Words(*text_bytes(table["text"]))
        starts, hashes = words.windows(block)
        # A bucket number and 32 more bits tell runs well enough apart for a first search.
        codes = hashes >> np.uint64(32 - bits) << np.uint64(32 - bits)
        anchors = (starts - words.offsets[words.text[starts]]) % block == 0
        probes = dealt(np.unique(codes), bits)
        blocks = dealt(np.unique(codes[anchors]), bits)
        found = dict(zip(blocks["bucket"], blocks["keys"]))
        narrow = lambda x: pack((unpack(x, np.uint64) >> np.uint64(32 - bits)).astype(np.uint32))
        return pa.table({
            "bucket": pa.array(probes["bucket"], pa.int32()),
            "chunk": pa.array([table["chunk"][0].as_py()] * len(probes["bucket"]) if len(table) else [], pa.int64()),
            "blocks": pa.array([narrow(found.get(b, b"")) for b in probes["bucket"]], pa.binary()),
            "probes": pa.array([narrow(x) for x in probes["keys"]], pa.binary())})

    return of_chunk


def _hits(table: pa.Table) -> pa.Table:
    """Of one bucket: per chunk, its runs of words that are a block and occur in another chunk too."""
    probes = packed(table, "probes", np.uint32)
    seen, chunks = np.unique(joined(probes, np.uint32), return_counts=True)
    hit = np.intersect1d(seen[chunks > 1], joined(packed(table, "blocks", np.uint32), np.uint32))
    return pa.table({"chunk": table["chunk"], "bucket": table["bucket"],
                     "hits": pa.array([pack(x[contains(hit, x)]) for x in probes], pa.binary())})


def _windows_at_hits(size: int, bits: int):
    def of_chunk(docs: pa.Table, hits: pa.Table) -> pa.Table:
        docs, ids = _by_id(docs)
        words = Words(*text_bytes(docs["text"]))
        starts, hashes = words.windows(size // 2)
        known = [np.uint64(b) << np.uint64(32) | x.astype(np.uint64)
                 for b, x in zip(hits["bucket"].to_pylist(), packed(hits, "hits", np.uint32))]
        hit = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        hit[starts + 1] = contains(np.sort(joined(known, np.uint64)), hashes >> np.uint64(32 - bits))
        hit = np.cumsum(hit)
        starts, hashes = words.windows(size)
        near = hit[starts + size - size // 2 + 1] > hit[starts]
        keys, first = np.unique(hashes[near], return_index=True)
        rows = dealt(keys, bits, docs=ids[words.text[starts[near][first]]])
        chunk = [docs["chunk"][0].as_py()] * len(rows["bucket"]) if len(docs) else []
        return pa.table({"bucket": pa.array(rows["bucket"], pa.int32()), "chunk": pa.array(chunk, pa.int64()),
                         "keys": pa.array(rows["keys"], pa.binary()), "docs": pa.array(rows["docs"], pa.binary())})

    return of_chunk


def _without_repeats(size: int):
    def of_chunk(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs, _ = _by_id(docs)
        data, offsets = text_bytes(docs["text"])
        words = Words(data, offsets)
        starts, hashes = words.windows(size)
        later = np.ones(len(starts), dtype=bool)
        later[np.unique(hashes, return_index=True)[1]] = False
        later |= contains(np.sort(joined(packed(answers, "keys", np.uint64), np.uint64)), hashes)
        gone = covered(starts[later], size, len(words.hashes))
        removed = np.add.reduceat(np.concatenate((gone, [False])), words.offsets[:-1], dtype=np.int64) * (words.counts > 0)
        raw, kept = data.tobytes(), []
        for i in range(len(docs)):
            own = raw[offsets[i]:offsets[i + 1]].split()
            if removed[i]:
                own = [own[k] for k in np.flatnonzero(~gone[words.offsets[i]:words.offsets[i + 1]])]
            kept.append(b" ".join(own))
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(words.counts, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()),
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return of_chunk


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Drop each word that lies in a window of words which also starts earlier.

    Earlier means in a document of a smaller ``doc_id``, or before in the same
    document.  Words are what white space parts, taken unchanged.  Windows are
    judged on the texts as given, not on what is left of them.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words
    left joined by single spaces.  A null or blank text has no words and comes
    back empty; texts shorter than a window stay whole; a null id counts as the
    largest; of rows with one id, any may count as the earlier; other columns are ignored.
    ``window_words`` must be even.
    """
    source, bits = chunked(docs)
    anchored = source.groupBy("chunk").applyInArrow(
        _blocks_and_probes(window_words // 2, bits), "bucket int, chunk long, blocks binary, probes binary")
    hits = anchored.groupBy("bucket").applyInArrow(_hits, "chunk long, bucket int, hits binary")
    windows = source.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(
        _windows_at_hits(window_words, bits), "bucket int, chunk long, keys binary, docs binary")
    later = windows.groupBy("bucket").applyInArrow(first_seen, "chunk long, keys binary")
    return source.groupBy("chunk").cogroup(later.groupBy("chunk")).applyInArrow(
        _without_repeats(window_words), "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier passage, and a digest of the rest."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
