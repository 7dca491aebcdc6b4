"""Packing of tokenised documents into sequences of a fixed length.

Packing proceeds in bulk-synchronous rounds.  A round takes all pieces of one
length, the longest first, and sweeps to the successor of that length among the
gaps: the smallest gap that holds it.  Pieces and sequences are paired by their
rank, so no two pieces claim one place; then the gaps are updated and the next
round begins.  Neither rounds nor gaps depend on which piece is which.  They run
on the count of pieces per length, a table no longer than a sequence however
many documents there are, and yield for every length which ranks go where.
Ranking the pieces and placing them is distributed.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.textscan import Words, contains, pieces, text_bytes
from tidemark.sources.tables import written

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces of one length that one task ranks.
RANKED_ROWS = 50_000
#: Words whose ids a worker keeps.
KEPT_WORDS = 1_500_000


@lru_cache(maxsize=1)
def _word_ids(path: str) -> _WordIds:
    """One for all tasks of a worker."""
    return _WordIds(path)


class _WordIds:
    """Token ids of words, kept for later batches; the tokenizer never joins text across white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.hashes, self.counts, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        counts, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for k in range(0, len(texts), 5000):  # encodings take far more memory than their ids
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[k:k + 5000], add_special_tokens=False)]
            counts.append(np.array([len(x) for x in found], dtype=np.int64))
            ids.append(np.fromiter(chain.from_iterable(found), dtype=np.uint32))
        counts, ids = np.concatenate(counts), np.concatenate(ids)
        order = np.argsort(hashes)
        at, starts = np.searchsorted(self.hashes, hashes[order]), len(self.ids) + np.cumsum(counts) - counts
        self.hashes, self.starts, self.counts = (np.insert(old, at, new[order]) for old, new in (
            (self.hashes, hashes), (self.starts, starts), (self.counts, counts)))
        self.ids = np.concatenate((self.ids, ids))

    def of(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in turn, and how many each word has."""
        if len(self.hashes) > KEPT_WORDS:
            self.clear()
        which, hashes = pd.factorize(words.hashes)
        first = np.zeros(len(hashes), dtype=np.int64)
        first[which[::-1]] = np.arange(len(which) - 1, -1, -1)
        new = ~contains(self.hashes, hashes)
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())])
        place = np.searchsorted(self.hashes, hashes)[which]
        start, count = self.starts[place], self.counts[place]
        total = np.cumsum(count)
        at = np.repeat(start - total + count, count) + np.arange(total[-1] if len(total) else 0)
        return self.ids[at], count


def _tokenised(path: str, length: int):
    def tokenised(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = _word_ids(path)
        for batch in pieces(batches):
            data, offsets = text_bytes(batch["text"])
            words = Words(data, offsets)
            ids, count = known.of(data, words)
            # Each text's ids, then the end id.
            ends = np.concatenate(([0], np.cumsum(count)))[words.offsets[1:]]
            ids = np.insert(ids, ends, END_ID)
            ends = ends + np.arange(1, len(ends) + 1)
            sizes = np.diff(np.concatenate(([0], ends)))
            cuts = -(-sizes // length)
            text = np.repeat(np.arange(len(sizes)), cuts)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            own = np.minimum(length, sizes[text] - piece * length)
            bounds = np.concatenate(([0], np.cumsum(own)))
            raw = ids.astype("<u4").tobytes()
            packed = [raw[4 * a:4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text)), pa.array(piece, pa.int32()), pa.array(piece * length, pa.int64()),
                 pa.array(own, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return tokenised


def tokenise(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each document and an end id, cut into pieces that fit a sequence.

    ``tokenizer_file`` is a file of the tokenizers library, at the same path on all
    machines, whose tokenizer drops white space and splits there.  Returns ``doc_id``, ``piece`` (from
    0), ``start`` (ids of the document before it), ``length`` and ``ids``, unsigned
    32-bit little-endian integers.  A null or empty text has the end id alone.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _tokenised(tokenizer_file, sequence_tokens), "doc_id long, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], size: int) -> dict[int, list[tuple[int, int, int]]]:
    """For each length, in order of rank: how many pieces go to neighbouring sequences
    from which number on, and at which offset."""
    gaps: list[int] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by gap: first sequence, how many
    plan: dict[int, list[tuple[int, int, int]]] = {}
    opened = 0
    for length in sorted(counts, reverse=True):
        left, plan[length] = counts[length], []
        while left:
            k = bisect_left(gaps, length)
            if k == len(gaps):
                each = size // length
                fresh = -(-left // each)
                room[size].append((opened, fresh))
                opened += fresh
                insort(gaps, size)
                k = len(gaps) - 1
            gap = gaps[k]
            first, many = room[gap].pop()
            if not room[gap]:
                gaps.pop(k)
            taken = min(left, many)
            plan[length].append((taken, first, size - gap))
            left -= taken
            for rest, start, number in ((gap - length, first, taken), (gap, first + taken, many - taken)):
                if number and rest:
                    if not room[rest]:
                        insort(gaps, rest)
                    room[rest].append((start, number))
    return plan


def _placed(plan: dict[int, list[tuple[int, int, int]]]):
    tables = {n: (np.cumsum([0, *(x[0] for x in p)]), np.array([x[1] for x in p]), np.array([x[2] for x in p]))
              for n, p in plan.items()}

    def placed(batches):
        for batch in batches:
            lengths, ranks = (batch[c].to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            order = np.argsort(lengths, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
                before, first, at = tables[int(lengths[own[0]])]
                k = np.searchsorted(before, ranks[own], side="right") - 1
                sequence[own], offset[own] = first[k] + ranks[own] - before[k], at[k]
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(sequence), pa.array(offset)],
                                             [*names, "sequence_id", "offset"])

    return placed


def pack(pieces_of: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and the gapless ``offset`` in it to pieces with a ``length``.

    Best fit, longest first, over all pieces.  Lengths are from 1 to
    ``sequence_tokens``.  The pieces are read more than once and must not change
    between; equal rows are placed one by one.
    """
    rows = pieces_of.count()
    share = max(1, -(-rows // RANKED_ROWS))
    dealt = pieces_of.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(share)))
    sizes = dealt.groupBy("length", "share").count()
    before = sizes.select("length", "share", (F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece"))
    ranked = (dealt.withColumn("own", own).join(before, ["length", "share"])
              .select(*pieces_of.columns, (F.col("before") + F.col("own") - 1).alias("rank")))
    counts = {r["length"]: r["n"] for r in pieces_of.groupBy("length").agg(F.count("*").alias("n")).collect()}
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces_of.schema.fields)
    return ranked.mapInArrow(_placed(best_fit(counts, sequence_tokens)), f"{names}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    found = tokenise(docs, tokenizer_file)
    return pack(written(found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 4096 tokens as best fit finds."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
