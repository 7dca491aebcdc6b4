"""How probable texts are under a byte model learned by context-tree weighting.

A context is up to five preceding bytes, and the next byte is predicted bit by
bit, so each context has a small tree of binary decisions.  Every decision keeps
how often it went either way in the training texts.  A Krichevsky-Trofimov
estimator predicts from these two counts, and each context weighs its own
estimate against the mixture of the longer contexts below it by how well either
would have coded the training texts.  Where a longer context was never seen, the
shorter one predicts alone.

The counts grow with the corpus and are never gathered in one place.  They are
dealt to buckets by the two nearest bytes of context, which hold all longer
contexts; the tables above, for one byte and none, have at most 257 times 255
decisions and go to every task.
"""

from __future__ import annotations

import zlib
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunks import chunked, joined, pack, packed
from tidemark.llm.textscan import LOWER, Words, contains, mix, pieces, text_bytes

DEPTH = 5
#: Text that is looked up at once; larger chunks ask for fewer distinct contexts in all.
CHUNK_BYTES = 6 << 20
#: One of so many documents is held out from training.
FOLDS = 10
_END, _SPACE = 10, 32
_KEY_BITS = np.uint64(48)
_COUNTS = "bucket int, chunk long, grams binary, gram_counts binary, words binary, word_counts binary"


def held_out(ids: list[int | None]) -> np.ndarray:
    """Which documents the model must not learn from."""
    return np.array([i is not None and zlib.crc32(str(i).encode()) % FOLDS == 0 for i in ids], dtype=bool)


class _Texts:
    """Texts as the model reads them: lower-cased words, a space after each, then an end."""

    def __init__(self, table: pa.Table | pa.RecordBatch):
        data, offsets = text_bytes(table["text"])
        data = LOWER[data]
        self.words = words = Words(data, offsets)
        self.learn = ~held_out(table["doc_id"].to_pylist())
        # Each text begins after as many ends as a context is long.
        sizes = words.ends - words.starts + 1
        before = np.concatenate(([0], np.cumsum(sizes)))
        shift = (words.text + 1) * DEPTH + words.text
        stream = np.full(before[-1] + len(words.counts) * (DEPTH + 1), _END, dtype=np.uint8)
        source = np.repeat(words.starts - before[:-1], sizes - 1)
        at = np.arange(len(source)) + np.repeat(np.arange(len(sizes)), sizes - 1)
        stream[at + np.repeat(shift, sizes - 1)] = data[source + at]
        stream[before[1:] - 1 + shift] = _SPACE
        ends = before[words.offsets[1:]] + np.arange(1, len(words.counts) + 1) * (DEPTH + 1)
        starts = np.concatenate(([0], ends[:-1])) + DEPTH
        self.lengths = ends - starts
        grams = np.zeros(max(0, len(stream) - DEPTH), dtype=np.uint64)
        for back in range(1, DEPTH + 1):  # the nearest byte of context comes first
            grams = grams << np.uint64(8) | stream[DEPTH - back:len(stream) - back]
        grams = grams << np.uint64(8) | stream[DEPTH:]
        inside = np.ones(len(grams), dtype=bool)
        for k in range(DEPTH):  # not the padding before the second text and later ones
            inside[starts[1:] - DEPTH - DEPTH + k] = False
        self.grams = grams[inside]

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Context and byte of each place as a number, the pairs numbered, and both for words."""
        codes, grams = pd.factorize(self.grams)
        word_codes, words = pd.factorize(self.words.hashes)
        return codes, grams, word_codes, words


def _near(grams: np.ndarray, bits: int) -> np.ndarray:
    """The bucket of the two nearest bytes of context."""
    return mix(grams >> np.uint64(32)) >> np.uint64(64 - bits)


def _bucketed(keys: np.ndarray, counts: np.ndarray, buckets: np.ndarray, bits: int) -> list[tuple[bytes, bytes]]:
    order = np.lexsort((keys, buckets))
    edges = np.searchsorted(buckets[order], np.arange((1 << bits) + 1))
    keys, counts = keys[order], counts[order]
    return [(pack(keys[a:b]), pack(counts[a:b])) for a, b in zip(edges[:-1], edges[1:])]


def _counted(table: pa.Table | pa.RecordBatch, chunk: int, bits: int) -> pa.Table:
    """How often the training texts of a chunk hold each context with its next byte, and each
    word; what only held-out texts have is counted zero times."""
    texts = _Texts(table)
    codes, grams, word_codes, words = texts.distinct()
    learn = np.repeat(texts.learn, texts.lengths)
    gram_counts = np.bincount(codes[learn], minlength=len(grams)).astype(np.uint32)
    word_counts = np.bincount(word_codes[texts.learn[texts.words.text]], minlength=len(words)).astype(np.uint32)
    rows = [(b, chunk, *g, *w) for b, (g, w) in enumerate(zip(
        _bucketed(grams, gram_counts, _near(grams, bits), bits), _bucketed(words, word_counts, words >> np.uint64(64 - bits), bits))) if g[0] or w[0]]
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 6, kinds)], [f.split()[0] for f in _COUNTS.split(", ")])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up by eight."""
    small, up = np.ones_like(x), x + 8
    for k in range(8):
        small *= x + k
    return (up - 0.5) * np.log(up) - up + 0.5 * log(2 * np.pi) + 1 / (12 * up) - 1 / (360 * up**3) - np.log(small)


def _coded(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - log(np.pi)


class _Level:
    """All decisions after contexts of one length."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        """below: log probability of what the longer contexts coded, or None at the last level."""
        self.keys, self.zeros, self.ones = keys, zeros, ones
        own = _coded(zeros, ones)
        self.coded = own if below is None else np.logaddexp(own, below) - log(2)
        self.trust = np.ones(len(keys)) if below is None else 1 / (1 + np.exp(np.clip(below - own, -700, 700)))

    def parents(self) -> tuple[np.ndarray, ...]:
        """The decisions after contexts shorter by a byte, summed."""
        up = self.keys >> np.uint64(16) << np.uint64(8) | self.keys & np.uint64(255)
        keys, which = np.unique(up, return_inverse=True)
        return keys, *(np.bincount(which, x, len(keys)) for x in (self.zeros, self.ones, self.coded))

    def mixed(self, keys: np.ndarray, bits: np.ndarray, deeper: np.ndarray) -> np.ndarray:
        """Probability of the bits, given the longer contexts' (nan: unseen); nan where unseen here."""
        if not len(self.keys):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        own = (np.where(bits, self.ones[at], self.zeros[at]) + 0.5) / (self.zeros[at] + self.ones[at] + 1)
        out = np.where(np.isnan(deeper), own, self.trust[at] * own + (1 - self.trust[at]) * deeper)
        return np.where(self.keys[at] == keys, out, np.nan)


def _levels(grams: np.ndarray, counts: np.ndarray) -> list[_Level]:
    """The decisions in a bucket, from the longest contexts up to those of two bytes."""
    seen = counts > 0
    grams, counts = grams[seen], counts[seen].astype(np.float64)
    context, byte = grams >> np.uint64(8) << np.uint64(8), grams & np.uint64(255)
    keys = np.concatenate([context | (np.uint64(1 << k) | byte >> np.uint64(8 - k)) for k in range(8)])
    bits = np.concatenate([byte >> np.uint64(7 - k) & np.uint64(1) for k in range(8)]).astype(bool)
    keys, which = np.unique(keys, return_inverse=True)
    many = np.tile(counts, 8)
    levels = [_Level(keys, np.bincount(which, many * ~bits, len(keys)), np.bincount(which, many * bits, len(keys)), None)]
    for _ in range(DEPTH - 2):
        levels.append(_Level(*levels[-1].parents()))
    return levels


def _merged(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    keys, which = np.unique(joined(packed(table, name + "s", np.uint64), np.uint64), return_inverse=True)
    return keys, np.bincount(which, joined(packed(table, name + "_counts", np.uint32), np.uint32), len(keys))


def _short_contexts(table: pa.Table) -> pa.Table:
    """A bucket's share of the decisions after one byte, and of the training words."""
    keys, zeros, ones, coded = _levels(*_merged(table, "gram"))[-1].parents()
    words = _merged(table, "word")[1]
    return pa.table({"decision": pa.array([*keys.astype(np.int64).tolist(), -1], pa.int64()),
                     "zeros": pa.array([*zeros, float(words.sum())]), "ones": pa.array([*ones, float((words > 0).sum())]),
                     "coded": pa.array([*coded, 0.0])})


def _answered(top: list[_Level]):
    def answered(table: pa.Table) -> pa.Table:
        """Per chunk, the log probability of each byte in its context and each word's count, in the order asked."""
        grams, counts = _merged(table, "gram")
        levels = _levels(grams, counts) + top
        total = np.zeros(len(grams))
        byte = grams & np.uint64(255)
        for k in range(8):
            node, bit = np.uint64(1 << k) | byte >> np.uint64(8 - k), byte >> np.uint64(7 - k) & np.uint64(1) == 1
            chance = np.full(len(grams), np.nan)
            for depth, level in zip(range(DEPTH, -1, -1), levels):
                context = grams >> np.uint64(8 * (DEPTH + 1 - depth))
                chance = level.mixed(context << np.uint64(8) | node, bit, chance)
            total += np.log10(np.where(np.isnan(chance), 0.5, chance))
        words, word_counts = _merged(table, "word")
        own, own_words = packed(table, "grams", np.uint64), packed(table, "words", np.uint64)
        return pa.table({
            "chunk": table["chunk"], "bucket": table["bucket"],
            "gram_logs": pa.array([pack(total[np.searchsorted(grams, x)].astype(np.float32)) for x in own], pa.binary()),
            "word_counts": pa.array([pack(word_counts[np.searchsorted(words, x)].astype(np.int64)) for x in own_words], pa.binary())})

    return answered


def _scored(bits: int):
    def scored(docs: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _Texts(docs)
        codes, grams, word_codes, words = texts.distinct()
        answers = answers.sort_by("bucket")

        def in_place(keys, buckets, values, kind):
            """The answers, which come by bucket and key, in the order of the keys."""
            out = np.zeros(len(keys))
            out[np.lexsort((keys, buckets))] = joined(packed(answers, values, kind), kind)
            return out

        logs = in_place(grams, _near(grams, bits), "gram_logs", np.float32)[codes]
        counts = in_place(words, words >> np.uint64(64 - bits), "word_counts", np.int64)[word_codes]
        n, at = len(docs), texts.words.text
        return pa.table({"doc_id": docs["doc_id"], "held_out": pa.array(~texts.learn), "n_bytes": pa.array(texts.lengths, pa.int64()),
                         "n_words": pa.array(texts.words.counts, pa.int64()), "known_words": pa.array(np.bincount(at[counts > 0], minlength=n), pa.int64()),
                         "word_logs": pa.array(np.bincount(at, np.log10(counts + 0.1), n)),
                         "score": pa.array(np.bincount(np.repeat(np.arange(n), texts.lengths), logs, n))})

    return scored


def score_texts(docs: DataFrame) -> DataFrame:
    """Score each document by a model of the documents that are not held out.

    Held out is a document if the CRC-32 of its id as text is divisible by ten.  Texts
    count as sequences of lower-cased words and an end.  Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (by smoothed word frequencies), ``score``, both as log10 of a
    probability, and ``bits_per_byte``.  A null text is empty and has the end alone; a
    null id is trained on; without training texts every bit is even.
    """
    source, bits = chunked(docs, chunk_bytes=CHUNK_BYTES)
    bits = min(bits, 16)

    def counted(batches):
        for batch in pieces(batches, size=CHUNK_BYTES):
            yield from _counted(batch, 0, bits).to_batches()

    ids = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    ends = source.agg(F.count(F.when(ids.isNull() | (ids % FOLDS != 0), 1))).first()[0]
    top = (source.select("doc_id", "text").mapInArrow(counted, _COUNTS).groupBy("bucket")
           .applyInArrow(_short_contexts, "decision long, zeros double, ones double, coded double")
           .groupBy("decision").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("coded").alias("coded"))
           .orderBy("decision").toPandas())
    words = top[top.decision == -1]
    top = top[top.decision >= 0]
    one = _Level(top.decision.to_numpy(np.uint64), *(top[c].to_numpy() for c in ("zeros", "ones", "coded")))
    levels = [one, _Level(*one.parents())]
    total, known = int(words.zeros.sum()) + ends, int(words.ones.sum()) + (ends > 0)

    counts = source.groupBy("chunk").applyInArrow(lambda t: _counted(t, t["chunk"][0].as_py(), bits), _COUNTS)
    answers = counts.groupBy("bucket").applyInArrow(
        _answered(levels), "chunk long, bucket int, gram_logs binary, word_counts binary")
    scored = source.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _scored(bits), "doc_id long, held_out boolean, n_bytes long, n_words long, known_words long, word_logs double, score double")
    whole = F.log10(F.lit(total + 0.1 * (known + 1)))
    return scored.select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"), (F.col("known_words") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("word_logs") + F.log10(F.lit(ends + 0.1)) - (F.col("n_words") + 1) * whole).alias("base_score"), "score",
        (-F.col("score") / F.col("n_bytes") * F.lit(log(10) / log(2))).alias("bits_per_byte"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, a tenth of which the model has not seen."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
