"""Search of benchmark passages in documents, to keep test material out of training data.

Every run of ten words of a benchmark item is a pattern, and all patterns are
searched at once as Wu and Manber do, with words as the symbols.  A table holds,
for the pair of words at the search position, how far the search may move
without missing a pattern; most pairs occur in none and let it move nine words.
Where it may not move, the pairs at the end and the start of the window select a
few patterns, which are compared word by word.  Many stretches of text are
searched in step, so each move is one array operation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textscan import LOWER, Words, mix, pieces, runs, text_bytes, word_table

WINDOW_WORDS = 10
#: The most benchmark text that one pass over the documents searches for.
PASS_BYTES = 16 << 20
_STRETCH = 256
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    return Words(LOWER[data], offsets, word_table())


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


class _Patterns:
    """Patterns of one length, with their shift table and their buckets."""

    def __init__(self, rows: np.ndarray, items: np.ndarray):
        self.length = rows.shape[1]
        self.block = min(2, self.length)
        ends = self._ends(rows)
        bits = max(10, int(8 * ends.size).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.shift = np.full(1 << bits, self.length - self.block + 1, dtype=np.int64)
        for k in range(ends.shape[1]):  # later columns are nearer to the end and allow less
            self.shift[ends[:, k] & self.mask] = ends.shape[1] - 1 - k
        keys = self._key(ends[:, -1], ends[:, 0])
        order = np.argsort(keys, kind="stable")
        self.keys, self.rows, self.items = keys[order], rows[order], items[order]

    def _ends(self, rows: np.ndarray) -> np.ndarray:
        return mix(rows) if self.block == 1 else _pairs(rows[:, :-1], rows[:, 1:])

    @staticmethod
    def _key(last: np.ndarray, first: np.ndarray) -> np.ndarray:
        return mix(last ^ (first << np.uint64(1)))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Start words of all occurrences and the item of each."""
        hashes, n = words.hashes, self.length
        none = np.zeros(0, dtype=np.int64)
        if len(hashes) < n:
            return none, none
        blocks = mix(hashes) if self.block == 1 else np.concatenate(([np.uint64(0)], _pairs(hashes[:-1], hashes[1:])))
        shifts = self.shift[blocks & self.mask]
        long = words.counts >= n
        first, end = words.offsets[:-1][long] + n - 1, words.offsets[1:][long]
        stretches = -(-(end - first) // _STRETCH)
        own = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = np.repeat(first, stretches) + own * _STRETCH
        end = np.minimum(at + _STRETCH, np.repeat(end, stretches))
        stops = [none]
        while len(at):
            move = shifts[at]
            stops.append(at[move == 0])
            at = at + np.maximum(move, 1)
            on = at < end
            at, end = at[on], end[on]
        last = np.concatenate(stops)
        keys = self._key(blocks[last], blocks[last - n + self.block])
        low = np.searchsorted(self.keys, keys, side="left")
        many = np.searchsorted(self.keys, keys, side="right") - low
        start = np.repeat(last, many) - n + 1
        pattern = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        same = np.ones(len(start), dtype=bool)
        for k in range(n):
            same &= hashes[start + k] == self.rows[pattern, k]
        return start[same], self.items[pattern[same]]


def _patterns(items: pa.Table, window: int) -> list[_Patterns]:
    words = _words(items["text"])
    found = []
    for length in range(1, window + 1):
        if length == window:
            start, _ = words.windows(length)
        else:
            start = words.offsets[:-1][words.counts == length]
        if len(start):
            rows = words.hashes[start[:, None] + np.arange(length)]
            both = np.unique(np.column_stack((rows, words.text[start].astype(np.uint64))), axis=0)
            found.append(_Patterns(both[:, :-1], both[:, -1].astype(np.int64)))
    return found


def _search(names: list[str | None], patterns: list[_Patterns]):
    def search(batches):
        for batch in pieces(batches):
            words = _words(batch["text"])
            # One unset place after each text keeps runs of neighbours apart.
            edges = words.offsets + np.arange(len(words.offsets))
            hit = np.zeros(edges[-1] + 1, dtype=bool)
            held = batch["hits"]
            if held.values:
                owner = np.repeat(np.arange(len(batch)), held.value_lengths().to_numpy(zero_copy_only=False))
                spans = held.flatten()
                for text, a, b in zip(owner, spans.field("start").to_pylist(), spans.field("end").to_pylist()):
                    hit[edges[text] + a:edges[text] + b] = True
            items: dict[int, set] = {}
            for p in patterns:
                start, item = p.search(words)
                text = words.text[start]
                for k in range(p.length):
                    hit[start + text + k] = True
                for t, i in np.unique(np.column_stack((text, item)), axis=0).tolist():
                    if names[i] is not None:
                        items.setdefault(t, set()).add(names[i])
            start, end = runs(hit)
            text = np.searchsorted(edges, start, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array(start - edges[text]), pa.array(end - edges[text])], ["start", "end"])
            cuts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(batch))))).astype(np.int32)
            named = [sorted(items.get(i, set()) | set(old or ())) for i, old in enumerate(batch["items"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts), spans),
                 pa.array(named, pa.list_(pa.string()))], ["doc_id", "text", "n_words", "hits", "items"])

    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                            pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    Words are runs of ASCII letters and digits, lower-cased, and of any characters
    beyond ASCII.  An item shorter than a window counts as one window; an item
    without words is never found.  The benchmark goes to the tasks in blocks of at
    most ``pass_bytes`` of text, and each block is searched in all documents.

    Returns ``doc_id``, ``text``, ``n_words``, ``hits`` (runs of hit words, end
    exclusive) and ``items`` (the ids found, as sorted strings without repeats).  A
    null text has no words; an item with a null id marks words but is not listed;
    an empty benchmark marks nothing; other columns are ignored.
    """
    size = benchmark.select(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // pass_bytes))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.lit(0).cast("long").alias("n_words"),
                        F.expr("CAST(array() AS array<struct<start: long, end: long>>)").alias("hits"),
                        F.expr("CAST(array() AS array<string>)").alias("items"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        search = _search(block["item_id"].to_pylist(), _patterns(block, window_words))
        found = found.mapInArrow(search, found.schema)
    return found


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeat benchmark passages and which items they are from."""
    found = find_benchmark_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                    spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
