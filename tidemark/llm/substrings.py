"""Removal of long byte strings that start more than once in the corpus.

Windows of that length are dealt to buckets by hashes of their text, in two rounds.
To deal few of them, each window is known by the place of its least q-gram: equal
windows pick the same place, and neighbours share one.  A first bucket holds the
windows that lie alike around equal text.  A bucket of one member is unique and
done.  A bucket whose members all continue alike to both sides is repeated as a
whole and done.  The windows of any other are dealt again, each by its whole text.
Only text near the ends of repeats comes that far.

Strings count as equal when their 64-bit hashes are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.chunks import chunked, dealt, joined, pack, packed
from tidemark.llm.textscan import byte_hashes, contains, covered, mix, runs, text_bytes

WINDOW_BYTES = 400
#: Text that one task looks at; every byte of it takes about a hundred bytes of memory.
CHUNK_BYTES = 2 << 20
GRAM_BYTES = 32
#: How many neighbouring windows share a bucket, from the first round to the last.
WIDTHS = (64, 1)
_PLACE_BITS = np.uint64(31)
_RESULT = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every run of the given size, from minima of fixed blocks."""
    found = len(values) - size + 1
    rows = -(-len(values) // size)
    padded = np.full(rows * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    padded = padded.reshape(rows, size)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:found], ahead[size - 1:size - 1 + found])


class _Windows:
    """All windows of a chunk's texts and the buckets that they share."""

    def __init__(self, table: pa.Table, size: int):
        self.size = size
        self.data, self.offsets = text_bytes(table["text"])
        self.hashes = byte_hashes(self.data)
        lengths = np.diff(self.offsets)
        total = len(self.data) - size + 1
        if total <= 0:
            self.starts = self.places = np.zeros(0, dtype=np.int64)
        else:
            grams = self.hashes.windows(min(GRAM_BYTES, size))
            grams = grams >> _PLACE_BITS << _PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
            places = _least(grams, size - min(GRAM_BYTES, size) + 1)
            inside = np.zeros(len(self.data) + 1, dtype=np.int8)
            long = lengths >= size
            np.add.at(inside, self.offsets[:-1][long], 1)
            np.add.at(inside, self.offsets[1:][long] - size + 1, -1)
            self.starts = np.flatnonzero(np.cumsum(inside)[:total])
            self.places = (places[self.starts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)

    def buckets(self, open_windows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the ranges that the open windows lie in: text that all its windows
        share, text around them all (0 at a text's edge), and each window's range."""
        place, part = self.places[open_windows], (self.places - self.starts)[open_windows] // width
        new = np.concatenate(([True], (place[1:] != place[:-1]) | (part[1:] != part[:-1]))) if len(place) else np.zeros(0, dtype=bool)
        place, near, far = place[new], part[new] * width, part[new] * width + width - 1
        label = mix(part[new].astype(np.uint64) + np.uint64(width << 20))
        text = np.searchsorted(self.offsets[1:], self.starts[open_windows[new]], side="right")
        first, end = self.offsets[text], self.offsets[text + 1]
        core = mix(self.hashes(place - near, place - far + self.size) ^ label)
        left, right = place - far, place - near + self.size
        fits = (left >= first) & (right <= end)
        hull = np.where(fits, mix(self.hashes(np.where(fits, left, 0), np.where(fits, right, 0)) ^ label) | np.uint64(1), np.uint64(0))
        return core, hull, np.cumsum(new) - 1

    def judged(self, answers: pa.Table, widths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Which windows are known to repeat, and which are still open, after these rounds."""
        repeated, open_windows = np.zeros(len(self.starts), dtype=bool), np.arange(len(self.starts))
        whole, mixed = (np.sort(joined(packed(answers, k, np.uint64), np.uint64)) for k in ("whole", "mixed"))
        for width in widths:
            core, _, own = self.buckets(open_windows, width)
            repeated[open_windows[contains(whole, core)[own]]] = True
            open_windows = open_windows[contains(mixed, core)[own]]
        return repeated, open_windows


def _questions(size: int, done: tuple[int, ...], width: int, bits: int):
    def asked(docs: pa.Table, windows: _Windows, left: np.ndarray) -> pa.Table:
        core, hull, _ = windows.buckets(left, width)
        order = np.lexsort((hull, core))
        core, hull = core[order], hull[order]
        lead = np.flatnonzero(np.concatenate(([True], core[1:] != core[:-1]))) if len(core) else order
        ends = np.concatenate((lead[1:], [len(core)])).astype(np.int64)
        alike = np.where(hull[lead] == hull[ends - 1], hull[lead], np.uint64(0)) if len(core) else hull
        # The lowest bit says that the chunk itself holds the text more than once.
        several = (ends[:len(lead)] - lead > 1).astype(np.uint64)
        rows = dealt(core[lead], bits, hulls=alike >> np.uint64(1) << np.uint64(1) | several)
        chunk = [docs["chunk"][0].as_py()] * len(rows["bucket"]) if len(docs) else []
        return pa.table({"bucket": pa.array(rows["bucket"], pa.int32()), "chunk": pa.array(chunk, pa.int64()),
                         "keys": pa.array(rows["keys"], pa.binary()), "hulls": pa.array(rows["hulls"], pa.binary())})

    def at_first(docs: pa.Table) -> pa.Table:
        windows = _Windows(docs, size)
        return asked(docs, windows, np.arange(len(windows.starts)))

    def refined(docs: pa.Table, answers: pa.Table) -> pa.Table:
        windows = _Windows(docs, size)
        return asked(docs, windows, windows.judged(answers, done)[1])

    return refined if done else at_first


def _refined(single: bool):
    def of_bucket(table: pa.Table) -> pa.Table:
        """Per chunk, its keys that repeat as a whole and those to look into."""
        own, hulls = packed(table, "keys", np.uint64), packed(table, "hulls", np.uint64)
        keys, around = joined(own, np.uint64), joined(hulls, np.uint64)
        order = np.argsort(keys, kind="stable")
        keys, around = keys[order], around[order]
        lead = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
        several = np.diff(np.concatenate((lead, [len(keys)]))) > 1
        text = around >> np.uint64(1)
        if len(keys):
            several |= np.bitwise_or.reduceat(around & np.uint64(1), lead) > 0
            low, high = np.minimum.reduceat(text, lead), np.maximum.reduceat(text, lead)
            alike = (low == high) & (low > 0) | single
        else:
            alike = several = np.zeros(0, dtype=bool)
        whole, mixed = keys[lead][several & alike], keys[lead][several & ~alike]
        return pa.table({"chunk": table["chunk"],
                         "whole": pa.array([pack(x[contains(whole, x)]) for x in own], pa.binary()),
                         "mixed": pa.array([pack(x[contains(mixed, x)]) for x in own], pa.binary())})

    return of_bucket


def _whole_characters(gone: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The flags, unset for characters of which a byte stays."""
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    if not len(starts):
        return gone
    return np.repeat(np.minimum.reduceat(gone, starts), np.diff(np.concatenate((starts, [len(data)]))))


def _without_repeats(size: int, widths: tuple[int, ...], whole_characters: bool):
    def of_chunk(docs: pa.Table, answers: pa.Table) -> pa.Table:
        windows = _Windows(docs, size)
        repeated, _ = windows.judged(answers, widths)
        gone = covered(windows.starts[repeated], size, len(windows.data))
        if whole_characters:
            gone = _whole_characters(gone, windows.data)
        raw, offsets, spans, kept = windows.data.tobytes(), windows.offsets, [], []
        for i in range(len(docs)):
            a, b = offsets[i], offsets[i + 1]
            starts, ends = runs(gone[a:b])
            spans.append([{"start": int(s), "end": int(e)} for s, e in zip(starts, ends)])
            cuts = [0, *np.column_stack((starts, ends)).ravel().tolist(), b - a]
            kept.append(b"".join(raw[a + s:a + e] for s, e in zip(cuts[::2], cuts[1::2])))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        out = pa.table({"doc_id": docs["doc_id"], "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                        "spans": pa.array(spans, span), "kept": pa.array(kept, pa.binary())})
        return out.append_column("carried", docs["carried"]) if "carried" in docs.column_names else out

    return of_chunk


def remove_repeated_substrings(docs: DataFrame, window_bytes: int = WINDOW_BYTES, whole_characters: bool = False,
                               carried: tuple[str, ...] = ()) -> DataFrame:
    """Drop each byte that lies in a string of so many bytes which also starts elsewhere.

    All places of such a string go, in one document or in several; places may
    overlap, and strings are judged on the texts as given.  A match never
    reaches over the end of a text.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed runs as byte
    offsets, end exclusive) and ``kept``, the bytes left.  Cuts may fall inside a
    character, unless ``whole_characters`` keeps those that would be cut.  Columns named
    in ``carried`` come along in a struct of that name.  A null text is empty; shorter texts than the window
    stay whole; equal rows count as repeats of each other; other columns are ignored.
    """
    source, bits = chunked(docs, carried, CHUNK_BYTES)
    question = "bucket int, chunk long, keys binary, hulls binary"
    answers = None
    for i, width in enumerate(WIDTHS):
        ask = _questions(window_bytes, WIDTHS[:i], width, bits)
        groups = source.groupBy("chunk")
        asked = (groups if answers is None else groups.cogroup(answers.groupBy("chunk"))).applyInArrow(ask, question)
        found = asked.groupBy("bucket").applyInArrow(_refined(width == 1), "chunk long, whole binary, mixed binary")
        answers = found if answers is None else answers.unionByName(found)
    return source.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _without_repeats(window_bytes, WIDTHS, whole_characters),
        StructType([*StructType.fromDDL(_RESULT).fields, *(f for f in source.schema.fields if f.name == "carried")]))


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many bytes repeat elsewhere, in how many runs, and a digest of the rest."""
    cleaned = remove_repeated_substrings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
