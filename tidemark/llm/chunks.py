"""Questions that the texts of a corpus ask each other.

Operators that look for repeats deal the documents into chunks of a few
megabytes.  A chunk sends hashes of its windows to buckets of the hash space,
one packed row per chunk and bucket; a bucket sees every chunk's hashes of its
range and answers each chunk.  Rows thus number chunks times buckets whatever
the count of windows, a hash that a third of the corpus holds arrives once per
chunk, and no text travels but for one exchange of the documents, which Spark
reuses for every later look at them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
#: Text whose hashes one bucket holds, if it were all from the same place.
BUCKET_BYTES = 16 << 20


def chunked(docs: DataFrame, carried: tuple[str, ...] = (), chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """doc_id, text and chunk of every document, and the bits that number the buckets.

    Buckets are fewer than chunks, so that a row between them stays worth packing.  Columns to be
    carried along come as one column ``carried``.
    """
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(2, (size // BUCKET_BYTES).bit_length())
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, -(-size // chunk_bytes))))
    rest = [F.struct(*carried).alias("carried")] if carried else []
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), chunk.alias("chunk"), *rest), bits


def pack(values: np.ndarray) -> bytes:
    """An array as bytes, first bytes of all values first: where values ascend, most of these repeat and compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T).view(kind).ravel()


def dealt(keys: np.ndarray, bits: int, **columns: np.ndarray) -> dict[str, list]:
    """Sorted 64-bit keys and what belongs to them, cut by their first bits into packed rows."""
    edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(edges))
    out: dict[str, list] = {"bucket": full.tolist()}
    for name, values in {"keys": keys, **columns}.items():
        out[name] = [pack(values[edges[b]:edges[b + 1]]) for b in full]
    return out


def packed(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    """A column of packed rows as arrays."""
    return [unpack(x, kind) for x in table[name].to_pylist()]


def joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, dtype=kind)


def first_seen(table: pa.Table) -> pa.Table:
    """Of one bucket: per chunk, the keys that a smaller document of another chunk holds."""
    keys, docs = packed(table, "keys", np.uint64), packed(table, "docs", np.int64)
    all_keys, all_docs = joined(keys, np.uint64), joined(docs, np.int64)
    order = np.lexsort((all_docs, all_keys))
    all_keys, all_docs = all_keys[order], all_docs[order]
    lead = np.flatnonzero(np.concatenate(([True], all_keys[1:] != all_keys[:-1]))) if len(all_keys) else order
    held, least = all_keys[lead], all_docs[lead]
    late = [k[least[np.searchsorted(held, k)] < d] for k, d in zip(keys, docs)]
    return pa.table({"chunk": table["chunk"], "keys": pa.array([pack(x) for x in late], pa.binary())})
