"""Documents linked by the Jaccard similarity of their word shingles.

Every document is a point: its shingles are hashed into groups and the groups
counted.  The sum of the smaller count per group bounds what two documents can
share.  Points are packed into the leaves of an R-tree, whose boxes give the same
bound for all documents of a leaf at once; pairs that survive are verified on the
shingles themselves.

An R-tree over a whole corpus of unrelated texts would have to open most leaves,
as such points lie close together.  So documents are first dealt to clusters that
no link can leave: similar documents share one of their rarest shingles.  Most
documents share none and need no tree.  Equal sets of shingles are one point.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunks import chunked, dealt, joined, pack, packed, unpack
from tidemark.llm.textscan import LOWER, Rolling, Words, contains, mix, text_bytes
from tidemark.operators.graph import components
from tidemark.sources.tables import written

SHINGLE_WORDS = 5
#: Linked are documents that share at least this part of all their shingles, in percent.
SIMILARITY = 75
GROUPS = 64
LEAF_DOCS = 32
#: Documents that one tree holds; larger clusters are split.
TREE_DOCS = 8000
#: Documents with equal sets of shingles are told their group in this many parts.
SHARES = 64


def _shingles(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every shingle; a short text is one shingle as a whole."""
    data, offsets = text_bytes(table["text"])
    words = Words(LOWER[data], offsets)
    start, hashes = words.windows(SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    whole = mix(Rolling(words.hashes)(words.offsets[short], words.offsets[short + 1]) + words.counts[short].astype(np.uint64))
    return np.concatenate((words.text[start], short)), np.concatenate((hashes, whole))


def _counted(bits: int):
    def counted(table: pa.Table) -> pa.Table:
        """A chunk's shingles, by a bucket number and 32 more bits, and how often it has each."""
        codes, many = np.unique(_shingles(table)[1] >> np.uint64(32 - bits), return_counts=True)
        rows = dealt(codes << np.uint64(32 - bits), bits, many=np.minimum(many, 255).astype(np.uint8))
        keys = [pack((unpack(x, np.uint64) >> np.uint64(32 - bits)).astype(np.uint32)) for x in rows["keys"]]
        return pa.table({"bucket": pa.array(rows["bucket"], pa.int32()),
                         "chunk": pa.array([table["chunk"][0].as_py()] * len(keys) if len(table) else [], pa.int64()),
                         "codes": pa.array(keys, pa.binary()), "many": pa.array(rows["many"], pa.binary())})

    return counted


def _shared(table: pa.Table) -> pa.Table:
    """Of one bucket: per chunk, its shingles that occur more than once in the corpus, and how often."""
    own = packed(table, "codes", np.uint32)
    codes, which = np.unique(joined(own, np.uint32), return_inverse=True)
    many = np.bincount(which, joined(packed(table, "many", np.uint8), np.uint8), len(codes)).astype(np.uint32)
    out_codes, out_many = [], []
    for x in own:
        n = many[np.searchsorted(codes, x)]
        out_codes.append(pack(x[n > 1]))
        out_many.append(pack(n[n > 1]))
    return pa.table({"chunk": table["chunk"], "bucket": table["bucket"],
                     "codes": pa.array(out_codes, pa.binary()), "many": pa.array(out_many, pa.binary())})


def _points(bits: int):
    def points(docs: pa.Table, answers: pa.Table) -> pa.Table:
        """Per document: the size and hash of its set, its shared shingles, and those rare ones
        of which a similar document must have one too."""
        doc, hashes = _shingles(docs)
        order = np.lexsort((hashes, doc))
        doc, hashes = doc[order], hashes[order]
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
        doc, hashes = doc[new], hashes[new]
        sizes = np.bincount(doc, minlength=len(docs))
        ends = np.cumsum(sizes)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes))))
        same = mix(sums[ends] - sums[ends - sizes])

        known = joined([np.uint64(b) << np.uint64(32) | x for b, x in zip(
            answers["bucket"].to_pylist(), (c.astype(np.uint64) for c in packed(answers, "codes", np.uint32)))], np.uint64)
        order = np.argsort(known)
        known, many = known[order], joined(packed(answers, "many", np.uint32), np.uint32)[order]
        codes = hashes >> np.uint64(32 - bits)
        shared = contains(known, codes)
        doc, hashes = doc[shared], hashes[shared]
        many = many[np.searchsorted(known, codes[shared])]
        held = np.bincount(doc, minlength=len(docs))
        # The rarest shingles, of which only a quarter may be missing from a similar set.
        rare = sizes - -(-sizes * SIMILARITY // 100) + 1 - (sizes - held)
        order = np.lexsort((hashes, many, doc))
        rank = np.arange(len(doc)) - np.repeat(np.cumsum(held) - held, held)
        keys = order[rank < rare[doc]]
        lists = np.concatenate(([0], np.cumsum(np.bincount(doc[keys], minlength=len(docs))))).astype(np.int32)
        ends, linkable = np.concatenate(([0], np.cumsum(held))), np.diff(lists) > 0
        sets = [pack(hashes[a:b]) if x else b"" for a, b, x in zip(ends[:-1], ends[1:], linkable)]
        return pa.table({"doc_id": docs["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "same": pa.array(same.view(np.int64)),
                         "keys": pa.ListArray.from_arrays(pa.array(lists), pa.array(hashes[keys].view(np.int64))),
                         "shared": pa.array(sets, pa.binary())})

    return points


class _Tree:
    """Documents packed into leaves by size and counts, with the box of each leaf."""

    def __init__(self, sizes: np.ndarray, sets: list[np.ndarray]):
        self.sizes, self.sets = sizes, sets
        doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        group = (joined(sets, np.uint64) % np.uint64(GROUPS)).astype(np.int64)
        self.counts = np.bincount(doc * GROUPS + group, minlength=len(sets) * GROUPS).reshape(-1, GROUPS)
        order = np.lexsort((self.counts[:, 1], self.counts[:, 0], sizes))
        self.leaves = [order[i:i + LEAF_DOCS] for i in range(0, len(order), LEAF_DOCS)]
        self.most = np.array([self.counts[x].max(axis=0) for x in self.leaves])
        self.least_size = np.array([sizes[x].min() for x in self.leaves])

    def linked(self, doc: int, left: np.ndarray) -> np.ndarray:
        """Of the documents left, those similar to this one."""
        size, part = self.sizes[doc], 100 + SIMILARITY
        enough = lambda shared, other: shared * part >= SIMILARITY * (size + other)
        open_leaves = np.flatnonzero(enough(np.minimum(self.most, self.counts[doc]).sum(axis=1), self.least_size))
        if not len(open_leaves):
            return np.zeros(0, dtype=np.int64)
        near = np.concatenate([self.leaves[i] for i in open_leaves])
        near = near[left[near]]
        near = near[enough(np.minimum(self.counts[near], self.counts[doc]).sum(axis=1), self.sizes[near])]
        if not len(near):
            return near
        held = contains(self.sets[doc], np.concatenate([self.sets[i] for i in near]))
        ends = np.cumsum([len(self.sets[i]) for i in near])
        both = np.diff(np.concatenate(([0], np.cumsum(held)))[np.concatenate(([0], ends))])
        return near[enough(both, self.sizes[near])]


def _groups(table: pa.Table) -> pa.Table:
    """Each document of a tree with the smallest document that links lead to within it."""
    docs = table["doc_id"].to_numpy()
    order = np.argsort(docs)
    sets = packed(table, "shared", np.uint64)
    tree = _Tree(table["n_shingles"].to_numpy()[order], [sets[i] for i in order])
    docs, left, group = docs[order], np.ones(len(docs), dtype=bool), np.arange(len(docs))
    for first in range(len(docs)):
        if not left[first]:
            continue
        left[first], reached = False, [first]
        while reached and left.any():
            found = tree.linked(reached.pop(), left)
            left[found], group[found] = False, first
            reached.extend(found.tolist())
    return pa.table({"a": pa.array(docs), "b": pa.array(docs[group])})


def _links(points: DataFrame, *tree: str) -> DataFrame:
    """Edges from each document to the first of its group, within every tree.

    Rows are dealt by tree first; else the trees of a large cluster would stay in the
    task that a join by cluster brought them to.
    """
    return points.repartition(*tree).groupBy(*tree).applyInArrow(_groups, "a long, b long")


def _all_links(points: DataFrame) -> DataFrame:
    """Edges that connect all similar documents of each ``cluster``.

    A large cluster is split over trees, and the groups found there are compared by
    their first documents.  That joins a large group of near copies.  Only where a
    cluster then still has several groups do its parts meet in pairs.
    """
    sizes = points.groupBy("cluster").agg(F.ceil(F.count("*") / TREE_DOCS).alias("parts"))
    points = points.join(sizes, "cluster").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    links = written(_links(points, "cluster", "part"))
    split = points.where("parts > 1")
    if split.isEmpty():
        return links
    firsts = links.where("a = b").select(F.col("a").alias("doc_id"))
    again = F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts")
    links = links.unionByName(_links(split.join(firsts, "doc_id").withColumn("part", F.when(F.col("part") == 0, 0).otherwise(again)), "cluster", "part"))
    links = written(links)
    joined_up = components(links)
    open_clusters = (split.join(joined_up, F.col("doc_id") == F.col("node")).groupBy("cluster")
                     .agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("cluster"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pairs = (split.join(open_clusters, "cluster").withColumn("other", other)
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).where("parts > 1"))
    return links.unionByName(_links(pairs, "cluster", "low", "high"))


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    A shingle is five consecutive words, lower-cased, or a shorter text as a whole.
    Documents are linked when they share at least three quarters of all their distinct
    shingles.  A null or blank text has none and is linked with nothing.  A null id
    stays null and does not link others; other columns are ignored.
    """
    source, bits = chunked(docs)
    counts = source.groupBy("chunk").applyInArrow(_counted(bits), "bucket int, chunk long, codes binary, many binary")
    shared = counts.groupBy("bucket").applyInArrow(_shared, "chunk long, bucket int, codes binary, many binary")
    points = written(source.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(
        _points(bits), "doc_id long, n_shingles long, same long, keys array<long>, shared binary"))
    # However many copies a text has, joins by its set see at most one row a share.
    by_set, share = ["same", "n_shingles"], F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).alias("share")
    shares = points.where("n_shingles > 0").groupBy(*by_set, share).agg(F.min("doc_id").alias("first"))
    classes = shares.groupBy(*by_set).agg(F.min("first").alias("first"))
    rare = points.where("size(keys) > 0").join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    keys = written(rare.select("doc_id", F.explode("keys").alias("key")))
    leaders = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = components(keys.join(leaders, "key").select(F.col("doc_id").alias("a"), "b"))
    near = (rare.join(clusters.withColumnsRenamed({"node": "doc_id", "component": "cluster"}), "doc_id")
            .select("cluster", "doc_id", "n_shingles", "shared"))
    found = components(_all_links(near)).withColumnRenamed("node", "first")
    ids = classes.join(found, "first", "left").select(*by_set, F.coalesce("component", "first").alias("component"))
    ids = shares.drop("first").join(ids, by_set)
    return points.select("doc_id", *by_set, share).join(ids, [*by_set, "share"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The groups of near-duplicate documents in the whole corpus."""
    return link_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
