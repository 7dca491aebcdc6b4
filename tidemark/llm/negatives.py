"""Hard negatives for training on vectors: rows of another label that score close to, but below, a positive.

Rows are indexed by a tree of split points: every row lies below the point nearest to
it, level by level, and each point knows the least and greatest distance from itself to
the rows below each of its siblings.  A search for scores within a window is one for
distances within a ring around the anchor.  By the triangle inequality the ring allows
only certain distances from each point; siblings whose rows have others are left out.
What remains is scored in full, so results are exact.

Inner products become distances by one more coordinate, which brings all rows to the same
length and is zero for anchors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import written

#: Rows that the split points are chosen from, about; all rows are indexed.
SAMPLE_ROWS = 20_000
#: Split points of a node.
POINTS = 8
#: Rows below which a node isn't split further, about.
LEAF_ROWS = 4096
#: Rows of a leaf and anchors that one task scores against each other, at most about.
PART_ROWS, PART_ANCHORS = 32_768, 32_768
#: Greatest component after scaling: sums of 8192 products are then exact.
LARGEST = 1 << 20
_FAR = 1 << 60


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)))


def _vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    """Packed vectors as rows of one array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<i4").reshape(-1, dimensions).astype(np.float64)


@dataclass
class Tree:
    """Nodes with split points and, below each point, another node or (as ``~leaf``) a leaf.

    ``least[n][i, j]`` and ``most[n][i, j]`` are the distances from point i of node n to the
    rows below its point j."""

    length: float
    points: list[np.ndarray] = field(default_factory=list)
    below: list[np.ndarray] = field(default_factory=list)
    leaves: int = 0
    least: np.ndarray | None = None
    most: np.ndarray | None = None

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with a coordinate that gives all the same length."""
        rest = np.sqrt(np.maximum(0.0, self.length ** 2 - (vectors * vectors).sum(axis=1)))
        return np.column_stack((vectors, rest))

    def fit(self, sample: np.ndarray, rows_each: float) -> "Tree":
        """Choose split points, far from each other, among some rows that stand for so many each."""
        draw, sample = np.random.default_rng(7), self.lifted(sample)
        todo: list[tuple[np.ndarray, int, int]] = [(np.arange(len(sample)), -1, 0)]
        while todo:
            own, parent, slot = todo.pop(0)
            split = None
            if len(own) * rows_each > LEAF_ROWS and len(own) > 4 * POINTS:
                some = sample[draw.choice(own, 3 * POINTS, replace=False)]
                apart, chosen = _distances(some, some), [0]
                while len(chosen) < POINTS:
                    chosen.append(int(apart[chosen].min(axis=0).argmax()))
                split = _distances(sample[own], some[chosen]).argmin(axis=1)
            if split is None or (split == split[0]).all():
                number, self.leaves = ~self.leaves, self.leaves + 1
            else:
                number = len(self.points)
                self.points.append(some[chosen])
                self.below.append(np.zeros(POINTS, dtype=np.int64))
                todo += [(own[split == k], number, k) for k in range(POINTS)]
            if parent >= 0:
                self.below[parent][slot] = number
        return self

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaf of each row, and the least and greatest distances seen on the way."""
        rows, at = self.lifted(vectors), np.full(len(vectors), 0 if self.points else -1)
        least = np.full((len(self.points), POINTS, POINTS), np.inf)
        most = np.full(least.shape, -np.inf)
        for node, points in enumerate(self.points):
            own = np.flatnonzero(at == node)
            apart = _distances(rows[own], points)
            nearest = apart.argmin(axis=1)
            for k in np.unique(nearest):
                here = apart[nearest == k]
                least[node, :, k], most[node, :, k] = here.min(axis=0), here.max(axis=0)
            at[own] = self.below[node][nearest]
        return ~at, least, most

    def within(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchors and the leaves that may hold scores within any of their windows."""
        queries = np.column_stack((anchors, np.zeros(len(anchors))))
        reach = (anchors * anchors).sum(axis=1)[:, None] + self.length ** 2
        radius = lambda score: np.sqrt(np.maximum(0.0, reach - 2.0 * score))
        inner, outer, slack = radius(high), np.where(low > high, -np.inf, radius(low)), 1e-6 * (self.length + 1)
        found, todo = [], [(0 if self.points else -1, np.arange(len(anchors)))]
        while todo:
            node, own = todo.pop()
            if node < 0:
                found.append((own, np.full(len(own), ~node)))
                continue
            apart = _distances(queries[own], self.points[node])[:, :, None]
            ring = np.maximum(inner[own][:, None] - apart, apart - outer[own][:, None]), apart + outer[own][:, None]
            fits = ((self.most[node][None, :, :, None] >= ring[0][:, :, None] - slack)
                    & (self.least[node][None, :, :, None] <= ring[1][:, :, None] + slack)).all(axis=1).any(axis=2)
            todo += [(int(self.below[node][k]), own[fits[:, k]]) for k in range(POINTS) if fits[:, k].any()]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 2


def _scaled(scale: int, dimensions: int):
    def scaled(batches):
        for batch in batches:
            lists = batch["vector"]
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            values = np.floor(lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * scale)
            rows = np.zeros((len(batch), dimensions))
            rows[np.arange(dimensions) < sizes[:, None]] = values
            whole = (np.abs(rows) <= LARGEST).all(axis=1)
            kept = batch.filter(pa.array(whole))
            rows = rows[whole]
            packed = [r.tobytes() for r in rows.astype("<i4")]
            yield pa.RecordBatch.from_arrays([kept["id"], kept["label"], kept["anchor"], pa.array(packed, pa.binary()), pa.array((rows * rows).sum(axis=1))],
                                             ["id", "label", "anchor", "vector", "norm"])

    return scaled


def _index(rows: DataFrame, dimensions: int) -> tuple[DataFrame, Tree]:
    """All rows with their leaf, and the tree."""
    count, norm = rows.agg(F.count("*"), F.max("norm")).first()
    each = max(1, -(-count // SAMPLE_ROWS))
    sample = rows.where(F.pmod(F.xxhash64("row"), F.lit(each)) == 0).select("vector").limit(2 * SAMPLE_ROWS).toArrow()["vector"]
    tree = Tree(float(np.sqrt(norm or 0))).fit(_vectors(sample, dimensions), count / max(1, len(sample)))

    def placed(batches):
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.place(_vectors(batch["vector"], dimensions))[0], pa.int32()))

    def ranges(batches):
        for batch in batches:
            _, least, most = tree.place(_vectors(batch["vector"], dimensions))
            seen = np.flatnonzero(np.isfinite(least))
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(least.ravel()[seen]), pa.array(most.ravel()[seen])], ["cell", "least", "most"])

    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    indexed = written(rows.mapInArrow(placed, f"{names}, leaf int"))
    seen = (indexed.select("vector").mapInArrow(ranges, "cell long, least double, most double")
            .groupBy("cell").agg(F.min("least").alias("least"), F.max("most").alias("most")).toArrow())
    tree.least = np.full((len(tree.points), POINTS, POINTS), np.inf)
    tree.most = np.full(tree.least.shape, -np.inf)
    for name, held in (("least", tree.least), ("most", tree.most)):
        held.ravel()[seen["cell"].to_numpy()] = seen[name].to_numpy()
    parts = F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")
    return indexed.join(F.broadcast(indexed.groupBy("leaf").agg(parts)), "leaf"), tree


def _scored(dimensions: int, wanted: int, same: bool):
    def scored(rows: pa.Table, visits: pa.Table) -> pa.Table:
        """The best rows of a leaf for each window of each anchor that visits it."""
        out: dict[str, list] = {"anchor": [], "window": [], "id": [], "row": [], "score": []}
        if len(rows) and len(visits):
            rows = rows.sort_by([("id", "ascending"), ("row", "ascending")])
            ids, numbers, labels = (rows[c].to_numpy() for c in ("id", "row", "label"))
            others, own = _vectors(rows["vector"], dimensions), _vectors(visits["vector"], dimensions)
            anchors, kinds = visits["row"].to_numpy(), visits["label"].to_numpy()
            low, high = (np.array(visits[c].to_pylist()) for c in ("low", "high"))
            step = max(1, (1 << 21) // len(rows))
            for k in range(0, len(visits), step):
                for i, scores in enumerate(own[k:k + step] @ others.T, k):
                    fits = np.flatnonzero(((labels == kinds[i]) == same) & (scores >= low[i].min()) & (scores <= high[i].max()) & (numbers != anchors[i]))
                    held = scores[fits]
                    for window in range(low.shape[1]):
                        inside = np.flatnonzero((held >= low[i, window]) & (held <= high[i, window]))
                        if len(inside) > wanted:
                            inside = inside[held[inside] >= -np.partition(-held[inside], wanted - 1)[wanted - 1]]
                        best = inside[np.argsort(-held[inside], kind="stable")[:wanted]]
                        for name, values in (("anchor", np.full(len(best), anchors[i])), ("window", np.full(len(best), window)),
                                             ("id", ids[fits[best]]), ("row", numbers[fits[best]]), ("score", held[best])):
                            out[name].append(values)
        return pa.table({name: np.concatenate([np.zeros(0, dtype=np.int64), *(v.astype(np.int64) for v in values)]) for name, values in out.items()})

    return scored


def _best(found: DataFrame, wanted: int) -> DataFrame:
    """The first so many rows of each anchor and window, by score and then id, with their ``rank``."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def _search(rows: DataFrame, tree: Tree, anchors: DataFrame, dimensions: int, wanted: int, same: bool) -> DataFrame:
    """Of each anchor, the best rows with its label (or any other) whose scores lie within its windows.

    ``anchors`` have arrays ``low`` and ``high`` of scores.  Each first visits its own leaf.  The scores
    found there narrow the windows, and with them the leaves to visit after that."""
    anchors = written(anchors)
    shards = max(1, -(-anchors.count() // PART_ANCHORS))
    shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    dealt = rows.select("id", "row", "label", "vector", "leaf", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int").alias("part"), shard.alias("shard"))
    parts = rows.select("leaf", "parts").distinct()

    def visited(visits: DataFrame) -> DataFrame:
        visits = visits.join(F.broadcast(parts), "leaf").select(
            "row", "label", "vector", "low", "high", "leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"))
        group = ["leaf", "part", "shard"]
        return dealt.groupBy(*group).cogroup(visits.groupBy(*group)).applyInArrow(
            _scored(dimensions, wanted, same), "anchor long, window long, id long, row long, score long")

    near = written(_best(visited(anchors), wanted))
    bounds = (near.where(F.col("rank") == wanted).groupBy("anchor")
              .agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("bounds")).withColumnRenamed("anchor", "row"))
    narrowed = F.transform("low", lambda low, i: F.greatest(low, F.coalesce(F.col("bounds")[i.cast("long")], low)))

    def further(batches):
        for batch in batches:
            low, high = (np.array(batch[c].to_pylist(), dtype=np.float64).reshape(len(batch), -1) for c in ("low", "high"))
            at, leaf = tree.within(_vectors(batch["vector"], dimensions), low, high)
            new = leaf != batch["leaf"].to_numpy()[at]
            taken = batch.take(pa.array(at[new]))
            yield taken.set_column(batch.schema.get_field_index("leaf"), "leaf", pa.array(leaf[new], pa.int32()))

    rest = (anchors.join(bounds, "row", "left").select("row", "label", "vector", narrowed.alias("low"), "high", "leaf")
            .mapInArrow(further, "row long, label long, vector binary, low array<long>, high array<long>, leaf int"))
    return _best(near.drop("rank").unionByName(visited(rest)), wanted)


def _share(score: Column, percent: int, up: bool) -> Column:
    """So many percent of a whole score, rounded down or up, in whole numbers."""
    part = score * (-percent if up else percent)
    down = ((part - F.pmod(part, F.lit(100))) / 100).cast("long")
    return -down if up else down


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                        scale: int = 256) -> DataFrame:
    """Per anchor and positive, the best rows of another label within a window below the positive's score.

    ``vectors`` have ``vec_id``, ``embedding`` and ``label``; the condition ``anchors`` tells the anchors.
    Components are multiplied by ``scale`` and rounded down; a score is the inner product with the anchor.
    Higher scores come first, then smaller ids.  Positives are the first other rows of the anchor's label;
    negatives score from ``least`` to ``most`` percent of the positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows with a null id, label, vector or component, with one that is not finite or,
    scaled, beyond 2**20 take no part.  Shorter vectors end in zeros.  Repeated rows are rows of their
    own; other columns are ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                          F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    dimensions = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    rows = written(rows.mapInArrow(_scaled(scale, dimensions), "id long, label long, anchor boolean, vector binary, norm double")
                   .withColumn("row", F.monotonically_increasing_id()))
    rows, tree = _index(rows, dimensions)
    asked = rows.where("anchor").select("row", "label", "vector", "leaf")
    all_scores = asked.withColumn("low", F.array(F.lit(-_FAR))).withColumn("high", F.array(F.lit(_FAR)))
    near = written(_search(rows, tree, all_scores, dimensions, positives, True))
    windows = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("held"))
    # Anchors with few positives get windows that nothing fits.
    score = [F.get("held", F.lit(k))["score"] for k in range(positives)]
    bounds = [F.array(*(F.coalesce(_share(s, p, up), F.lit(none)) for s in score)) for p, up, none in ((least, True, _FAR), (most, False, -_FAR))]
    asked = asked.join(windows.withColumnRenamed("anchor", "row"), "row").select("row", "label", "vector", "leaf", bounds[0].alias("low"), bounds[1].alias("high"))
    hard = _search(rows, tree, asked, dimensions, negatives, False)
    hard = hard.select("anchor", (F.col("window") + 1).cast("int").alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = rows.where("anchor").select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return (near.join(hard, ["anchor", "place"]).join(names, "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
