"""Hard negatives: for an anchor and each of its best positives, similar rows of other labels.

Vectors are quantised to whole numbers, so that scores (inner products) are exact and ties are real. A negative's
score must lie in a window that the positive's score sets: similar enough to be hard, not so similar that
it may be a positive without its label.

All rows are indexed by a tree as in Geometric Near-neighbour Access Trees. A node has several split points,
each row belongs to the nearest one, and each split point stores the range of its distances to the rows under
each of its siblings. One more component makes all vectors equally long; with it, a window of scores is
an annulus around the anchor. A subtree is left out if the annulus and a stored range can't
meet. Leaves are searched exactly, so the result doesn't depend on the tree.

The tree is fitted on a bounded sample (``SAMPLE`` rows); every row is placed in it. The sample also gives each
anchor a first bound on what is worth finding. Rows of one leaf are dealt into packs of about ``PACK`` rows by
a hash of their id, so equal vectors in any number don't meet in one task; anchors are dealt likewise.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from urbanstat.operators.joins import materialize

# A component x becomes floor(STEPS * x).
STEPS = 256
# Rows that the tree is fitted on, and split points of a node.
SAMPLE = 4096
BRANCHES = 8
# Rows that are searched at a time, and anchors that meet them in one task.
PACK = 8192
ANCHORS = 16384
# Scores that one step of a search holds.
CELLS = 1 << 22

_NO_LIMIT = 1 << 62


@dataclass
class Node:
    """A leaf has no split points; ``low`` and ``high`` hold distances of split point i to the rows under child j."""

    name: int
    points: np.ndarray | None = None
    children: list["Node"] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


class Tree:
    """Split points over vectors that one more component makes equally long."""

    def __init__(self, sample: np.ndarray, n_rows: int, square: int):
        self.square = square  # squared length of the longest vector
        self.nodes: list[Node] = []
        if n_rows:
            self._grow(self.lifted(sample), n_rows / max(len(sample), 1))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.square - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distances of lifted vectors."""
        return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T), 0))

    def _grow(self, sample: np.ndarray, weight: float) -> Node:
        node = Node(len(self.nodes))
        self.nodes.append(node)
        if len(sample) < 2 * BRANCHES or len(sample) * weight <= PACK:
            return node
        chosen, near = [0], self.apart(sample, sample[:1])[:, 0]
        while len(chosen) < BRANCHES and near.max() > 1:  # the point that is furthest from all before
            chosen.append(int(near.argmax()))
            near = np.minimum(near, self.apart(sample, sample[chosen[-1:]])[:, 0])
        if len(chosen) > 1:
            node.points = sample[chosen]
            nearest = self.apart(sample, node.points).argmin(axis=1)
            node.children = [self._grow(sample[nearest == i], weight) for i in range(len(chosen))]
            node.low = np.full((len(chosen), len(chosen)), np.inf)
            node.high = np.full((len(chosen), len(chosen)), -np.inf)
        return node

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, dict[tuple[int, int, int], tuple[float, float]]]:
        """Each vector's leaf; for each node, split point and child, the range of distances to these vectors."""
        leaves, ranges = np.zeros(len(vectors), np.int32), {}
        lifted = self.lifted(vectors)

        def descend(node: Node, rows: np.ndarray) -> None:
            if node.points is None:
                leaves[rows] = node.name
                return
            distances = self.apart(lifted[rows], node.points)
            nearest = distances.argmin(axis=1)
            for j, child in enumerate(node.children):
                under = nearest == j
                if under.any():
                    for i, (a, b) in enumerate(zip(distances[under].min(axis=0), distances[under].max(axis=0))):
                        ranges[node.name, i, j] = float(a), float(b)
                    descend(child, rows[under])

        if len(vectors):
            descend(self.nodes[0], np.arange(len(vectors)))
        return leaves, ranges

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> dict[int, np.ndarray]:
        """For each leaf, which windows of scores (one for each row of ``anchors``) can have rows there."""
        lengths = (anchors**2).sum(axis=1)
        slack = 1e-6 * (1 + self.square) ** 0.5
        near = np.sqrt(np.maximum(lengths + self.square - 2.0 * np.minimum(high, self.square), 0)) - slack
        far = np.sqrt(np.maximum(lengths + self.square - 2.0 * np.maximum(low, -self.square), 0)) + slack
        points = np.column_stack([anchors, np.zeros(len(anchors))])
        out = {}

        def descend(node: Node, alive: np.ndarray) -> None:
            if not alive.any():
                return
            if node.points is None:
                out[node.name] = alive
                return
            d = self.apart(points, node.points)
            least = np.maximum(d - far[:, None], near[:, None] - d)
            most = d + far[:, None]
            for j, child in enumerate(node.children):
                meets = ((node.high[:, j] >= least) & (node.low[:, j] <= most)).all(axis=1)
                descend(child, alive & meets)

        if self.nodes:
            descend(self.nodes[0], low <= high)
        return out


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<i4").reshape(-1, size).astype(np.float64)


def _quantised(rows: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """``id, label, components`` of the rows that take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    used = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    return used.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), steps.alias("components"))


def _with_int(df: DataFrame, name: str) -> StructType:
    return StructType([*df.schema.fields, StructField(name, IntegerType())])


def _packed(size: int, rows: DataFrame) -> DataFrame:
    """``id, label, vector`` with little-endian integers; components that a vector lacks are zeros."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [np.pad(v, (0, size - len(v))).astype("<i4").tobytes() for v in batch["components"]]
            yield batch[["id", "label"]].assign(vector=vectors)

    return rows.mapInPandas(run, f"id long, label {rows.schema['label'].dataType.simpleString()}, vector binary")


class Index:
    """The tree, the sample, and all rows by pack."""

    def __init__(self, rows: DataFrame, key: str, label: str, vector: str):
        spark = rows.sparkSession
        quantised = _quantised(rows, key, label, vector)
        length = F.aggregate("components", F.lit(0).cast("long"), lambda s, x: s + x.cast("long") * x)
        n, size, square = quantised.agg(F.count("*"), F.max(F.size("components")), F.max(length)).first()
        self.size, square = max(size or 0, 1), square or 0
        if square >= 1 << 45:
            raise ValueError(f"vectors are too long for exact scores: squared length {square} in steps of 1/{STEPS}")
        packed = _packed(self.size, quantised)
        # A hash picks about SAMPLE rows; the limit only holds where hashes crowd.
        picked = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(SAMPLE / max(n, 1), 1) * (1 << 30))
        sample = packed.where(picked).limit(2 * SAMPLE).toPandas().drop_duplicates("id")
        self.sample_ids, self.sample_labels = sample["id"].to_numpy(), sample["label"].to_numpy()
        self.sample = _matrix(sample["vector"], self.size)
        self.tree = Tree(self.sample, n, square)
        tree, width = self.tree, self.size

        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(leaf=tree.place(_matrix(batch["vector"], width))[0])

        def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = tree.place(_matrix(batch["vector"], width))[1]
                yield pd.DataFrame([(*at, *r) for at, r in found.items()], columns=["node", "i", "j", "low", "high"])

        placed = materialize(packed.mapInPandas(place, _with_int(packed, "leaf")), "placed-vectors")
        bounds = placed.select("vector").mapInPandas(ranges, "node int, i int, j int, low double, high double")
        for r in bounds.groupBy("node", "i", "j").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
            node = tree.nodes[r["node"]]
            node.low[r["i"], r["j"]], node.high[r["i"], r["j"]] = r["low"], r["high"]
        # The packs of each leaf have consecutive numbers.
        self.packs, first = {}, 0
        for leaf, count in sorted(tuple(r) for r in placed.groupBy("leaf").count().collect()):
            self.packs[leaf] = range(first, first := first + -(-count // PACK))
        leaves = spark.createDataFrame([(k, p.start, len(p)) for k, p in self.packs.items()], "leaf int, start int, packs int")
        dealt = placed.join(F.broadcast(leaves), "leaf")  # a row for each leaf, of which the sample bounds the number
        pack = F.col("start") + F.pmod(F.xxhash64("id"), "packs").cast("int")
        self.rows = dealt.select("id", "label", "vector", pack.alias("pack"))


def _search(index: Index, anchors: DataFrame, n_anchors: int, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows in each window of each anchor: ``anchor_id, positive_id, positive_score, id, score``.

    ``anchors`` holds ``id, label, vector`` and ``windows``, an array of ``positive_id, positive_score, low, high``.
    """
    tree, packs, width = index.tree, index.packs, index.size
    sample, sample_ids, sample_labels = index.sample, index.sample_ids, index.sample_labels

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _matrix(batch["vector"], width)
            wanted = (batch["label"].to_numpy()[:, None] == sample_labels) == same_label
            wanted &= batch["id"].to_numpy()[:, None] != sample_ids
            scores = np.where(wanted, vectors @ sample.T, -np.inf)
            owner, low, high = [], [], []
            for i, windows in enumerate(batch["windows"]):
                for w in windows:
                    # What the sample has in the window is worth finding, so anything worse isn't.
                    inside = scores[i][(scores[i] >= w["low"]) & (scores[i] <= w["high"])]
                    if len(inside) >= k:
                        w["low"] = max(w["low"], int(np.partition(inside, -k)[-k]))
                    owner.append(i)
                    low.append(w["low"])
                    high.append(w["high"])
            owner = np.array(owner, np.int64)
            found = tree.reached(vectors[owner], np.array(low, np.float64), np.array(high, np.float64))
            for leaf, alive in found.items():
                some = batch.iloc[np.unique(owner[alive])]
                for pack in packs.get(leaf, ()):
                    yield some.assign(pack=pack)

    def best(rows: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id").drop_duplicates("id")
        ids, labels, out = rows["id"].to_numpy(), rows["label"].to_numpy(), []
        if len(rows) and len(visitors):
            vectors = _matrix(rows["vector"], width).T
            step = max(CELLS // len(rows), 1)
            for at in range(0, len(visitors), step):
                some = visitors.iloc[at : at + step]
                scores = _matrix(some["vector"], width) @ vectors
                for own, label, windows, score in zip(some["id"], some["label"], some["windows"], scores):
                    least, most = min(w["low"] for w in windows), max(w["high"] for w in windows)
                    inside = np.flatnonzero((score >= least) & (score <= most) & ((labels == label) == same_label) & (ids != own))
                    inside = inside[np.argsort(-score[inside], kind="stable")]
                    values = score[inside]
                    for w in windows:
                        start = np.searchsorted(-values, -w["high"])
                        end = min(np.searchsorted(-values, -w["low"], "right"), start + k)
                        found = inside[start:end]
                        out += [(own, w["positive_id"], w["positive_score"], int(ids[r]), int(score[r])) for r in found]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "id", "score"])

    # Anchors are dealt into parts, so that a task's share of them is bounded too.
    parts = -(-n_anchors // ANCHORS)
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).cast("int").alias("part")
    met = anchors.mapInPandas(visits, _with_int(anchors, "pack")).select("*", part).groupBy("pack", "part")
    rows = index.rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy("pack", "part")
    found = rows.cogroup(met).applyInPandas(best, "anchor_id long, positive_id long, positive_score long, id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` is a condition on the rows. Each anchor's positives are the ``n_positives`` other rows of its label with the
    greatest scores; negatives are rows of other labels whose score is between ``window`` percent of the
    positive's. Of equal scores the smaller id comes first.

    Rows without an id, a label or a vector, or with a component that is null or not finite, take no part. Missing
    components of shorter vectors are zeros, and vectors longer than about 20,000 fail. Ids must be unique; a row that is repeated as it is counts once.
    A positive without any negative in its window has no row.
    """
    index = Index(rows, key, label, vector)
    own = _packed(index.size, _quantised(rows.where(anchors), key, label, vector))
    own = own.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
    own = materialize(own, "anchors")
    n_anchors = own.count()
    if not n_anchors:
        return own.select(*[F.lit(0).cast(t).alias(c) for c, t in _RESULT]).where("false")
    nothing = F.lit(None).cast("long")

    def windows(positive, score, low, high):
        return F.struct(positive.alias("positive_id"), score.alias("positive_score"), low.alias("low"), high.alias("high"))

    any_score = windows(nothing, nothing, F.lit(-_NO_LIMIT), F.lit(_NO_LIMIT))
    positives = _search(index, own.withColumn("windows", F.array(any_score)), n_anchors, True, n_positives)
    low, high = F.ceil(F.col("score") * window[0] / 100), F.floor(F.col("score") * window[1] / 100)
    each = F.collect_list(windows(F.col("id"), F.col("score"), low, high))  # at most n_positives
    found = positives.groupBy(F.col("anchor_id").alias("id")).agg(each.alias("windows"))
    negatives = _search(index, own.join(found, "id"), n_anchors, False, n_negatives)
    return negatives.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


_RESULT = [("anchor_id", "long"), ("positive_id", "long"), ("rank", "int"), ("negative_id", "long"), ("positive_score", "long"), ("negative_score", "long")]
