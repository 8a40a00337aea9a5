"""Regression trees grown until no split helps, alone or as a forest, for tables of any size.

Such a tree has nearly as many leaves as there are rows, so neither the driver nor one
task holds it whole. Nodes with many rows are split by histograms that Spark adds up.
Once a node is down to the rows of one partition, they meet in one task, which grows
everything below it with exact splits. These subtrees are kept as a table. Rows to be
scored are sent to the subtree that they reach.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import features as frames
from quarry.session import work_path

MAX_DEPTH = 30
#: A split must take away at least this share of a node's squared error; less is rounding.
LEAST_GAIN = 1e-12
#: Chances that a bootstrap sample holds a row at most 0, 1, 2... times.
_TIMES = np.cumsum([np.exp(-1) / np.prod(np.arange(1, k + 1)) for k in range(12)])
_SUBTREE = "part int, depth int, feature array<int>, number array<double>, left array<int>"


@dataclass
class Nodes:
    """Nodes side by side: ``feature`` (-1 in a leaf), ``number`` (where to split, or a leaf's prediction) and
    ``left``, the lower child; the upper one follows it."""

    feature: np.ndarray
    number: np.ndarray
    left: np.ndarray

    def reached(self, x: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The leaf that each row of ``x`` reaches from its node ``start``."""
        node = start.copy()
        going = np.flatnonzero(self.feature[node] >= 0)
        while len(going):
            at = node[going]
            at = self.left[at] + (x[going, self.feature[at]] > self.number[at])
            node[going] = at
            going = going[self.feature[at] >= 0]
        return node


def times_drawn(row: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often the bootstrap sample of ``tree`` holds each row; depends on the row's own hash only."""
    h = row.view(np.uint64) ^ np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ h >> np.uint64(shift)) * np.uint64(factor)
    return np.searchsorted(_TIMES, (h ^ h >> np.uint64(31)) / 2.0**64).astype(float)


def grow(x: np.ndarray, y: np.ndarray, w: np.ndarray, part: np.ndarray, depth: np.ndarray,
         deepest: int = MAX_DEPTH) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """Trees with exact splits, one for each ``part`` (from 0, none without rows), level by level and all at once.

    ``depth`` is the depth at which each part starts. Returns the nodes, their part and their depth."""
    order = [np.lexsort((x[:, f], part)) for f in range(x.shape[1])]
    size, owner, made, level = np.bincount(part), np.arange(len(depth)), 0, []
    while len(size):
        start, seg = np.cumsum(size) - size, np.repeat(np.arange(len(size)), size)
        rows = order[0]
        here, weight = y[rows], w[rows]
        total = np.add.reduceat(weight, start)
        mean = np.add.reduceat(weight * here, start) / total
        error = np.add.reduceat(weight * (here - mean[seg]) ** 2, start)
        mixed = np.maximum.reduceat(here, start) > np.minimum.reduceat(here, start)
        rest = np.empty(len(y))
        rest[rows] = weight * (here - mean[seg])
        gain, feature, cut = np.zeros(len(size)), np.full(len(size), -1), mean.copy()
        for f, rows in enumerate(order):
            value, below, off = x[rows, f], np.cumsum(w[rows]), np.cumsum(rest[rows])
            at = np.flatnonzero((value[1:] > value[:-1]) & (seg[1:] == seg[:-1]))
            if not len(at):
                continue
            node = seg[at]
            below = below[at] - np.append(0, below)[start][node]
            off = off[at] - np.append(0, off)[start][node]
            won = off ** 2 * total[node] / (below * (total[node] - below))
            first = np.flatnonzero(np.diff(node, prepend=-1))
            most = np.maximum.reduceat(won, first)
            hit = np.flatnonzero(won == np.repeat(most, np.diff(first, append=len(at))))
            hit = hit[np.diff(node[hit], prepend=-1) > 0]
            hit = hit[won[hit] > gain[node[hit]]]
            node, at = node[hit], at[hit]
            middle = value[at] + (value[at + 1] - value[at]) / 2
            gain[node], feature[node] = won[hit], f
            cut[node] = np.where(middle < value[at + 1], middle, value[at])
        split = mixed & (gain > LEAST_GAIN * error) & (depth < deepest)
        feature, cut = np.where(split, feature, -1), np.where(split, cut, mean)
        rank = np.cumsum(split) - split
        level.append((feature, cut, np.where(split, made + len(size) + 2 * rank, -1), owner, depth))
        made += len(size)
        stays = split[seg]
        seg = seg[stays]
        for f, rows in enumerate(order):
            rows = rows[stays]
            up = x[rows, feature[seg]] > cut[seg]
            child = np.bincount(2 * rank[seg] + up, minlength=2 * split.sum())
            lower, upper = np.cumsum(child[::2]), np.cumsum(child[1::2]) - child[1::2]
            before = np.cumsum(up) - up
            place = np.where(up, before + lower[rank[seg]], np.arange(len(rows)) - before + upper[rank[seg]])
            order[f] = np.empty_like(rows)
            order[f][place] = rows
        size = child
        owner, depth = np.repeat(owner[split], 2), np.repeat(depth[split] + 1, 2)
    feature, cut, left, owner, depth = (np.concatenate(column) for column in zip(*level))
    return Nodes(feature, cut, left), owner, depth


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("x")
    return column.flatten().to_numpy().reshape(len(column), -1)


def _rows(df: DataFrame, features: list[str], *more) -> DataFrame:
    return frames.assemble(df, features, "_x").select(vector_to_array("_x").alias("x"), *more)


@dataclass
class DeepTrees:
    """The mean of ``trees`` trees. ``top`` has their roots first; its leaves are parts, each with a row in ``subtrees``."""

    features: list[str]
    trees: int
    n_rows: int
    top: Nodes
    subtrees: DataFrame = field(repr=False)

    def size(self) -> tuple[int, int]:
        """Depth of the deepest tree and number of all leaves."""
        leaves = F.size(F.filter("feature", lambda f: f < 0))
        found = self.subtrees.agg(F.max("depth"), F.sum(leaves)).first()
        return int(found[0]), int(found[1])

    def transform(self, df: DataFrame, prediction: str = "prediction") -> DataFrame:
        """The rows of ``df``, which are stored once, with the mean prediction of the trees."""
        spark, path, top, trees = df.sparkSession, work_path(df.sparkSession, "scored"), self.top, self.trees
        df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
        rows = spark.read.parquet(path)
        n = rows.count()
        # A table larger than the training rows meets several copies of each subtree.
        copies = (n - 1) // self.n_rows + 1 if n else 1

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _matrix(batch)
                for t in range(trees):
                    part = top.reached(x, np.full(len(x), t))
                    yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), batch.column("row"), batch.column("x")],
                                                     ["part", "row", "x"])

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            below = None
            for batch in batches:
                # Each subtree comes right before the rows that reach it.
                heads = np.flatnonzero(batch.column("row").is_null().to_numpy(zero_copy_only=False))
                for a, b in zip(np.append(-1, heads), np.append(heads, len(batch))):
                    if a >= 0:
                        below = Nodes(*(batch.column(c)[int(a)].values.to_numpy() for c in ("feature", "number", "left")))
                    some = batch.slice(a + 1, b - a - 1)
                    if len(some):
                        leaf = below.reached(_matrix(some), np.zeros(len(some), int))
                        yield pa.RecordBatch.from_arrays([some.column("row"), pa.array(below.number[leaf])], ["row", "p"])

        visits = (_rows(rows, self.features, F.col("_row").alias("row")).mapInArrow(visit, "part int, row long, x array<double>")
                  .withColumn("copy", F.pmod(F.xxhash64("row"), F.lit(copies))))
        models = self.subtrees.drop("depth").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
        scores = (visits.unionByName(models, allowMissingColumns=True)
                  .repartition(max(frames.LEAST_PARTITIONS, n * trees // (4 * frames.PARTITION_ROWS) + 1), "part", "copy")
                  .sortWithinPartitions("part", "copy", F.col("row").asc_nulls_first())
                  .mapInArrow(score, "row long, p double").groupBy("row").agg(F.avg("p").alias(prediction)))
        return rows.join(scores, rows["_row"] == scores["row"]).drop("_row", "row")

    def save(self, spark: SparkSession, path: str) -> None:
        self.subtrees.write.mode("overwrite").parquet(f"{path}/subtrees")
        top = [c.tolist() for c in (self.top.feature, self.top.number, self.top.left)]
        meta = json.dumps({"features": self.features, "trees": self.trees, "n_rows": self.n_rows, "top": top})
        spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "DeepTrees":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        top = Nodes(*(np.array(c, t) for c, t in zip(meta["top"], (int, float, int))))
        return DeepTrees(meta["features"], meta["trees"], meta["n_rows"], top, spark.read.parquet(f"{path}/subtrees"))


def _split_large(rows: DataFrame, n: int, n_features: int, trees: int, bootstrap: bool, bins: int, seed: int,
                 deepest: int) -> tuple[Nodes, np.ndarray, list[int]]:
    """The nodes that hold more than one partition's rows, down to those that don't, and the depth of each.

    Last come the leaves that are as deep as allowed; their ``number`` is the prediction."""
    feature, number, left, depth, done = [-1] * trees, [0.0] * trees, [-1] * trees, [0] * trees, []
    top = lambda: Nodes(np.array(feature), np.array(number), np.array(left))
    large = list(range(trees)) if n > frames.PARTITION_ROWS else []
    if large:
        found = rows.select(*[F.percentile_approx(F.get("x", F.lit(f)), [k / bins for k in range(1, bins)], 10 * bins)
                              for f in range(n_features)]).first()
        cuts = [np.unique(c) for c in found]
    while large:
        nodes, slot = top(), np.full(len(feature), -1)
        slot[large] = np.arange(len(large))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells = len(large) * n_features * bins
            sums = np.zeros((3, cells))
            for batch in batches:
                x, y, row = _matrix(batch), batch.column("y").to_numpy(), batch.column("row").to_numpy()
                place = np.column_stack([np.searchsorted(c, x[:, f]) + f * bins for f, c in enumerate(cuts)])
                for t in range(trees):
                    w = times_drawn(row, t, seed) if bootstrap else np.ones(len(y))
                    at = slot[nodes.reached(x, np.full(len(x), t))]
                    held = np.flatnonzero((at >= 0) & (w > 0))
                    if not len(held):
                        continue
                    # A tree's nodes lie side by side, so only their cells are touched.
                    low = at[held].min() * n_features * bins
                    cell = (at[held, None] * n_features * bins + place[held] - low).ravel()
                    for k, v in enumerate((w, w * y, w * y * y)):
                        more = np.bincount(cell, np.repeat(v[held], n_features))
                        sums[k, low:low + len(more)] += more
            some = np.flatnonzero(sums[0])
            yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(s[some]) for s in sums)], ["cell", "w", "s", "q"])

        got = (rows.mapInArrow(count, "cell long, w double, s double, q double").groupBy("cell")
               .agg(*[F.sum(c).alias(c) for c in "wsq"]).toArrow())
        sums = np.zeros((3, len(large) * n_features * bins))
        sums[:, got["cell"].to_numpy()] = [got[c].to_numpy() for c in "wsq"]
        w, s, q = sums.reshape(3, len(large), n_features, bins)
        queue = []
        for k, node in enumerate(large):
            total, sum_, error = w[k, 0].sum(), s[k, 0].sum(), q[k, 0].sum()
            error -= sum_ ** 2 / total
            below = np.cumsum(w[k], axis=1)
            off = np.cumsum(s[k], axis=1) - sum_ / total * below
            inside = (below > 0) & (below < total)
            gain = np.where(inside, off ** 2 * total / np.where(inside, below * (total - below), 1), 0)
            f, b = np.unravel_index(np.argmax(gain), gain.shape)
            if gain[f, b] <= LEAST_GAIN * max(error, 0):
                continue
            feature[node], number[node], left[node] = int(f), float(cuts[f][b]), len(feature)
            lower = s[k, f, :b + 1].sum()
            for held, label in ((below[f, b], lower), (total - below[f, b], sum_ - lower)):
                if depth[node] + 1 == deepest:
                    done.append(len(feature))
                elif held > frames.PARTITION_ROWS:
                    queue.append(len(feature))
                feature.append(-1)
                number.append(float(label / held))
                left.append(-1)
                depth.append(depth[node] + 1)
        large = queue
    return top(), np.array(depth), done


def fit_deep_trees(train: DataFrame, features: list[str], label: str, trees: int = 1, bootstrap: bool = False,
                   bins: int = 1024, seed: int = 7, deepest: int = MAX_DEPTH) -> DeepTrees:
    """Squared-error trees; a node splits while it has 2 rows and a split lowers the error, down to depth ``deepest``.

    With ``bootstrap``, each tree sees its own bootstrap sample of the rows. ``bins`` is the number
    of places where a node with more rows than a partition may be split; smaller nodes are split anywhere."""
    spark, y = train.sparkSession, F.col(label).cast("double")
    path = work_path(spark, "deep_trees")
    known = F.when(y.isNull() | F.isnan(y), F.raise_error(F.lit(f"{label} must not be null or NaN")).cast("double")).otherwise(y)
    _rows(train, features, known.alias("y"), F.xxhash64(*train.columns).alias("row")).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    n = rows.count()
    if not n:
        raise ValueError("a tree needs rows to learn from")
    parts = max(frames.LEAST_PARTITIONS, n // frames.PARTITION_ROWS + 1)
    rows = rows.repartition(parts, "row").persist()
    top, start, done = _split_large(rows, n, len(features), trees, bootstrap, bins, seed, deepest)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, row = _matrix(batch), batch.column("row").to_numpy()
            for t in range(trees):
                w = times_drawn(row, t, seed) if bootstrap else np.ones(len(x))
                part = top.reached(x, np.full(len(x), t)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(w), batch.column("y"), batch.column("x")],
                                                 ["part", "w", "y", "x"]).filter(pa.array((w > 0) & ~np.isin(part, done)))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        y, w, part = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("y", "w", "part"))
        # The same rows give the same tree in whatever order they arrive.
        x = np.concatenate([_matrix(b) for b in held])
        order = np.lexsort((y, *x.T))
        names, part = np.unique(part[order], return_inverse=True)
        nodes, owner, depth = grow(x[order], y[order], w[order], part, start[names], deepest)
        order = np.argsort(owner, kind="stable")
        first = np.searchsorted(owner[order], np.arange(len(names) + 1))
        number = np.empty(len(order), int)
        number[order] = np.arange(len(order)) - first[owner[order]]
        left = np.where(nodes.left >= 0, number[nodes.left], -1)
        lists = [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(v[order]))
                 for v in (nodes.feature.astype(np.int32), nodes.number, left.astype(np.int32))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names), pa.array(np.maximum.reduceat(depth[order], first[:-1]).astype(np.int32)), *lists],
            ["part", "depth", "feature", "number", "left"])

    (rows.mapInArrow(deal, "part int, w double, y double, x array<double>")
     .repartition(max(frames.LEAST_PARTITIONS, n * trees // frames.PARTITION_ROWS + 1), "part")
     .mapInArrow(finish, _SUBTREE).write.parquet(f"{path}/subtrees"))
    rows.unpersist()
    if done:
        leaves = [(k, deepest, [-1], [float(top.number[k])], [-1]) for k in done]
        spark.createDataFrame(leaves, _SUBTREE).write.mode("append").parquet(f"{path}/subtrees")
    return DeepTrees(features, trees, n, top, spark.read.parquet(f"{path}/subtrees"))
