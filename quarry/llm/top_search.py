"""Exact nearest vectors by inner product, found with a three-phase uniform threshold.

The components of a vector are dealt to a few slices, and each slice ranks the
vectors by its own part of the score. First, the heads of these local lists are
gathered and give each query a safe cutoff: its k-th best score so far. Next, the
cutoff goes back to the lists, and each gives all entries that reach an equal
share of it; a vector that reaches none of the shares can't reach their sum.
Last, the entries left are scored in full.

Queries and vectors meet in blocks of bounded size, so that no task holds either
side whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.texts import staged
from quarry.sources.tables import read_table

SLICES = 4
#: Vectors, and queries, of one block on average.
BLOCK = 8192
#: Queries of a block that are scored at once.
_TOGETHER = 256


def quantised(vector: Column, steps: int = 256) -> Column:
    """Whole numbers ``floor(steps * x)`` for the components ``x``; null if any of them is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(steps * x.cast("double"))))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < pc.list_value_length(vectors).to_numpy(zero_copy_only=False)[:, None]] = vectors.flatten()
    return out


def _parts(queries: pa.Table, vectors: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scores by slice for some queries at a time, with the rows of these queries.

    A query's own vector gets none. Products are exact: they are taken in floating
    point only where every sum stays below 2^53."""
    width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (queries, vectors))
    q, v = _matrix(queries, width), _matrix(vectors, width)
    if width * float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) < 2**53:
        q, v = q.astype(np.float64), v.astype(np.float64)
    q_ids, v_ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
    for k in range(0, len(q), _TOGETHER):
        rows = np.arange(k, min(k + _TOGETHER, len(q)))
        parts = np.stack([q[rows, s::SLICES] @ v[:, s::SLICES].T for s in range(SLICES)])
        yield rows, np.ma.array(parts, mask=np.broadcast_to(q_ids[rows, None] == v_ids, parts.shape))


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query, ties to the smaller vector id."""
    order = np.lexsort((vec, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _table(query: list, vec: list, score: list) -> pa.Table:
    whole = [np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64) for x in (query, vec, score)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), whole)))


def _heads(k: int):
    """The first ``k`` entries of each slice's list, with their whole scores."""
    def gather(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [], [], []
        if len(queries) and len(vectors):
            q_ids, v_ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
            for rows, parts in _parts(queries, vectors):
                head = min(k + 1, len(v_ids))
                low = parts.filled(np.iinfo(np.int64).min)
                top = np.argpartition(low, len(v_ids) - head, axis=2)[:, :, -head:]
                near = np.unique(np.concatenate(top + np.arange(len(rows))[:, None] * len(v_ids), axis=1))
                row, col = np.divmod(near, len(v_ids))
                own = parts.mask[0, row, col]
                row, col = row[~own], col[~own]
                score = parts.data[:, row, col].sum(axis=0)
                best = _best(row, v_ids[col], score, k)
                for column, x in zip(out, (q_ids[rows[row]], v_ids[col], score)):
                    column.append(x[best])
        return _table(*out)
    return gather


def _reaching(k: int):
    """Vectors with a slice that reaches its share of the query's cutoff, and a score that reaches all of it."""
    def resolve(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [], [], []
        if len(queries) and len(vectors):
            q_ids, v_ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
            cutoff = queries["cutoff"].to_numpy()
            for rows, parts in _parts(queries, vectors):
                share = cutoff[rows, None] // SLICES
                row, col = np.nonzero((parts.data >= share).any(axis=0) & ~parts.mask[0])
                score = parts.data[:, row, col].sum(axis=0)
                enough = score >= cutoff[rows[row]]
                row, col, score = row[enough], col[enough], score[enough]
                best = _best(row, v_ids[col], score, k)
                for column, x in zip(out, (q_ids[rows[row]], v_ids[col], score)):
                    column.append(x[best])
        return _table(*out)
    return resolve


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, all if there are fewer.

    Both sides have an integer ``vec_id`` and ``vector``, an array of whole numbers;
    other columns are ignored. A query's own ``vec_id`` is no match of it. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. Rows without an id or vector take no part. Of several vectors with one
    id the smallest counts. A shorter vector counts as filled up with zeros. Scores must
    fit into 64 bits."""
    def stored(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        known = df.where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))
        known = staged(known, name)
        return known, known.count() // BLOCK + 1

    queries, q_blocks = stored(queries, "queries")
    vectors, v_blocks = stored(vectors, "vectors")
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    in_blocks = vectors.select("*", own(v_blocks).alias("v_block"), every(q_blocks).alias("q_block"))

    def meet(queries: DataFrame, compare) -> DataFrame:
        asked = queries.select("*", own(q_blocks).alias("q_block"), every(v_blocks).alias("v_block"))
        return (asked.groupBy("q_block", "v_block").cogroup(in_blocks.groupBy("q_block", "v_block"))
                .applyInArrow(compare, "query_id long, vec_id long, score long"))

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = meet(queries, _heads(k)).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    cutoff = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    # A query that met fewer than k vectors takes whatever there is.
    asked = queries.join(cutoff, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(-2**63)))
    found = meet(asked, _reaching(k)).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth embedding the five others with the highest inner product, in steps of 1/256."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors)
