"""Finding windows of text that occur before, across all documents.

Windows meet by their smallest k-gram (see ``windows``). Runs of windows that
are equal as a whole are settled by counting. The others, which share a k-gram
but differ around it, are dealt to shards of bounded size, where a full-text
index finds the windows they share. Under a very frequent k-gram these runs
would not fit a shard; their windows are settled one by one, by counting too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import staged
from quarry.llm.windows import window_runs
from quarry.operators.windows import sequential_id

#: Symbols indexed together, and symbols that are cut into runs at a time.
SHARD_SYMBOLS = 1_500_000
CHUNK = 500_000
_BYTE_SYMBOLS = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Gets the symbols of several texts back to back, their ends, the number of windows
#: that count in each and the window's length; returns a class for each of these windows,
#: in order. Equal windows have the same class.
Classes = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def _symbols(lists: pa.Array, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and ends of rows ``a`` to ``b`` of a column of bytes or of numbers."""
    ends = np.frombuffer(lists.buffers()[1], np.int32)[lists.offset + a:lists.offset + b + 1].astype(np.int64)
    if pa.types.is_binary(lists.type):
        values = np.frombuffer(lists.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    else:
        values = np.asarray(lists.values)[ends[0]:ends[-1]]
    return values, ends - ends[0]


def _runs(docs: DataFrame, window: int, gram: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = np.asarray(batch.column(0)), batch.column(1)
            sizes = np.diff(_symbols(column, 0, len(ids))[1])
            part = np.cumsum(sizes) // CHUNK
            for a, b in zip(*(lambda c: (c[:-1], c[1:]))(np.append(np.unique(part, return_index=True)[1], len(ids)))):
                values, ends = _symbols(column, a, b)
                values = _BYTE_SYMBOLS[values] if values.dtype == np.uint8 else values.view(np.uint64) | np.uint64(1)
                doc, start, count, key, content = window_runs(values, ends, window, gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(content), pa.array(ids[a:b][doc]), pa.array(start.astype(np.int32)),
                     pa.array(count.astype(np.int32))], ["key", "content", "doc_id", "start", "n"])

    return docs.mapInArrow(cut, "key long, content long, doc_id long, start int, n int")


def _contents(docs: DataFrame, symbols: Column, wanted: DataFrame, window: int) -> DataFrame:
    """The symbols under each wanted run. Runs of a frequent k-gram (``alone``) become
    single windows without a ``deal``, each with the digest of its symbols."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            for k, (doc, runs) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                values = _symbols(column, k, k + 1)[0]
                rows = []
                for run in runs:
                    start, n, key = run["start"], run["n"], run["key"]
                    if run["alone"]:
                        for s in range(start, start + n):
                            rows.append((None, s, 1, blake2b(values[s:s + window].tobytes(), digest_size=16).digest()))
                    else:
                        rows.append((key, start, n, values[start:start + n + window - 1].tobytes()))
                deal, start, n, piece = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(deal, pa.int64()), pa.array([doc] * len(rows), pa.int64()), pa.array(start, pa.int32()),
                     pa.array(n, pa.int32()), pa.array(piece, pa.binary())], ["deal", "doc_id", "start", "n", "piece"])

    runs = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "key", "alone")).alias("runs"))
    return docs.join(runs, "doc_id").select("doc_id", symbols.alias("symbols"), "runs").mapInArrow(
        pick, "deal long, doc_id long, start int, n int, piece binary")


def _later(shard: pa.Table, classes: Classes, window: int, kind: type) -> pa.Table:
    """The windows of a shard that also occur earlier."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    piece = shard["piece"].chunk(0)
    n, doc, start = (np.asarray(shard[c].chunk(0)).astype(np.int64) for c in ("n", "doc_id", "start"))
    ends = np.frombuffer(piece.buffers()[1], np.int32)[piece.offset:piece.offset + len(piece) + 1].astype(np.int64)
    values = np.frombuffer(piece.buffers()[2], np.uint8)[ends[0]:ends[-1]].view(kind)
    found = classes(values, (ends - ends[0]) // np.dtype(kind).itemsize, n, window)
    first = np.zeros(len(found), bool)
    first[np.unique(found, return_index=True)[1]] = True
    row = np.repeat(np.arange(len(n)), n)
    at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    later = np.flatnonzero(~first)
    doc, at = doc[row[later]], at[later]
    # Neighbouring windows become one row.
    new = np.ones(len(at), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(at)))
    return pa.table({"doc_id": pa.array(doc[head], pa.int64()), "start": pa.array(at[head], pa.int32()),
                     "n": pa.array(count, pa.int32())})


def told_apart(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` (``doc_id``, ``text``) with a ``place``, and each place once as ``doc_id`` with its ``text``.

    Places are in the order of ids. Rows with the same id and text share a place; different texts
    under one id have places of their own, in a fixed order."""
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return texts.withColumn("place", F.col("doc_id")), texts
    rows = texts.withColumn("version", F.xxhash64("text"))
    places = sequential_id(rows.select("doc_id", "version").distinct(), ["doc_id", "version"], "place")
    rows = staged(rows.join(places, ["doc_id", "version"]).select("doc_id", "text", "place"), "places")
    return rows, rows.select(F.col("place").alias("doc_id"), "text").dropDuplicates(["doc_id"])


def repeated_windows(docs: DataFrame, symbols: Column, window: int, gram: int, classes: Classes) -> DataFrame:
    """``doc_id`` and ``runs`` (``start``, ``n``): the windows of a document that also start earlier.

    ``docs`` has a ``doc_id`` (long, no nulls, each once) and what ``symbols``, its
    bytes or 64-bit numbers, is computed from. Earlier means in a smaller ``doc_id``, or before in the
    same text."""
    runs = _runs(docs.select("doc_id", symbols.alias("symbols")), window, gram)
    shared = runs.groupBy("key").count().where("count > 1").select("key")
    hits = staged(runs.join(shared, "key"), "runs")
    place = F.struct("doc_id", "start")
    distinct = staged(hits.groupBy("key", "content").agg(F.min(place).alias("first"), F.max("n").alias("n"),
                                                         F.count("*").alias("copies")), "distinct_runs")
    repeated = distinct.where("copies > 1").select("key", "content", "first")
    copies = hits.join(repeated, ["key", "content"]).where(place != F.col("first")).select("doc_id", "start", "n")
    # Runs that share a k-gram but not all around it.
    mixed = distinct.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    width = 1 if docs.select(symbols.alias("s")).dtypes[0][1] == "binary" else 8
    most = SHARD_SYMBOLS // (8 * window)
    open_ = distinct.join(mixed, "key").select("first.doc_id", "first.start", "n", "key", (F.col("kinds") > most).alias("alone"))
    pieces = staged(_contents(docs, symbols, open_, window), "pieces")
    # Equal windows have the same k-gram, so those sent alone only meet each other. Both sides of
    # the join are read from files: only then can a window with very many copies be split among tasks.
    alone = pieces.where("deal IS NULL")
    firsts = staged(alone.groupBy("piece").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
                    .where("copies > 1").select("piece", "first"), "first_windows")
    single = alone.join(firsts, "piece").where(place != F.col("first")).select("doc_id", "start", "n")
    indexed = pieces.where("deal IS NOT NULL")
    total = indexed.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    shards = 1 + total // width // SHARD_SYMBOLS
    kind = np.uint8 if width == 1 else np.int64
    later = (indexed.groupBy(F.pmod(F.xxhash64("deal"), F.lit(shards)).alias("shard"))
             .applyInArrow(lambda shard: _later(shard, classes, window, kind), "doc_id long, start int, n int"))
    return copies.union(single).union(later).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))


def covered(runs: list[dict], window: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in one of the windows."""
    change = np.zeros(size + 1, np.int64)
    for run in runs or ():
        change[run["start"]] += 1
        change[run["start"] + run["n"] + window - 1] -= 1
    return np.cumsum(change[:-1]) > 0
