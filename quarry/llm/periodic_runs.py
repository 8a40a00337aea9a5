"""Stretches of a text that say the same words over and over, found by string synchronising sets.

At each scale 4, 8, 16 ... some word positions are selected by hashes of the
words around them, so that equal surroundings select the same positions. Within a
run the selected positions come back after each period: two neighbours with equal
context propose their distance as a period, which a direct comparison confirms.
Blocks that are highly periodic themselves select nothing; the smaller scales have
found their periods by then, and periods below the first scale are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run holds its period at least this often ...
REPEATS = 4
#: ... and has at least this many words.
LEAST = 6
_FIRST_SCALE = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.uint64(2**64 - 1)
#: Words that are searched together: short texts share the cost of a search.
_TOGETHER = 1 << 18

RUN = "struct<start:long,length:long,period:long>"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _ODD
    return (x ^ x >> np.uint64(29)) * _ODD


def stretches(word: np.ndarray, period: int) -> np.ndarray:
    """Maximal stretches of :data:`REPEATS` or more periods, as rows ``start, end, period``."""
    if len(word) <= period:
        return np.empty((0, 3), np.int64)
    same = np.zeros(len(word) - period + 2, bool)
    same[1:-1] = word[period:] == word[:-period]
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, end = edges[::2], edges[1::2] + period
    keep = end - start >= REPEATS * period
    return np.stack([start[keep], end[keep], np.full(keep.sum(), period)], axis=1)


def _proposed(name: np.ndarray, context: np.ndarray, periodic: np.ndarray, scale: int) -> np.ndarray:
    """Distances between neighbouring selected positions with equal context.

    ``name`` and ``context`` hash the blocks of one and two scales from each
    position. A position is selected if the smallest name among it and the next
    ``scale`` ones stands at either end; ``periodic`` blocks don't count."""
    name = np.where(periodic, _NEVER, name)
    low, width = name, 1
    while width < scale:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[:-1], low[1:])
    at = np.flatnonzero(((low == name[:-scale]) | (low == name[scale:])) & (low != _NEVER))
    by_context = at[np.argsort(context[at], kind="stable")]
    gap = by_context[1:] - by_context[:-1]
    equal = context[by_context[1:]] == context[by_context[:-1]]
    return np.unique(gap[equal & (gap >= scale) & (gap < 2 * scale)])


def find_runs(word: np.ndarray, longest: int) -> np.ndarray:
    """All runs in a sequence of word numbers, as rows ``start, end, period`` in this order.

    ``longest`` bounds the length of a run, for sequences of several texts with a
    number of its own between any two."""
    found = np.concatenate([stretches(word, p) for p in range(1, _FIRST_SCALE)])
    name, width = _mix(word.astype(np.uint64)), 1
    while REPEATS * max(width, _FIRST_SCALE) <= longest:
        context = _mix(name[:-width] * _ODD + name[width:])
        if width >= _FIRST_SCALE:
            inner = found[(REPEATS * found[:, 2] <= width) & (found[:, 1] - found[:, 0] >= width)]
            edge = np.zeros(len(name) + 1, np.int32)
            np.add.at(edge, inner[:, 0], 1)
            np.add.at(edge, inner[:, 1] - width + 1, -1)
            periods = _proposed(name, context, np.cumsum(edge[:-1]) > 0, width)
            found = np.concatenate([found, *(stretches(word, p) for p in periods)])
        name, width = context, 2 * width
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # A stretch also has the multiples of its period: the smallest one counts.
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[first & (found[:, 1] - found[:, 0] >= LEAST)]


def _search(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
    split = [text.split() for text in texts]
    n = np.array([len(words) for words in split])
    ends = np.cumsum(n + 1)
    word = -1 - np.arange(ends[-1])
    inside = np.ones(len(word), bool)
    inside[ends - 1] = False
    word[inside] = np.fromiter(map({}.setdefault, chain.from_iterable(split), count()), np.int64, n.sum())
    runs = find_runs(word, n.max())
    text = np.searchsorted(ends, runs[:, 0], side="right")
    edge = np.zeros(len(word) + 1, np.int32)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 1], -1)
    lost = np.cumsum(edge) > 0
    begin = ends - n - 1
    for k in np.unique(text):
        split[k] = [w for w, gone in zip(split[k], lost[begin[k]:].tolist()) if not gone]
    fields = [runs[:, 0] - begin[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
        [pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"]))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(n, pa.int64()), listed, pa.array([b" ".join(words) for words in split], pa.binary())],
        ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text, and the text with each run cut down to its first period.

    A run is a stretch of words with smallest period ``p`` (words ``p`` apart are
    identical) that holds at least :data:`REPEATS` periods and :data:`LEAST` words and
    can't be extended. Words are what spaces, tabs and line ends separate, unchanged.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (start as
    word number from 0, length and period, in this order) and ``collapsed``, the kept
    words joined by single spaces. A word goes if any run holds it after that run's first
    period. Null texts count as empty; repeated rows and null ids stay as they are; other
    columns are ignored."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            # Texts of like length are searched together, since the longest sets the scales.
            order = np.argsort([len(text) for text in texts], kind="stable")
            part, size = [], 0
            for k in order.tolist():
                part.append(k)
                size += len(texts[k]) // 6 + 1
                if size >= _TOGETHER or k == order[-1]:
                    yield _search(batch.column(0).take(pa.array(part)), [texts[j] for j in part])
                    part, size = [], 0

    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(search, f"doc_id {id_type}, n_words long, runs array<{RUN}>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(found: DataFrame) -> DataFrame:
    """One line for each text of :func:`periodic_runs`: its longest run, and digests of the rest.

    The longest run gives ``start``, ``length``, ``period`` and ``exponent_milli``, a
    thousandfold of how often it holds its period; on ties the earliest counts. Texts without runs have nulls
    there. ``runs_sha256`` digests a line ``start,length,period`` for each run,
    ``collapsed_sha256`` the collapsed text."""
    best = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS before, -r.period AS less)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.before")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.less")).alias("period"),
        F.expr("1000 * best.length DIV -best.less").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
