"""Removing long byte strings that occur before, by the Burrows-Wheeler transform.

Within a shard the suffixes are sorted. From the strings of half the wanted
length on, all strings that occur more than once are extended backwards by one
byte at a time, shortest first; strings that occur only once are dropped on the
way. What is left at the wanted length are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.repeats import covered, repeated_windows, told_apart
from quarry.sources.tables import read_table

GRAM = 32


def suffix_names(text: np.ndarray, length: int) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 8, 16, 32 ... bytes, up to ``length`` or more."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    value = np.zeros(len(text), np.uint64)
    for k in range(8):
        value = value << np.uint64(8) | padded[k:k + len(text)]
    names, depth = [], 8
    while True:
        order = np.argsort(value)
        ordered = value[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        names.append(rank)
        if depth >= length:
            return names
        after = np.zeros(len(text), np.uint64)
        after[:-depth] = rank[depth:] + 1
        value = rank.astype(np.uint64) << np.uint64(32) | after
        depth *= 2


def repeated_strings(text: np.ndarray, length: int) -> np.ndarray:
    """For each position the class of the ``length`` bytes from there, or -1 if they occur once."""
    names = suffix_names(text, length)
    names = [(1, text.astype(np.int64)), *((8 << k, name) for k, name in enumerate(names))]
    order = np.argsort(names[-1][1], kind="stable")
    place = np.empty(len(text), np.int64)
    place[order] = np.arange(len(text))
    # An interval of the sorted suffixes holds those that begin with one string.
    depth, level = next(x for x in reversed(names[:-1]) if x[0] <= length)
    level = level[order]
    row = np.flatnonzero(_shared(level))
    interval = level[row]
    while depth < length:
        at = order[row]
        row, interval, at = row[at > 0], interval[at > 0], at[at > 0]
        # One step back: suffixes of one interval with the same byte before them form an interval again.
        row = place[at - 1]
        interval = interval << 8 | text[at - 1]
        by_row = np.argsort(row)
        row, interval = row[by_row], interval[by_row]
        keep = _shared(interval)
        row, interval = row[keep], interval[keep]
        interval = np.cumsum(np.concatenate([[0], interval[1:] != interval[:-1]])) if len(row) else interval
        depth += 1
    out = np.full(len(text), -1, np.int64)
    out[order[row]] = interval
    return out


def _shared(sorted_values: np.ndarray) -> np.ndarray:
    """Which values of a sorted array have an equal neighbour."""
    same = np.zeros(len(sorted_values) + 1, bool)
    same[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return same[1:] | same[:-1]


def classes(text: np.ndarray, ends: np.ndarray, n: np.ndarray, window: int) -> np.ndarray:
    found = repeated_strings(text, window)
    at = np.repeat(ends[:-1] - np.cumsum(n) + n, n) + np.arange(n.sum())
    found = found[at]
    alone = found < 0
    found[alone] = -1 - np.arange(alone.sum())
    return found


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every document without the byte strings of ``length`` that start earlier too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining bytes, which may end inside a character. A null
    text counts as empty. ``docs`` needs an integer ``doc_id`` and
    ``text``; rows without an id are left out and other columns are ignored. A
    repeated row counts once and gets the same result each time; different
    texts under one id count as documents that follow each other."""
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    rows, once = told_apart(texts)
    gone = repeated_windows(once, F.col("text"), length, GRAM, classes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if not runs:
                    out.append((len(text), 0, 0, text))
                    continue
                lost = covered(runs, length, len(text))
                spans = int(lost[0]) + int((lost[1:] & ~lost[:-1]).sum())
                out.append((len(text), int(lost.sum()), spans, np.frombuffer(text, np.uint8)[~lost].tobytes()))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    places = gone.select(F.col("doc_id").alias("place"), "runs")
    return rows.join(places, "place", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_byte_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without repeated strings of 100 bytes."""
    left = remove_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
