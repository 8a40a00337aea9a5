"""Removing long word sequences that occur before, with an FM-index per shard.

The index is the Burrows-Wheeler transform of a shard's words in a wavelet
tree. Texts are streamed against it: a window is searched from its last word
backwards, and the interval that remains stands for all its occurrences. A
window whose interval shrinks to one occurrence is given up at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.repeats import covered, repeated_windows, told_apart
from quarry.llm.texts import hashed, words
from quarry.sources.tables import read_table

GRAM = 8


class Bits:
    """A bit vector that counts its ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[:len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks))[:-1]]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


class WordIndex:
    """FM-index of a text of small numbers for searches of up to ``depth`` symbols.

    The text ends with a 0 that stands nowhere else in it. Without this end marker its last
    symbol would count as standing before the first, and intervals would shift by one."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, reach = text.astype(np.int64), 1
        while reach < depth:
            after = np.zeros(len(text), np.int64)
            after[:-reach] = rank[reach:] + 1
            value = rank << 32 | after
            order = np.argsort(value)
            ordered = value[order]
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            reach *= 2
        last = text[np.argsort(rank, kind="stable") - 1]
        size = int(text.max()) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.levels = []
        for bit in reversed(range(max(1, (size - 1).bit_length()))):
            one = (last >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(one), int((~one).sum())))
            last = np.concatenate([last[~one], last[one]])
        self.origin = self._down(np.arange(size), np.zeros(size, np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            count = ones.ones(at)
            at = np.where(symbol >> bit & 1, zeros + count, at - count)
        return at

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Interval borders after putting ``symbol`` before what was searched so far."""
        return self.first[symbol] + self._down(symbol, at) - self.origin[symbol]


def classes(text: np.ndarray, ends: np.ndarray, n: np.ndarray, window: int) -> np.ndarray:
    text = np.append(np.unique(text, return_inverse=True)[1] + 1, 0)
    index = WordIndex(text, window)
    start = np.repeat(ends[:-1] - np.cumsum(n) + n, n) + np.arange(n.sum())
    found = -1 - np.arange(len(start))
    live = np.arange(len(start))
    symbol = text[start + window - 1]
    low, high = index.first[symbol], index.first[symbol + 1]
    for back in range(window - 2, -1, -1):
        more = high - low > 1
        live, low, high = live[more], low[more], high[more]
        symbol = text[start[live] + back]
        low, high = index.step(symbol, low), index.step(symbol, high)
    found[live] = low
    return found


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Every document without the sequences of ``length`` words that start earlier too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by single spaces. A null text has no words. ``docs`` needs an integer
    ``doc_id`` and ``text``; rows without an id are left out and other columns are
    ignored. A repeated row counts once and gets the same result each time; different
    texts under one id count as documents that follow each other."""
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    rows, once = told_apart(texts)
    gone = repeated_windows(once, hashed(words(F.col("text"))), length, GRAM, classes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = kept = text.split()  # bytes are split at the same white space as words()
                if runs:
                    kept = list(compress(found, (~covered(runs, length, len(found))).tolist()))
                out.append((len(found), len(found) - len(kept), b" ".join(kept)))
            columns = list(zip(*out)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:2]),
                 pa.array(columns[2], pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return (rows.join(gone.select(F.col("doc_id").alias("place"), "runs"), "place", "left")
            .select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"), "runs")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


def document_word_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without repeated sequences of 20 words."""
    left = remove_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
