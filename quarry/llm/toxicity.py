"""Toxicity scores by logistic regression over hashed word n-grams.

Features are the single words, word pairs and pairs around one skipped word
that occur in a text. FTRL-proximal training gives each feature its own
learning rate and sets most weights to exactly zero, so the model is a short
list that every worker can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import hashed, plain_words
from quarry.sources.tables import read_table


@dataclass(frozen=True)
class Settings:
    """``max_rows`` bounds the labelled rows that are learned from; the rows with the lowest hash are taken."""

    bits: int = 20
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 8
    max_rows: int = 12_000


def features(words: np.ndarray, ends: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts and the text of each; ``words`` holds their word hashes back to back."""
    words = words.astype(np.uint64)
    doc = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    found, owner = [words * np.uint64(0x9E3779B97F4A7C15)], [doc]
    for gap, odd in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        both = doc[gap:] == doc[:-gap] if len(doc) > gap else np.zeros(0, bool)
        pair = (words[:-gap] * np.uint64(odd) + words[gap:]) if len(doc) > gap else words[:0]
        pair = (pair ^ (pair >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        found.append(pair[both])
        owner.append(doc[gap:][both])
    return (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(owner)


def fit(texts: list[np.ndarray], labels: np.ndarray, settings: Settings) -> np.ndarray:
    """Weights by feature number; the last is the constant term."""
    size = (1 << settings.bits) + 1
    active = []
    for words in texts:
        found, _ = features(words, np.array([0, len(words)]), settings.bits)
        active.append(np.append(np.unique(found), size - 1).astype(np.int32))
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        zs = z[at]
        small = np.abs(zs) <= settings.l1
        rate = (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2
        return np.where(small, 0.0, -(zs - np.sign(zs) * settings.l1) / rate)

    for _ in range(settings.epochs):
        for at, label in zip(active, labels):
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            squares = slope * slope
            z[at] += slope - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / settings.alpha * w
            n[at] += squares
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> dict[int, float]:
    """Non-zero weights by feature number, learned from ``labels`` (``doc_id``, ``toxic``).

    Rows without a label are left out, and so are labels of unknown documents.
    With no usable row there are no weights, and every score is one half."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_rows))
    rows = (docs.select("doc_id", hashed(plain_words(F.col("text"))).alias("words"))
            .join(F.broadcast(chosen), "doc_id")  # at most max_rows
            .select(F.xxhash64("doc_id", F.lit(1)).alias("turn"), "words", F.col("toxic").cast("int")))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns, texts, marks = [], [], []
        for batch in batches:
            turns += batch.column(0).to_pylist()
            texts += [np.asarray(x.values) for x in batch.column(1)]
            marks += batch.column(2).to_pylist()
        if not texts:
            return
        order = np.argsort(turns, kind="stable")
        w = fit([texts[k] for k in order], np.array(marks, float)[order], settings)
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], ["feature", "weight"])

    learned = rows.repartition(1).mapInArrow(learn, "feature long, weight double")
    return {r.feature: r.weight for r in learned.collect()}


def score(docs: DataFrame, weights: dict[int, float], settings: Settings = Settings()) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, over its whole text.

    A null or empty text is scored by the constant term alone. Repeated rows
    give one result each; other columns are ignored."""
    size = (1 << settings.bits) + 1
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.array(list(weights), np.int64), np.array(list(weights.values()), np.float64)))
    key = docs.schema["doc_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size)
        table[shared.value[0]] = shared.value[1]
        for batch in batches:
            lists = batch.column(1)
            ends = np.asarray(lists.offsets).astype(np.int64)
            total = np.full(len(lists), table[-1])
            # Some hundred thousand words at a time keep the arrays small.
            cuts = np.unique(np.searchsorted(ends, np.arange(ends[0], ends[-1] + 500_000, 500_000)).clip(0, len(lists)))
            for a, b in zip(cuts, cuts[1:]):
                words = np.asarray(lists.values)[ends[a]:ends[b]]
                found, doc = features(words, ends[a:b + 1] - ends[a], settings.bits)
                hit = table[found] != 0
                once = np.unique(doc[hit] << (settings.bits + 1) | found[hit])
                total[a:b] += np.bincount(once >> (settings.bits + 1),
                                          weights=table[once & ((1 << (settings.bits + 1)) - 1)], minlength=b - a)
            scores = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    words = docs.select("doc_id", hashed(plain_words(F.col("text"))).alias("words"))
    return words.mapInArrow(apply, f"doc_id {key}, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled documents is held out from training."""
    docs = read_table(spark, root, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    weights = train(docs, read_table(spark, root, "labels").where(fold != 0))
    return score(docs, weights).select("doc_id", (fold == 0).alias("held_out"), "score",
                                       (F.col("score") >= 0.5).cast("int").alias("predicted"))
