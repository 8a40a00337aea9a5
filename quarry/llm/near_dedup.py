"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A text is the weighted set of its five-word shingles; a repeated shingle weighs
more, by the logarithm of its count. Every shingle sends arrivals of a Poisson
process, whose rate is its weight, to random registers, and each register keeps
its first arrival. Two texts agree in a register with the probability Jaccard
similarity of their sets. A shingle stops once its next arrival would come
after every register's first. Texts that agree in a whole band of registers are
candidates; they are copies if their sets of shingles have a Jaccard similarity
of 0.8 or more.

In a large group of copies that differ from each other, comparing all pairs
would cost the square of its size. Each candidate meets only the leader of its
band, the text that shares the most bands with others. Two texts of which one is
unlike the leader can only be alike if they also share a shingle that the leader
lacks, so those shingles are the next, much smaller, buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.groups import components, linked_groups
from quarry.llm.texts import hashed, plain_words, staged
from quarry.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: At similarity 0.8 a pair shares none of the bands in 2 of 1,000 cases.
BANDS, ROWS = 20, 6
#: Words whose registers are filled together.
CHUNK_WORDS = 400_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of texts that lie back to back, the text of each, and its weight.

    A text of fewer than five words has one shingle of all its words."""
    words = words.astype(np.uint64)
    sizes = np.diff(ends)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(ends[1:], sizes) - np.arange(len(words))  # words from here to the text's end
    value = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        there = np.flatnonzero(left > k)
        value[there] = mix(value[there] * np.uint64(31) + words[there + k] + np.uint64(k + 1))
    whole = (left >= SHINGLE) | (np.arange(len(words)) == np.repeat(ends[:-1], sizes))
    value, doc = value[whole], doc[whole]
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    return value[at], doc[at], 1 + np.log(np.diff(np.append(at, len(value))))


def registers(value: np.ndarray, doc: np.ndarray, weight: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """The shingle that arrived first in each of ``size`` registers of each text."""
    first = np.full(n_docs * size, np.inf)
    holder = np.zeros(n_docs * size, np.uint64)
    time = np.zeros(len(value))
    turn = 0
    while len(value):
        turn += 1
        draw = mix(value + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log((draw >> np.uint64(11)).astype(float) / 2**53 + 2**-54) / weight
        slot = doc * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        holder[slot[won]] = value[won]
        live, back = np.unique(doc, return_inverse=True)
        last = first.reshape(n_docs, size)[live].max(axis=1)
        go_on = time < last[back]
        value, doc, weight, time = value[go_on], doc[go_on], weight[go_on], time[go_on]
    return holder.reshape(n_docs, size)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document with a word: ``doc_id``, ``words`` (a digest of its word sequence) and its ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = np.asarray(lists.offsets).astype(np.int64)
            cuts = np.unique(np.searchsorted(ends, np.arange(ends[0], ends[-1] + CHUNK_WORDS, CHUNK_WORDS))
                             .clip(0, len(lists)))
            for a, b in zip(cuts, cuts[1:]):
                found = shingles(np.asarray(lists.values)[ends[a]:ends[b]], ends[a:b + 1] - ends[a])
                held = registers(*found, b - a, BANDS * ROWS).reshape(b - a, BANDS, ROWS)
                band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (b - a, BANDS)).copy()
                for k in range(ROWS):
                    band = mix(band * np.uint64(31) + held[:, :, k])
                flat = pa.array(band.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a),
                     pa.ListArray.from_arrays(np.arange(0, (b - a + 1) * BANDS, BANDS, dtype=np.int32), flat)],
                    ["doc_id", "words", "bands"])

    words = plain_words(F.col("text"))
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), words.alias("w")).where(F.size("w") > 0)
    return (rows.select("doc_id", F.concat_ws("-", F.xxhash64("w"), F.hash("w"), F.size("w")).alias("words"), hashed(F.col("w")).alias("h"))
            .mapInArrow(sign, "doc_id long, words string, bands array<long>"))


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``node`` and ``item``, the sorted distinct shingles of its ``text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(np.asarray(words.values), np.array([0, len(words)]))[0].view(np.int64) for words in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "item"])

    return texts.select("node", hashed(plain_words(F.col("text"))).alias("w")).mapInArrow(cut, "node long, item array<long>")


def alike(shared: int, a: int, b: int) -> bool:
    """Whether sets of ``a`` and ``b`` shingles, ``shared`` of them in both, are similar enough."""
    return shared >= SIMILARITY * (a + b - shared) - 1e-9


def meet_leader(leader: np.ndarray, item: np.ndarray) -> tuple[bool, int, int, np.ndarray]:
    """Whether ``item`` is a copy of ``leader``, how many of its shingles the leader has and lacks, and
    those of which it shares one with any other copy that the leader does not link.

    The last are shingles that the leader lacks. A copy shares at least
    ``SIMILARITY`` of the item's shingles, so if the leader has fewer of them, the
    last ones are not needed. Two texts whose shared shingles all lie in the
    leader can be alike without being like it only where one is smaller than the
    leader; such texts also get the mark 0."""
    outside = item[~np.isin(item, leader, assume_unique=True)]
    shared = len(item) - len(outside)
    linked = alike(shared, len(leader), len(item))
    least = int(np.ceil(SIMILARITY * len(item) - 1e-9))
    found = outside[:max(0, len(outside) - max(1, least - shared) + 1)]
    if shared >= least and (not linked or len(item) < len(leader)):
        found = np.append(found, 0)
    return linked, shared, len(outside), found


def _may_match(a: Column, b: Column) -> Column:
    """Whether two texts can be copies, judged by how many shingles each has inside and outside their leader."""
    most = F.least(a["inside"], b["inside"]) + F.least(a["outside"], b["outside"])
    total = a["inside"] + a["outside"] + b["inside"] + b["outside"]
    return most >= SIMILARITY * (total - most) - 1e-9


def _similar(pairs: DataFrame) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.asarray(x.values), np.asarray(y.values)
                keep.append(alike(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "item_a", "item_b").mapInArrow(compare, "a long, b long")


def _met(pairs: DataFrame) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = [meet_leader(np.asarray(x.values), np.asarray(y.values)) for x, y in zip(batch.column(2), batch.column(3))]
            linked, inside, outside, found = zip(*met) if met else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.array(inside, pa.int32()),
                 pa.array(outside, pa.int32()), pa.array(found, pa.list_(pa.int64()))],
                ["a", "b", "linked", "inside", "outside", "found"])

    return pairs.select("a", "b", "item_a", "item_b").mapInArrow(
        compare, "a long, b long, linked boolean, inside int, outside int, found array<long>")


def _copies(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``group`` of every text that is a copy of another; ``members`` has the ``bucket`` of each ``node``."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    crowded = staged(members.join(sizes, "bucket"), "crowded")
    reach = crowded.groupBy("node").agg(F.sum("n").alias("reach"))
    ranked = crowded.join(reach, "node").select("bucket", "node", F.struct("reach", -F.col("node")).alias("rank"))
    leads = ranked.groupBy("bucket").agg(F.max_by("node", "rank").alias("a"))
    pairs = crowded.join(leads, "bucket").where("node != a").select("a", F.col("node").alias("b")).distinct()
    items = staged(shingle_sets(texts.join(crowded.select("node").distinct(), "node", "left_semi")
                                .groupBy("node").agg(F.max("text").alias("text"))), "items")
    side = lambda s: items.select(F.col("node").alias(s), F.col("item").alias(f"item_{s}"))
    met = staged(_met(pairs.join(side("b"), "b").join(side("a"), "a")), "met")

    links = met.where("linked").select("a", "b")
    groups = components(links)
    # Only texts that two groups of one leader share something with can still link them.
    open_ = (met.join(groups, met["b"] == groups["node"], "left")
             .select("a", F.col("b").alias("node"), "linked", F.struct("inside", "outside").alias("mark"),
                     F.coalesce("group", "b").alias("group"), F.explode("found").alias("shingle")))
    finer = staged(open_.select(F.xxhash64("a", "shingle").alias("bucket"), "node", "mark", "linked", "group"), "finer")
    apart = (finer.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min("linked").alias("all"))
             .where("low != high AND NOT all").select("bucket"))
    return linked_groups(finer.select("bucket", "node", "mark").join(apart, "bucket", "left_semi"),
                         lambda nodes: items.join(nodes, "node", "left_semi"), _similar, _may_match, known=links, keep_marks=True)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id`` of every distinct document id: the smallest id of the documents it is a copy of.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored.
    Texts that differ only in case and punctuation are exact copies. Documents
    without a word stand alone; rows without an id are left out. If an id
    repeats with different texts, it joins their groups."""
    signed = staged(signatures(docs), "signatures")
    exact = signed.groupBy("words").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    members = exact.select("node", F.explode("bands").alias("bucket"))

    near = _copies(members, docs.select(F.col("doc_id").cast("long").alias("node"), "text"))
    merged = (signed.join(exact.select("words", "node"), "words").join(near, "node", "left")
              .groupBy("doc_id").agg(F.min(F.coalesce("group", "node")).alias("group_id")))
    ids = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long")).distinct()
    return ids.join(merged, "doc_id", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest id, with all its columns."""
    extra = near_duplicate_groups(docs).where("doc_id != group_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(extra, docs["doc_id"] == extra["_copy"], "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
