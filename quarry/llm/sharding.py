"""Placing documents into shards of equal bytes, tokens and rows.

Documents with equal texts form a group and go to one shard, unless the group
is large; then it is cut into pieces. Groups are gathered into a fixed number
of crates by the hash of their text, and vector bin packing places the crates:
each goes where the dot product of its size with the shard's free room is
highest. The driver only sees the crates' totals, whose number does not depend
on the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from quarry.llm.texts import words
from quarry.sources.tables import read_table

CRATES_PER_SHARD = 1000
#: Equal texts stay together up to this share of a shard. Where shards have few rows, groups of
#: ``FEW`` copies stay together too, up to half a shard, and pairs always.
WHOLE, FEW = 0.1, 32


def place(sizes: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of each crate. ``sizes``: one row per crate, one column per measure."""
    total = sizes.sum(axis=0).astype(float)
    load = sizes / np.where(total == 0, 1, total) * n_shards  # a full shard is 1 in each measure
    room = np.ones((n_shards, sizes.shape[1]))
    shard = np.zeros(len(sizes), dtype=np.int32)
    for k in np.argsort(-load.max(axis=1), kind="stable"):
        fit = room @ load[k]
        # A shard short of room for this crate in any measure comes after those that hold it.
        over = np.minimum(room - load[k], 0).sum(axis=1)
        best = int(np.lexsort((-fit, -np.round(over, 12)))[0])
        shard[k] = best
        room[best] -= load[k]
    return shard


def pack_shards(docs: DataFrame, n_shards: int, overhead: int = 8) -> DataFrame:
    """Shard and slot of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``size`` (UTF-8 bytes plus ``overhead``), ``n_tokens`` (words),
    ``text_crc32``, ``shard`` and ``slot``, gapless from 0 in each shard. A null
    text counts as empty. Repeated rows are placed each; an empty table gives an
    empty result."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"),
                       F.size(words(text)).cast("long").alias("n_tokens"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("_text"))
    crates = n_shards * CRATES_PER_SHARD
    total = rows.agg(F.sum("size"), F.count("*")).first()
    piece_size, piece_rows = max(1, (total[0] or 0) // crates), max(1, total[1] // crates)
    whole = max(WHOLE, min(0.5, FEW * n_shards / max(1, total[1]))) / n_shards
    # Their number depends on the number of shards, not on the corpus.
    heavy = (rows.groupBy("_text").agg(F.sum("size").alias("b"), F.count("*").alias("n"))
             .where((F.col("n") > 2) & ((F.col("b") > whole * (total[0] or 0)) | (F.col("n") > whole * total[1])))
             .select("_text", F.greatest(F.ceil(F.col("b") / piece_size),
                                         F.ceil(F.col("n") / piece_rows)).alias("_pieces")))
    piece = F.pmod(F.xxhash64("doc_id"), F.coalesce("_pieces", F.lit(1)))
    rows = (rows.join(F.broadcast(heavy), "_text", "left")
            .withColumn("_crate", F.pmod(F.xxhash64("_text", piece), F.lit(crates)).cast("int")))
    sums = (rows.groupBy("_crate").agg(F.sum("size").alias("b"), F.sum("n_tokens").alias("t"),
                                       F.count("*").alias("n")).orderBy("_crate").toPandas())
    sums["shard"] = place(sums[["b", "t", "n"]].to_numpy(dtype=np.int64), n_shards)
    sums["first"] = sums.groupby("shard")["n"].cumsum() - sums["n"]
    placed = spark.createDataFrame(sums[["_crate", "shard", "first"]].astype("int64").values.tolist(),
                                   "_crate int, shard int, first long")
    in_crate = F.row_number().over(W.partitionBy("_crate").orderBy("doc_id", "_text")) - 1
    return (rows.withColumn("_k", in_crate).join(F.broadcast(placed), "_crate")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("_k")).alias("slot"),
                    "n_tokens"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    placed = pack_shards(read_table(spark, root, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "n_tokens")
