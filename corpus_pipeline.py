"""From raw documents to token ids: quality rules, line dedup, near-duplicate removal,
benchmark decontamination, and BPE encoding.

Each stage takes the documents that the stage before it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, decontamination, line_dedup, near_dedup, quality_rules
from quarry.llm.texts import staged
from quarry.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.accepted(docs, "v1")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur before; those that lose their last word go."""
    count = "_lines_removed"
    left = line_dedup.dedup_lines(docs, count=count)
    emptied = (F.col(count) > 0) & ~F.col("text").rlike(r"[\p{L}\p{N}]")
    columns = [F.when(F.col(count) > 0, F.length("text")).otherwise(F.col(c)).cast(docs.schema[c].dataType).alias(c)
               if c == "n_chars" else c for c in docs.columns]
    return left.where(~emptied | emptied.isNull()).select(*columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, the token ``ids`` of each document, their number, and the text they decode to."""
    coded = bpe.encode_texts(docs, bpe.read_spec(), decoded=True)
    return coded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.col("decoded").alias("text"))


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_copies),
    ("decontamination", drop_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read back.

    Documents with a null or empty text go with the first stage. Rows without an id stay, but are never
    compared with others. Rows that repeat an id are treated alike. An empty table gives no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
