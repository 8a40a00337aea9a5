"""Quality rules as a ledger: measure once, store failure bits, decide by policy.

``rule_ledger`` evaluates every rule once per document and stores what it
measured and one bit per failed rule. A policy is only a set of rules, so a new
version, or the question what one rule costs, is answered from the stored bits
without reading a text again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import WHITE, words
from quarry.sources.tables import read_table

#: SQL conditions, failed when true; the position in this list is the rule's bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "2 * n_upper > word_chars",
}
BASE = ("few_words", "repeated_windows")
#: Rules that reject a document, by policy version.
POLICIES: dict[str, tuple[str, ...]] = {"base": BASE, "v1": tuple(RULES)}


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeat_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside 3-word windows that occur twice or more in the text.

    Window hashes are sorted with their positions, so equal windows become
    neighbours: n log n for a text of n words, however often a window repeats."""
    windows = F.when(F.size("_w") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_w") - 3),
        lambda i: F.struct(F.xxhash64(F.get("_w", i), F.get("_w", i + 1), F.get("_w", i + 2)).alias("h"),
                           i.alias("i"))))
    df = df.withColumn("_win", windows)
    distinct = F.size(F.array_distinct(F.col("_win.h")))
    df = df.withColumn("_win", F.when(distinct < F.size("_win"), F.sort_array("_win")))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    starts = F.array_sort(F.filter(F.transform(
        "_win", lambda x, k: F.when(same(x, F.get("_win", k - 1)) | same(x, F.get("_win", k + 1)), x["i"])),
        lambda i: i.isNotNull()))
    df = df.withColumn("_rep", F.coalesce(starts, F.expr("CAST(array() AS array<int>)")))
    # A window adds three words, less those that the next repeated window covers too.
    added = F.zip_with("_rep", F.slice("_rep", 2, F.greatest(F.size("_rep"), F.lit(1))),
                       lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    # Adding a zero that Spark holds for changeable keeps filters on a measurement above this
    # step. Moved below it, they would sort the windows anew for every window.
    zero = F.least(F.spark_partition_id(), F.lit(0))
    return df.withColumn("n_repeat_words", F.aggregate(added, F.lit(0).cast("long"), lambda s, x: s + x) + zero)


def rule_ledger(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: ``key``, its measurements and ``failed``, the bits of the rules it fails.

    ``docs`` needs ``key`` and ``text``; other columns are ignored. A null or
    empty text measures zero everywhere and fails ``few_words``. Repeated rows
    give one result each."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.select(key, text.alias("_t"), words(F.col("text")).alias("_w"), lines.alias("_l"))
    df = _repeat_words(df)
    letters = lambda pattern: F.length(F.regexp_replace("_t", pattern, "")).cast("long")
    df = df.select(
        key, F.size("_w").cast("long").alias("n_words"), letters(WHITE).alias("word_chars"),
        letters(r"[^#*$%&|<>]+").alias("n_symbols"),
        F.size("_l").cast("long").alias("n_lines"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", letters(r"[^\p{Lu}]+").alias("n_upper"))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return df.withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def keeps(policy: str) -> Column:
    """Whether a ledger row passes the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def accepted(docs: DataFrame, policy: str) -> DataFrame:
    """The documents that pass the policy, with all their columns."""
    rows = docs.select(F.struct("*").alias("_row"), "text")
    return rule_ledger(rows, key="_row").where(keeps(policy)).select("_row.*")


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: documents it fails, and those only it rejects.

    Works on the bits alone: rows are first counted per distinct bit set, of
    which there are at most two to the number of rules."""
    sets = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(policy))).alias("bits")).count()
    names = list(RULES)
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (sets.select("bits", "count", rules).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_only_this")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict of every document under the current policy."""
    return rule_ledger(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~keeps("base")).alias("base_failed"), keeps("v1").alias("kept"), "failed", "n_lines", "n_upper")
