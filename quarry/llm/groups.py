"""Connected groups of similar items, found from shared buckets.

Items that share a bucket are candidates. In each bucket all items are first
compared with one leader; what that connects needs no further comparison. Only
items left outside their bucket's largest group are then compared with the
bucket's other groups. So a bucket of n copies costs n comparisons, not n
squared, and yet no link between two groups is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its smallest node) for every node of the edges ``a``, ``b``.

    Each round hangs the neighbours of every node on the smallest of them, first
    the larger ones, then the smaller ones, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain."""
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                                               .alias("e")).select("e.*").where("a != b").distinct())
        edges = staged(edges, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            # Every node now hangs on its group's smallest.
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())
        state = now


def linked_groups(members: DataFrame, payload: Callable[[DataFrame], DataFrame],
                  similar: Callable[[DataFrame], DataFrame],
                  close: Callable[[Column, Column], Column] | None = None, keep_marks: bool = False,
                  known: DataFrame | None = None, fetch_late: bool = False) -> DataFrame:
    """``node`` and ``group`` of every item that is similar to another one.

    ``members``: ``bucket`` and ``node`` (both integers). ``payload`` gets the nodes
    that share a bucket and returns ``node`` with the ``item`` to compare.
    ``similar`` gets candidate pairs ``a``, ``b`` with ``item_a`` and ``item_b``
    and returns ``a`` and ``b`` of those that are similar. With ``close``,
    ``members`` also has a ``mark``; a bucket of only two items counts if their
    marks are close, which spares fetching items that met by chance.
    ``keep_marks`` stores the marks and holds every other pair to ``close`` too.
    ``known`` has links ``a``, ``b`` found before; they count like those found here.
    ``fetch_late`` suits items that seldom meet: it fetches them only for pairs whose marks, structs, are close."""
    item = F.struct("node", "mark") if close else F.struct("node")
    marks = ["mark"] if keep_marks else []
    if fetch_late:
        # Nearly all buckets hold one item, so sending every item once is cheaper than a join with the leaders.
        # They are sent before the window adds its columns, with the marks' fields side by side, as rows are small then.
        if close:
            fields = members.schema["mark"].dataType.names
            flat = members.select("bucket", "node", *[F.col(f"mark.{f}").alias(f"mark_{f}") for f in fields])
            members = flat.repartition("bucket").select(
                "bucket", "node", F.struct(*[F.col(f"mark_{f}").alias(f) for f in fields]).alias("mark"))
        inside = Window.partitionBy("bucket")
        leads = members.select("bucket", "node", *marks, F.min(item).over(inside).alias("low"),
                               F.max(item).over(inside).alias("high"), F.count("*").over(inside).alias("n"))
    else:
        leads = members.groupBy("bucket").agg(F.min(item).alias("low"), F.max(item).alias("high"), F.count("*").alias("n"))
    leads = leads.where("low.node != high.node")
    if close:
        leads = leads.where((F.col("n") > 2) | close(F.col("low.mark"), F.col("high.mark")))
    lead = [F.col("low.node").alias("lead"), *([F.col("low.mark").alias("lead_mark")] if keep_marks else [])]
    near = lambda a, b: close(F.col(a), F.col(b)) if keep_marks else F.lit(True)
    together = (leads.select("bucket", "node", *marks, *lead) if fetch_late
                else members.select("bucket", "node", *marks).join(leads.select("bucket", *lead), "bucket"))
    crowded = staged(together.distinct(), "crowded")
    fetch = lambda nodes: staged(payload(nodes.distinct()), "items")
    every = None if fetch_late else fetch(crowded.select("node"))

    def links(pairs: DataFrame, name: str) -> DataFrame:
        if fetch_late:
            pairs = staged(pairs, "pairs")
        items = fetch(pairs.select(F.explode(F.array("a", "b")).alias("node"))) if fetch_late else every
        side = lambda s: items.select(F.col("node").alias(s), F.col("item").alias(f"item_{s}"))
        return staged(similar(pairs.join(side("b"), "b").join(side("a"), "a")).select("a", "b"), name)

    first = links(crowded.where("node != lead").where(near("lead_mark", "mark"))
                  .select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct(), "links")
    first = first if known is None else first.union(known)
    found = components(first)
    grouped = staged(crowded.join(found, "node", "left")
                     .select("bucket", "node", "lead", *marks, F.coalesce("group", "node").alias("group")), "grouped")
    parts = grouped.groupBy("bucket", "group").count().groupBy("bucket").agg(
        F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("n")).where("n > 1")
    rest = grouped.join(parts.select("bucket", "main"), "bucket")
    # The leader has met everyone in its bucket.
    rest = rest.where("node != lead")
    side = lambda s: [F.col("node").alias(s), F.col("group").alias(f"group_{s}"), *[F.col(m).alias(f"mark_{s}") for m in marks]]
    outside = rest.where("group != main").select("bucket", "main", *side("u"))
    # Two outsiders meet once, not in both orders.
    pairs = (outside.join(rest.select("bucket", *side("v")), "bucket")
             .where("group_u != group_v AND (group_v = main OR u < v)").where(near("mark_u", "mark_v"))
             .select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")).distinct())
    second = links(pairs, "late_links")
    return components(first.union(second)) if not second.isEmpty() else found
