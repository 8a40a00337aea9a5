"""Finding benchmark items in documents, small edits included.

An item may differ in a share of its characters. Cut into one piece more than
the edits allowed, at least one piece must occur unchanged. All pieces are
searched in one pass over a text; only around a found piece is the edit
distance of the whole item computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.edits import find_close
from quarry.sources.tables import read_table

#: Edits allowed, as a share of an item's characters.
EDIT_SHARE = 0.05
#: Characters of benchmark text that are searched in one pass; a larger benchmark takes several.
BLOCK_CHARS = 4_000_000


def plain(text: Column) -> Column:
    """Lower-case letters and digits with single spaces between words."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def pieces(item: str) -> list[tuple[int, str]]:
    """Start and text of each piece of an item."""
    n = int(len(item) * EDIT_SHARE) + 1
    cuts = [len(item) * k // n for k in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def search_tree(items: list[str]) -> ahocorasick.Automaton:
    found: dict[str, list[tuple[int, int]]] = {}
    for k, item in enumerate(items):
        for start, piece in pieces(item):
            found.setdefault(piece, []).append((k, start))
    tree = ahocorasick.Automaton()
    for piece, places in found.items():
        tree.add_word(piece, (len(piece), places))
    tree.make_automaton()
    return tree


def matches(text: str, items: list[str], tree: ahocorasick.Automaton) -> dict[int, tuple[int, int]]:
    """For each item in the text: its least distance and where that match ends."""
    starts: dict[int, set[int]] = {}
    for end, (size, places) in tree.iter(text):
        for k, offset in places:
            starts.setdefault(k, set()).add(end + 1 - size - offset)
    out = {}
    for k, guesses in starts.items():
        item, most = items[k], int(len(items[k]) * EDIT_SHARE)
        if not most:
            # Short items allow no edit; inside of longer words they mean nothing.
            ends = [s + len(item) for s in guesses if text[max(0, s - 1):s] in ("", " ") and text[s + len(item):s + len(item) + 1] in ("", " ")]
            if ends:
                out[k] = 0, min(ends)
            continue
        done = best = None
        for start in sorted(guesses):
            if done is not None and start <= done:
                continue  # the stretch searched last covers this start too
            a, b = max(0, start - most), start + len(item) + 3 * most
            distance, end = find_close(item, text[a:b])
            done = start + most
            if distance <= most and (best is None or distance < best[0]):
                best = distance, a + end
        if best:
            out[k] = best
    return out


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``distance`` (edits) and
    ``match_end`` (in the text reduced to lower-case words). Null and empty
    texts hold nothing and are found nowhere; an empty benchmark finds nothing.
    A repeated row is reported again."""
    wanted = items.select("item_id", plain(F.col("text")).alias("t")).where("t != ''").distinct()
    blocks = 1 + int(wanted.agg(F.sum(F.length("t"))).first()[0] or 0) // BLOCK_CHARS
    texts = docs.select("doc_id", plain(F.col("text")).alias("t"))
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {items.schema['item_id'].dataType.simpleString()}, distance int, match_end int")
    item_type = wanted.schema["item_id"]

    def search(rows: list) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(([r[0] for r in rows], [r[1] for r in rows]))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, passages = shared.value
            tree = search_tree(passages) if passages else None
            for batch in batches:
                doc, hits = [], []
                for k, text in enumerate(batch.column(1).to_pylist() if tree else []):
                    for item, (distance, end) in matches(text, passages, tree).items():
                        doc.append(k)
                        hits.append((ids[item], distance, end))
                columns = [pa.array([h[0] for h in hits], arrow_type), *(pa.array([h[j] for h in hits], pa.int32()) for j in (1, 2))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc, pa.int64())), *columns],
                                                 ["doc_id", "item_id", "distance", "match_end"])

        return texts.mapInArrow(scan, schema)

    from pyspark.sql.pandas.types import to_arrow_type
    arrow_type = to_arrow_type(item_type.dataType)
    # Each block holds about BLOCK_CHARS characters, however large the benchmark is.
    return reduce(DataFrame.union, [
        search(wanted.where(F.pmod(F.xxhash64("t"), F.lit(blocks)) == k).collect()) for k in range(blocks)])


def drop_contaminated(docs: DataFrame, items: DataFrame, min_chars: int = 1) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns.

    With ``min_chars``, shorter items don't count; in some benchmarks they are everyday phrases."""
    found = find_items(docs, items.where(F.length(plain(F.col("text"))) >= min_chars)).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(found, docs["doc_id"] == found["_leak"], "left_anti")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
