"""Spelling variants: words one edit apart, each led to the more frequent form.

Every word's deletions and replacements are generated, but only as hash values:
Bloom filters of the vocabulary, one for each word length, tell which of them may be
words. Just these are spelt out and shuffled to an exact join with the
vocabulary, which removes what the filters let through by chance. The filters'
size is bounded; a fuller filter lets more through but loses no word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import staged

#: Letters of words: A to Z in either case, and U+00C0 to U+00FF as they are.
WORD = r"([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ALPHABET = [*map(ord, LOWER), *range(0xC0, 0x100)]

#: Filter bits for each word, and blocks of 64 bits (64 MB) that all filters share at most.
_BITS = 16
_MOST_BLOCKS = 1 << 23
#: Longer words share one filter.
_LAST_LENGTH = 64
#: Letters whose edits are tested at once.
_TOGETHER = 1 << 17

_ODD = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_ODD, -1, 1 << 64))


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n`` for the words of all texts with ``shortest`` letters and ``least`` occurrences or more.

    Words are unbroken runs of letters (:data:`WORD`); only A to Z are lower-cased.
    Null texts have none."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(1))).alias("word"))
    words = words.where(F.length("word") >= shortest).select(F.translate("word", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


class _Letters:
    """The letters of some words in one row, with sums that give the hash of any edited word.

    A word's hash is the sum of its letters' values times rising powers of an odd number, modulo 2^64."""

    def __init__(self, words: list[str]):
        self.code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.length = np.array([len(w) for w in words])
        self.word = np.repeat(np.arange(len(words)), self.length)
        first = np.cumsum(self.length) - self.length
        self.place = np.arange(len(self.code)) - first[self.word]
        powers = np.cumprod(np.full(self.length.max(), _ODD, np.uint64))
        self.power = powers[self.place]
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(self.value(self.code) * self.power)])
        self.first, self.last = self.sums[first], self.sums[first + self.length]

    @staticmethod
    def value(code: np.ndarray) -> np.ndarray:
        x = (code.astype(np.uint64) + np.uint64(1)) * np.uint64(_ODD)
        return (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)

    def hashes(self) -> np.ndarray:
        return self.last - self.first

    def without(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the words without the letter at these places of the row."""
        word = self.word[at]
        return self.sums[at] - self.first[word] + (self.last[word] - self.sums[at + 1]) * _INVERSE

    def replaced(self, at: np.ndarray, code: int) -> np.ndarray:
        """Hashes of the words with another letter at these places of the row."""
        change = self.value(np.array([code])) - self.value(self.code[at])
        return (self.last - self.first)[self.word[at]] + change * self.power[at]


def _slots(hashes: np.ndarray, length: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of each hash; ``blocks`` holds where the filter of each length begins."""
    x = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    length = np.minimum(length, _LAST_LENGTH)
    size = (blocks[length + 1] - blocks[length]).astype(np.uint64)
    block = blocks[length] + (x >> np.uint64(24)) % np.maximum(size, 1).astype(np.uint64)
    one, low = np.uint64(1), np.uint64(63)
    bits = one << (x & low) | one << (x >> np.uint64(6) & low) | one << (x >> np.uint64(12) & low)
    return np.where(size > 0, block.astype(np.int64), -1), bits | one << (x >> np.uint64(18) & low)


def _filters(vocabulary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The filters of all lengths in one array, and where each begins."""
    length = F.least(F.length("word"), F.lit(_LAST_LENGTH)).alias("length")
    counts = dict(vocabulary.groupBy(length).count().collect())
    wanted = np.array([counts.get(k, 0) * _BITS / 64 for k in range(_LAST_LENGTH + 1)])
    sizes = np.ceil(wanted * min(1, _MOST_BLOCKS / max(1, wanted.sum())))
    blocks = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                letters = _Letters(batch.column(0).to_pylist())
                block, bits = _slots(letters.hashes(), letters.length, blocks)
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    filled = (vocabulary.select("word").mapInArrow(fill, "block long, bits long")
              .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(blocks[-1] + 1, np.uint64)
    table[filled["block"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return table, blocks


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair of words one inserted, deleted or replaced letter apart, once: ``word, n, near, near_n``.

    ``vocabulary`` holds each word once, with its ``n``. The longer word of a pair finds the
    shorter; of two equally long ones, that with the later letter finds the other."""
    table, blocks = _filters(vocabulary)
    shared = vocabulary.sparkSession.sparkContext.broadcast(table)

    def probe(words: list[str], n: list[int]) -> pa.RecordBatch:
        letters, table = _Letters(words), shared.value
        rows, near = [], []

        def test(at: np.ndarray, hashes: np.ndarray, shorter: int, letter: str) -> None:
            block, bits = _slots(hashes, letters.length[letters.word[at]] - shorter, blocks)
            hit = at[(block >= 0) & (table[block] & bits == bits)]
            for k, p in zip(letters.word[hit].tolist(), letters.place[hit].tolist()):
                rows.append(k)
                near.append(words[k][:p] + letter + words[k][p + 1:])

        # Of equal neighbours any one may go: the result is the same.
        again = np.zeros(len(letters.code), bool)
        again[1:] = (letters.code[1:] == letters.code[:-1]) & (letters.place[1:] > 0)
        at = np.flatnonzero(~again)
        test(at, letters.without(at), 1, "")
        for code in _ALPHABET:
            at = np.flatnonzero(letters.code > code)
            test(at, letters.replaced(at, code), 0, chr(code))
        return pa.RecordBatch.from_arrays([pa.array([words[k] for k in rows], pa.string()),
                                           pa.array([n[k] for k in rows], pa.int64()), pa.array(near, pa.string())],
                                          ["word", "n", "near"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = (c.to_pylist() for c in batch.columns)
            begin = size = 0
            for k, word in enumerate(words, 1):
                size += len(word)
                if size >= _TOGETHER or k == len(words):
                    yield probe(words[begin:k], n[begin:k])
                    begin, size = k, 0

    maybe = vocabulary.select("word", "n").mapInArrow(search, "word string, n long, near string")
    return maybe.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends; every round doubles the steps."""
    roots, going = forms.select("word", F.col("form").alias("root")), True
    while going:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(roots.join(onward, "root", "left"), "spelling_roots")
        going = not moved.where("next IS NOT NULL").isEmpty()
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the texts with the form it probably stands for.

    Returns ``word``, ``n`` (occurrences), ``n_near`` (words one edit apart), ``form``, ``form_n`` and
    ``root``. The form is the most frequent near word, the first in code-point order on ties, if
    it occurs at least ``ratio`` times as often as the word, else null; ``ratio`` must exceed 1.
    The root is where following the forms ends, the word itself if it has none. ``docs`` needs
    ``text``; repeated rows count each time, null texts have no words and other columns are
    ignored. See :func:`word_counts` for what a word is."""
    vocabulary = staged(word_counts(docs, shortest, least), "vocabulary")
    both = near_words(vocabulary).select(F.inline(F.array(
        F.struct("word", "n", F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")).alias("other")),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                 F.struct((-F.col("n")).alias("rank"), F.col("word").alias("form")).alias("other")))))
    found = both.groupBy("word").agg(F.count("*").alias("n_near"),
                                     F.min(F.when(-F.col("other.rank") >= ratio * F.col("n"), F.col("other"))).alias("best"))
    known = staged(vocabulary.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"),
        (-F.col("best.rank")).alias("form_n")), "spelling_forms")
    roots = _last_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
