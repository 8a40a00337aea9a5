"""Byte-level BPE encoding by guessing and checking, and decoding.

Greedy longest match proposes the tokens of a word. A token sequence is the
exact encoding of a word if and only if every adjacent pair of it is: that is,
encoding the two tokens' joined bytes gives back the same two. All pairs of all
new words are looked up at once; only words with a failing pair are merged
step by step.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: The split pattern of this kind of vocabulary.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Encoded words and checked pairs that a worker remembers; beyond that it starts anew.
MAX_WORDS = 400_000
MAX_PAIRS = 2_000_000
#: Characters that are encoded together.
CHUNK_CHARS = 2_000_000
#: Words of more bytes keep their merges in a heap, so that the time doesn't grow with the square of the length.
LONG_WORD = 200


def byte_letters() -> dict[str, int]:
    """The letters by which vocabulary files write bytes: printable ones stand for
    themselves, the others for the letters from code point 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes texts by one vocabulary file (its JSON text)."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.ids = {raw(token): i for token, i in vocab.items()}
        self.bytes = {i: token for token, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes |= {i: text.encode() for text, i in self.special.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [vocab[a + b] for a, b in merges]
        self.no_rank = len(merges)
        self.reach: dict[bytes, int] = {}  # length of the longest token with these first four bytes
        for token in self.ids:
            self.reach[token[:4]] = max(self.reach.get(token[:4], 0), len(token))
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self.split = regex.compile(SPLIT)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, list[int]] = {}
        self.pairs = np.zeros(0, np.int64)  # checked pairs, sorted, and whether each is right
        self.right = np.zeros(0, bool)

    def merged(self, word: bytes) -> list[int]:
        """The exact encoding: the merge of lowest rank first, leftmost on ties."""
        if len(word) > LONG_WORD:
            return self.merged_long(word)
        ids = [self.single[b] for b in word]
        rank, none = self.ranks.get, self.no_rank
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (lowest := min(ranks)) != none:
            k = ranks.index(lowest)
            ids[k:k + 2] = [self.made[lowest]]
            del ranks[k]
            if k < len(ranks):
                ranks[k] = rank((ids[k], ids[k + 1]), none)
            if k:
                ranks[k - 1] = rank((ids[k - 1], ids[k]), none)
        return ids

    def merged_long(self, word: bytes) -> list[int]:
        """The same for a long word. A merged token stands where its left part stood."""
        ids, size, rank = [self.single[b] for b in word], len(word), self.ranks.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        todo = [(r, k) for k, pair in enumerate(zip(ids, ids[1:])) if (r := rank(pair)) is not None]
        heapify(todo)
        while todo:
            lowest, k = heappop(todo)
            right = after[k]
            # Either part may have been merged since with another neighbour.
            if ids[k] is None or right == size or rank((ids[k], ids[right])) != lowest:
                continue
            ids[k], ids[right] = self.made[lowest], None
            after[k] = right = after[right]
            if right < size:
                before[right] = k
                if (r := rank((ids[k], ids[right]))) is not None:
                    heappush(todo, (r, k))
            if (left := before[k]) >= 0 and (r := rank((ids[left], ids[k]))) is not None:
                heappush(todo, (r, left))
        return [i for i in ids if i is not None]

    def longest_match(self, word: bytes) -> list[int]:
        out, at, ids, size = [], 0, self.ids, len(word)
        while at < size:
            end = at + self.reach.get(word[at:at + 4], 3)
            while (token := ids.get(word[at:end])) is None:
                end -= 1
            out.append(token)
            at += len(self.bytes[token])
        return out

    def pairs_right(self, pairs: np.ndarray) -> np.ndarray:
        """Whether each pair, written as first * 2^32 + second, survives joint encoding."""
        wanted, back = np.unique(pairs, return_inverse=True)
        at = np.minimum(np.searchsorted(self.pairs, wanted), max(len(self.pairs) - 1, 0))
        new = wanted[self.pairs[at] != wanted] if len(self.pairs) else wanted
        if len(new):
            checked = np.array([self.merged(self.bytes[p >> 32] + self.bytes[p & 0xFFFFFFFF])
                                == [p >> 32, p & 0xFFFFFFFF] for p in new.tolist()], bool)
            if len(self.pairs) > MAX_PAIRS:
                self.pairs, self.right = np.zeros(0, np.int64), np.zeros(0, bool)
                return self.pairs_right(pairs)
            both = np.concatenate([self.pairs, new])
            order = np.argsort(both, kind="stable")
            self.pairs, self.right = both[order], np.concatenate([self.right, checked])[order]
        return self.right[np.searchsorted(self.pairs, wanted)][back]

    def learn(self, words: list[str]) -> None:
        raw = [w.encode() for w in words]
        guess = [self.longest_match(w) for w in raw]
        sizes = np.fromiter(map(len, guess), np.int64, len(guess))
        flat = np.fromiter(chain.from_iterable(guess), np.int64, int(sizes.sum()))
        word = np.repeat(np.arange(len(guess)), sizes)
        inside = word[1:] == word[:-1]
        wrong = np.zeros(len(guess), bool)
        if inside.any():
            pairs = (flat[:-1] << 32 | flat[1:])[inside]
            wrong[word[1:][inside][~self.pairs_right(pairs)]] = True
        for k in np.flatnonzero(wrong).tolist():
            guess[k] = self.merged(raw[k])
        self.known.update(zip(words, guess))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text. Special tokens written in a text become their ids."""
        parts: list[list[str]] = []
        for text in texts:
            if self.cut and any(s in text for s in self.special):
                parts.append([w for piece in self.cut.split(text) for w in
                              ([piece] if piece in self.special else self.split.findall(piece))])
            else:
                parts.append(self.split.findall(text))
        if len(self.known) > MAX_WORDS:
            self.known = {}
        self.known.update({s: [i] for s, i in self.special.items()})
        self.learn(list(set(chain.from_iterable(parts)).difference(self.known)))
        known = self.known.__getitem__
        return [list(chain.from_iterable(map(known, words))) for words in parts]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


_CODECS: dict[int, Codec] = {}


def _codec(spec: str) -> Codec:
    """One codec per worker process and vocabulary, so that what it learned stays."""
    key = hash(spec)
    if key not in _CODECS:
        _CODECS[key] = Codec(spec)
    return _CODECS[key]


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_CHARS:
            yield texts[start:k + 1]
            start, size = k + 1, 0
    if start < len(texts):
        yield texts[start:]


def encode_texts(docs: DataFrame, spec: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text.

    ``spec`` is the JSON text of a byte-level BPE vocabulary file. With
    ``decoded`` the text that the ids give back is added. A null or empty text
    has no ids; repeated rows give one result each; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, ids array<int>" + (", decoded string" if decoded else "")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            texts, start = batch.column(1).to_pylist(), 0
            for chunk in _chunks(texts):
                found = codec.encode(chunk)
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                flat = np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]))
                out = [batch.column(0).slice(start, len(chunk)), pa.ListArray.from_arrays(ends, flat)]
                if decoded:
                    out.append(pa.array([codec.decode(ids) for ids in found], pa.string()))
                start += len(chunk)
                yield pa.RecordBatch.from_arrays(out, ["doc_id", "ids", "decoded"][:len(out)])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, spec: str) -> DataFrame:
    """``doc_id`` and the ``text`` of each row's ``ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)
    key = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = [codec.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {key}, text string")


def read_spec(path: str | None = None) -> str:
    """The vocabulary file's text. Without a path: ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def digests(docs: DataFrame, spec: str) -> DataFrame:
    """Per document: token count and SHA-256 of its ids (decimal, joined by commas) and of the decoded text."""
    coded = encode_texts(docs, spec, decoded=True)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token digests of every document."""
    return digests(read_table(spark, root, "documents"), read_spec())
