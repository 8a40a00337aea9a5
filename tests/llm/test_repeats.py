"""Removal of repeated windows against a direct search through all of them."""

import random

import numpy as np
import pytest

from quarry.llm import byte_repeats, word_repeats


def expected(texts, window, cut):
    seen, out = set(), {}
    for doc_id, text in enumerate(texts, 1):
        symbols, lost = cut(text), set()
        for k in range(len(symbols) - window + 1):
            piece = tuple(symbols[k:k + window])
            if piece in seen:
                lost.update(range(k, k + window))
            seen.add(piece)
        out[doc_id] = len(symbols), len(lost), [s for k, s in enumerate(symbols) if k not in lost]
    return out


@pytest.fixture
def texts(sentence):
    """Texts that share passages at different places, overlap themselves, or repeat whole."""
    draw = random.Random(5)
    passages = [sentence(k, 45) for k in range(4)]
    out = [" ".join([sentence(100 + k, 9), draw.choice(passages), sentence(200 + k, 7), draw.choice(passages)[20:]])
           for k in range(40)]
    return [*out, out[3], "no " * 90, "é" + "ab" * 150, "short", "one\ttwo\x0bthree " * 9, sentence(1, 45) + "!"]


def test_words(docs, texts):
    want = expected(texts, 20, lambda t: t.split())
    got = word_repeats.remove_repeats(docs(*texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept.split()) for r in got} == want
    assert sum(r.n_removed for r in got) > 1_000


def test_bytes(docs, texts):
    want = expected(texts, 100, lambda t: t.encode())
    got = byte_repeats.remove_repeats(docs(*texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, list(r.kept)) for r in got} == want
    assert all((r.n_spans == 0) == (r.n_removed == 0) for r in got)


@pytest.mark.parametrize("module, length, join", [(word_repeats, 20, " ".join), (byte_repeats, 100, lambda w: " ".join(w).encode())])
def test_ids_that_repeat(spark, sentence, module, length, join):
    """Rows that repeat count once; two texts under one id are two documents."""
    passage, other, alone = sentence(1, 60), sentence(2, 60), sentence(3, 60)
    rows = [(5, f"{other} {passage}"), (2, passage), (2, passage), (7, alone), (7, alone), (7, None), (3, other), (3, f"x {other}")]
    left = module.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted((r.doc_id, r.n_removed > 0, len(r.kept)) for r in left)
    size = len(join(passage.split()))
    assert len(got) == len(rows)
    assert got[:2] == [(2, False, size)] * 2
    assert [x[:2] for x in got[2:4]] == [(3, False), (3, True)]
    assert got[4][1] and got[4][2] <= 1
    assert got[5:] == [(7, False, 0), *[(7, False, len(join(alone.split())))] * 2]


def test_windows_that_occur_twice_share_a_class():
    """Short texts of few symbols, so that the index's last symbol also stands inside of windows."""
    draw = random.Random(7)
    cases = [([[2, 4, 0, 5, 1], [4, 0, 5, 1, 5]], 4)]
    cases += [([[draw.randrange(4) for _ in range(draw.randint(5, 12))] for _ in range(4)], draw.randint(2, 5))
              for _ in range(500)]
    for pieces, window in cases:
        n = np.array([len(p) - window + 1 for p in pieces])
        found = word_repeats.classes(np.concatenate(pieces), np.cumsum([0, *map(len, pieces)]), n, window)
        windows = [tuple(p[k:k + window]) for p in pieces for k in range(len(p) - window + 1)]
        assert len(set(zip(found.tolist(), windows))) == len(set(found.tolist())) == len(set(windows))


def test_frequent_passage_is_dealt_by_window(docs, sentence, monkeypatch):
    from quarry.llm import repeats
    monkeypatch.setattr(repeats, "SHARD_SYMBOLS", 900)
    texts = [sentence(k, 12) + " " + sentence(0, 24) + " " + sentence(50 + k, 12) for k in range(1, 12)]
    got = word_repeats.remove_repeats(docs(*texts)).collect()
    assert {r.doc_id: r.n_removed for r in got} == {k: 0 if k == 1 else 24 for k in range(1, 12)}


def test_copies_of_a_frequent_passage_do_not_gather_in_a_shard(docs, sentence, monkeypatch):
    from pyspark.sql import functions as F

    from quarry.llm import repeats, texts
    monkeypatch.setattr(repeats, "SHARD_SYMBOLS", 900)

    def bounded(text, ends, n, window):
        if len(text) > 900:
            raise ValueError(f"{len(text)} symbols in one shard")
        return word_repeats.classes(text, ends, n, window)

    table = docs(*(sentence(k, 12) + " " + sentence(0, 24) + " " + sentence(200 + k, 12) for k in range(1, 121)))
    found = repeats.repeated_windows(table.select("doc_id", "text"), texts.hashed(texts.words(F.col("text"))), 20, 8, bounded)
    assert {r.doc_id: {s for run in r.runs for s in range(run.start, run.start + run.n)} for r in found.collect()} == {
        k: set(range(12, 17)) for k in range(2, 121)}
