"""Periodic runs against a direct search through all periods."""

import hashlib
import random

import numpy as np

from quarry.llm import periodic_runs


def expected(words):
    """Every period compared at every place; the smallest period of a stretch counts."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end + p - start >= max(6, 4 * p):
                found.setdefault((start, end + p), p)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapse(words, runs):
    lost = {k for s, n, p in runs for k in range(s + p, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in lost)


def test_few_symbols_hold_all_runs():
    """Sequences of two or three symbols, built from repeated pieces, are full of nested runs."""
    draw = random.Random(3)
    total = 0
    for _ in range(300):
        words = []
        while len(words) < 300:
            piece = [draw.randrange(3) for _ in range(draw.choice([1, 2, 3, 5, 8, 17, 30]))]
            words += piece * draw.randint(1, 7)
        got = periodic_runs.find_runs(np.array(words), len(words))
        assert [(s, e - s, p) for s, e, p in got.tolist()] == expected(words)
        total += len(got)
    assert total > 1_000


def test_texts_of_one_batch_stay_apart(spark, docs, sentence):
    long = " ".join([sentence(1, 700)] * 5)
    texts = ["no no no", "no no no", "no " * 6, None, "", " \t\n", "a b " * 4 + "a c", "a b a b a b",
             sentence(2) + " " + "x y z " * 9 + sentence(3), long, "é\tü\x0b" * 7, "one two " * 6]
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs(*texts)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts, 1):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = expected(words)
        assert [tuple(r) for r in got[k].runs] == runs
        assert got[k].n_words == len(words)
        assert got[k].collapsed == collapse(words, runs)
    assert [tuple(r) for r in got[10].runs] == [(0, 3_500, 700)]


def test_digests(spark, docs):
    texts = ["x x x x x x y a b a b a b a b", "a a a a a a b b b b b b", "one two", None]
    rows = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.periodic_runs(docs(*texts))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[1])[1:6] == (2, 7, 8, 2, 4_000)
    assert rows[1].runs_sha256 == sha("0,6,1\n7,8,2\n") and rows[1].collapsed_sha256 == sha("x y a b")
    assert tuple(rows[2])[1:6] == (2, 0, 6, 1, 6_000)
    assert tuple(rows[3]) == (3, 0, None, None, None, None, sha(""), sha("one two"))
    assert tuple(rows[4])[1:] == (0, None, None, None, None, sha(""), sha(""))


def test_odd_rows(spark):
    rows = [(None, "a " * 8, 1), (4, "b", 2), (4, "b", 2), (5, "word " * 40_000, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = periodic_runs.periodic_runs(docs)
    assert sorted((r.doc_id or 0, r.n_words, len(r.runs)) for r in got.collect()) == [
        (0, 8, 1), (4, 1, 0), (4, 1, 0), (5, 40_000, 1)]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
