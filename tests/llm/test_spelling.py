"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(texts):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = n, len(near[w]), forms[w], counts.get(forms[w]), root
    return out


def found(df):
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in df.collect()}


@pytest.fixture
def texts():
    """Few letters, so that most words have several near ones, and counts from 3 to 3,000."""
    draw = random.Random(2)
    words = ["".join(draw.choice("abÀÿé") for _ in range(draw.randint(4, 6))) for _ in range(900)]
    many = [w for w in words for _ in range(draw.choice([1, 3, 3, 7, 20, 60]))]
    chain = ["planetary"] * 3_000 + ["planetar"] * 800 + ["planeta"] * 200 + ["planet"] * 60 + ["plane"] * 9 + ["plans"] * 3
    return [" ".join(many).upper().replace("À", "à"), "-".join(many), ", ".join(chain), None, "", "12 !?", "aaaaa AAAAA aaaaa"]


@pytest.mark.parametrize("most_blocks", [1 << 23, 3])
def test_all_pairs(docs, texts, monkeypatch, most_blocks):
    """Also with filters so full that they let nearly everything through."""
    monkeypatch.setattr(spelling, "_MOST_BLOCKS", most_blocks)
    monkeypatch.setattr(spelling, "_TOGETHER", 500)
    want = expected(texts)
    assert found(spelling.spelling_variants(docs(*texts))) == want
    assert want["plans"][4] == "planetary" and sum(n for _, n, *_ in want.values()) > 500


def test_hashes_of_edited_words():
    words = ["a", "banana", "zürich"]
    letters = spelling._Letters(words)
    whole = lambda *w: spelling._Letters(list(w)).hashes().tolist()
    assert letters.without(np.array([1, 3, 12])).tolist() == whole("anana", "baana", "züric")
    assert letters.replaced(np.array([0, 6, 8]), ord("o")).tolist() == whole("o", "banano", "zorich")


def test_long_words_and_no_words(spark, docs):
    long = "ab" * 30_000
    got = found(spelling.spelling_variants(docs(*[long + " " + long[:-1]] * 3)))
    assert got == {long: (3, 1, None, None, long), long[:-1]: (3, 1, None, None, long[:-1])}
    clashing = docs("x").selectExpr("text", "1 AS word", "2 AS n", "3 AS near")
    assert spelling.spelling_variants(clashing).count() == spelling.spelling_variants(clashing.limit(0)).count() == 0
