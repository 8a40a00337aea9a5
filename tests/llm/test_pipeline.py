"""The whole pipeline on small tables with odd rows."""

import os
import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, words string"


@pytest.fixture
def run(spark, tmp_path):
    def run(rows, items=((1, None), (2, ""))):
        # A column of no meaning stands for whatever else a table may hold.
        full = [(k, t, None, "web", None if t is None else len(t), "x") for k, t in rows]
        spark.createDataFrame(full, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return corpus_pipeline.run(spark, str(tmp_path))
    return run


@pytest.fixture
def prose():
    """Lines of invented words that look like sentences."""
    def prose(seed, lines=12):
        draw = random.Random(seed)
        word = lambda: "".join(draw.choice("bdklmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))
        return "\n".join(" ".join(word() for _ in range(11)).capitalize() + "." for _ in range(lines))
    return prose


def test_every_stage_takes_effect(run, prose):
    good = {k: prose(k) for k in (1, 2, 3)}
    shared = prose(50, 1)
    near = good[1].replace(".\n", " too.\n", 2)
    item = prose(60, 3)
    rows = [*good.items(), (4, "$$ ## " * 40), (5, f"{prose(5)}\n{shared}"), (6, f"{shared}\n{prose(6)}"), (7, good[2]),
            (8, near), (9, f"{prose(9)}\n{item}\n{prose(10)}"), (10, None), (11, ""), (None, prose(12)), (3, good[3])]
    out = run(rows, [(1, item), (2, None)])
    assert out.columns == ["doc_id", "ids", "n_tokens", "text"]
    texts = {}
    for r in out.collect():
        assert r.n_tokens == len(r.ids)
        texts.setdefault(r.doc_id, []).append(r.text)
    assert texts[1] == [good[1]] and texts[2] == [good[2]] and texts[3] == [good[3]] * 2
    assert texts[5] == [f"{prose(5)}\n{shared}"] and texts[6] == [prose(6)]
    assert texts[None] == [prose(12)]
    assert not {4, 7, 9, 10, 11} & texts.keys()


def test_no_documents(run):
    assert run([]).count() == 0
