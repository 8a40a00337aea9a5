"""Top matches against the scores of all pairs."""

import random

import pytest

from quarry.llm import top_search
from quarry.sources.tables import read_table

SCHEMA = "vec_id long, vector array<long>"


def expected(queries, vectors, k):
    out = []
    for q, a in queries:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q)
        out += [(q, rank, v, -s) for rank, (s, v) in enumerate(scored[:k], 1)]
    return out


def found(queries, vectors, k):
    return sorted(tuple(r) for r in top_search.top_matches(queries, vectors, k).collect())


@pytest.mark.parametrize("size", [3, 2**25, 2**28])
def test_all_pairs(spark, monkeypatch, size):
    """Many ties at small components, sums beyond floating point at large ones; several blocks."""
    monkeypatch.setattr(top_search, "BLOCK", 60)
    draw = random.Random(size)
    rows = [(k, [draw.randint(-size, size) for _ in range(7)]) for k in range(200)]
    rows += [(k, rows[0][1]) for k in range(200, 260)]
    queries = [r for r in rows if r[0] % 3 == 0]
    assert found(spark.createDataFrame(queries, SCHEMA), spark.createDataFrame(rows, SCHEMA), 5) == expected(queries, rows, 5)


def test_odd_rows(spark):
    rows = [(1, [2, 0]), (1, [2, 0]), (1, [1, 0]), (2, [3]), (3, []), (4, None), (None, [9, 9]), (5, [-1, 5])]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS cutoff", "2 AS q_block")
    known = [(1, [1, 0]), (2, [3, 0]), (3, [0, 0]), (5, [-1, 5])]
    assert found(vectors, vectors, 5) == expected(known, known, 5)
    assert found(vectors.limit(0), vectors, 5) == found(vectors, vectors.limit(0), 5) == []


def test_only_finite_vectors_count(spark):
    rows = [(1, [0.5, -0.001]), (2, [0.5, float("nan")]), (3, [float("-inf")]), (4, [None, 1.0]), (5, None)]
    df = spark.createDataFrame(rows, "vec_id long, x array<float>")
    got = {r.vec_id: r.q for r in df.select("vec_id", top_search.quantised(df.x).alias("q")).collect()}
    assert got == {1: [128, -1], 2: None, 3: None, 4: None, 5: None}


def test_embeddings(spark, sf):
    table = read_table(spark, sf, "embeddings").collect()
    rows = [(r.vec_id, [int(256 * x // 1) for x in r.embedding]) for r in table]
    got = sorted(tuple(r) for r in top_search.embedding_matches(spark, sf).collect())
    assert got == expected([r for r in rows if r[0] % 50 == 0], rows, 5)
