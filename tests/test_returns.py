"""Chances of another sale, against the same model fitted by Newton's method."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans.returns import return_scores, shopper_return_scores
from quarry.sources.tables import read_table
from tests.sqlcheck import duck

HABITS = """
WITH sales AS (
  SELECT idcliente, total, coalesce(try_strptime(trim(data), '%Y-%m-%d'), try_strptime(trim(data), '%d/%m/%Y'))::DATE AS day
  FROM receipts),
habits AS (
  SELECT idcliente, date_diff('day', max(day), DATE '{day}') AS days_since_last, count(*) AS n_sales,
         sum(total::DECIMAL(18, 2))::DOUBLE AS sum_total FROM sales WHERE day <= '{day}' GROUP BY ALL)
SELECT *, idcliente IN (SELECT idcliente FROM sales WHERE year(day) = 2022) AS came_back FROM habits ORDER BY idcliente
"""


def chances(learn, score):
    """Maximum-likelihood logistic regression on centred and scaled columns."""
    mean, width = learn[:, 1:4].mean(0), learn[:, 1:4].std(0)
    columns = lambda rows: np.column_stack([np.ones(len(rows)), (rows[:, 1:4] - mean) / width])
    x, y, w = columns(learn), learn[:, 4], np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return 1 / (1 + np.exp(-columns(score) @ w))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_equals_the_likeliest_model(spark, request, which):
    root = request.getfixturevalue(which)
    learn, score = (np.array(duck(root).sql(HABITS.format(day=d)).fetchall(), float) for d in ("2021-12-31", "2022-12-31"))
    got = np.array(sorted(tuple(r) for r in shopper_return_scores(spark, root).collect()), float)
    assert np.allclose(got[:, :4], score[:, :4], rtol=1e-12)
    assert np.abs(got[:, 4] - chances(learn, score)).max() < 1e-3
    assert got[:, 4].std() > 0


def test_currency_does_not_matter(spark, sf):
    receipts, days = read_table(spark, sf, "receipts"), (dt.date(2021, 12, 31), dt.date(2022, 12, 31))
    one, other = ({r.idcliente: r.return_probability for r in return_scores(t, *days).collect()}
                  for t in (receipts, receipts.withColumn("total", F.col("total") * 100)))
    assert one.keys() == other.keys() and max(abs(one[k] - other[k]) for k in one) < 1e-4


def test_odd_receipts(spark):
    # Receipts made up for the test.
    rows = [(1, " 2022-03-01", None), (1, "01/05/2022 ", 2.5), (1, "2023-01-01", 9.0), (2, "soon", 1.0), (2, None, 1.0), (None, "2022-01-01", 1.0)]
    score = lambda rows: [tuple(r) for r in return_scores(
        spark.createDataFrame(rows, "idcliente long, data string, total double"), dt.date(2021, 12, 31), dt.date(2022, 5, 31)).collect()]
    assert score(rows) == [(1, 30, 2, 2.5, None)]
    assert score([]) == []
    (_, *_, chance), = score([(1, "2021-03-01", 1.0)])
    assert 0 <= chance < 0.01
