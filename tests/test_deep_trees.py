"""Trees of full depth against plain computations on made-up points."""

import numpy as np
import pytest
from quarry.ml.deep_trees import  grow, times_drawn


def _plain(x, y, w, depth):
    """Predictions of one tree, grown by trying every split of every node."""
    mean = np.average(y, weights=w)
    error = lambda k: np.sum(w[k] * (y[k] - np.average(y[k], weights=w[k])) ** 2)
    best = (error(np.full(len(y), True)) - 1e-9, None)
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            low = x[:, f] <= cut
            best = min(best, (error(low) + error(~low), (f, cut)), key=lambda b: b[0])
    if best[1] is None or not depth:
        return np.full(len(y), mean)
    low, out = x[:, best[1][0]] <= best[1][1], np.empty(len(y))
    for side in (low, ~low):
        out[side] = _plain(x[side], y[side], w[side], depth - 1)
    return out


@pytest.mark.parametrize("deepest", [2, 30])
def test_grown_trees_equal_the_best_splits(deepest):
    rng = np.random.default_rng(4)
    part, x = np.repeat([0, 1, 2], [1, 60, 90]), rng.integers(0, 7, (151, 3)).astype(float)
    y, w = rng.normal(size=151), rng.integers(1, 4, 151).astype(float)
    nodes, owner, depth = grow(x, y, w, part, np.zeros(3, int), deepest)
    leaf = nodes.reached(x, part)
    assert (owner[leaf] == part).all() and depth.max() <= deepest
    for k in range(3):
        own = part == k
        assert nodes.number[leaf[own]] == pytest.approx(_plain(x[own], y[own], w[own], deepest))


def _frame(spark, n):
    rng = np.random.default_rng(n)
    x, noise = rng.normal(size=(n, 2)), rng.normal(scale=0.5, size=n)
    return spark.createDataFrame([(k, float(a), float(b), float(3 * a + b + e)) for k, ((a, b), e) in enumerate(zip(x, noise))],
                                 "id long, a double, b double, y double")


def test_bootstrap_draws_as_many_rows_as_there_are():
    row = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 100_000)
    w, other = times_drawn(row, 0, 7), times_drawn(row, 1, 7)
    assert w.mean() == pytest.approx(1, abs=0.02) and (w == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)
    assert abs(np.corrcoef(w, other)[0, 1]) < 0.02
