"""Profiles and distribution summaries: describe, quantiles, bins, correlation, trend.

Each summary is one aggregate pass (or a fixed small number) whatever the
number of columns. Scalar results that later steps need as constants (a
range, a count) are fetched as one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.cleaning import is_missing, q
from quarry.operators.windows import sequential_id


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: non-missing count, mean, sample standard deviation, min and max."""
    structs = []
    for c in cols:
        v = F.when(~is_missing(df, c), q(c))
        structs.append(F.struct(F.lit(c).alias("column_name"), F.count(v).alias("n"),
                                F.avg(v).cast("double").alias("mean"),
                                F.stddev_samp(v).cast("double").alias("stddev"),
                                F.min(v).alias("min"), F.max(v).alias("max")))
    one = df.agg(*[s.alias(f"s{i}") for i, s in enumerate(structs)])
    return one.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(cols))])))


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> dict:
    """Exact quantiles with linear interpolation at ``(n - 1) * p``.

    Values are ranked with :func:`sequential_id` (a range shuffle, no single
    task sees all values); only the two neighbours of each requested
    position are fetched. Returns ``{"n": n, p: value}``.
    """
    # A random tie-break lets a heavily repeated value spread over several
    # ranges; the order among equal values does not change any quantile.
    vals = df.select(q(col).alias("v"), F.rand(17).alias("_tie")).where(~is_missing(df, col))
    ranked = sequential_id(vals, [F.col("v").asc(), F.col("_tie").asc()], "pos", start=0).cache()
    n = ranked.count()
    out: dict = {"n": n}
    if n == 0:
        out.update({p: None for p in probs})
        ranked.unpersist()
        return out
    wanted = set()
    for p in probs:
        h = (n - 1) * p
        wanted.update({math.floor(h), math.ceil(h)})
    got = {r["pos"]: r["v"] for r in ranked.where(F.col("pos").isin(*sorted(wanted))).collect()}
    ranked.unpersist()
    for p in probs:
        h = (n - 1) * p
        lo, hi = math.floor(h), math.ceil(h)
        out[p] = got[lo] + (h - lo) * (got[hi] - got[lo])
    return out


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; the maximum goes to the last bin.

    Bin ``b`` holds ``[lo + b*w, lo + (b+1)*w)``. All bins are returned, empty
    ones with 0. If all values are equal, bin 0 holds them all.
    """
    v = F.when(~is_missing(df, col), q(col))
    stats = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    spark = df.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        counts = all_bins.select("bin", F.lit(0).cast("bigint").alias("n"))
        return counts.select("bin", F.lit(None).cast("double").alias("bin_lo"),
                             F.lit(None).cast("double").alias("bin_hi"), "n")
    w = (hi - lo) / bins
    binned = df.select(_bin_of(v, lo, w, bins).alias("bin")).where(F.col("bin").isNotNull())
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_lo"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).alias("n")))


def _bin_of(v: Column, lo: float, w: float, bins: int) -> Column:
    """Bin index by the interval definition, correcting floor() at float edges."""
    if w == 0:
        return F.when(v.isNotNull(), F.lit(0))
    b = F.floor((v - F.lit(lo)) / F.lit(w)).cast("int")
    b = (F.when(v < F.lit(lo) + b * F.lit(w), b - 1)
          .when(v >= F.lit(lo) + (b + 1) * F.lit(w), b + 1).otherwise(b))
    return F.when(v.isNotNull(), F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)))


def density_grid(df: DataFrame, x: str, y: str, bins: int) -> DataFrame:
    """Counts of rows in a ``bins × bins`` grid of equal-width cells; non-empty cells only."""
    both = df.where(~is_missing(df, x) & ~is_missing(df, y))
    s = both.agg(F.min(q(x)).alias("x0"), F.max(q(x)).alias("x1"),
                 F.min(q(y)).alias("y0"), F.max(q(y)).alias("y1")).first()
    if s["x0"] is None:
        return both.select(F.lit(0).alias("cell_x"), F.lit(0).alias("cell_y"), F.lit(0).cast("bigint").alias("n")).limit(0)
    wx, wy = (s["x1"] - s["x0"]) / bins, (s["y1"] - s["y0"]) / bins
    cells = both.select(_bin_of(q(x), s["x0"], wx, bins).alias("cell_x"),
                        _bin_of(q(y), s["y0"], wy, bins).alias("cell_y"))
    return cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n"))


def pairwise_correlation(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r and row count for each column pair, over rows where both are present.

    Null when fewer than 2 rows or either side has zero variance. All pairs in
    one aggregate.
    """
    structs = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = ~is_missing(df, a) & ~is_missing(df, b)
            va, vb = F.when(both, q(a)), F.when(both, q(b))
            r = F.try_divide(F.covar_samp(va, vb), F.stddev_samp(va) * F.stddev_samp(vb))
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    F.count_if(both).alias("n"), r.alias("r")))
    one = df.agg(*[s.alias(f"s{i}") for i, s in enumerate(structs)])
    return one.select(F.inline(F.array(*[F.col(f"s{i}") for i in range(len(structs))])))


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` over rows with both present."""
    return df.agg(F.regr_count(q(y), q(x)).alias("n"), F.regr_slope(q(y), q(x)).alias("slope"),
                  F.regr_intercept(q(y), q(x)).alias("intercept"))


def word_count(df: DataFrame, col: str, sep: str = " ", drop_empty: bool = False) -> DataFrame:
    """Occurrences per token after splitting on every single ``sep``; case is kept.

    Consecutive, leading or trailing separators give empty tokens, kept unless
    ``drop_empty``. Map-side partial counts absorb frequent tokens.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    words = df.select(F.explode(F.split(q(col), pattern, -1)).alias("word"))
    if drop_empty:
        words = words.where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
