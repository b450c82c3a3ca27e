"""Breaks in a city's series of figures, as after a change of its boundary.

A city mostly grows or shrinks steadily, so the logarithms of its figures lie near a line. Where
several lines fit much better than one, the series is cut. The best cut is found by dynamic programming over all cuts.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Figures in a run, at least.
LEAST_RUN = 3
# Costs that are closer count as equal.
TOLERANCE = 1e-9


def run_errors(years: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """``[i, j]``: squared residuals of figures i to j - 1 around their own least-squares line."""
    x, y = years - years.mean(), logs - logs.mean()
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (np.ones(len(x)), x, y, x * x, x * y, y * y)]
    with np.errstate(divide="ignore", invalid="ignore"):
        n, sx, sy, sxx, sxy, syy = (s[None, :] - s[:, None] for s in sums)
        xx, xy, yy = sxx - sx * sx / n, sxy - sx * sy / n, syy - sy * sy / n
        return np.maximum(yy - xy * xy / xx, 0)


def series_breaks(years: np.ndarray, figures: np.ndarray, penalty: float) -> list[int]:
    """Where new runs start in a series (positive figures, years ascending).

    The cut has the least sum of the runs' errors and ``penalty`` for each break. Of equal cuts the one with
    fewer breaks wins, then the one with the earlier first break that differs.
    """
    n = len(years)
    if n < 2 * LEAST_RUN:
        return []
    errors = run_errors(np.asarray(years, float), np.log(figures))
    # The best cut of the figures from i on: its cost, number of breaks, and where its second run starts.
    cost, breaks, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in range(n - LEAST_RUN, -1, -1):
        ends = np.append(np.arange(i + LEAST_RUN, n - LEAST_RUN + 1), n)
        later = np.where(ends < n, penalty + cost[ends], 0.0)
        costs = errors[i, ends] + later
        counts = np.where(ends < n, 1 + breaks[ends], 0)
        equal = np.flatnonzero(costs <= costs.min() + TOLERANCE)
        best = equal[np.lexsort((ends[equal], counts[equal]))[0]]
        cost[i], breaks[i], following[i] = costs[best], counts[best], ends[best]
    out, at = [], following[0]
    while at < n:
        out.append(int(at))
        at = following[at]
    return out


def city_series_breaks(counts: DataFrame, penalty: float = 0.05) -> DataFrame:
    """``country, city, year, population, previous_year, previous_population``: one row for each break.

    ``counts`` has single counts of cities (:func:`urbanstat.plans.single_counts.single_counts`). A year's figure is
    the greatest over its sex labels; figures of 0 or less are left out.
    """
    figures = counts.groupBy("country", "city", "year").agg(F.max("population").alias("population")).where("population > 0")
    point = F.struct("year", "population")
    series = figures.groupBy("country", "city").agg(F.array_sort(F.collect_list(point)).alias("series"))  # a figure a year
    series = series.where(F.size("series") >= 2 * LEAST_RUN)

    @F.pandas_udf("array<int>")
    def starts(years: pd.Series, figures: pd.Series) -> pd.Series:
        return pd.Series([series_breaks(y, f, penalty) for y, f in zip(years, figures)])

    cut = series.withColumn("at", F.explode(starts("series.year", "series.population")))
    now, before = F.col("series")[F.col("at")], F.col("series")[F.col("at") - 1]
    return cut.select(
        "country", "city", now["year"].alias("year"), now["population"].alias("population"),
        before["year"].alias("previous_year"), before["population"].alias("previous_population"),
    )
