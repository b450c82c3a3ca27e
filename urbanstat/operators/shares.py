"""Shares of a total: per-row fractions and two-slot percent splits.

Divisions use ``try_divide``, so a zero total gives null instead of an error
(ANSI mode) or NaN.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_of_group_total(
    df: DataFrame, group: str | list[str] = "country", value: str = "population", alias: str = "ratio"
) -> DataFrame:
    """Each row's ``value`` divided by its group's total; null when the total is 0.

    The window is unordered, so its frame is the whole group. Apply it to
    aggregated rows whose groups are small (for instance one row per label).
    """
    total = F.sum(value).over(Window.partitionBy(group))
    return df.withColumn(alias, F.try_divide(F.col(value).cast("double"), total.cast("double")))


def percent_pair(
    df: DataFrame,
    group: str = "country",
    label: str = "sex",
    value: str = "population",
    filler_label: str = "sex2",
) -> DataFrame:
    """One row per group splitting it between its two smallest labels.

    Returns ``group, sex1, pct1, sex2, pct2``: labels in code-point order; with
    one label the second slot is ``(filler_label, 0)``; further labels are
    ignored. Percentages are ``p / (p1 + p2) * 100``, null when ``p1 + p2`` is 0.
    Expects one row per (group, label).
    """
    w = Window.partitionBy(group).orderBy(F.col(label).asc())
    slots = df.withColumn("_slot", F.row_number().over(w)).where(F.col("_slot") <= 2)
    pairs = slots.groupBy(group).agg(
        F.max(F.when(F.col("_slot") == 1, F.col(label))).alias("sex1"),
        F.max(F.when(F.col("_slot") == 1, F.col(value))).alias("_p1"),
        F.coalesce(F.max(F.when(F.col("_slot") == 2, F.col(label))), F.lit(filler_label)).alias("sex2"),
        F.coalesce(F.max(F.when(F.col("_slot") == 2, F.col(value))), F.lit(0.0)).alias("_p2"),
    )
    total = F.col("_p1") + F.col("_p2")
    return pairs.select(
        group,
        "sex1",
        (F.try_divide(F.col("_p1"), total) * 100).alias("pct1"),
        "sex2",
        (F.try_divide(F.col("_p2"), total) * 100).alias("pct2"),
    )
