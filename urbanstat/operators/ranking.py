"""Top-k per group and ordered lists.

``row_number() <= k`` over a window is rewritten by Spark into a per-partition
group limit before the shuffle, so each task sends at most ``k`` rows per group
however skewed the groups are. Ties are broken by the tie-break columns, never
by arrival order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: str | list[str] = "country",
    order_desc: str = "population",
    tie_break: str = "city",
    k: int = 5,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` first rows of each group by ``order_desc`` descending, then ``tie_break`` ascending.

    Adds ``rank_col``: 1 to ``k``, no gaps or ties.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(F.col(order_desc).desc(), F.col(tie_break).asc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def ordered_list(
    ranked: DataFrame,
    group: str | list[str] = "country",
    item: str = "city",
    rank_col: str = "rank",
    alias: str = "cities",
) -> DataFrame:
    """One row per group holding its items as an array ordered by rank.

    Use on bounded groups only (after :func:`top_k_per_group`); order is set by
    sorting on rank, not by arrival.
    """
    groups = [group] if isinstance(group, str) else list(group)
    return ranked.groupBy(*groups).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col), F.col(item))))
        .getField(item)
        .alias(alias)
    )
