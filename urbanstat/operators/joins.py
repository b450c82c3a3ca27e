"""Joining a large table with a small one without shuffling the large side.

A table is broadcast only after its row count has been checked against a bound.
The small side is first written to a new folder under the session's
``spark.checkpoint.dir`` and read back: it is computed once, its lineage is cut
(an executor loss does not recompute the scan behind it), its row count comes
from file metadata, and no cached plan outlives the call. Beyond the bound the
join falls back to a shuffle join, where adaptive execution splits skewed
partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanstat.plans.storage import scratch_folder

# Default bound for broadcasting a per-country or per-file table.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
# Rows that a task gets when rows are dealt before they are compared, so that its memory doesn't grow with the table.
ROWS_PER_TASK = 500_000


def deal_rows(df: DataFrame, rows: int, *columns: Column | str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``columns`` over as many tasks as that number needs."""
    return df.repartition(max(rows // ROWS_PER_TASK + 1, df.sparkSession.sparkContext.defaultParallelism), *columns)


def materialize(df: DataFrame, purpose: str = "intermediate") -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def checked_small(small: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Materialise ``small`` and report whether it has at most ``max_rows`` rows."""
    small = materialize(small, "broadcast-side")
    fits = small.count() <= max_rows
    return small, fits


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Column | list[str] | str,
    how: str = "inner",
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its size is within the bound."""
    small, fits = checked_small(small, max_rows)
    return big.join(F.broadcast(small) if fits else small, on, how)
