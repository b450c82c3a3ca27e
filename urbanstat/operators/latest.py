"""Latest snapshots: per-key latest records and rows of each country's latest year.

Two meanings of "latest" are supported:

* a key's own latest record (:func:`latest_record_per_key`): the record with the
  greatest year and, within that year, the greatest value. One aggregation with
  map-side partial aggregation, so a hot key never reaches one task unreduced.
* a country's latest period (:func:`rows_in_latest_year`): all rows whose year is
  the greatest year of their country. The per-country years are a tiny aggregate
  that is broadcast (after a size check) to filter rows in place, so rows are
  never shuffled by country.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanstat.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, join_small


def latest_record_per_key(
    obs: DataFrame,
    keys: list[str] | None = None,
    order: str = "year",
    value: str = "population",
) -> DataFrame:
    """One row per key: its greatest ``order`` and the greatest ``value`` among rows of that ``order``.

    The result does not depend on row order.
    """
    keys = keys or ["country", "city"]
    return (
        obs.groupBy(*keys)
        .agg(F.max(F.struct(F.col(order), F.col(value))).alias("_latest"))
        .select(*keys, F.col(f"_latest.{order}").alias(order), F.col(f"_latest.{value}").alias(value))
    )


def latest_year_per_group(obs: DataFrame, keys: list[str] | None = None, year: str = "year") -> DataFrame:
    """Greatest year per group (per country by default)."""
    keys = keys or ["country"]
    return obs.groupBy(*keys).agg(F.max(year).alias(year))


def rows_in_latest_year(
    obs: DataFrame,
    keys: list[str] | None = None,
    year: str = "year",
    max_groups: int = DEFAULT_MAX_BROADCAST_ROWS,
    latest_years: DataFrame | None = None,
) -> DataFrame:
    """All rows (copies kept) whose ``year`` is the greatest year of their group.

    Null keys form their own group. ``latest_years`` (keys and ``year``) may be
    passed when it is already computed, for instance from per-year totals.
    """
    keys = keys or ["country"]
    if latest_years is None:
        latest_years = latest_year_per_group(obs, keys, year)
    latest = latest_years.select(
        *[F.col(k).alias(f"_latest_{k}") for k in keys], F.col(year).alias("_latest_year")
    )
    cond = None
    for k in keys:
        c = obs[k].eqNullSafe(F.col(f"_latest_{k}"))
        cond = c if cond is None else cond & c
    cond = cond & (obs[year] == F.col("_latest_year"))
    return join_small(obs, latest, cond, how="left_semi", max_rows=max_groups)
