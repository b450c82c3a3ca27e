"""How city sizes are distributed: the rank-size slope of each country.

A country can hold a large share of all cities, so its cities aren't ranked in one task. They are sorted in ranges
by country and size; a city's rank is its place in its range plus the number of the country's cities in the
ranges before.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanstat.operators.joins import join_small, materialize


def ranks_in_ranges(rows: DataFrame, group: str, value: str, tie_break: str) -> DataFrame:
    """``rows`` with their ``rank`` in the group, from 1, by ``value`` descending and then ``tie_break``."""
    order = [F.desc(value), F.asc(tie_break)]
    ranged = rows.repartitionByRange(F.asc(group), *order).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged, "size-ranges")
    counts = ranged.groupBy(group, "_range").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(group).alias("_group"), F.col("_range").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    same = ranged[group].eqNullSafe(F.col("_group")) & (ranged["_range"] == F.col("_of"))
    placed = join_small(ranged, offsets, same)
    place = F.row_number().over(Window.partitionBy("_range", group).orderBy(*order))
    return placed.withColumn("rank", place + F.col("_before")).select(*rows.columns, "rank")


def city_size_distribution(cities: DataFrame) -> DataFrame:
    """``country, n_cities, slope, r2``: the least-squares line of ln(rank) on ln(population) in each country.

    ``cities`` has one row for each city with its ``population``; those of 0 or less are left out. ``slope`` and ``r2`` are
    null where all populations are equal.
    """
    ranked = ranks_in_ranges(cities.where("population > 0").select("country", "city", "population"), "country", "population", "city")
    x, y = F.log("population"), F.log("rank")
    several = F.min("population") < F.max("population")
    return ranked.groupBy("country").agg(
        F.count("*").alias("n_cities"),
        F.when(several, F.regr_slope(y, x)).alias("slope"),
        F.when(several, F.regr_r2(y, x)).alias("r2"),
    )
