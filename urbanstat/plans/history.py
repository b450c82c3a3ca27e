"""The CSV reports as they stood in every publication year.

Figures are published in some year and often revised later. A total is kept with the publication years in which it held, so
any past report follows from one table and rows aren't aggregated again for each year.

A country's latest year holds from its first publication until a newer one is published. Within that time, a
city's total changes with each year of publication that adds rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanstat.functions.parsing import readable_year
from urbanstat.operators.ingest import observations
from urbanstat.operators.joins import deal_rows, join_small, materialize
from urbanstat.operators.ranking import top_k_per_group
from urbanstat.operators.shares import share_of_group_total
from urbanstat.schema import MILLION, SOURCE_YEAR_POS, TOP_K


def published_observations(extract: DataFrame) -> DataFrame:
    """Typed observations with the year in which each was ``published``, or else its own year."""
    typed = observations(extract, also={"source_year": SOURCE_YEAR_POS})
    return typed.withColumn("published", F.coalesce(readable_year(F.col("source_year")), "year")).drop("source_year")


def totals_as_known(obs: DataFrame, label: str) -> DataFrame:
    """``country, <label>, population, since, until``: totals of the country's latest year, and when they held.

    ``label`` is ``city`` or ``sex``. A total holds in the publication years from ``since`` to before ``until``; without
    ``until`` it holds still.
    """
    added = obs.groupBy("country", "year", label, "published").agg(F.sum("population").alias("population"))
    added = materialize(added, "published-totals")
    newer = Window.partitionBy("country").orderBy(F.desc("year")).rowsBetween(Window.unboundedPreceding, -1)
    years = added.groupBy("country", "year").agg(F.min("published").alias("_first"))
    years = years.withColumn("_over", F.min("_first").over(newer)).where("_over is null or _first < _over")
    years = years.select(F.col("country").alias("_country"), F.col("year").alias("_year"), "_over")
    same = added["country"].eqNullSafe(F.col("_country")) & (added["year"] == F.col("_year"))
    held = join_small(added, years, same).where("_over is null or published < _over")
    order = Window.partitionBy("country", "year", label).orderBy("published")
    return held.select(
        "country", label, F.sum("population").over(order).alias("population"), F.col("published").alias("since"),
        F.coalesce(F.lead("published").over(order), "_over").alias("until"),
    )


def reports_as_known(both: DataFrame, fm: DataFrame) -> DataFrame:
    """``known_in, report, country, label, value``: the four CSV reports in each publication year.

    Both tables are :func:`published_observations`. Each report has only the rows published by then; a country without any
    is absent.
    """
    # Rows of each publication year: calendar years, so a few hundred at most.
    n_both, n_fm = (dict(table.groupBy("published").agg(F.count("*")).collect()) for table in (both, fm))
    known = sorted(n_both.keys() | n_fm.keys())
    # Nearly every row of a city is a total of its own, so adding up before rows are dealt would only take memory.
    both = deal_rows(both, sum(n_both.values()), "country", "city")

    def in_each_year(totals: DataFrame) -> DataFrame:
        holds = F.filter(F.lit(known).cast("array<int>"), lambda y: (y >= F.col("since")) & (F.col("until").isNull() | (y < F.col("until"))))
        return totals.withColumn("known_in", F.explode(holds))

    def rows(report: str, df: DataFrame, value: str, label: str | None = None) -> DataFrame:
        name = F.col(label) if label else F.lit(None).cast("string")
        return df.select("known_in", F.lit(report).alias("report"), "country", name.alias("label"), F.col(value).cast("double").alias("value"))

    group = ["known_in", "country"]
    cities = materialize(totals_as_known(both, "city"), "city-history")
    # Totals that hold in the same years are added up and ranked once, before they are repeated for each of these years.
    held = ["country", "since", "until"]
    countries = cities.groupBy(*held).agg(
        F.sum("population").alias("population"), F.count_if(F.col("population") >= MILLION).alias("n_cities")
    )
    countries = in_each_year(countries).groupBy(*group).agg(F.sum("population").alias("population"), F.sum("n_cities").alias("n_cities"))
    top = top_k_per_group(in_each_year(top_k_per_group(cities, held, k=TOP_K).drop("rank")), group, k=TOP_K)
    sexes = in_each_year(totals_as_known(fm, "sex"))
    shares = share_of_group_total(sexes, group)
    return (
        rows("population", countries, "population")
        .unionByName(rows("citiesMillion", countries.where("n_cities > 0"), "n_cities"))
        .unionByName(rows("top5cities", top, "rank", "city"))
        .unionByName(rows("ratioPopulation", shares, "ratio", "sex"))
    )
