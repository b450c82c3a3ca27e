"""Per-country population reports over typed observations.

Every report takes the observations of :func:`urbanstat.operators.ingest.observations`
(``country, year, city, population, sex``) and returns a DataFrame. Those that join a
small table write that table while they are being built.

Two meanings of "latest" coexist:

* *country latest*: the country's greatest year; cities not reported in that
  year are left out and repeated (country, city, year) rows are added up.
* *city latest*: each city's (or each sex label's) own greatest year, however
  old; within that year the largest record wins for cities.

Plans aggregate before they rank or divide, so windows only ever see small,
already aggregated groups (one row per city, label or year); rows are filtered
to their country's latest year by a broadcast semi-join, never by a window over
all rows of a country.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanstat.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, join_small, materialize
from urbanstat.operators.latest import latest_record_per_key, rows_in_latest_year
from urbanstat.operators.ranking import ordered_list, top_k_per_group
from urbanstat.operators.shares import percent_pair, share_of_group_total
from urbanstat.schema import MILLION, TOP_K

# ---------------------------------------------------------------- totals


def grouped_sum(obs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Total population per key (country and year by default), repeats and copies added."""
    keys = keys or ["country", "year"]
    return obs.groupBy(*keys).agg(F.sum("population").alias("population"))


def city_year_totals(obs: DataFrame) -> DataFrame:
    """Total population and number of rows per (country, city, year)."""
    return obs.groupBy("country", "city", "year").agg(
        F.sum("population").alias("population"), F.count(F.lit(1)).alias("n_rows")
    )


def sex_year_totals(obs: DataFrame) -> DataFrame:
    """Total population per (country, sex, year); every label is its own group."""
    return grouped_sum(obs, ["country", "sex", "year"]).select("country", "sex", "year", "population")


def country_year_totals(obs: DataFrame) -> DataFrame:
    """``country, year, population, n_rows``: one small row per country and year."""
    return obs.groupBy("country", "year").agg(
        F.sum("population").alias("population"), F.count(F.lit(1)).alias("n_rows")
    )


def latest_years(country_years: DataFrame) -> DataFrame:
    """``country, year``: each country's latest year, from :func:`country_year_totals`."""
    return country_years.groupBy("country").agg(F.max("year").alias("year"))


def population_of_latest_year(country_years: DataFrame) -> DataFrame:
    """``country, population`` of the latest year, from :func:`country_year_totals`."""
    return country_years.groupBy("country").agg(F.max_by("population", "year").alias("population"))


def country_population(obs: DataFrame) -> DataFrame:
    """Sum of all rows of each country's latest year.

    Sums per (country, year) first (map-side combined, tiny), then keeps the
    greatest year's sum; rows are never shuffled by country.
    """
    return population_of_latest_year(country_year_totals(obs))


# ---------------------------------------------------------------- country latest


def latest_period_rows(obs: DataFrame, max_groups: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """All rows of each country's latest year, copies kept."""
    return rows_in_latest_year(obs.select("country", "year", "city", "population", "sex"), max_groups=max_groups)


def city_totals_latest_period(
    obs: DataFrame,
    max_groups: int = DEFAULT_MAX_BROADCAST_ROWS,
    country_latest_years: DataFrame | None = None,
) -> DataFrame:
    """``country, city, population``: each city's summed rows in its country's latest year."""
    rows = rows_in_latest_year(
        obs.select("country", "year", "city", "population"),
        max_groups=max_groups,
        latest_years=country_latest_years,
    )
    return rows.groupBy("country", "city").agg(F.sum("population").alias("population"))


def threshold_filter(obs: DataFrame, threshold: float = MILLION) -> DataFrame:
    """Cities whose summed population in the country's latest year is at least ``threshold``."""
    return city_totals_latest_period(obs).where(F.col("population") >= threshold)


def million_cities_country_latest(obs: DataFrame, threshold: float = MILLION) -> DataFrame:
    """Per country, cities whose summed latest-year rows reach ``threshold``; no zero rows."""
    return (
        threshold_filter(obs, threshold)
        .groupBy("country")
        .agg(F.count("city").alias("n_cities"))
    )


def top_k_cities_country_latest(obs: DataFrame, k: int = TOP_K) -> DataFrame:
    """``country, city, population, rank``: the ``k`` largest cities by summed latest-year rows.

    Ties are broken by city name ascending (code point order).
    """
    return top_k_per_group(city_totals_latest_period(obs), k=k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_cities_country_latest(obs: DataFrame, k: int = TOP_K) -> DataFrame:
    """``country, city``: the ``k`` largest cities per country, one row per city."""
    return top_k_cities_country_latest(obs, k).select("country", "city")


def sex_share(obs: DataFrame) -> DataFrame:
    """``country, sex, ratio``: each label's fraction of the country's latest-year total.

    Sums per (country, sex, year) first; the windows then see at most one row
    per label and year of a country.
    """
    return sex_share_from_totals(sex_year_totals(obs))


def sex_share_from_totals(totals: DataFrame) -> DataFrame:
    """``country, sex, ratio`` from per (country, sex, year) totals of :func:`sex_year_totals`."""
    latest = totals.withColumn("_max_year", F.max("year").over(Window.partitionBy("country"))).where(
        F.col("year") == F.col("_max_year")
    )
    return share_of_group_total(latest).select("country", "sex", "ratio")


def city_share_of_country(obs: DataFrame, max_groups: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``country, city, share``: each city's share of its country's latest-year total.

    Latest years and country totals both come from one small per country-year
    aggregate (materialised once), so the extract is scanned twice: once for that
    aggregate and once for the city totals. Country totals are broadcast to the
    city totals after a size check.
    """
    country_years = materialize(country_year_totals(obs), "country-year-totals")
    cities = city_totals_latest_period(obs, max_groups, country_latest_years=latest_years(country_years))
    countries = population_of_latest_year(country_years).select(
        F.col("country").alias("_country"), F.col("population").alias("_total")
    )
    joined = join_small(cities, countries, cities["country"].eqNullSafe(F.col("_country")), "inner", max_groups)
    return joined.select("country", "city", F.try_divide(F.col("population"), F.col("_total")).alias("share"))


def latest_year_per_country(obs: DataFrame, max_groups: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``country, latest_year, n_rows, n_cities`` of each country's latest year.

    Distinct cities are counted in two steps (per city, then per country) so
    that no task receives all cities of a large country.
    """
    rows = rows_in_latest_year(obs.select("country", "year", "city"), max_groups=max_groups)
    per_city = rows.groupBy("country", "city").agg(
        F.max("year").alias("year"), F.count(F.lit(1)).alias("n")
    )
    return per_city.groupBy("country").agg(
        F.max("year").alias("latest_year"),
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_cities"),
    )


# ---------------------------------------------------------------- city latest


def latest_city_records(obs: DataFrame) -> DataFrame:
    """``country, city, year, population``: each city's own latest record."""
    return latest_record_per_key(obs.select("country", "city", "year", "population"))


def million_cities_city_latest(obs: DataFrame, threshold: float = MILLION, keep_zero: bool = True) -> DataFrame:
    """Per country, cities whose own latest record reaches ``threshold``.

    Every country with a typed row gets a row (0 when none qualifies) unless
    ``keep_zero`` is False.
    """
    counts = latest_city_records(obs).groupBy("country").agg(
        F.count_if(F.col("population") >= threshold).alias("n_cities")
    )
    return counts if keep_zero else counts.where(F.col("n_cities") > 0)


def grouped_count(obs: DataFrame, threshold: float = MILLION) -> DataFrame:
    """Per country, cities whose own latest record reaches ``threshold``; no zero rows."""
    return million_cities_city_latest(obs, threshold, keep_zero=False)


def top_cities_city_latest(obs: DataFrame, k: int = TOP_K) -> DataFrame:
    """``country, cities``: the ``k`` largest cities by own latest record, as an ordered list."""
    return ordered_list(top_k_per_group(latest_city_records(obs), k=k))


def sex_percent_pair(obs: DataFrame) -> DataFrame:
    """``country, sex1, pct1, sex2, pct2`` with each label's total from its own latest year."""
    per_label = sex_year_totals(obs).groupBy("country", "sex").agg(
        F.max_by("population", "year").alias("population")
    )
    return percent_pair(per_label)


def stale_cities(obs: DataFrame, max_groups: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Cities whose newest year is older than their country's latest year, with both years."""
    city_years = materialize(obs.groupBy("country", "city").agg(F.max("year").alias("city_year")), "city-years")
    country_years = city_years.groupBy("country").agg(F.max("city_year").alias("_country_year")).select(
        F.col("country").alias("_country"), "_country_year"
    )
    joined = join_small(
        city_years, country_years, city_years["country"].eqNullSafe(F.col("_country")), "inner", max_groups
    )
    return joined.where(F.col("city_year") < F.col("_country_year")).select(
        "country", "city", "city_year", F.col("_country_year").alias("country_year")
    )


def repeated_city_years(obs: DataFrame) -> DataFrame:
    """(country, city, year) keys with two or more rows: row count, distinct values and range.

    Distinct values are counted in two steps (per value, then per key), so one
    key with many rows is combined map-side instead of landing in one task.
    """
    per_value = obs.groupBy("country", "city", "year", "population").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy("country", "city", "year")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_values"),
            F.min("population").alias("min_population"),
            F.max("population").alias("max_population"),
        )
        .where(F.col("n_rows") >= 2)
    )


# ---------------------------------------------------------------- sizing


def approx_distinct_cities(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct city names per country (HyperLogLog++, relative error ``rsd``)."""
    return obs.groupBy("country").agg(F.approx_count_distinct("city", rsd).alias("n_cities_est"))


def approx_city_size_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per country: number of cities and approximate median and 90th percentile of city size.

    City size is the city's own latest record. The rank error is at most
    ``n_cities / accuracy``.
    """
    q = F.percentile_approx("population", [0.5, 0.9], accuracy)
    return (
        latest_city_records(obs)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n_cities"), q.alias("_q"))
        .select("country", "n_cities", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


# ---------------------------------------------------------------- profile


def country_profile(both: DataFrame, fm: DataFrame) -> DataFrame:
    """One row per country of ``both``: population, million-city count, top cities, female share.

    All inputs are one row per country, so the joins are small.
    """
    female = sex_share(fm).where(F.col("sex") == "Female").select(
        F.col("country").alias("_fc"), F.col("ratio").alias("female_ratio")
    )
    pop = country_population(both)
    n_million = million_cities_city_latest(both).select(
        F.col("country").alias("_mc"), F.col("n_cities").alias("n_million_cities")
    )
    top = top_cities_city_latest(both).select(F.col("country").alias("_tc"), F.col("cities").alias("top_cities"))
    out = (
        pop.join(n_million, pop["country"].eqNullSafe(F.col("_mc")), "left")
        .join(top, pop["country"].eqNullSafe(F.col("_tc")), "left")
        .join(female, pop["country"].eqNullSafe(F.col("_fc")), "left")
    )
    return out.select(
        "country",
        "population",
        F.coalesce(F.col("n_million_cities"), F.lit(0).cast("long")).alias("n_million_cities"),
        "top_cities",
        "female_ratio",
    )


# ---------------------------------------------------------------- growth


def city_growth(obs: DataFrame) -> DataFrame:
    """Each city's change between its own two latest reported years.

    A city-year's figure is its largest record, as for the city's latest record.
    Returns ``country, city, year, population, prev_year, prev_population,
    change, ratio`` for cities reported in at least two years; ``ratio`` is null
    when the earlier figure is 0. The two latest years are picked with a group
    limit before the shuffle, so each task sends at most two rows per city.
    """
    per_year = obs.groupBy("country", "city", "year").agg(F.max("population").alias("population"))
    w = Window.partitionBy("country", "city").orderBy(F.col("year").desc())
    last_two = per_year.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 2)
    pairs = last_two.groupBy("country", "city").agg(
        F.max(F.when(F.col("_n") == 1, F.col("year"))).alias("year"),
        F.max(F.when(F.col("_n") == 1, F.col("population"))).alias("population"),
        F.max(F.when(F.col("_n") == 2, F.col("year"))).alias("prev_year"),
        F.max(F.when(F.col("_n") == 2, F.col("population"))).alias("prev_population"),
    )
    return pairs.where(F.col("prev_year").isNotNull()).select(
        "country",
        "city",
        "year",
        "population",
        "prev_year",
        "prev_population",
        (F.col("population") - F.col("prev_population")).alias("change"),
        F.try_divide(F.col("population"), F.col("prev_population")).alias("ratio"),
    )


# ---------------------------------------------------------------- coverage and comparison


def country_coverage(obs: DataFrame) -> DataFrame:
    """``country, year, n_cities, share, n_dropped``: how many cities report in each year.

    ``share`` compares their number with the country's latest year. ``n_dropped`` counts those
    without a row in the latest year, which reports on that year leave out. Cities are reduced to
    counts per country, year and last year of report before anything is compared within a country.
    """
    cities = obs.groupBy("country", "city").agg(F.collect_set("year").alias("years"))
    reported = cities.select("country", F.explode("years").alias("year"), F.array_max("years").alias("last_year"))
    counts = reported.groupBy("country", "year", "last_year").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("country")
    counts = counts.withColumn("latest", F.max("year").over(whole))
    years = counts.groupBy("country", "year", "latest").agg(
        F.sum("n").alias("n_cities"),
        F.sum(F.when(F.col("last_year") < F.col("latest"), F.col("n")).otherwise(0)).alias("n_dropped"),
    )
    in_latest = F.max(F.when(F.col("year") == F.col("latest"), F.col("n_cities"))).over(whole)
    return years.select("country", "year", "n_cities", (F.col("n_cities") / in_latest).alias("share"), "n_dropped")


def comparable_country_series(obs: DataFrame, max_groups: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``country, year, population, n_cities, n_carried``: yearly totals with missing figures carried forward.

    A city counts from its first year on. In a year without a record it keeps the figure of its
    last year before, and is counted in ``n_carried``. A year's figure is its largest record.
    """
    country_years = obs.groupBy("country", "year").agg(F.lit(1)).groupBy(F.col("country").alias("_country"))
    country_years = country_years.agg(F.collect_list("year").alias("_years"))
    figures = obs.groupBy("country", "city", "year").agg(F.max("population").alias("population"))
    following = F.lead("year").over(Window.partitionBy("country", "city").orderBy("year"))
    figures = figures.withColumn("_next", following)
    joined = join_small(figures, country_years, figures["country"].eqNullSafe(F.col("_country")), "inner", max_groups)
    valid = F.filter("_years", lambda y: (y >= F.col("year")) & (F.col("_next").isNull() | (y < F.col("_next"))))
    carried = joined.select("country", F.col("year").alias("_from"), "population", F.explode(valid).alias("year"))
    return carried.groupBy("country", "year").agg(
        F.sum("population").alias("population"),
        F.count("*").alias("n_cities"),
        F.count_if(F.col("_from") < F.col("year")).alias("n_carried"),
    )


def sex_total_reconciliation(both: DataFrame, fm: DataFrame) -> DataFrame:
    """``country, city, year, female, male, total, gap``: female plus male beside the both-sexes figure.

    Of several both-sexes figures the one closest to the sum is taken, on ties the greater.
    """
    keys = ["country", "city", "year"]

    def largest(label: str):
        return F.max(F.when(F.col("sex") == label, F.col("population"))).alias(label.lower())

    # Other labels go after the aggregation, so that the typing checks still see their rows.
    sexes = fm.groupBy(*keys).agg(largest("Female"), largest("Male")).where("female is not null or male is not null")
    figures = both.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("population").alias("_figure")).distinct()
    same = [sexes[k].eqNullSafe(F.col(f"_{k}")) for k in keys]
    added = F.col("female") + F.col("male")
    closest = F.min(F.struct(F.abs(added - F.col("_figure")).alias("off"), (-F.col("_figure")).alias("negative")))
    found = sexes.join(figures, same, "left").groupBy(*keys, "female", "male").agg(closest.alias("_c"))
    total = F.when(added.isNotNull(), -F.col("_c.negative"))
    return found.select(*keys, "female", "male", total.alias("total"), (added - total).alias("gap"))
