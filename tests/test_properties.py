"""Properties of the reports on generated observations (made-up names and figures)."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from urbanstat.plans import reports

SCHEMA = "country STRING, year INT, city STRING, population DOUBLE, sex STRING"

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["Alba", "Bora", "Cyra"]),
        st.integers(2000, 2003),
        st.sampled_from(["Aster", "Birch", "Cedar", "Dale", "Elm", "Fir", "Gorse"]),
        st.sampled_from([0.0, 500000.0, 999999.5, 1000000.0, 2500000.0]),
        st.sampled_from(["Female", "Male", "Unknown"]),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _collect(df):
    return sorted(map(str, df.collect()))


@SETTINGS
@given(rows=rows_strategy, seed=st.integers(0, 1000))
def test_results_ignore_row_order_and_partitioning(spark, rows, seed):
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    a = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    b = spark.createDataFrame(shuffled, SCHEMA).repartition(3)
    for report in (
        reports.country_population,
        reports.latest_city_records,
        reports.top_cities_city_latest,
        reports.top_k_cities_country_latest,
        reports.sex_percent_pair,
    ):
        assert _collect(report(a)) == _collect(report(b))


@SETTINGS
@given(rows=rows_strategy)
def test_shares_sum_to_one_and_top_k_is_bounded(spark, rows):
    obs = spark.createDataFrame(rows, SCHEMA)
    sums = reports.sex_share(obs).groupBy("country").agg(F.sum("ratio").alias("s")).collect()
    for r in sums:
        assert r.s is None or abs(r.s - 1.0) < 1e-9
    for r in reports.top_cities_city_latest(obs, k=3).collect():
        assert 1 <= len(r.cities) <= 3
    per_country = reports.top_k_cities_country_latest(obs, k=2).groupBy("country").count().collect()
    assert all(r["count"] <= 2 for r in per_country)


@SETTINGS
@given(rows=rows_strategy)
def test_one_year_unique_cities_makes_both_counts_agree(spark, rows):
    unique = {}
    for c, _y, city, p, s in rows:
        unique.setdefault((c, city), (c, 2020, city, p, s))
    obs = spark.createDataFrame(list(unique.values()), SCHEMA)
    assert _collect(reports.million_cities_country_latest(obs)) == _collect(
        reports.million_cities_city_latest(obs, keep_zero=False)
    )
