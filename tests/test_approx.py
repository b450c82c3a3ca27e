"""Approximate sizing reports against exact values computed by brute force."""

import math
import os

import pytest

from tests.oracle import duckdb_rows
from urbanstat.plans import city_sketches
from urbanstat.plans import queries as q
from urbanstat.plans import reference_sql as sql


@pytest.fixture(scope="module")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_distinct_cities_within_bound(spark, sf_dir):
    _, exact = duckdb_rows(
        sf_dir, f"WITH {sql.TYPED_BOTH} SELECT country, count(DISTINCT city) FROM typed GROUP BY country"
    )
    est = {r.country: r.n_cities_est for r in q.approx_distinct_cities_query(spark, sf_dir).collect()}
    assert set(est) == {c for c, _ in exact}
    for country, n in exact:
        assert abs(est[country] - n) <= max(2, 0.05 * n), (country, n, est[country])


def test_city_size_quantiles_within_rank_bound(spark, sf_dir):
    _, latest = duckdb_rows(sf_dir, sql.LATEST_CITY_RECORDS_SQL)
    sizes = {}
    for country, _city, _year, pop in latest:
        sizes.setdefault(country, []).append(pop)
    got = {r.country: r for r in q.approx_city_size_quantiles_query(spark, sf_dir).collect()}
    assert set(got) == set(sizes)
    for country, values in sizes.items():
        values.sort()
        n = len(values)
        row = got[country]
        assert row.n_cities == n
        tol = max(1, math.ceil(0.01 * n))
        for p, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (country, p, v)


def test_united_sketches_count_each_city_once(spark, tmp_dir):
    # Made-up cities; the deliveries overlap by half.
    location = f"{tmp_dir}/sketches"
    schema = "country string, city string"
    for delivery, first in (("one", 0), ("two", 1000)):
        rows = [("A", f"city {i}") for i in range(first, first + 2000)] + [(None, "x"), (None, delivery)]
        city_sketches.store_city_sketches(spark.createDataFrame(rows, schema), location, delivery)
        city_sketches.store_city_sketches(spark.createDataFrame([("B", "never stored")], schema), location, delivery)
    both = {r.country: r.n_cities for r in city_sketches.distinct_cities(spark, location).collect()}
    one = {r.country: r.n_cities for r in city_sketches.distinct_cities(spark, location, ["one"]).collect()}
    assert both.keys() == one.keys() == {"A", None} and both[None] == 3 and one[None] == 2
    assert abs(both["A"] - 3000) < 3000 * 0.05 and abs(one["A"] - 2000) < 2000 * 0.05
    assert city_sketches.distinct_cities(spark, f"{tmp_dir}/none").count() == 0
