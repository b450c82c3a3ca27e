"""Physical plans: built-in expressions only, broadcast filtering, limits before shuffles."""

import os

import pytest

from urbanstat.plans import history
from urbanstat.plans import queries as q
from urbanstat.plans.single_counts import single_counts


@pytest.fixture(scope="module")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    q.country_population_query,
    q.million_cities_country_latest_query,
    q.top_k_query,
    q.top_cities_city_latest_query,
    q.sex_share_query,
    q.sex_percent_pair_query,
    q.latest_period_query,
    q.city_share_query,
    q.repeated_city_years_query,
    q.csv_scan_query,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf_dir, query):
    plan = _plan(query(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rows_of_latest_year_are_filtered_by_broadcast(spark, sf_dir):
    plan = _plan(q.latest_period_query(spark, sf_dir))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_top_k_limits_before_the_shuffle(spark, sf_dir):
    plan = _plan(q.top_k_query(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_used_fields_with_pushed_filter(spark, sf_dir):
    df = q.country_population_query(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(value)" in plan
    assert "ReadSchema: struct<country_or_area:string,year:string,sex:string,city:string,value:string>" in plan


def test_single_counts_are_dealt_before_they_are_sorted(spark, sf_dir):
    plan = _plan(single_counts(q.both_extract(spark, sf_dir), with_rows=False))
    assert plan.count("Exchange") == 1 and plan.rindex("SortAggregate") < plan.index("Exchange")


def test_series_breaks_leave_out_fields_that_they_never_use(spark, sf_dir):
    assert "value_footnotes" not in _plan(q.city_series_breaks_query(spark, sf_dir))


def test_keys_of_names_are_shuffled_once_for_both_sides(spark, sf_dir):
    found = q.city_name_misspellings_query(spark, sf_dir)
    found.collect()
    assert "ReusedExchange" in _plan(found) or _plan(found).count("name_keys") == 1


def test_cities_are_dealt_before_their_past_totals_are_added_up(spark, sf_dir, monkeypatch):
    dealt = []
    monkeypatch.setattr(history, "deal_rows", lambda df, rows, *by: dealt.append((rows, by)) or df)
    q.reports_as_known_query(spark, sf_dir)
    assert dealt == [(q.both_observations(spark, sf_dir).count(), ("country", "city"))]
