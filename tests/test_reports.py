"""Reports on small hand-made extracts, checked against hand-computed results."""

import pytest

from tests.fixtures import BOTH_ROWS, FM_ROWS, write_csv
from urbanstat.operators.ingest import observations
from urbanstat.plans import reports
from urbanstat.sources.extracts import read_extract_csv


@pytest.fixture
def both(spark, tmp_dir):
    return observations(read_extract_csv(spark, write_csv(tmp_dir, "both.csv", BOTH_ROWS)))


@pytest.fixture
def fm(spark, tmp_dir):
    return observations(read_extract_csv(spark, write_csv(tmp_dir, "fm.csv", FM_ROWS)))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_typed_rows(both):
    assert both.count() == 12
    assert both.columns == ["country", "year", "city", "population", "sex"]


def test_country_population(both):
    assert rows(reports.country_population(both)) == [
        ("Alba", 4599999.5),
        ("Bora", 250000.0),
        ("Cyra", 12000000.0),
    ]


def test_million_cities_country_latest(both):
    assert rows(reports.million_cities_country_latest(both)) == [("Alba", 2), ("Cyra", 1)]


def test_million_cities_city_latest(both):
    assert rows(reports.million_cities_city_latest(both)) == [("Alba", 3), ("Bora", 0), ("Cyra", 1)]


def test_grouped_count_has_no_zero_rows(both):
    assert rows(reports.grouped_count(both)) == [("Alba", 3), ("Cyra", 1)]


def test_top_cities_country_latest(both):
    got = rows(reports.top_k_cities_country_latest(both).select("country", "city", "rank"))
    assert got == [
        ("Alba", "Aster", 2),
        ("Alba", "Birch", 1),
        ("Alba", "Cedar", 3),
        ("Alba", "Dale, East", 4),
        ("Alba", "Elm", 5),
        ("Bora", "Aster", 1),
        ("Cyra", "Juniper", 1),
    ]


def test_top_cities_city_latest(both):
    got = {r.country: r.cities for r in reports.top_cities_city_latest(both).collect()}
    assert got == {
        "Alba": ["Gorse", "Holly", "Aster", "Cedar", "Birch"],
        "Bora": ["Aster"],
        "Cyra": ["Juniper"],
    }


def test_latest_record_takes_largest_of_year(both):
    got = {(r.country, r.city): (r.year, r.population) for r in reports.latest_city_records(both).collect()}
    assert got[("Alba", "Birch")] == (2012, 700000.0)
    assert got[("Alba", "Gorse")] == (2005, 3000000.0)


def test_latest_period_rows(both):
    got = reports.latest_period_rows(both).collect()
    assert len(got) == 9
    assert {(r.country, r.year) for r in got} == {("Alba", 2012), ("Bora", 2008), ("Cyra", 2011)}


def test_threshold_filter_counts_exact_threshold(both):
    assert rows(reports.threshold_filter(both)) == [
        ("Alba", "Aster", 1000000.0),
        ("Alba", "Birch", 1300000.0),
        ("Cyra", "Juniper", 12000000.0),
    ]


def test_sex_share(fm):
    assert rows(reports.sex_share(fm)) == sorted(
        [
            ("Alba", "Female", 0.625),
            ("Alba", "Male", 0.375),
            ("Bora", "Male", 1.0),
            ("Cyra", "Male", 1.0),
            ("Dova", "Female", None),
            ("Dova", "Male", None),
            ("Elda", "Female", 0.25),
            ("Elda", "Male", 0.25),
            ("Elda", "Unknown", 0.5),
        ],
        key=lambda r: (r[0], r[1]),
    )


def test_sex_percent_pair(fm):
    assert rows(reports.sex_percent_pair(fm)) == [
        ("Alba", "Female", 62.5, "Male", 37.5),
        ("Bora", "Female", 75.0, "Male", 25.0),
        ("Cyra", "Male", 100.0, "sex2", 0.0),
        ("Dova", "Female", None, "Male", None),
        ("Elda", "Female", 50.0, "Male", 50.0),
    ]


def test_city_share_of_country(both):
    got = {(r.country, r.city): r.share for r in reports.city_share_of_country(both).collect()}
    assert got[("Bora", "Aster")] == 1.0
    assert abs(sum(v for (c, _), v in got.items() if c == "Alba") - 1.0) < 1e-12


def test_stale_cities(both):
    assert rows(reports.stale_cities(both)) == [
        ("Alba", "Gorse", 2005, 2012),
        ("Alba", "Holly", 2005, 2012),
    ]


def test_latest_year_per_country(both):
    assert rows(reports.latest_year_per_country(both)) == [
        ("Alba", 2012, 7, 6),
        ("Bora", 2008, 1, 1),
        ("Cyra", 2011, 1, 1),
    ]


def test_repeated_city_years(both):
    assert rows(reports.repeated_city_years(both)) == [("Alba", "Birch", 2012, 2, 2, 600000.0, 700000.0)]


def test_city_year_totals(both):
    got = {(r.country, r.city, r.year): (r.population, r.n_rows) for r in reports.city_year_totals(both).collect()}
    assert got[("Alba", "Birch", 2012)] == (1300000.0, 2)
    assert len(got) == 11


def test_country_profile(both, fm):
    got = {r.country: r for r in reports.country_profile(both, fm).collect()}
    assert set(got) == {"Alba", "Bora", "Cyra"}
    assert got["Alba"].female_ratio == 0.625
    assert got["Cyra"].female_ratio is None
    assert got["Bora"].n_million_cities == 0
    assert got["Alba"].top_cities == ["Gorse", "Holly", "Aster", "Cedar", "Birch"]


def test_approx_reports(both):
    got = {r.country: r for r in reports.approx_distinct_cities(both).collect()}
    assert got["Alba"].n_cities_est == 8
    q = {r.country: r for r in reports.approx_city_size_quantiles(both).collect()}
    assert q["Alba"].n_cities == 8
    assert q["Cyra"].p50 == 12000000.0


def test_city_growth(both):
    got = rows(reports.city_growth(both))
    assert got == [("Alba", "Aster", 2012, 1000000.0, 2010, 900000.0, 100000.0, 1000000.0 / 900000.0)]
