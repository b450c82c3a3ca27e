"""Every query with a reference statement, run at sf0.01 and compared with DuckDB."""

import os

import pytest

from tests.oracle import duckdb_rows, same_rows
from urbanstat.plans import queries as q
from urbanstat.plans import reference_sql as sql

CASES = {
    "valid_measure_rows": (q.valid_measure_query, sql.VALID_MEASURE_ROWS_SQL),
    "typed_observations": (q.typed_projection_query, sql.TYPED_OBSERVATIONS_SQL),
    "csv_sink": (q.csv_sink_query, sql.COUNTRY_POPULATION_SQL),
    "text_sink": (q.text_sink_query, sql.MILLION_CITIES_TEXT_LINES_SQL),
    "country_year_totals": (q.grouped_sum_query, sql.COUNTRY_YEAR_TOTALS_SQL),
    "city_year_totals": (q.city_year_totals_query, sql.CITY_YEAR_TOTALS_SQL),
    "sex_year_totals": (q.sex_year_totals_query, sql.SEX_YEAR_TOTALS_SQL),
    "latest_city_records": (q.latest_record_query, sql.LATEST_CITY_RECORDS_SQL),
    "latest_period_rows": (q.latest_period_query, sql.LATEST_PERIOD_ROWS_SQL),
    "threshold_cities": (q.threshold_filter_query, sql.THRESHOLD_CITIES_SQL),
    "million_nonzero": (q.grouped_count_query, sql.MILLION_CITIES_NONZERO_SQL),
    "top_k_cities": (q.top_k_query, sql.TOP_K_CITIES_SQL),
    "latest_year_per_country": (q.latest_year_per_country_query, sql.LATEST_YEAR_PER_COUNTRY_SQL),
    "repeated_city_years": (q.repeated_city_years_query, sql.REPEATED_CITY_YEARS_SQL),
    "country_population": (q.country_population_query, sql.COUNTRY_POPULATION_SQL),
    "million_country_latest": (q.million_cities_country_latest_query, sql.MILLION_CITIES_COUNTRY_LATEST_SQL),
    "million_city_latest": (q.million_cities_city_latest_query, sql.MILLION_CITIES_CITY_LATEST_SQL),
    "top_cities_country_latest": (q.top_cities_country_latest_query, sql.TOP_CITIES_COUNTRY_LATEST_SQL),
    "top_cities_city_latest": (q.top_cities_city_latest_query, sql.TOP_CITIES_CITY_LATEST_SQL),
    "sex_share": (q.sex_share_query, sql.SEX_SHARE_SQL),
    "sex_percent_pair": (q.sex_percent_pair_query, sql.SEX_PERCENT_PAIR_SQL),
    "city_share_of_country": (q.city_share_query, sql.CITY_SHARE_OF_COUNTRY_SQL),
    "country_profile": (q.country_profile_query, sql.COUNTRY_PROFILE_SQL),
    "stale_cities": (q.stale_cities_query, sql.STALE_CITIES_SQL),
    "city_growth": (q.city_growth_query, sql.CITY_GROWTH_SQL),
    "country_coverage": (q.country_coverage_query, sql.COUNTRY_COVERAGE_SQL),
    "comparable_country_series": (q.comparable_series_query, sql.COMPARABLE_COUNTRY_SERIES_SQL),
    "sex_total_reconciliation": (q.sex_total_query, sql.SEX_TOTAL_RECONCILIATION_SQL),
    "city_name_variants": (q.city_name_variants_query, sql.CITY_NAME_VARIANTS_SQL),
    "city_name_repair": (q.city_name_repair_query, sql.CITY_NAME_REPAIR_SQL),
    "single_counts": (q.single_count_query, sql.SINGLE_COUNTS_SQL),
    "report_footnotes": (q.report_footnotes_query, sql.REPORT_FOOTNOTES_SQL),
    "reports_as_known": (q.reports_as_known_query, sql.REPORTS_AS_KNOWN_SQL),
    "city_size_distribution": (q.city_size_distribution_query, sql.CITY_SIZE_DISTRIBUTION_SQL),
}


@pytest.fixture(scope="module")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf_dir, name):
    query, statement = CASES[name]
    df = query(spark, sf_dir)
    cols, expected = duckdb_rows(sf_dir, statement)
    assert len(df.columns) == len(cols)
    ok, why = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, why
