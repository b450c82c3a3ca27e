"""Ingest rules: value filter, strict typing, raw-line parsing and failure reasons."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import brute
from tests.fixtures import write_csv
from urbanstat.operators.ingest import observations, typing_failures, valid_measure_rows
from urbanstat.plans import queries as q
from urbanstat.plans import reports
from urbanstat.sources.extracts import by_position, read_extract_csv
from urbanstat.sources.lines import parse_extract_lines

BASE = ["Alba", "2012", "", "Both", "Aster", "", "", "", "", "12", ""]


def _row(pos, value):
    r = list(BASE)
    r[pos] = value
    return r


def _extract(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"c{i} STRING" for i in range(11)))


@pytest.mark.parametrize("value", ["12.5", "-5", "1e6", " 12 ", "+3", ".5", "7."])
def test_numbers_are_kept(spark, value):
    assert observations(_extract(spark, [_row(9, value)])).count() == 1


@pytest.mark.parametrize("value", [None, "", "unknown", "NaN", "Infinity", "NA", "x"])
def test_placeholders_are_dropped(spark, value):
    assert observations(_extract(spark, [_row(9, value)])).count() == 0


@pytest.mark.parametrize(
    "pos,value",
    [(9, "N/A"), (9, "1,234"), (9, "..."), (9, " "), (9, "é"), (9, "12d"), (9, "-Infinity"),
     (1, None), (1, "2010.0"), (1, "abc"), (1, ""), (3, None), (4, None)],
)
def test_malformed_rows_fail_every_report(spark, pos, value):
    obs = observations(_extract(spark, [list(BASE), _row(pos, value)]))
    # The country population report uses neither sex nor city, yet must fail too.
    # Reports that size-check a broadcast side may fail while being built.
    for build in (
        lambda: obs,
        lambda: reports.country_population(obs),
        lambda: reports.million_cities_country_latest(obs),
        lambda: reports.top_cities_city_latest(obs),
    ):
        with pytest.raises(PySparkException):
            build().collect()


def test_padded_year_and_null_country_are_kept(spark):
    got = observations(_extract(spark, [_row(1, " 2010"), _row(0, None)])).collect()
    assert sorted((r.country or "", r.year) for r in got) == [("", 2012), ("Alba", 2010)]


def test_null_country_is_its_own_group(spark):
    obs = observations(_extract(spark, [_row(0, None), list(BASE)]))
    got = {r.country: r.population for r in reports.country_population(obs).collect()}
    assert got == {None: 12.0, "Alba": 12.0}
    assert reports.latest_period_rows(obs).count() == 2


def test_value_filter_keeps_rows_unchanged(spark):
    rows = [_row(9, "néant"), _row(9, "1,234"), _row(9, " "), _row(9, ""), _row(9, None), _row(9, "NA")]
    got = valid_measure_rows(_extract(spark, rows)).collect()
    assert sorted(r.c9 for r in got) == [" ", "1,234", "néant"]


def test_narrow_extract_is_rejected(spark, tmp_dir):
    path = write_csv(tmp_dir, "narrow.csv", ["a,1,b,c,d,e,f,g,h"], header="a,b,c,d,e,f,g,h,i")
    with pytest.raises(ValueError):
        observations(read_extract_csv(spark, path))
    with pytest.raises(ValueError):
        by_position(read_extract_csv(spark, path))


def test_header_only_gives_empty_reports(spark, tmp_dir):
    path = write_csv(tmp_dir, "empty.csv", [])
    obs = observations(read_extract_csv(spark, path))
    assert reports.country_population(obs).count() == 0


def test_failure_reasons_in_order(spark):
    rows = [_row(1, None), _row(1, "2010.0"), _row(3, None), _row(4, None), _row(9, "1,234"), list(BASE)]
    got = [r.reason for r in typing_failures(_extract(spark, rows)).collect()]
    assert sorted(got) == sorted(["null_year", "bad_year", "null_sex", "null_city", "bad_value"])


@pytest.fixture(scope="module")
def lines_path():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "extract_lines.parquet")


def test_parse_extract_lines_matches_python_csv(spark, lines_path):
    got = parse_extract_lines(spark.read.parquet(lines_path)).collect()
    expected = brute.parse_lines(lines_path)
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[1])) == sorted(expected, key=lambda r: (r[0], r[1]))


def test_parse_handles_quotes_and_widths(spark):
    # Made-up delivery lines.
    lines = [
        ("f", 0, "﻿\"a\",\"b\",\"c\""),
        ("f", 1, 'x,"he said ""hi""","y, z"'),
        ("f", 2, ""),
        ("f", 3, "1,2,3,4,5"),
        ("f", 5, "only"),
    ]
    df = spark.createDataFrame(lines, "extract STRING, line_no BIGINT, line STRING")
    got = {r.line_no: r for r in parse_extract_lines(df, width=4).collect()}
    assert sorted(got) == [1, 3, 5]
    assert (got[1].c0, got[1].c1, got[1].c2, got[1].c3) == ("x", 'he said "hi"', "y, z", None)
    assert (got[3].c2, got[3].c3) == ("3", None)  # the header has three fields
    assert got[5].c1 is None


def test_ingest_failures_match_brute_force(spark, lines_path):
    data_dir = os.path.dirname(lines_path)
    got = sorted(tuple(r) for r in q.ingest_failure_query(spark, data_dir).collect())
    expected = []
    for rec in brute.parse_lines(lines_path):
        fields = rec[2:]
        if brute.valid_measure(fields[9]):
            reason = brute.failure_reason(fields)
            if reason:
                expected.append((rec[0], rec[1], reason))
    assert got == sorted(expected)
    assert len(got) > 0


def test_csv_scan_columns(spark, lines_path):
    df = q.csv_scan_query(spark, os.path.dirname(lines_path))
    assert df.columns == ["extract", "line_no"] + [f"c{i}" for i in range(11)]
    assert df.where(F.col("line_no") == 0).count() == 0
