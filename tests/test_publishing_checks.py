"""Checks before publishing, on small made-up extracts with results worked out by hand."""

import os

from urbanstat.plans.city_names import city_name_variants, repair_city_names, write_repaired_extracts
from urbanstat.plans.deliveries import delivery_city_changes, delivery_report_changes
from urbanstat.plans.reports import comparable_country_series, country_coverage, sex_total_reconciliation
from urbanstat.schema import EXTRACT_SCHEMA
from urbanstat.sources.extracts import read_extract_csv

OBSERVATIONS = "country string, year int, city string, population double, sex string"


def observed(spark, *rows):
    return spark.createDataFrame([(*r, "Both") if len(r) == 4 else r for r in rows], OBSERVATIONS)


def extract(spark, *cities):
    return spark.createDataFrame([(c, "2010", None, "Both", n, None, None, None, None, "1", None) for c, n in cities], EXTRACT_SCHEMA)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_coverage_and_carried_figures(spark):
    obs = observed(
        spark,
        ("A", 2000, "x", 5.0), ("A", 2000, "y", 7.0), ("A", 2000, "y", 9.0), ("A", 2005, "x", 6.0), (None, 1999, "x", 1.0),
    )
    assert rows(country_coverage(obs)) == {("A", 2000, 2, 2.0, 1), ("A", 2005, 1, 1.0, 0), (None, 1999, 1, 1.0, 0)}
    assert rows(comparable_country_series(obs)) == {("A", 2000, 14.0, 2, 0), ("A", 2005, 15.0, 2, 1), (None, 1999, 1.0, 1, 0)}


def test_sexes_are_compared_with_the_closest_total(spark):
    both = observed(spark, (None, 2000, "x", 9.0), (None, 2000, "x", 11.0), (None, 2000, "x", 30.0), ("A", 2000, "y", 4.0))
    fm = observed(
        spark,
        (None, 2000, "x", 4.0, "Female"), (None, 2000, "x", 6.0, "Male"), ("A", 2000, "y", 4.0, "Female"), ("A", 2000, "z", 1.0, "Other"),
    )
    assert rows(sex_total_reconciliation(both, fm)) == {
        (None, "x", 2000, 4.0, 6.0, 11.0, -1.0),
        ("A", "y", 2000, 4.0, None, None, None),
    }


def test_spellings_of_a_city_are_brought_together(spark):
    both = extract(spark, ("A", "São Po"), ("A", "São Po"), ("A", "Sa\u0303o  po "), ("A", "Sao Po"), ("B", "SÃO PO"), (None, " x"))
    fm = extract(spark, ("A", "SÃO PO"), ("A", None), (None, "x"))
    variants = rows(city_name_variants(both, fm))
    assert variants == {
        ("A", "São Po", "São Po", 2), ("A", "Sa\u0303o  po ", "São Po", 1), ("A", "SÃO PO", "São Po", 1), (None, " x", " x", 1), (None, "x", " x", 1),
    }
    repaired = repair_city_names(both, fm)
    cities = sorted((r.extract, r.country_or_area or "", r.city or "") for r in repaired.collect())
    assert cities == sorted(
        [("both_sexes", "A", "São Po")] * 3 + [("both_sexes", "A", "Sao Po"), ("both_sexes", "B", "SÃO PO"), ("both_sexes", "", " x")]
        + [("female_male", "A", "São Po"), ("female_male", "A", ""), ("female_male", "", " x")]
    )


def test_repaired_extracts_can_be_read_by_the_report_jobs(spark, tmp_dir):
    written = write_repaired_extracts(extract(spark, ("A", "x"), ("A", "X ")), extract(spark, ("A", "x")), f"{tmp_dir}/out")
    assert [r.city for r in read_extract_csv(spark, f"{tmp_dir}/out/both_sexes").collect()] == ["x", "x"]
    assert written.count() == 3
    assert all(name.endswith(".csv.gz") for name in os.listdir(f"{tmp_dir}/out/both_sexes") if name.startswith("part-"))


def test_delivered_cities_are_told_from_stored_ones(spark):
    stored = observed(spark, (None, 2000, "x", 5.0), ("A", 2000, "x", 5.0), ("A", 2000, "y", 5.0), ("A", 2000, "z", 5.0))
    delivered = observed(
        spark, (None, 2001, "x", 4.0), ("A", 2000, "x", 6.0), ("A", 2000, "y", 5.0), ("A", 1999, "z", 9.0), ("A", 1999, "new", 1.0)
    )
    assert rows(delivery_city_changes(stored, delivered)) == {
        (None, "x", "newer_year", 2000, 5.0, 2001, 4.0),
        ("A", "x", "revised_figure", 2000, 5.0, 2000, 6.0),
        ("A", "new", "new_city", None, None, 1999, 1.0),
    }


def test_delivery_changes_only_the_figures_that_it_touches(spark):
    header = "country,year,c2,sex,city,c5,c6,c7,c8,value,c10"
    lines = [header, "A,2001,,Both,x,,,,,7,", "A,bad,,Both,x,,,,,7,"]
    delivery = spark.createDataFrame([("both_sexes", i, line) for i, line in enumerate(lines)], "extract string, line_no long, line string")
    both = observed(spark, ("A", 2000, "x", 5.0), ("A", 2000, "y", 2e6), ("B", 2000, "x", 5.0))
    fm = observed(spark, ("A", 2000, "x", 5.0, "Male"))
    assert rows(delivery_report_changes(both, fm, delivery)) == {
        ("population", "A", None, "changed", 2000005.0, 7.0),
        ("citiesMillion", "A", None, "removed", 1.0, None),
        ("top5cities", "A", "x", "changed", 2.0, 1.0),
        ("top5cities", "A", "y", "removed", 1.0, None),
    }
    assert delivery_report_changes(both, fm, delivery.where("line_no = 0")).count() == 0
