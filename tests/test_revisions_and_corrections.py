"""Misspelt names, breaks in series, single counts and publications, against brute force and full runs.

All names and figures are made up for these tests.
"""

import itertools
import os
import random

import numpy as np
import pytest

from tests.test_publishing_checks import extract, rows
from urbanstat.operators.ingest import observations
from urbanstat.plans import publishing
from urbanstat.plans.city_names import city_name_misspellings, edit_distance, letters, name_keys, plain_name
from urbanstat.plans.history import published_observations, reports_as_known
from urbanstat.plans.jobs import run_csv_reports_job
from urbanstat.plans.series_breaks import city_series_breaks, run_errors, series_breaks
from urbanstat.plans.single_counts import single_counts, write_single_counts
from urbanstat.schema import EXTRACT_COLUMNS, EXTRACT_SCHEMA
from urbanstat.sources.extracts import read_extract_csv


def full_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return row[-1]


def changed(rng, name):
    name = list(name)
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(name))
        name[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
    return "".join(name)


def test_similar_names_share_a_key_and_distances_are_exact():
    rng = random.Random(1)
    for size in [0, 1, 2, 3, 5, 8, 21, 22, 23, 24, 25, 26, 27, 40, 200] * 20:
        one = "".join(rng.choices("abé", k=size))
        a, b = (letters(plain_name(n)) for n in (one, changed(rng, one)))
        distance = full_distance(a, b)
        assert edit_distance(a, b) == min(distance, 3)
        assert distance > 2 or set(name_keys("".join(a))) & set(name_keys("".join(b)))


def test_misspellings_equal_a_comparison_of_all_names(spark):
    rng = random.Random(2)
    base = ["Aster", "São Po", "Nova " * 7 + "Gorse", "x"]
    names = [rng.choice(base) for _ in range(150)]
    spelled = [(rng.choice(["A", "B", None]), changed(rng, n) if rng.random() < 0.7 else n.upper()) for n in names]
    both, fm = extract(spark, *[(c or "-", n) for c, n in spelled[:100]]), extract(spark, *[(c or "-", n) for c, n in spelled[100:]])
    groups = {}
    for country, name in spelled:
        groups.setdefault((country or "-", plain_name(name)), []).append(name)
    shown = {k: (min(set(v), key=lambda n: (-v.count(n), n)), len(v)) for k, v in groups.items()}
    expected = set()
    for (country, a), (other, b) in itertools.combinations(sorted(shown), 2):
        distance = full_distance(letters(a), letters(b))
        if country == other and distance <= 2:
            fewer, more = sorted([shown[country, a], shown[country, b]], key=lambda s: (s[1], [-ord(c) for c in s[0]] + [1]))
            expected.add((country, fewer[0], more[0], distance, fewer[1], more[1]))
    assert len(expected) > 50 and rows(city_name_misspellings(both, fm)) == expected


def best_cut(years, figures, penalty):
    """The best of all cuts into runs of three or more."""
    errors, n = run_errors(np.array(years, float), np.log(figures)), len(years)
    found = []
    for k in range(n // 3):
        for cut in itertools.combinations(range(3, n - 2), k):
            ends = [0, *cut, n]
            if all(b - a >= 3 for a, b in zip(ends, ends[1:])):
                found.append((sum(errors[a, b] for a, b in zip(ends, ends[1:])) + penalty * k, k, cut))
    least = min(found)[0]
    return list(min((k, cut) for cost, k, cut in found if cost <= least + 1e-9)[1])


def test_breaks_are_the_best_of_all_cuts():
    rng = np.random.default_rng(3)
    several = 0
    for _ in range(300):
        n = rng.integers(3, 14)
        years = np.sort(rng.choice(np.arange(1970, 2020), n, replace=False))
        figures = np.exp(rng.normal(0, 0.1, n) + (years > rng.choice(years)) * rng.choice([0, 1, 2]) + 12).round(-3)
        breaks = series_breaks(years, figures, 0.05)
        assert breaks == best_cut(years, figures, 0.05) == series_breaks(years, figures * 7, 0.05)
        several += len(breaks) > 1
    assert several > 10
    x, y = np.arange(10.0), rng.normal(size=10)
    assert run_errors(x, y)[2, 9] == pytest.approx(np.polyfit(x[2:9], y[2:9], 1, full=True)[1][0])


def test_a_planted_break_is_reported_with_the_figures_around_it(spark):
    counts = [(None, "x", 2000 + i, "Both", 1000.0 * (1 + i % 2 / 100) * (1 if i < 4 else 3)) for i in range(8)]
    counts += [(None, "x", 2003, "Other", 1.0), ("A", "y", 2000, "Both", 5.0), ("A", "y", 2001, "Both", 0.0)]
    table = spark.createDataFrame(counts, "country string, city string, year int, sex string, population double")
    assert rows(city_series_breaks(table)) == {(None, "x", 2004, 3000.0, 2003, 1010.0)}


def text_rows(spark, *figures):
    """Country, year, sex, city, city type, source year and value as an extract."""
    return spark.createDataFrame([(c, y, None, s, n, t, None, None, p, v, None) for c, y, s, n, t, p, v in figures], EXTRACT_SCHEMA)


def test_one_count_is_kept_and_stays_when_the_job_runs_again(spark, tmp_dir):
    both = text_rows(
        spark,
        ("A", "2000", "Both", "x", "Urban agglomeration", "2005", "9"), ("A", "2000", "Both", "x", "City proper", " 2001 ", "5"),
        ("A", "2000", "Both", "x", "City proper", "n/a", "7"), ("A", "2000", "Both", "x", "City proper", "2001", " 6 "),
        (None, "2000", "Both", "x", None, None, "1"), ("A", "2000", "Both", "x", "City proper", "2009", "NA"),
    )
    kept = {("both_sexes", "A", "x", 2000, "Both", 6.0, 2001, 4), ("both_sexes", None, "x", 2000, "Both", 1.0, None, 1)}
    assert rows(write_single_counts(both, both.where("false"), f"{tmp_dir}/out")) == kept
    assert all(name.endswith(".csv.gz") for name in os.listdir(f"{tmp_dir}/out/both_sexes") if name.startswith("part-"))
    again = rows(single_counts(read_extract_csv(spark, f"{tmp_dir}/out/both_sexes")).drop("row"))
    assert again == {(*r[1:-1], 1) for r in kept}


def test_reports_as_known_leave_out_later_publications(spark):
    both = text_rows(
        spark,
        ("A", "2000", "Both", "x", None, "2001", "5"), ("A", "2000", "Both", "x", None, "2003", "2"),
        ("A", "2002", "Both", "x", None, "2002", "9"), ("B", "2000", "Both", "x", None, "bad", "2000000"),
    )
    known = rows(reports_as_known(published_observations(both), published_observations(both.where("false"))))
    population = {(k, c, v) for k, report, c, _, v in known if report == "population"}
    assert population == {(2000, "B", 2e6), (2001, "A", 5.0), (2001, "B", 2e6), (2002, "A", 9.0), (2002, "B", 2e6), (2003, "A", 9.0), (2003, "B", 2e6)}
    assert {(k, c, v) for k, report, c, _, v in known if report == "citiesMillion"} == {(k, "B", 1.0) for k in range(2000, 2004)}


def test_totals_that_hold_in_the_same_years_are_ranked_together_and_with_others(spark):
    both = text_rows(
        spark,
        *[("A", "2000", "Both", f"c{i}", None, "2001", str(10 + i)) for i in range(7)],
        ("A", "2000", "Both", "c0", None, "2002", "90"), ("A", "2000", "Both", "d", None, "2003", "15"),
    )
    known = rows(reports_as_known(published_observations(both), published_observations(both.where("false"))))
    top = {k: [c for _, c in sorted((v, c) for y, report, _, c, v in known if (y, report) == (k, "top5cities"))] for k in (2001, 2002, 2003)}
    assert top == {2001: ["c6", "c5", "c4", "c3", "c2"], 2002: ["c0", "c6", "c5", "c4", "c3"], 2003: ["c0", "c6", "c5", "d", "c4"]}


HEADER = ",".join(EXTRACT_COLUMNS)


def delivery(spark, *lines):
    return spark.createDataFrame([("both_sexes", i, line) for i, line in enumerate([HEADER, *lines])], "extract string, line_no long, line string")


def full_run(spark, folder, both, fm):
    """The report job on extracts written as text."""
    for name, table in (("both", both), ("fm", fm)):
        table.write.option("header", True).csv(f"{folder}/{name}")
    return rows(run_csv_reports_job(spark, f"{folder}/both", f"{folder}/fm", f"{folder}/reports"))


def test_publishing_a_delivery_equals_a_full_run_and_happens_once(spark, tmp_dir):
    stored = text_rows(spark, ("A", "2000", "Both", "x", None, None, "5"), ("B", "2000", "Both", "y", None, None, "3e6"), ("B", "1999", "Both", "z", None, None, "1"))
    fm = text_rows(spark, ("A", "2000", "Male", "x", None, None, "5"), ("B", "2000", "Male", "x", None, None, "0"))
    location = f"{tmp_dir}/store"
    publishing.start_publishing(spark, location, stored, fm)
    lines = delivery(spark, "A,2000,,Both,x,,,,,7,", "A,2000,,Both,x,,,,,7,", "A,bad,,Both,x,,,,,7,", "C,2001,,Both,w,,,,,1000000,")
    for _ in range(2):
        published = rows(publishing.publish_delivery(spark, location, lines))
        added = text_rows(spark, *[("A", "2000", "Both", "x", None, None, "7")] * 2, ("C", "2001", "Both", "w", None, None, "1000000"))
        assert publishing.stored_extract(spark, location, "both_sexes").count() == 6
    assert published == full_run(spark, f"{tmp_dir}/full", stored.union(added), fm)
    rejects = spark.read.parquet(f"{location}/rejects/*").collect()
    assert [(r.extract, r.line_no, r.reason) for r in rejects] == [("both_sexes", 3, "bad_year")]
    assert sorted(os.listdir(publishing.reports_folder(spark, location))) == ["citiesMillion", "population", "ratioPopulation", "top5cities"]


def test_a_stopped_publication_changes_nothing_and_is_resumed(spark, tmp_dir, monkeypatch):
    location, stored = f"{tmp_dir}/store", text_rows(spark, ("A", "2000", "Both", "x", None, None, "5"))
    before = rows(publishing.start_publishing(spark, location, stored, stored))
    lines = delivery(spark, "A,2000,,Both,x,,,,,7,")
    with monkeypatch.context() as stopped:
        stopped.setattr(publishing, "write_csv_report", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publishing.publish_delivery(spark, location, lines)
    assert rows(publishing.published_reports(spark, location)) == before
    assert publishing.stored_extract(spark, location, "both_sexes").count() == 1
    after = rows(publishing.publish_delivery(spark, location, lines))
    assert ("population", "A", None, 12.0) in after
    assert observations(publishing.stored_extract(spark, location, "both_sexes")).count() == 2


def test_an_untypable_stored_row_publishes_nothing(spark, tmp_dir):
    bad = text_rows(spark, ("A", "2000", "Both", "x", None, None, "1,5"))
    with pytest.raises(Exception, match="bad_value"):
        publishing.start_publishing(spark, f"{tmp_dir}/store", bad, bad)
    assert publishing.publications(spark, f"{tmp_dir}/store") == []
