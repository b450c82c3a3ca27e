"""Report jobs end to end on small hand-made extracts."""

import glob
import os

import pytest

from tests.fixtures import BOTH_ROWS, FM_ROWS, write_csv
from urbanstat.plans import jobs


@pytest.fixture
def inputs(tmp_dir):
    return write_csv(tmp_dir, "both.csv", BOTH_ROWS), write_csv(tmp_dir, "fm.csv", FM_ROWS)


def _lines(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_csv_job_writes_one_headerless_file_per_report(spark, inputs, tmp_dir):
    out = os.path.join(tmp_dir, "df")
    rows = jobs.run_csv_reports_job(spark, *inputs, out)
    for name in jobs.CSV_REPORTS:
        assert len(glob.glob(os.path.join(out, name, "part-*"))) == 1
    assert _lines(os.path.join(out, "population")) == ["Alba,4599999.5", "Bora,250000.0", "Cyra,1.2E7"]
    assert _lines(os.path.join(out, "citiesMillion")) == ["Alba,2", "Cyra,1"]
    assert _lines(os.path.join(out, "top5cities")) == [
        "Alba,Birch", "Alba,Aster", "Alba,Cedar", 'Alba,"Dale, East"', "Alba,Elm", "Bora,Aster", "Cyra,Juniper",
    ]
    assert _lines(os.path.join(out, "ratioPopulation"))[:2] == ["Alba,Female,0.625", "Alba,Male,0.375"]
    got = _rows(rows)
    assert ("top5cities", "Alba", "Dale, East", 4.0) in got
    assert ("ratioPopulation", "Dova", "Female", None) in got
    assert ("population", "Cyra", None, 12000000.0) in got
    assert len(got) == 3 + 2 + 7 + 9


def test_text_job_line_shapes(spark, inputs, tmp_dir):
    out = os.path.join(tmp_dir, "rdd")
    rows = jobs.run_text_reports_job(spark, *inputs, out)
    assert sorted(_lines(os.path.join(out, "populationCountry"))) == [
        "(Alba,4599999.5)", "(Bora,250000.0)", "(Cyra,1.2E7)",
    ]
    assert sorted(_lines(os.path.join(out, "citiesMillion"))) == ["(Alba,3)", "(Bora,0)", "(Cyra,1)"]
    assert sorted(_lines(os.path.join(out, "top5cities"))) == [
        "(Alba,List(Gorse, Holly, Aster, Cedar, Birch))", "(Bora,List(Aster))", "(Cyra,List(Juniper))",
    ]
    assert sorted(_lines(os.path.join(out, "ratioPopulation"))) == [
        "(Alba,(Female,62.5),(Male,37.5))",
        "(Bora,(Female,75.0),(Male,25.0))",
        "(Cyra,(Male,100.0),(sex2,0.0))",
        "(Dova,(Female,NaN),(Male,NaN))",
        "(Elda,(Female,50.0),(Male,50.0))",
    ]
    got = _rows(rows)
    assert ("ratioPopulation", "Cyra", "sex2", 0.0) in got
    assert ("top5cities", "Alba", "Gorse", 1.0) in got
    assert ("citiesMillion", "Bora", None, 0.0) in got
    assert len(got) == 3 + 3 + 7 + 10


def test_existing_folder_is_not_overwritten(spark, inputs, tmp_dir):
    out = os.path.join(tmp_dir, "df")
    os.makedirs(os.path.join(out, "top5cities"))
    marker = os.path.join(out, "top5cities", "keep.txt")
    open(marker, "w").close()
    with pytest.raises(FileExistsError):
        jobs.run_csv_reports_job(spark, *inputs, out)
    assert os.listdir(os.path.join(out, "top5cities")) == ["keep.txt"]
    assert not os.path.exists(os.path.join(out, "population"))


def test_rerun_after_stop_matches_one_run(spark, inputs, tmp_dir):
    whole = os.path.join(tmp_dir, "whole")
    expected = _rows(jobs.run_text_reports_job(spark, *inputs, whole))
    out = os.path.join(tmp_dir, "stopped")
    jobs.run_text_reports_job(spark, *inputs, out, resume=True, only=jobs.TEXT_REPORTS[:2])
    # A stop can leave a folder in place that is only partly written and has no marker.
    partial = os.path.join(out, "top5cities")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000"), "w") as fh:
        fh.write("(Alba,List(Gorse\n")
    assert jobs.completed_reports(spark, out) == sorted(jobs.TEXT_REPORTS[:2])
    got = _rows(jobs.run_text_reports_job(spark, *inputs, out, resume=True))
    assert got == expected
    for name in jobs.TEXT_REPORTS:
        assert sorted(_lines(os.path.join(out, name))) == sorted(_lines(os.path.join(whole, name)))
    assert jobs.completed_reports(spark, out) == sorted(jobs.TEXT_REPORTS)


def test_resumed_job_returns_the_rows_of_finished_reports(spark, inputs, tmp_dir):
    out = os.path.join(tmp_dir, "finished")
    expected = _rows(jobs.run_text_reports_job(spark, *inputs, out))
    other = write_csv(tmp_dir, "other.csv", ["Zeta,2020,,Male,Moss,,,,,1,"])
    assert _rows(jobs.run_text_reports_job(spark, other, other, out, resume=True)) == expected


def test_resumed_job_takes_the_shared_city_records_from_the_stopped_run(spark, inputs, tmp_dir, monkeypatch):
    expected = _rows(jobs.run_text_reports_job(spark, *inputs, os.path.join(tmp_dir, "whole")))
    out = os.path.join(tmp_dir, "stopped")
    jobs.run_text_reports_job(spark, *inputs, out, resume=True, only=("citiesMillion",))
    monkeypatch.delattr(jobs.reports, "latest_city_records")
    assert _rows(jobs.run_text_reports_job(spark, *inputs, out, resume=True)) == expected


def test_csv_job_rerun_keeps_completed_folders(spark, inputs, tmp_dir):
    out = os.path.join(tmp_dir, "df")
    jobs.run_csv_reports_job(spark, *inputs, out, resume=True, only=("population",))
    before = os.listdir(os.path.join(out, "population"))
    rows = _rows(jobs.run_csv_reports_job(spark, *inputs, out, resume=True))
    assert os.listdir(os.path.join(out, "population")) == before
    assert len(rows) == 21


@pytest.mark.parametrize("mode", ["Df", " DF", "3", "", "RDD "])
def test_unknown_mode_writes_nothing(spark, inputs, tmp_dir, mode):
    out = os.path.join(tmp_dir, "entry")
    assert jobs.run_reports(spark, mode, *inputs, out).count() == 0
    assert not os.path.exists(out)


def test_modes_pick_the_job(spark, inputs, tmp_dir):
    a = jobs.run_reports(spark, "2", *inputs, os.path.join(tmp_dir, "a"))
    b = jobs.run_reports(spark, "rdd", *inputs, os.path.join(tmp_dir, "b"))
    assert {r.report for r in a.collect()} == set(jobs.CSV_REPORTS)
    assert {r.report for r in b.collect()} == set(jobs.TEXT_REPORTS)
