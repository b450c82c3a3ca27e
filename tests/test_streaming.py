"""Live reports: multi-batch runs, late rows and restarts end at the batch result."""

import os

import pytest

from tests.fixtures import BOTH_ROWS, FM_ROWS
from urbanstat.operators.ingest import observations
from urbanstat.plans import reports
from urbanstat.schema import EXTRACT_COLUMNS
from urbanstat.streaming import batch_log
from urbanstat.streaming.batch_log import BatchLog
from urbanstat.streaming.live import current_report, run_live_report


def _fields(line):
    import csv

    f = next(csv.reader([line]))
    f = [(x if x != "" else None) for x in f] + [None] * 11
    return tuple(f[:11])


def _land(spark, folder, name, lines):
    df = spark.createDataFrame([_fields(x) for x in lines], ", ".join(f"{c} STRING" for c in EXTRACT_COLUMNS))
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _sorted(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def landing(tmp_dir):
    return os.path.join(tmp_dir, "landing")


@pytest.mark.parametrize(
    "report,batch",
    [
        ("city_latest", reports.latest_city_records),
        ("country_population", reports.country_population),
        ("million_cities", reports.million_cities_city_latest),
        ("top_cities", reports.top_cities_city_latest),
    ],
)
def test_restart_ends_at_batch_result(spark, tmp_dir, landing, report, batch):
    # Newer years first, older (late) rows in later files; made-up rows.
    first, second, third = BOTH_ROWS[:5], BOTH_ROWS[5:10], BOTH_ROWS[10:]
    out = os.path.join(tmp_dir, "out")
    _land(spark, landing, "f0", first)
    _land(spark, landing, "f1", second)
    run_live_report(spark, report, f"{landing}/*", out, max_files_per_trigger=1)
    # Stopped; a new file arrives; the same query is started again.
    _land(spark, landing, "f2", third)
    run_live_report(spark, report, f"{landing}/*", out, max_files_per_trigger=1)
    all_obs = observations(
        spark.createDataFrame([_fields(x) for x in BOTH_ROWS], ", ".join(f"{c} STRING" for c in EXTRACT_COLUMNS))
    )
    assert _sorted(current_report(spark, report, out)) == _sorted(batch(all_obs))
    batches = sorted(os.listdir(os.path.join(out, "updates")))
    assert len(batches) == 3


def test_sex_share_stream_drops_labels_of_older_years(spark, tmp_dir, landing):
    rows = FM_ROWS + ["Cyra,2012,,Female,Juniper,,,,,10,"]
    _land(spark, landing, "f0", rows[:6])
    _land(spark, landing, "f1", rows[6:])
    out = os.path.join(tmp_dir, "out")
    run_live_report(spark, "sex_share", f"{landing}/*", out, max_files_per_trigger=1)
    got = {(r.country, r.sex): r.ratio for r in current_report(spark, "sex_share", out).collect()}
    assert got[("Cyra", "Female")] == 1.0
    assert ("Cyra", "Male") not in got


def test_replayed_batch_is_not_counted_twice(spark, tmp_dir, landing):
    _land(spark, landing, "f0", BOTH_ROWS)
    out = os.path.join(tmp_dir, "out")
    run_live_report(spark, "country_population", f"{landing}/*", out)
    run_live_report(spark, "country_population", f"{landing}/*", out)
    got = dict((r.country, r.population) for r in current_report(spark, "country_population", out).collect())
    assert got == {"Alba": 4599999.5, "Bora": 250000.0, "Cyra": 12000000.0}


def test_malformed_row_stops_the_stream(spark, tmp_dir, landing):
    _land(spark, landing, "f0", ["Alba,2012,,Both,Aster,,,,,N/A,"])
    with pytest.raises(Exception, match="bad_value"):
        run_live_report(spark, "city_latest", f"{landing}/*", os.path.join(tmp_dir, "out"))


def test_unpublished_batch_is_an_error(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(batch_log.storage, "rename", lambda *args: False)
    with pytest.raises(OSError):
        BatchLog(spark, tmp_dir, "id BIGINT", ["id"]).add(0, spark.range(1))


def test_each_batch_passes_on_the_rows_that_it_changed(spark, tmp_dir, landing):
    # Made-up figures: the second file repeats an old year of Alba, changes Bora and brings a new year without men in Cyra.
    files = [
        ["Alba,2012,,Male,x,,,,,1,", "Bora,2012,,Male,x,,,,,1,", "Cyra,2012,,Male,x,,,,,1,", "Cyra,2012,,Female,x,,,,,3,"],
        ["Alba,2010,,Male,x,,,,,9,", "Bora,2012,,Female,x,,,,,1,", "Cyra,2013,,Female,x,,,,,5,"],
    ]
    out = os.path.join(tmp_dir, "out")
    for i, rows in enumerate(files):
        _land(spark, landing, f"f{i}", rows)
        run_live_report(spark, "sex_share", f"{landing}/*", out)
    emitted = spark.read.parquet(f"{out}/updates/batch-{1:012d}").select("country", "sex", "ratio", "removed")
    assert {tuple(r) for r in emitted.collect()} == {
        ("Bora", "Male", 0.5, False), ("Bora", "Female", 0.5, False), ("Cyra", "Female", 1.0, False), ("Cyra", "Male", None, True),
    }


def test_a_batch_of_few_changes_is_one_small_file(spark, tmp_dir, landing):
    _land(spark, landing, "f0", [f"Country {i},2012,,Both,x,,,,,1," for i in range(40)])  # made-up countries
    out = os.path.join(tmp_dir, "out")
    run_live_report(spark, "country_population", f"{landing}/*", out)
    assert current_report(spark, "country_population", out).count() == 40
    assert sum(n.startswith("part-") for n in os.listdir(f"{out}/updates/batch-{0:012d}")) == 1


def test_reading_a_log_takes_a_bounded_number_of_batches(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(batch_log, "FOLD_EVERY", 3)
    log = BatchLog(spark, f"{tmp_dir}/log", "country STRING, n BIGINT", ["country"])
    assert log.current().count() == 0
    for i in range(8):
        log.add(i, spark.createDataFrame([("A", i, False), (f"B{i}", i, False), (f"B{i - 1}", None, True)], "country string, n long, removed boolean"))
        log.add(i, spark.createDataFrame([("A", -1)], "country string, n long"))  # a repeated batch
        assert {tuple(r) for r in log.current().collect()} == {("A", i), (f"B{i}", i)}
        assert len(log._rows().inputFiles()) < 3 * 8 and len({os.path.dirname(f) for f in log._rows().inputFiles()}) <= 3
