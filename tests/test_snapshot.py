"""Snapshot merge: checked against a plain-Python merge of the same inputs."""

import os

import pyarrow.parquet as pq
import pytest

from tests import brute
from urbanstat.plans import snapshot
from urbanstat.plans.queries import both_observations, extract_lines


def _typed_both(path):
    out = []
    for r in pq.read_table(path).to_pylist():
        f = list(r.values())
        if brute.valid_measure(f[9]):
            out.append((f[0], f[4], int(f[1].strip()), float(f[9].strip())))
    return out


def _merge(records):
    best = {}
    for country, city, year, pop in records:
        k = (country, city)
        if k not in best or (year, pop) > best[k]:
            best[k] = (year, pop)
    return sorted((k[0] or "", k[1], v[0], v[1]) for k, v in best.items())


@pytest.fixture(scope="module")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_merge_matches_brute_force_and_is_idempotent(spark, sf_dir, tmp_path):
    location = str(tmp_path / "snap")
    snapshot.upsert_snapshot(spark, location, both_observations(spark, sf_dir))
    merged = snapshot.merge_delivery(spark, location, extract_lines(spark, sf_dir), str(tmp_path / "rejects"))
    got = sorted((r.country or "", r.city, r.year, r.population) for r in merged.collect())

    delivery = []
    for rec in brute.parse_lines(os.path.join(sf_dir, "extract_lines.parquet")):
        if rec[0] != "both_sexes":
            continue
        f = rec[2:]
        if brute.valid_measure(f[9]) and brute.failure_reason(f) is None:
            delivery.append((f[0], f[4], int(f[1].strip()), float(f[9].strip())))
    expected = _merge(_typed_both(os.path.join(sf_dir, "citypop_both.parquet")) + delivery)
    assert got == expected

    rejects = spark.read.parquet(str(tmp_path / "rejects" / "*"))
    assert rejects.count() > 0
    assert set(rejects.columns) == {"extract", "line_no", "reason"}

    again = snapshot.merge_delivery(spark, location, extract_lines(spark, sf_dir), str(tmp_path / "rejects"))
    assert sorted((r.country or "", r.city, r.year, r.population) for r in again.collect()) == got
    assert snapshot.current_version(spark, location) == 3
    assert spark.read.parquet(str(tmp_path / "rejects" / "*")).count() == rejects.count()


def test_merge_works_after_a_stop_before_the_marker(spark, tmp_path):
    location = str(tmp_path / "snapshot")
    obs = spark.createDataFrame([("A", "x", 2000, 5.0)], "country string, city string, year int, population double")
    snapshot.upsert_snapshot(spark, location, obs)
    # Version 2 is in place, but the merge that wrote it was stopped before it was marked.
    obs.write.parquet(f"{location}/v00000002")
    newer = spark.createDataFrame([("A", "x", 2001, 3.0)], obs.schema)
    merged = snapshot.upsert_snapshot(spark, location, newer)
    assert [tuple(r) for r in merged.collect()] == [("A", "x", 2001, 3.0)]
