"""A stored per-city latest snapshot, upserted with new deliveries.

The snapshot holds one row per (country, city): its greatest year and the
greatest population of that year. It is stored as versioned Parquet folders
under one location, hash-partitioned and sorted by (country, city). A merge
writes the next version into staging, renames it into place and only then
records it as committed, so readers always see a complete version and a stopped
merge leaves the previous version current.

Merging is a per-key maximum, hence order-independent and idempotent: merging
the same delivery again gives the same rows.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanstat.operators.ingest import observations, typing_failures
from urbanstat.operators.latest import latest_record_per_key
from urbanstat.plans import storage
from urbanstat.sources.lines import parse_extract_lines

SNAPSHOT_COLUMNS = ["country", "city", "year", "population"]


def _version_name(n: int) -> str:
    return f"v{n:08d}"


def current_version(spark: SparkSession, location: str) -> int:
    """Number of the latest committed version (0 when there is none)."""
    names = storage.list_names(spark, f"{location}/_committed")
    return max((int(n[1:]) for n in names if n.startswith("v")), default=0)


def read_snapshot(spark: SparkSession, location: str) -> DataFrame | None:
    v = current_version(spark, location)
    if v == 0:
        return None
    return spark.read.parquet(f"{location}/{_version_name(v)}")


def _write_version(spark: SparkSession, location: str, snapshot: DataFrame, partitions: int) -> int:
    # A stopped merge may have left a version without its marker; its number isn't used again.
    present = [int(n[1:]) for n in storage.list_names(spark, location) if n[1:].isdigit()]
    v = max([current_version(spark, location), *present]) + 1
    staging = f"{location}/_staging/{_version_name(v)}-{uuid.uuid4().hex}"
    (
        snapshot.select(*SNAPSHOT_COLUMNS)
        .repartition(partitions, "country", "city")
        .sortWithinPartitions("country", "city")
        .write.mode("errorifexists")
        .parquet(staging)
    )
    if not storage.rename(spark, staging, f"{location}/{_version_name(v)}"):
        raise FileExistsError(f"snapshot version {v} appeared concurrently in {location}")
    storage.touch(spark, f"{location}/_committed/{_version_name(v)}")
    return v


def delivery_parts(lines: DataFrame, extract: str = "both_sexes") -> tuple[DataFrame, DataFrame]:
    """Split one extract of raw delivery lines into typed observations and set-aside failures.

    Failures are ``extract, line_no, reason``; typed rows skip them instead of failing.
    """
    parsed = parse_extract_lines(lines.where(F.col("extract") == extract))
    fields = parsed.select(*[f"c{i}" for i in range(11)], "extract", "line_no")
    failures = typing_failures(fields).select("extract", "line_no", "reason")
    typed = observations(fields, set_aside_failures=True)
    return typed, failures


def delivery_digest(lines: DataFrame) -> str:
    """A name for a delivery that depends on its lines only."""
    content = lines.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("extract", "line_no", "line")).alias("digest"))
    return "{0.n}-{0.digest}".format(content.first())


def store_rejects(spark: SparkSession, failures: DataFrame, rejects_location: str, delivery_id: str) -> None:
    """Write a delivery's set-aside lines and their reasons to a folder of its own, unless it is there already."""
    rejects = f"{rejects_location}/{delivery_id}"
    if storage.exists(spark, rejects):
        return
    staging = f"{rejects_location}-staging/{uuid.uuid4().hex}"
    failures.write.parquet(staging)
    if not storage.rename(spark, staging, rejects):
        raise FileExistsError(f"rejects folder appeared while writing: {rejects}")


def merge_latest(snapshot: DataFrame | None, delivery_obs: DataFrame) -> DataFrame:
    """Per (country, city): greatest year over both, greatest population of that year."""
    incoming = latest_record_per_key(delivery_obs.select(*SNAPSHOT_COLUMNS))
    both = incoming if snapshot is None else snapshot.select(*SNAPSHOT_COLUMNS).unionByName(incoming)
    return latest_record_per_key(both)


def upsert_snapshot(
    spark: SparkSession,
    location: str,
    delivery_obs: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Merge typed observations into the snapshot at ``location``; returns the new snapshot."""
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = merge_latest(read_snapshot(spark, location), delivery_obs)
    _write_version(spark, location, merged, partitions)
    return read_snapshot(spark, location)


def merge_delivery(
    spark: SparkSession,
    location: str,
    lines: DataFrame,
    rejects_location: str,
    extract: str = "both_sexes",
    delivery_id: str | None = None,
) -> DataFrame:
    """Upsert a raw text delivery; lines that cannot be typed are written to ``rejects_location``.

    Each delivery has one folder there, named by ``delivery_id`` or else by a digest of its lines, so
    merging it again changes nothing.
    """
    typed, failures = delivery_parts(lines, extract)
    delivery_id = delivery_id or delivery_digest(lines.where(F.col("extract") == extract))
    store_rejects(spark, failures, rejects_location, delivery_id)
    return upsert_snapshot(spark, location, typed)
