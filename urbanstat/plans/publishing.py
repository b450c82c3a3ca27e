"""Stored extracts and their published reports, kept up to date with deliveries.

A location holds the rows of each delivery in a folder of its own, and a folder of four CSV reports for each
publication. A publication takes effect when its marker appears, which is the last step and a single one. So readers
see the extracts and reports either as before a delivery or as after it, and a job that fails or is stopped changes
nothing. Started again it goes on where it stopped: folders that are whole are kept. A
delivery that is published already is left alone.

Only the countries that a delivery mentions are reported afresh; the others' rows are taken from the last
reports. One job may publish at a time.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanstat.operators.ingest import observations, typable_rows, typing_failures
from urbanstat.operators.joins import checked_small, materialize
from urbanstat.plans import storage
from urbanstat.plans.jobs import CSV_REPORTS, csv_report_frames, read_csv_reports
from urbanstat.plans.snapshot import delivery_digest, store_rejects
from urbanstat.schema import EXTRACT_COLUMNS, EXTRACT_SCHEMA
from urbanstat.sinks.files import write_csv_report
from urbanstat.sources.lines import parse_extract_lines

EXTRACTS = ("both_sexes", "female_male")
FIRST = "first"


def publications(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    """Number and delivery of each publication, in order."""
    names = storage.list_names(spark, f"{location}/_published")
    return sorted((int(number), delivery) for number, _, delivery in (n.partition(".") for n in names))


def stored_extract(spark: SparkSession, location: str, extract: str) -> DataFrame:
    """All published rows of ``both_sexes`` or ``female_male``, as text fields in the extracts' layout."""
    folders = [f"{location}/deliveries/{delivery}/{extract}" for _, delivery in publications(spark, location)]
    return spark.read.schema(EXTRACT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], EXTRACT_SCHEMA)


def published_reports(spark: SparkSession, location: str) -> DataFrame:
    """``report, country, label, value``: the rows of the published CSV reports."""
    return read_csv_reports(spark, reports_folder(spark, location))


def reports_folder(spark: SparkSession, location: str) -> str:
    """The folder that holds the four published report folders."""
    number, delivery = publications(spark, location)[-1]
    return f"{location}/reports/{number:08d}.{delivery}"


def _place(spark: SparkSession, final: str, write) -> None:
    """Make a folder appear whole, unless an earlier run has done so."""
    if storage.exists(spark, final):
        return
    staging = f"{final}-staging-{uuid.uuid4().hex}"
    write(staging)
    if not storage.rename(spark, staging, final):
        raise FileExistsError(f"folder appeared while writing: {final}")


def _report_rows(both: DataFrame, fm: DataFrame) -> DataFrame:
    """``report, country, label, value`` of the four reports."""
    held: list[DataFrame] = []
    try:
        parts = []
        for name, (df, _, _) in csv_report_frames(both, fm, held).items():
            label = next((F.col(c) for c in ("city", "sex") if c in df.columns), F.lit(None).cast("string"))
            value = next(F.col(c) for c in ("rank", "ratio", "n_cities", "population") if c in df.columns)
            rows = df.select(F.lit(name).alias("report"), "country", label.alias("label"), value.cast("double").alias("value"))
            parts.append(materialize(rows, "published-rows"))
    finally:
        for df in held:
            df.unpersist()
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def _write_reports(rows: DataFrame, folder: str) -> None:
    columns = {
        "population": ["country", "value"],
        "citiesMillion": ["country", F.col("value").cast("long").alias("value")],
        "top5cities": ["country", "label", "value"],
        "ratioPopulation": ["country", "label", "value"],
    }
    for name in CSV_REPORTS:
        ranked = name == "top5cities"
        report = rows.where(F.col("report") == name).select(*columns[name])
        write_csv_report(report, f"{folder}/{name}", ["country", "value" if ranked else report.columns[1]], ["value"] if ranked else None)


def _publish(spark: SparkSession, location: str, delivery: str, added: dict[str, DataFrame]) -> DataFrame:
    before = publications(spark, location)
    if delivery not in [d for _, d in before]:
        folder = f"{location}/deliveries/{delivery}"
        for extract, rows in added.items():
            _place(spark, f"{folder}/{extract}", rows.toDF(*EXTRACT_COLUMNS).write.parquet)
        new = {e: spark.read.schema(EXTRACT_SCHEMA).parquet(f"{folder}/{e}") for e in EXTRACTS}
        number = before[-1][0] + 1 if before else 1

        def write(path: str) -> None:
            if not before:
                _write_reports(_report_rows(*[observations(new[e]) for e in EXTRACTS]), path)
                return
            countries = observations(new[EXTRACTS[0]]).union(observations(new[EXTRACTS[1]])).select(F.col("country").alias("_country"))
            countries, fits = checked_small(countries.distinct())
            countries = F.broadcast(countries) if fits else countries

            def of_countries(df: DataFrame, how: str) -> DataFrame:
                return df.join(countries, df["country"].eqNullSafe(F.col("_country")), how)

            all_rows = [observations(stored_extract(spark, location, e).unionByName(new[e])) for e in EXTRACTS]
            fresh = _report_rows(*[of_countries(rows, "left_semi") for rows in all_rows])
            _write_reports(of_countries(published_reports(spark, location), "left_anti").unionByName(fresh), path)

        _place(spark, f"{location}/reports/{number:08d}.{delivery}", write)
        storage.touch(spark, f"{location}/_published/{number:08d}.{delivery}")
    return published_reports(spark, location)


def start_publishing(spark: SparkSession, location: str, both: DataFrame, fm: DataFrame) -> DataFrame:
    """Store both extracts at a new ``location`` and publish their reports; a row that can't be typed fails the job."""
    return _publish(spark, location, FIRST, dict(zip(EXTRACTS, (both, fm))))


def publish_delivery(spark: SparkSession, location: str, lines: DataFrame, delivery_id: str | None = None) -> DataFrame:
    """Add a delivery's typed lines to the stored extracts and bring the reports up to date; returns their rows.

    Lines that can't be typed are written with their reason to ``<location>/rejects/<delivery>``. Without
    ``delivery_id`` a delivery is known by its lines, and the same lines are never added twice.
    """
    delivery_id = delivery_id or delivery_digest(lines)
    fields = parse_extract_lines(lines)
    store_rejects(spark, typing_failures(_by_position(fields)).select("extract", "line_no", "reason"), f"{location}/rejects", delivery_id)
    typed = typable_rows(_by_position(fields))
    added = {e: typed.where(F.col("extract") == e).drop("extract", "line_no") for e in EXTRACTS}
    return _publish(spark, location, delivery_id, added)


def _by_position(parsed: DataFrame) -> DataFrame:
    """Parsed lines with their fields in front, where the typing rules look for them."""
    return parsed.select(*[c for c in parsed.columns if c not in ("extract", "line_no")], "extract", "line_no")
