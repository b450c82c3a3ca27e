"""Batch report jobs: read both extracts, type them and write four reports.

* The CSV job reports with *country latest* semantics: ``population``,
  ``citiesMillion``, ``top5cities`` and ``ratioPopulation``, each one
  headerless CSV part file.
* The text job reports with *city latest* semantics: ``populationCountry``,
  ``citiesMillion``, ``top5cities`` and ``ratioPopulation``, as tuple-shaped
  text lines such as ``(Alba,List(Gorse, Holly))``.

Each report is written into a staging folder, renamed into place and then marked
in ``_complete/<report>``. With ``resume=True`` a job that was stopped can be
started again with the same arguments: marked folders are kept, all others are
written afresh. Without it, the job refuses to start when any report folder exists.

Shared intermediate results (per country-year totals, per-city totals, per-city
latest records) are computed once, persisted and released at the end, so the
both-sexes extract is scanned twice per job instead of once per report.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanstat.functions.formatting import scala_double, scala_list, tuple_line
from urbanstat.operators.ingest import observations
from urbanstat.operators.ranking import ordered_list, top_k_per_group
from urbanstat.plans import reports, storage
from urbanstat.schema import JOB_RESULT_SCHEMA, MILLION, TOP_K
from urbanstat.sinks.files import read_csv_report, write_csv_report, write_text_report
from urbanstat.sources.extracts import read_extract_csv

CSV_REPORTS = ("population", "citiesMillion", "top5cities", "ratioPopulation")
TEXT_REPORTS = ("populationCountry", "citiesMillion", "top5cities", "ratioPopulation")

CSV_MODES = ("DF", "df", "2")
TEXT_MODES = ("RDD", "rdd", "1")

_CSV_SCHEMAS = {
    "population": "country STRING, value DOUBLE",
    "citiesMillion": "country STRING, value DOUBLE",
    "top5cities": "country STRING, label STRING",
    "ratioPopulation": "country STRING, label STRING, value DOUBLE",
}


def _persist(df: DataFrame, held: list[DataFrame]) -> DataFrame:
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    held.append(df)
    return df


def _place(spark: SparkSession, output: str, name: str, write: Callable[[str], None]) -> None:
    """Write folder ``name`` via a staging folder and a rename; one left by a stopped run is moved aside."""
    final = f"{output}/{name}"
    staging = f"{output}/_attempts/{name}-{uuid.uuid4().hex}"
    write(staging)
    if storage.exists(spark, final) and not storage.rename(
        spark, final, f"{output}/_attempts/{name}-unfinished-{uuid.uuid4().hex}"
    ):
        raise OSError(f"cannot move an unfinished folder aside: {final}")
    if not storage.rename(spark, staging, final):
        raise FileExistsError(f"folder appeared while writing: {final}")


def _publish(
    spark: SparkSession, output: str, name: str, write: Callable[[str], None], resume: bool
) -> None:
    """Write one report folder; only its marker means that it is complete.

    A stop can leave a folder without a marker, whole or in part. It is written afresh.
    """
    final = f"{output}/{name}"
    if storage.exists(spark, final):
        if not resume:
            raise FileExistsError(f"report folder already exists: {final}")
        if storage.exists(spark, f"{output}/_complete/{name}"):
            return
    _place(spark, output, name, write)
    storage.touch(spark, f"{output}/_complete/{name}")


def _refuse_existing(spark: SparkSession, output: str, names: tuple[str, ...]) -> None:
    for name in names:
        if storage.exists(spark, f"{output}/{name}"):
            raise FileExistsError(f"report folder already exists: {output}/{name}")


def completed_reports(spark: SparkSession, output: str) -> list[str]:
    """Reports recorded as complete in ``output``."""
    return storage.list_names(spark, f"{output}/_complete")


# ---------------------------------------------------------------- CSV job


def csv_report_frames(both: DataFrame, fm: DataFrame, held: list[DataFrame] | None = None) -> dict:
    """The four CSV reports as ``(DataFrame, sort order, columns to drop)``."""
    held = [] if held is None else held
    country_years = _persist(reports.country_year_totals(both), held)
    city_totals = _persist(
        reports.city_totals_latest_period(both, country_latest_years=reports.latest_years(country_years)), held
    )
    population = reports.population_of_latest_year(country_years)
    million = (
        city_totals.where(F.col("population") >= MILLION).groupBy("country").agg(F.count("city").alias("n_cities"))
    )
    top = top_k_per_group(city_totals, k=TOP_K)
    ratio = reports.sex_share(fm)
    return {
        "population": (population, ["country"], None),
        "citiesMillion": (million, ["country"], None),
        "top5cities": (top.select("country", "city", "rank"), ["country", "rank"], ["rank"]),
        "ratioPopulation": (ratio, ["country", "sex"], None),
    }


def read_csv_reports(spark: SparkSession, output: str, names: tuple[str, ...] = CSV_REPORTS) -> DataFrame:
    """The written CSV reports as rows ``report, country, label, value``, one per line.

    ``top5cities`` lines get their position (1-5) within the country in written order.
    """
    parts = []
    for name in names:
        df = read_csv_report(spark, f"{output}/{name}", _CSV_SCHEMAS[name])
        if name == "top5cities":
            order = Window.partitionBy("country").orderBy("_pos")
            df = df.withColumn("_pos", F.monotonically_increasing_id()).select(
                "country", "label", F.row_number().over(order).cast("double").alias("value")
            )
        elif "label" not in df.columns:
            df = df.select("country", F.lit(None).cast("string").alias("label"), "value")
        parts.append(df.select(F.lit(name).alias("report"), "country", "label", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_csv_reports_job(
    spark: SparkSession,
    both_path: str,
    fm_path: str,
    output: str,
    resume: bool = False,
    only: tuple[str, ...] | None = None,
) -> DataFrame:
    """Read both extracts as headed CSV, write the four CSV reports under ``output``, return their rows.

    ``only`` limits the run to some of the reports (the rows returned are then
    those of the folders present).
    """
    if not resume:
        _refuse_existing(spark, output, CSV_REPORTS)
    both = observations(read_extract_csv(spark, both_path))
    fm = observations(read_extract_csv(spark, fm_path))
    held: list[DataFrame] = []
    try:
        frames = csv_report_frames(both, fm, held)
        for name in only or CSV_REPORTS:
            df, order, drop = frames[name]
            _publish(spark, output, name, lambda p, d=df, o=order, x=drop: write_csv_report(d, p, o, x), resume)
    finally:
        for df in held:
            df.unpersist()
    return read_csv_reports(spark, output, tuple(n for n in CSV_REPORTS if n in (only or CSV_REPORTS)))


# ---------------------------------------------------------------- text job


def text_report_frames(
    both: DataFrame, fm: DataFrame, held: list[DataFrame] | None = None, city_latest: DataFrame | None = None
) -> dict:
    """The four text reports as typed DataFrames (before formatting).

    ``city_latest`` may be passed when each city's latest record is already computed.
    """
    held = [] if held is None else held
    if city_latest is None:
        city_latest = _persist(reports.latest_city_records(both), held)
    population = reports.country_population(both)
    million = city_latest.groupBy("country").agg(F.count_if(F.col("population") >= MILLION).alias("n_cities"))
    top = ordered_list(top_k_per_group(city_latest, k=TOP_K))
    pairs = reports.sex_percent_pair(fm)
    return {"populationCountry": population, "citiesMillion": million, "top5cities": top, "ratioPopulation": pairs}


def text_lines(name: str, df: DataFrame) -> DataFrame:
    """One text line per report row, shaped like a printed tuple."""
    if name == "populationCountry":
        line = tuple_line(F.col("country"), scala_double(F.col("population")))
    elif name == "citiesMillion":
        line = tuple_line(F.col("country"), F.col("n_cities").cast("string"))
    elif name == "top5cities":
        line = tuple_line(F.col("country"), scala_list(F.col("cities")))
    else:
        line = tuple_line(
            F.col("country"),
            tuple_line(F.col("sex1"), scala_double(F.col("pct1"))),
            tuple_line(F.col("sex2"), scala_double(F.col("pct2"))),
        )
    return df.select(line.alias("value"))


def text_report_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows ``report, country, label, value`` of one text report."""
    report = F.lit(name).alias("report")
    if name == "populationCountry":
        return df.select(report, "country", F.lit(None).cast("string").alias("label"), F.col("population").alias("value"))
    if name == "citiesMillion":
        return df.select(
            report, "country", F.lit(None).cast("string").alias("label"), F.col("n_cities").cast("double").alias("value")
        )
    if name == "top5cities":
        return df.select(report, "country", F.posexplode("cities").alias("_pos", "label")).select(
            "report", "country", "label", (F.col("_pos") + 1).cast("double").alias("value")
        )
    first = df.select(report, "country", F.col("sex1").alias("label"), F.col("pct1").alias("value"))
    second = df.select(report, "country", F.col("sex2").alias("label"), F.col("pct2").alias("value"))
    return first.unionByName(second)


def _stored_city_latest(spark: SparkSession, output: str, both: DataFrame, resume: bool) -> DataFrame:
    """Each city's latest record, stored under ``output`` so that a resumed run doesn't read the extract for it again."""
    name = "_shared/cityLatest"
    if not (resume and storage.exists(spark, f"{output}/{name}")):  # it appears by a rename, whole or not at all
        _place(spark, output, name, reports.latest_city_records(both).write.parquet)
    return spark.read.parquet(f"{output}/{name}")


def run_text_reports_job(
    spark: SparkSession,
    both_path: str,
    fm_path: str,
    output: str,
    resume: bool = False,
    only: tuple[str, ...] | None = None,
) -> DataFrame:
    """Read both extracts as headed CSV, write the four text reports under ``output``, return their rows.

    ``only`` limits the run to some of the reports. The rows are stored under ``_rows`` before their report
    is complete, so a resumed run returns those of finished reports without computing them again. Each city's
    latest record, which two reports share, is stored under ``_shared`` and taken from there by a resumed run.
    """
    if not resume:
        _refuse_existing(spark, output, TEXT_REPORTS)
    both = observations(read_extract_csv(spark, both_path))
    fm = observations(read_extract_csv(spark, fm_path))
    held: list[DataFrame] = []
    names = tuple(n for n in TEXT_REPORTS if n in (only or TEXT_REPORTS))
    done = completed_reports(spark, output) if resume else []
    shared = any(n in names and n not in done for n in ("citiesMillion", "top5cities"))
    try:
        city_latest = _stored_city_latest(spark, output, both, resume) if shared else None
        frames = {name: _persist(df, held) for name, df in text_report_frames(both, fm, held, city_latest).items()}

        def write(name: str, path: str) -> None:
            write_text_report(text_lines(name, frames[name]), path)
            _place(spark, output, f"_rows/{name}", text_report_rows(name, frames[name]).write.parquet)

        for name in names:
            _publish(spark, output, name, partial(write, name), resume)
    finally:
        for df in held:
            df.unpersist()
    return spark.read.parquet(*[f"{output}/_rows/{name}" for name in names])


# ---------------------------------------------------------------- entry by mode


def run_reports(
    spark: SparkSession, mode: str, both_path: str, fm_path: str, output: str, resume: bool = False
) -> DataFrame:
    """Run the CSV job for mode ``DF``, ``df`` or ``2`` and the text job for ``RDD``, ``rdd`` or ``1``.

    Modes match exactly. Any other mode writes nothing and returns no rows.
    """
    if mode in CSV_MODES:
        return run_csv_reports_job(spark, both_path, fm_path, output, resume)
    if mode in TEXT_MODES:
        return run_text_reports_job(spark, both_path, fm_path, output, resume)
    return spark.createDataFrame([], JOB_RESULT_SCHEMA)


def written_lines(spark: SparkSession, output: str, names: tuple[str, ...]) -> DataFrame:
    """``report, line_no, line``: every line of the report folders, numbered in written order."""
    parts = []
    for name in names:
        df = spark.read.text(f"{output}/{name}").withColumn("_pos", F.monotonically_increasing_id())
        parts.append(
            df.select(
                F.lit(name).alias("report"),
                F.row_number().over(Window.orderBy("_pos")).cast("long").alias("line_no"),
                F.col("value").alias("line"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
