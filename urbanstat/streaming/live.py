"""Live reports over a stream of extract files.

Extract files (Parquet, the eleven text fields) land in a folder and are read
with Structured Streaming. Typing is the batch rule: a malformed row stops the
stream with an error.

A streaming aggregation keeps figures per city, per country and year, or per
country, sex and year in Spark's state store. They don't depend on the order of
rows, so late rows of older years and batch boundaries never change the final result.
Each micro-batch passes on the figures that it changed:

1. They are added to the log of figures under ``<output>/figures``.
2. The report is computed again for their countries only, from the log.
3. Report rows that are new, changed or gone (``removed``) are written to ``<output>/updates/batch-<id>``.

Whoever follows a report reads one folder of updates after each batch;
:func:`current_report` reads the report as a whole. Both logs are folded every few
batches (:mod:`urbanstat.streaming.batch_log`). A batch that is repeated after a restart changes nothing.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanstat.operators.ingest import observations
from urbanstat.operators.joins import checked_small
from urbanstat.operators.ranking import ordered_list, top_k_per_group
from urbanstat.plans.reports import population_of_latest_year, sex_share_from_totals
from urbanstat.schema import EXTRACT_SCHEMA, MILLION, TOP_K
from urbanstat.streaming.batch_log import REMOVED_COL, BatchLog


@dataclass(frozen=True)
class LiveReport:
    """What a report's figures are kept for, its columns and keys, and how it follows from the figures."""

    figures: list[str]
    columns: str
    keys: list[str]
    from_figures: Callable[[DataFrame], DataFrame] | None = None


_CITY, _COUNTRY_YEAR, _SEX_YEAR = ["country", "city"], ["country", "year"], ["country", "sex", "year"]

# Columns of the figures, by their keys.
_FIGURES = {
    tuple(_CITY): "country STRING, city STRING, year INT, population DOUBLE",
    tuple(_COUNTRY_YEAR): "country STRING, year INT, population DOUBLE",
    tuple(_SEX_YEAR): "country STRING, sex STRING, year INT, population DOUBLE",
}


def _million_cities(figures: DataFrame) -> DataFrame:
    return figures.groupBy("country").agg(F.count_if(F.col("population") >= MILLION).alias("n_cities"))


LIVE_REPORTS = {
    "city_latest": LiveReport(_CITY, _FIGURES[tuple(_CITY)], _CITY),
    "country_population": LiveReport(_COUNTRY_YEAR, "country STRING, population DOUBLE", ["country"], population_of_latest_year),
    "million_cities": LiveReport(_CITY, "country STRING, n_cities BIGINT", ["country"], _million_cities),
    "top_cities": LiveReport(
        _CITY, "country STRING, cities ARRAY<STRING>", ["country"], lambda f: ordered_list(top_k_per_group(f, k=TOP_K))
    ),
    "sex_share": LiveReport(_SEX_YEAR, "country STRING, sex STRING, ratio DOUBLE", ["country", "sex"], sex_share_from_totals),
}


def typed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed observations read as a stream from extract files at ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return observations(reader.parquet(source))


def _figures(obs: DataFrame, keys: list[str]) -> DataFrame:
    if keys != _CITY:
        return obs.groupBy(*keys).agg(F.sum("population").alias("population"))
    latest = obs.groupBy(*keys).agg(F.max(F.struct("year", "population")).alias("_r"))
    return latest.select(*keys, "_r.year", "_r.population")


def _updates(spark: SparkSession, output: str, report: LiveReport) -> BatchLog:
    return BatchLog(spark, f"{output}/updates", report.columns, report.keys)


def _changed_rows(figures: BatchLog, updates: BatchLog, report: LiveReport, batch_id: int) -> DataFrame:
    """Rows of the report that a batch's figures add, change or remove."""
    countries, fits = checked_small(figures.batch(batch_id).select("country").distinct())
    countries = F.broadcast(countries) if fits else countries
    now = report.from_figures(figures.current(batch_id, countries))
    before = updates.current(batch_id - 1, countries)
    gone = before.select(*report.keys).subtract(now.select(*report.keys)).withColumn(REMOVED_COL, F.lit(True))
    changed = now.select(*before.columns).subtract(before).withColumn(REMOVED_COL, F.lit(False))
    return changed.unionByName(gone, allowMissingColumns=True)


def _write_batch(spark: SparkSession, output: str, report: LiveReport) -> Callable[[DataFrame, int], None]:
    # The logs are read with the caller's session: a batch's own session has adaptive execution switched off.
    def write(batch: DataFrame, batch_id: int) -> None:
        updates = _updates(spark, output, report)
        if report.from_figures is None:
            updates.add(batch_id, batch)
            return
        figures = BatchLog(spark, f"{output}/figures", _FIGURES[tuple(report.figures)], report.figures)
        figures.add(batch_id, batch)
        updates.add(batch_id, _changed_rows(figures, updates, report, batch_id))

    return write


def run_live_report(
    spark: SparkSession,
    report: str,
    source: str,
    output: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Start the streaming query behind ``report``; state and progress live under ``output``.

    Without ``processing_time`` the query processes all files available now
    (in batches of ``max_files_per_trigger`` files) and stops; the call waits
    for it. Otherwise the running query is returned. Starting again with the
    same ``output`` resumes from the last committed batch.
    """
    wanted = LIVE_REPORTS[report]
    writer = (
        _figures(typed_stream(spark, source, max_files_per_trigger), wanted.figures)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/_checkpoint")
        .foreachBatch(_write_batch(spark, output, wanted))
    )
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def current_report(spark: SparkSession, report: str, output: str) -> DataFrame:
    """The report as of the last committed batch."""
    return _updates(spark, output, LIVE_REPORTS[report]).current()
