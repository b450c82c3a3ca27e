"""Ready-made queries over a folder of extract tables.

Each function takes a Spark session and a folder holding the Parquet tables
``citypop_both`` (both-sexes extract), ``citypop_fm`` (female/male extract)
and, for the delivery queries, ``extract_lines`` (raw text of a later delivery),
and returns a DataFrame. Queries that write files or join a small table put these in a new
folder under the session's ``spark.checkpoint.dir`` while they are being built.
"""

from pyspark.sql import DataFrame, SparkSession

from urbanstat.operators.ingest import observations, typing_failures, valid_measure_rows
from urbanstat.plans import city_names, city_sketches, deliveries, history, publishing, reports
from urbanstat.plans.city_sizes import city_size_distribution
from urbanstat.plans.footnotes import footnotes_of_extracts
from urbanstat.plans.jobs import text_lines
from urbanstat.plans.series_breaks import city_series_breaks
from urbanstat.plans.single_counts import single_counts, write_single_counts
from urbanstat.plans.snapshot import delivery_parts, merge_delivery, upsert_snapshot
from urbanstat.plans.storage import scratch_folder
from urbanstat.sinks.files import read_csv_report, write_csv_report, write_text_report
from urbanstat.sources.extracts import read_extract_table
from urbanstat.sources.lines import parse_extract_lines

BOTH = "citypop_both"
FM = "citypop_fm"
LINES = "extract_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def both_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract_table(spark, table_path(data_dir, BOTH))


def fm_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract_table(spark, table_path(data_dir, FM))


def both_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations(both_extract(spark, data_dir))


def fm_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations(fm_extract(spark, data_dir))


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, LINES))


# ---------------------------------------------------------------- ingest


def csv_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivery lines parsed into eleven positional text fields."""
    return parse_extract_lines(extract_lines(spark, data_dir))


def valid_measure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_measure_rows(both_extract(spark, data_dir))


def typed_projection_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return both_observations(spark, data_dir)


def ingest_failure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery records that pass the value filter but cannot be typed, with the reason."""
    parsed = parse_extract_lines(extract_lines(spark, data_dir))
    fields = parsed.select(*[f"c{i}" for i in range(11)], "extract", "line_no")
    return typing_failures(fields).select("extract", "line_no", "reason")


# ---------------------------------------------------------------- reports over citypop_both


def grouped_sum_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grouped_sum(both_observations(spark, data_dir))


def city_year_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_year_totals(both_observations(spark, data_dir))


def latest_record_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_city_records(both_observations(spark, data_dir))


def latest_period_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_period_rows(both_observations(spark, data_dir))


def threshold_filter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.threshold_filter(both_observations(spark, data_dir))


def grouped_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grouped_count(both_observations(spark, data_dir))


def top_k_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_k_cities_country_latest(both_observations(spark, data_dir))


def latest_year_per_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_year_per_country(both_observations(spark, data_dir))


def repeated_city_years_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeated_city_years(both_observations(spark, data_dir))


def country_population_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_population(both_observations(spark, data_dir))


def million_cities_country_latest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.million_cities_country_latest(both_observations(spark, data_dir))


def million_cities_city_latest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.million_cities_city_latest(both_observations(spark, data_dir))


def top_cities_country_latest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_cities_country_latest(both_observations(spark, data_dir))


def top_cities_city_latest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_cities_city_latest(both_observations(spark, data_dir))


def city_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_share_of_country(both_observations(spark, data_dir))


def stale_cities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stale_cities(both_observations(spark, data_dir))


def approx_distinct_cities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_cities(both_observations(spark, data_dir))


def approx_city_size_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_city_size_quantiles(both_observations(spark, data_dir))


# ---------------------------------------------------------------- reports over citypop_fm


def sex_year_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sex_year_totals(fm_observations(spark, data_dir))


def sex_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sex_share(fm_observations(spark, data_dir))


def sex_percent_pair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sex_percent_pair(fm_observations(spark, data_dir))


def country_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_profile(both_observations(spark, data_dir), fm_observations(spark, data_dir))


# ---------------------------------------------------------------- sinks


def csv_sink_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country population report as one headerless CSV file and read it back."""
    out = scratch_folder(spark, "country-population-csv")
    write_csv_report(reports.country_population(both_observations(spark, data_dir)), out, ["country"])
    return read_csv_report(spark, out, "country STRING, population DOUBLE")


def text_sink_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the million-city counts as tuple-shaped text lines and read them back."""
    out = scratch_folder(spark, "million-cities-text")
    counts = reports.million_cities_city_latest(both_observations(spark, data_dir))
    write_text_report(text_lines("citiesMillion", counts), out)
    return spark.read.text(out)


# ---------------------------------------------------------------- snapshot


def latest_snapshot_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a per-city latest snapshot from the both-sexes table and merge the text delivery into it."""
    location = scratch_folder(spark, "city-snapshot")
    upsert_snapshot(spark, location, both_observations(spark, data_dir))
    return merge_delivery(spark, location, extract_lines(spark, data_dir), f"{location}/_rejects")


def city_growth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's change between its own two latest reported years."""
    return reports.city_growth(both_observations(spark, data_dir))


# ---------------------------------------------------------------- checks before publishing


def country_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_coverage(both_observations(spark, data_dir))


def comparable_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.comparable_country_series(both_observations(spark, data_dir))


def sex_total_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sex_total_reconciliation(both_observations(spark, data_dir), fm_observations(spark, data_dir))


def city_name_variants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_names.city_name_variants(both_extract(spark, data_dir), fm_extract(spark, data_dir))


def city_name_repair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extracts with one spelling for each city, also written for the report jobs."""
    return city_names.write_repaired_extracts(both_extract(spark, data_dir), fm_extract(spark, data_dir))


def delivery_city_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities that the text delivery adds to the per-city latest snapshot or changes in it."""
    delivered, _ = delivery_parts(extract_lines(spark, data_dir))
    return deliveries.delivery_city_changes(both_observations(spark, data_dir), delivered)


def delivery_report_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of the CSV reports that the text delivery would change."""
    lines = extract_lines(spark, data_dir)
    return deliveries.delivery_report_changes(both_observations(spark, data_dir), fm_observations(spark, data_dir), lines)


def delivery_publish_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports of both extracts, add the text delivery, and return the reports as published then."""
    location = scratch_folder(spark, "publications")
    publishing.start_publishing(spark, location, both_extract(spark, data_dir), fm_extract(spark, data_dir))
    return publishing.publish_delivery(spark, location, extract_lines(spark, data_dir))


# ---------------------------------------------------------------- revisions and corrections


def single_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One count for each city, year and sex of both extracts, also written for the report jobs."""
    return write_single_counts(both_extract(spark, data_dir), fm_extract(spark, data_dir))


def reports_as_known_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV reports as they stood in every publication year."""
    tables = both_extract(spark, data_dir), fm_extract(spark, data_dir)
    return history.reports_as_known(*map(history.published_observations, tables))


def report_footnotes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footnotes of the figures in each country's latest year."""
    return footnotes_of_extracts(both_extract(spark, data_dir), fm_extract(spark, data_dir))


def city_name_misspellings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_names.city_name_misspellings(both_extract(spark, data_dir), fm_extract(spark, data_dir))


def city_series_breaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in which a city's series of single counts breaks."""
    return city_series_breaks(single_counts(both_extract(spark, data_dir), with_rows=False))


def city_size_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-size slope of each country's cities, by their latest records."""
    return city_size_distribution(reports.latest_city_records(both_observations(spark, data_dir)))


def distinct_cities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated cities that the both-sexes table and the text delivery report together, from a sketch of each."""
    location = scratch_folder(spark, "city-sketches")
    city_sketches.store_city_sketches(both_observations(spark, data_dir), location, "stored")
    city_sketches.store_city_sketches(delivery_parts(extract_lines(spark, data_dir))[0], location, "delivered")
    return city_sketches.distinct_cities(spark, location)
