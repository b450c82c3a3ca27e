"""One count for each city, year and sex, where extracts hold several of the same people.

A city and its agglomeration, or two records of one census, are alternative counts. Reports that add rows up
count such people twice. Of alternatives the count of the city proper is kept, then the one
published last, then the greatest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanstat.functions.parsing import readable_year, to_population, to_year
from urbanstat.operators.ingest import observations
from urbanstat.operators.joins import deal_rows, materialize
from urbanstat.plans.storage import scratch_folder
from urbanstat.schema import CITY_POS, CITY_TYPE_POS, COUNTRY_POS, EXTRACT_COLUMNS, EXTRACT_WIDTH, SOURCE_YEAR_POS
from urbanstat.sinks.files import write_extract_csv
from urbanstat.sources.extracts import field, require_width

CITY_PROPER = "City proper"
EXTRACTS = ("both_sexes", "female_male")


def single_counts(extract: DataFrame, with_rows: bool = True) -> DataFrame:
    """``country, city, year, sex, population, source_year, n_counts, row``: the count kept for each city, year and sex.

    ``row`` holds the kept row's fields as they came. Among rows that are alike in all else, the one whose fields sort
    last is taken. A field beyond the extract's width is null. Without ``with_rows`` there is no ``row``.

    Rows are dealt by city before they are compared. Few are alternatives, so sorting each task's share of the
    extract first would only take memory.
    """
    require_width(extract)
    extract = deal_rows(extract, extract.count(), field(extract, COUNTRY_POS), field(extract, CITY_POS))
    width = min(len(extract.columns), EXTRACT_WIDTH)
    typed = observations(extract, also={f"c{i}": i for i in range(width)})
    fields = [F.col(f"c{i}") if i < width else F.lit(None).cast("string") for i in range(EXTRACT_WIDTH)]
    best = F.struct(
        F.coalesce(fields[CITY_TYPE_POS] == CITY_PROPER, F.lit(False)).alias("proper"),
        readable_year(fields[SOURCE_YEAR_POS]).alias("source_year"),
        "population",
        *([F.struct(*[f.alias(name) for f, name in zip(fields, EXTRACT_COLUMNS)]).alias("row")] if with_rows else []),
    )
    kept = typed.groupBy("country", "city", "year", "sex").agg(F.max(best).alias("k"), F.count("*").alias("n_counts"))
    return kept.select("country", "city", "year", "sex", "k.population", "k.source_year", "n_counts", *(["k.row"] if with_rows else []))


def write_single_counts(both: DataFrame, fm: DataFrame, output: str | None = None) -> DataFrame:
    """Write both extracts with single counts only, as headed CSV under ``output``; returns the kept counts.

    The report jobs read the folders ``both_sexes`` and ``female_male`` there. Without ``output`` they go to a
    new folder under ``spark.checkpoint.dir``.
    """
    output = output or scratch_folder(both.sparkSession, "single-count-extracts")
    parts = []
    for name, extract in zip(EXTRACTS, (both, fm)):
        kept = materialize(single_counts(extract).select("row.*", "n_counts"), "single-counts")
        write_extract_csv(kept.drop("n_counts"), f"{output}/{name}")
        parts.append(
            kept.select(
                F.lit(name).alias("extract"), F.col("country_or_area").alias("country"), "city", to_year(F.col("year")).alias("year"), "sex",
                to_population(F.col("value")).alias("population"), readable_year(F.col("source_year")).alias("source_year"), "n_counts",
            )
        )
    return parts[0].unionByName(parts[1])
