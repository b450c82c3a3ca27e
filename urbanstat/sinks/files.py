"""Writing reports as files.

Reports are per-country results (small), so the CSV writer moves them into
one partition and sorts there: a single part file in a fixed line order, with
one small shuffle. Both writers refuse to write into an existing folder and
leave it unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

# Names and labels are written exactly: no trimming of surrounding blanks;
# quotes are doubled inside quoted fields, as they are read.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Whole extracts are long and repetitive: packed they take about a tenth of the disk. Readers unpack them by their ending.
EXTRACT_CSV_OPTIONS = dict(CSV_OPTIONS, header="true", compression="gzip")


def write_extract_csv(extract: DataFrame, path: str) -> None:
    """Write all fields of an extract as headed, gzip-packed CSV files into the new folder ``path``."""
    extract.write.mode("errorifexists").options(**EXTRACT_CSV_OPTIONS).csv(path)


def write_csv_report(df: DataFrame, path: str, order: list[str] | None = None, drop: list[str] | None = None) -> None:
    """Write ``df`` as one headerless CSV part file into the new folder ``path``.

    Lines are sorted by ``order`` inside the single partition; ``drop`` columns
    (such as a rank used only for ordering) are left out of the file.
    """
    one = df.repartition(1)
    if order:
        one = one.sortWithinPartitions(*order)
    if drop:
        one = one.drop(*drop)
    one.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headerless CSV report back with the given schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_text_report(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame of text lines into the new folder ``path``, one file per partition."""
    lines.write.mode("errorifexists").text(path)
