"""Parsing raw extract lines (one row per text line) into positional text fields.

A delivery can arrive as lines of text with their file and line number, for
instance when it is landed by a generic ingestion tool. Each file's line 0 is its
header: only its field count matters. Parsing is Spark's own CSV parser applied
per row (``from_csv``), so a file is never gathered in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanstat.operators.joins import join_small
from urbanstat.schema import EXTRACT_WIDTH

# Parser options: double-quote quoting, a doubled quote inside quotes is one quote,
# blanks kept, empty fields (quoted or not) null.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A quoted field, doubled quotes included; removed before commas are counted.
QUOTED_FIELD = r'"([^"]|"")*"'


def header_widths(lines: DataFrame, file_col: str = "extract", line_no_col: str = "line_no") -> DataFrame:
    """Number of fields in each file's header line (line 0)."""
    return lines.where(F.col(line_no_col) == 0).select(
        F.col(file_col).alias("_file"),
        F.size(F.split(F.regexp_replace("line", QUOTED_FIELD, "q"), ",", -1)).alias("_width"),
    )


def parse_extract_lines(
    lines: DataFrame,
    width: int = EXTRACT_WIDTH,
    file_col: str = "extract",
    line_no_col: str = "line_no",
    max_files: int = 100_000,
) -> DataFrame:
    """One row per record line: the file, its line number and fields ``c0``..``c{width-1}``.

    Fields keep their text exactly (quotes removed); missing trailing fields and
    fields beyond the header's width are null, fields past ``width`` are dropped.
    Empty lines and header lines give no row.
    """
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    records = lines.where((F.col(line_no_col) != 0) & (F.col("line") != "")).select(
        F.col(file_col),
        F.col(line_no_col),
        F.from_csv(F.col("line"), schema, CSV_OPTIONS).alias("_r"),
    )
    # One row per file; joined back by broadcast when its size is checked.
    joined = join_small(
        records,
        header_widths(lines, file_col, line_no_col),
        records[file_col].eqNullSafe(F.col("_file")),
        how="left",
        max_rows=max_files,
    )
    return joined.select(
        F.col(file_col),
        F.col(line_no_col),
        *[
            F.when(F.coalesce(F.col("_width"), F.lit(width)) > i, F.col(f"_r.c{i}")).alias(f"c{i}")
            for i in range(width)
        ],
    )
