"""Reading extracts: every field is text and fields are used by position.

Readers never infer types; typing is a separate, validated step
(:mod:`urbanstat.operators.ingest`), so a malformed figure fails loudly
instead of turning into a silent null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanstat.schema import MIN_WIDTH


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed comma-separated extract; the header sets the width, its names are kept as-is.

    Every field is read as text; an empty field is null. A doubled quote inside
    quotes is one quote.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )


def read_extract_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """An extract already stored as a table of text columns (Parquet by default)."""
    return spark.read.format(fmt).load(path)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def field(df: DataFrame, position: int) -> Column:
    """The column at ``position``, whatever its header name (dots and spaces included)."""
    return F.col(_quoted(df.columns[position]))


def require_width(df: DataFrame, width: int = MIN_WIDTH) -> DataFrame:
    """Reject an extract that has fewer than ``width`` columns.

    A narrower file usually means the wrong file or delimiter, which would
    otherwise give silently empty reports.
    """
    if len(df.columns) < width:
        raise ValueError(
            f"extract has {len(df.columns)} columns, at least {width} are needed: {df.columns}"
        )
    return df


def by_position(df: DataFrame, width: int = MIN_WIDTH) -> DataFrame:
    """Rename the columns to ``c0``, ``c1``, ... so that later steps never depend on header names."""
    require_width(df, width)
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])
