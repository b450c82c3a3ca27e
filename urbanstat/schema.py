"""Field layout of the city-population extracts.

An extract is a headed table whose fields are all text. Only five fields are
used, and they are taken by position, never by header name, because deliveries
do not agree on header spelling.
"""

from pyspark.sql.types import StringType, StructField, StructType

# Positions (0-based) of the fields an observation is built from.
COUNTRY_POS = 0
YEAR_POS = 1
SEX_POS = 3
CITY_POS = 4
VALUE_POS = 9

# Positions of fields that only some reports read.
CITY_TYPE_POS = 5
SOURCE_YEAR_POS = 8
FOOTNOTES_POS = 10

# An extract narrower than this cannot hold a value field.
MIN_WIDTH = VALUE_POS + 1

# Width of a delivered extract file; later fields are dropped, missing ones are null.
EXTRACT_WIDTH = 11

# Default parameters of the reports.
MILLION = 1_000_000
TOP_K = 5

# Column names of the extract tables as delivered.
EXTRACT_COLUMNS = [
    "country_or_area",
    "year",
    "area",
    "sex",
    "city",
    "city_type",
    "record_type",
    "reliability",
    "source_year",
    "value",
    "value_footnotes",
]

EXTRACT_SCHEMA = StructType([StructField(name, StringType()) for name in EXTRACT_COLUMNS])

# Columns of the rows that the report jobs return: one row per written line.
JOB_RESULT_SCHEMA = "report STRING, country STRING, label STRING, value DOUBLE"
