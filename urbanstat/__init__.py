"""City-population reports on Spark.

Reads yearly city-population extracts (headed text tables), types them
strictly, and reports per country: the latest total population, how many
cities reach a size threshold, the largest cities and the split by sex, with
"latest" taken either per country or per city and sex. Results can be written
as CSV or tuple-shaped text, in batch or kept up to date from a stream.
"""

from urbanstat.operators.ingest import observations, typing_failures, valid_measure_rows
from urbanstat.sources.extracts import by_position, read_extract_csv, read_extract_table

__all__ = [
    "by_position",
    "observations",
    "read_extract_csv",
    "read_extract_table",
    "typing_failures",
    "valid_measure_rows",
]
