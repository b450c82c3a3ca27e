"""Column expressions: validation and typing of extract fields, and text formats."""

from urbanstat.functions.formatting import scala_list, tuple_line
from urbanstat.functions.parsing import (
    is_valid_measure,
    to_population,
    to_year,
    typing_failure_reason,
)

__all__ = [
    "is_valid_measure",
    "scala_list",
    "to_population",
    "to_year",
    "tuple_line",
    "typing_failure_reason",
]
