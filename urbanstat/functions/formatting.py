"""Text shapes of report lines, as Column expressions.

Doubles are rendered by casting to string, which prints like Java's
``Double.toString`` (``62.5``, ``1.2E7``); an undefined ratio prints as ``NaN``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def scala_double(value: Column) -> Column:
    """A double as text; a null (undefined) ratio prints as NaN."""
    return F.coalesce(value.cast("double").cast("string"), F.lit("NaN"))


def scala_list(items: Column) -> Column:
    """An array of strings as ``List(a, b)``."""
    return F.concat(F.lit("List("), F.array_join(items, ", "), F.lit(")"))


def tuple_line(*parts: Column) -> Column:
    """A tuple as ``(a,b,...)``; a null part prints as ``null``. Nest calls for nested tuples."""
    return F.concat(
        F.lit("("), F.concat_ws(",", *[F.coalesce(p, F.lit("null")) for p in parts]), F.lit(")")
    )
