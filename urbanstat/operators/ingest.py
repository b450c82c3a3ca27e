"""Cleaning and typing extract rows into observations.

Typing is strict: a row that passes the value filter but has a missing or
malformed year, sex, city or value fails the query. The check is a filter
predicate, so it is evaluated for every row even when a report never uses the
offending field (column pruning cannot drop a filter), and it runs in the same
pass as the scan, before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanstat.functions.parsing import (
    is_valid_measure,
    to_population,
    to_year,
    typing_failure_reason,
)
from urbanstat.schema import CITY_POS, COUNTRY_POS, SEX_POS, VALUE_POS, YEAR_POS
from urbanstat.sources.extracts import field, require_width


def valid_measure_rows(extract: DataFrame) -> DataFrame:
    """Rows whose value field is present and not a word; all fields kept unchanged."""
    require_width(extract)
    return extract.where(is_valid_measure(field(extract, VALUE_POS)))


def _reason(extract: DataFrame):
    return typing_failure_reason(
        field(extract, YEAR_POS),
        field(extract, SEX_POS),
        field(extract, CITY_POS),
        field(extract, VALUE_POS),
    )


def typing_failures(extract: DataFrame) -> DataFrame:
    """Rows that pass the value filter but cannot be typed, with a ``reason`` column."""
    valid = valid_measure_rows(extract)
    return valid.withColumn("reason", _reason(valid)).where(F.col("reason").isNotNull())


def typable_rows(extract: DataFrame) -> DataFrame:
    """Rows with a valid measure that can be typed; all fields kept unchanged."""
    valid = valid_measure_rows(extract)
    return valid.where(_reason(valid).isNull())


def observations(extract: DataFrame, set_aside_failures: bool = False, also: dict[str, int] | None = None) -> DataFrame:
    """Typed observations ``country, year, city, population, sex`` of an extract.

    Rows without a valid measure are dropped. A row that cannot be typed fails
    the query, or, with ``set_aside_failures``, is left out (list those rows with
    :func:`typing_failures`). Names keep their text exactly. ``also`` adds further fields as text: a name
    and position for each.
    """
    valid = valid_measure_rows(extract)
    reason = _reason(valid)
    if set_aside_failures:
        checked = valid.where(reason.isNull())
    else:
        checked = valid.where(
            F.when(reason.isNull(), F.lit(True)).otherwise(
                F.raise_error(
                    F.concat(
                        F.lit("cannot type extract row ("),
                        reason,
                        F.lit("): country="),
                        F.coalesce(field(valid, COUNTRY_POS), F.lit("null")),
                        F.lit(" year="),
                        F.coalesce(field(valid, YEAR_POS), F.lit("null")),
                        F.lit(" value="),
                        field(valid, VALUE_POS),
                    )
                )
            )
        )
    return checked.select(
        field(checked, COUNTRY_POS).alias("country"),
        to_year(field(checked, YEAR_POS)).alias("year"),
        field(checked, CITY_POS).alias("city"),
        to_population(field(checked, VALUE_POS)).alias("population"),
        field(checked, SEX_POS).alias("sex"),
        *[field(checked, position).alias(name) for name, position in (also or {}).items()],
    )
