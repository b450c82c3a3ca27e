"""Validation and typing of extract fields as built-in Column expressions.

Everything here stays inside Spark's code generation: no Python runs per row.
Whole-string regular expressions use ``\\A`` and ``\\z``; ``rlike`` searches,
and ``$`` would also accept a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value made only of ASCII letters (the empty string included) is a
# placeholder such as NA or x, not a figure.
LETTERS_ONLY = r"\A[a-zA-Z]*\z"

# An optionally signed integer, blanks allowed around it.
INTEGER_TEXT = r"\A *[+-]?[0-9]+ *\z"

# An optionally signed decimal with optional fraction and exponent, blanks allowed around it.
DECIMAL_TEXT = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_valid_measure(value: Column) -> Column:
    """True when the value field is present and not a word (nor empty)."""
    return value.isNotNull() & ~value.rlike(LETTERS_ONLY)


def to_year(year: Column) -> Column:
    return F.trim(year).cast("int")


def to_population(value: Column) -> Column:
    return F.trim(value).cast("double")


def typing_failure_reason(year: Column, sex: Column, city: Column, value: Column) -> Column:
    """First reason a row with a valid measure cannot be typed, or null when it can.

    A year that matches the integer pattern but overflows INT counts as bad.
    """
    return (
        F.when(year.isNull(), F.lit("null_year"))
        .when(~year.rlike(INTEGER_TEXT) | F.trim(year).try_cast("int").isNull(), F.lit("bad_year"))
        .when(sex.isNull(), F.lit("null_sex"))
        .when(city.isNull(), F.lit("null_city"))
        .when(~value.rlike(DECIMAL_TEXT), F.lit("bad_value"))
    )


def readable_year(year: Column) -> Column:
    """A year of which nothing depends on being readable; null if it isn't a whole number."""
    return F.when(year.rlike(INTEGER_TEXT), F.trim(year).try_cast("int"))
