"""Footnotes of the figures that the reports show.

An extract ends with a section of footnotes under the same header: rows with a number and a text. Figures name
the numbers that apply to them.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanstat.operators.ingest import observations
from urbanstat.operators.latest import rows_in_latest_year
from urbanstat.schema import COUNTRY_POS, FOOTNOTES_POS, YEAR_POS
from urbanstat.sources.extracts import field


def footnote_texts(extract: DataFrame) -> DataFrame:
    """``footnote_no, footnote``: the different texts of each number in an extract's footnote section."""
    number, text = field(extract, COUNTRY_POS), field(extract, YEAR_POS)
    others = [field(extract, i).isNull() for i in range(len(extract.columns)) if i not in (COUNTRY_POS, YEAR_POS)]
    notes = extract.where(number.rlike(r"\A[0-9]+\z") & text.isNotNull() & reduce(lambda a, b: a & b, others))
    return notes.select(number.alias("footnote_no"), text.alias("footnote")).distinct()


def report_footnotes(extract: DataFrame) -> DataFrame:
    """``country, footnote_no, footnote, n_rows``: footnotes of the rows in each country's latest year.

    ``n_rows`` counts the rows that name the number. A number without a text has one row with a null
    ``footnote``, one with several texts a row for each. An extract without the field has no footnotes.
    """
    listed = {"notes": FOOTNOTES_POS} if len(extract.columns) > FOOTNOTES_POS else {}
    rows = rows_in_latest_year(observations(extract, also=listed))
    notes = F.split("notes", ",") if listed else F.array().cast("array<string>")
    numbers = F.array_distinct(F.filter(F.transform(notes, lambda n: F.trim(n)), lambda n: n != ""))
    named = rows.select("country", F.explode(numbers).alias("footnote_no"))
    counted = named.groupBy("country", "footnote_no").agg(F.count("*").alias("n_rows"))
    return counted.join(footnote_texts(extract), "footnote_no", "left").select("country", "footnote_no", "footnote", "n_rows")


def footnotes_of_extracts(both: DataFrame, fm: DataFrame) -> DataFrame:
    """:func:`report_footnotes` of both extracts, with ``extract`` in front."""
    parts = [report_footnotes(e).select(F.lit(name).alias("extract"), "*") for name, e in (("both_sexes", both), ("female_male", fm))]
    return parts[0].unionByName(parts[1])
