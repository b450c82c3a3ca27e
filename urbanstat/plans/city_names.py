"""City names that are spelled in several ways, which splits one city into several in every report.

Two names match if they differ only in letter case, in how accented letters are composed, or in
blanks at the ends and between words. Spellings are counted first, so that names are compared
once for each spelling and not for each row.
"""

import unicodedata
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from urbanstat.operators.joins import join_small, materialize
from urbanstat.plans.storage import scratch_folder
from urbanstat.schema import CITY_POS, COUNTRY_POS, EXTRACT_COLUMNS
from urbanstat.sinks.files import write_extract_csv
from urbanstat.sources.extracts import field


def plain_name(name: str) -> str:
    """What all matching spellings of a name have in common."""
    words = " ".join(word for word in name.split(" ") if word)
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", words).casefold())


@F.pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def _spellings(both: DataFrame, fm: DataFrame) -> DataFrame:
    """``country, city, n_rows, plain`` of each spelling in either extract."""
    names = [e.select(field(e, COUNTRY_POS).alias("country"), field(e, CITY_POS).alias("city")) for e in (both, fm)]
    spellings = names[0].unionByName(names[1]).where("city is not null").groupBy("country", "city").agg(F.count("*").alias("n_rows"))
    return spellings.withColumn("plain", _plain_names("city"))


def city_name_variants(both: DataFrame, fm: DataFrame) -> DataFrame:
    """``country, city, main_city, n_rows`` of each spelling that has a matching one in its country.

    All rows of both extracts that name a city count, whatever their value. ``main_city`` is the
    matching spelling with most rows, on ties the first in code-point order.
    """
    group = Window.partitionBy("country", "plain")
    matched = _spellings(both, fm).select(
        "country",
        "city",
        F.first("city").over(group.orderBy(F.desc("n_rows"), "city")).alias("main_city"),
        "n_rows",
        F.count("*").over(group).alias("n_spellings"),
    )
    return matched.where("n_spellings > 1").drop("n_spellings")


def repair_city_names(both: DataFrame, fm: DataFrame) -> DataFrame:
    """All rows of both extracts with each city under its main spelling, and ``extract`` in front."""
    changed = city_name_variants(both, fm).where("city != main_city").select(
        F.col("country").alias("_country"), F.col("city").alias("_city"), F.col("main_city").alias("_main")
    )
    parts = [
        e.toDF(*EXTRACT_COLUMNS).select(F.lit(name).alias("extract"), "*") for name, e in (("both_sexes", both), ("female_male", fm))
    ]
    rows = parts[0].unionByName(parts[1])
    same = rows["country_or_area"].eqNullSafe(F.col("_country")) & (rows["city"] == F.col("_city"))
    joined = join_small(rows, changed, same, "left")
    return joined.withColumn("city", F.coalesce("_main", "city")).select("extract", *EXTRACT_COLUMNS)


def write_repaired_extracts(both: DataFrame, fm: DataFrame, output: str | None = None) -> DataFrame:
    """Write the repaired extracts as headed CSV under ``output``, ready for the report jobs; returns their rows.

    Each extract has a folder there, ``both_sexes`` and ``female_male``. Without ``output`` they go to a
    new folder under ``spark.checkpoint.dir``.
    """
    repaired = materialize(repair_city_names(both, fm), "repaired-rows")
    output = output or scratch_folder(both.sparkSession, "repaired-extracts")
    for name in ("both_sexes", "female_male"):
        write_extract_csv(repaired.where(F.col("extract") == name).drop("extract"), f"{output}/{name}")
    return repaired


# ---------------------------------------------------------------- misspelt names

# Letters that may differ between similar names.
MOST_EDITS = 2
# Names up to this length are found by leaving letters out, longer ones by the parts they share. A name of n letters has
# about n² / 2 ways to leave out two.
SHORT_NAME = 24


def letters(plain: str) -> list[str]:
    """A plain name's letters, each with its accents."""
    out: list[str] = []
    for c in plain:
        if out and unicodedata.combining(c):
            out[-1] += c
        else:
            out.append(c)
    return out


def name_keys(plain: str) -> list[str]:
    """Keys of which two names with at most ``MOST_EDITS`` differences have one in common.

    Short names share what is left when each loses some letters. Of a long name's ``MOST_EDITS + 1`` equal parts
    one is unchanged, and stands in the other name at almost the same place.
    """
    name = letters(plain)
    size, keys = len(name), set()
    if size <= SHORT_NAME:
        for n in range(min(MOST_EDITS, size) + 1):
            keys |= {"".join(kept) for kept in combinations(name, size - n)}
    if size > SHORT_NAME - MOST_EDITS:
        for length in range(size - MOST_EDITS, size + MOST_EDITS + 1):
            cuts = [length * i // (MOST_EDITS + 1) for i in range(MOST_EDITS + 2)]
            for part, (start, end) in enumerate(zip(cuts, cuts[1:])):
                for at in range(max(start - MOST_EDITS, 0), min(start + MOST_EDITS, size - end + start) + 1):
                    keys.add(f"{length}/{part}/{''.join(name[at : at + end - start])}")
    return sorted(keys)


def edit_distance(a: list[str], b: list[str], most: int = MOST_EDITS) -> int:
    """Least number of letters to insert, delete or replace; ``most + 1`` if there are more.

    Only places at most ``most`` apart are looked at.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    far = most + 1
    row = {j: j for j in range(min(most, len(b)) + 1)}
    for i, letter in enumerate(a, 1):
        new: dict[int, int] = {}
        for j in range(max(i - most, 0), min(i + most, len(b)) + 1):
            if j == 0:
                new[j] = i
            else:
                replaced = row.get(j - 1, far) + (letter != b[j - 1])
                new[j] = min(replaced, row.get(j, far) + 1, new.get(j - 1, far) + 1)
        if min(new.values()) > most:
            return far
        row = new
    return min(row[len(b)], far)


def city_name_misspellings(both: DataFrame, fm: DataFrame) -> DataFrame:
    """``country, city, similar_city, distance, n_rows, similar_rows``: names of a country that differ in one or two letters.

    Matching spellings are one name, shown by its main spelling. ``city`` is the name with fewer rows, probably the misspelt
    one; on ties the greater in code-point order. An accented letter is one letter.
    """
    spelling = F.struct((-F.col("n_rows")).alias("minus"), "city")
    names = _spellings(both, fm).groupBy("country", "plain").agg(F.min(spelling)["city"].alias("city"), F.sum("n_rows").alias("n_rows"))
    names = materialize(names.withColumn("id", F.monotonically_increasing_id()), "city-names")
    keys = F.pandas_udf(lambda plain: plain.map(name_keys), "array<string>")
    # A name has about a hundred keys, so only their hashes and its number are shuffled, and once for both sides of the join.
    keyed = names.select("id", "country", F.explode(keys("plain")).alias("key"))
    keyed = keyed.select("id", F.xxhash64("country", "key").alias("key")).repartition("key")
    a, b = keyed.alias("a"), keyed.alias("b")
    shared = (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id"))
    pairs = a.join(b.hint("merge"), shared).select(F.col("a.id").alias("one"), F.col("b.id").alias("two")).distinct()
    for name, number in (("x", "one"), ("y", "two")):
        pairs = pairs.join(names.select(F.col("id").alias(number), F.struct("country", "plain", "n_rows", "city").alias(name)), number)
    pairs = pairs.where(F.col("x.country").eqNullSafe(F.col("y.country")))

    @F.pandas_udf("int")
    def distance(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series([edit_distance(letters(x), letters(y)) for x, y in zip(one, two)], dtype="int32")

    near = pairs.withColumn("distance", distance("x.plain", "y.plain")).where(F.col("distance") <= MOST_EDITS)
    first = (F.col("x.n_rows") < F.col("y.n_rows")) | ((F.col("x.n_rows") == F.col("y.n_rows")) & (F.col("x.city") > F.col("y.city")))
    fewer, more = F.when(first, F.col("x")).otherwise(F.col("y")), F.when(first, F.col("y")).otherwise(F.col("x"))
    return near.select(
        "x.country", fewer["city"].alias("city"), more["city"].alias("similar_city"), "distance",
        fewer["n_rows"].alias("n_rows"), more["n_rows"].alias("similar_rows"),
    )
