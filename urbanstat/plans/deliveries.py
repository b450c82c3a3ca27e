"""What a delivery changes, in the stored cities and in the published reports.

Both comparisons leave the stored data as it is. Lines that cannot be typed are set aside, with their reasons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanstat.operators.joins import materialize
from urbanstat.plans.jobs import csv_report_frames
from urbanstat.plans.snapshot import delivery_digest, delivery_parts, store_rejects
from urbanstat.plans.storage import scratch_folder

# Figures closer than this, relative to the larger one, count as equal.
TOLERANCE = 1e-9


def delivery_city_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Cities whose latest record a delivery adds or replaces, with the record before and after.

    Both tables hold typed observations. ``change`` is ``new_city``, ``newer_year`` or ``revised_figure``.
    """
    record = F.struct("year", "population")
    rows = stored.withColumn("new", F.lit(False)).unionByName(delivered.withColumn("new", F.lit(True)))
    latest = rows.groupBy("country", "city").agg(
        F.max(F.when(~F.col("new"), record)).alias("old"), F.max(F.when(F.col("new"), record)).alias("now")
    )
    change = (
        F.when(F.col("old").isNull(), "new_city")
        .when(F.col("now.year") > F.col("old.year"), "newer_year")
        .otherwise("revised_figure")
    )
    return latest.where("now is not null and (old is null or now > old)").select(
        "country",
        "city",
        change.alias("change"),
        F.col("old.year").alias("old_year"),
        F.col("old.population").alias("old_population"),
        F.col("now.year").alias("new_year"),
        F.col("now.population").alias("new_population"),
    )


def _report_rows(both: DataFrame, fm: DataFrame) -> DataFrame:
    """``report, country, label, value`` of the four CSV reports; cities have their rank as value."""
    held: list[DataFrame] = []
    try:
        out = None
        for name, (df, _, _) in csv_report_frames(both, fm, held).items():
            label = next((F.col(c) for c in ("city", "sex") if c in df.columns), F.lit(None).cast("string"))
            value = next(F.col(c) for c in ("rank", "ratio", "n_cities", "population") if c in df.columns)
            part = df.select(F.lit(name).alias("report"), "country", label.alias("label"), value.cast("double").alias("value"))
            out = part if out is None else out.unionByName(part)
        return materialize(out, "report-rows")
    finally:
        for df in held:
            df.unpersist()


def delivery_report_changes(
    both: DataFrame, fm: DataFrame, lines: DataFrame, rejects_location: str | None = None
) -> DataFrame:
    """``report, country, label, change, old_value, new_value``: figures that publishing a delivery would change.

    ``both`` and ``fm`` are typed observations, ``lines`` the delivery. ``change`` is ``changed``, ``added`` or
    ``removed``. Lines that cannot be typed are written with their reason to a folder of the delivery's own under
    ``rejects_location`` (without it, under ``spark.checkpoint.dir``).
    """
    (typed_both, failed), (typed_fm, failed_fm) = (delivery_parts(lines, name) for name in ("both_sexes", "female_male"))
    rejects_location = rejects_location or scratch_folder(lines.sparkSession, "delivery-rejects")
    store_rejects(lines.sparkSession, failed.unionByName(failed_fm), rejects_location, delivery_digest(lines))
    old = _report_rows(both, fm)
    new = _report_rows(both.unionByName(typed_both), fm.unionByName(typed_fm))
    # One row for each side at most, so the greatest value is the only one.
    rows = old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    sides = rows.groupBy("report", "country", "label").agg(
        F.max(F.when(~F.col("new"), F.col("value"))).alias("old_value"),
        F.max(F.when(F.col("new"), F.col("value"))).alias("new_value"),
        F.bool_or(~F.col("new")).alias("was"),
        F.bool_or("new").alias("is"),
    )
    old_value, new_value = F.col("old_value"), F.col("new_value")
    close = F.abs(old_value - new_value) <= TOLERANCE * F.greatest(F.abs(old_value), F.abs(new_value))
    equal = old_value.eqNullSafe(new_value) | F.coalesce(close, F.lit(False))
    change = F.when(~F.col("was"), "added").when(~F.col("is"), "removed").when(~equal, "changed")
    return sides.withColumn("change", change).where("change is not null").select(
        "report", "country", "label", "change", "old_value", "new_value"
    )
