"""Distinct cities over any set of deliveries, from sketches that are stored once for each delivery.

A city is mostly reported by many deliveries, so their counts can't be added. A sketch of a delivery's cities takes a few
kilobytes for each country, and sketches can be united. How many cities some deliveries have together is then read
from their sketches, without the deliveries themselves.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanstat.plans import storage

# 2**LOG_SIZE registers: estimates are within about 0.8 / sqrt(2**LOG_SIZE) of the true number (1.3 %) in two of three
# cases. Small numbers are exact or nearly so.
LOG_SIZE = 12


def store_city_sketches(obs: DataFrame, location: str, delivery: str) -> None:
    """Store a sketch of each country's cities in a delivery's typed observations; one that is stored already is kept."""
    spark = obs.sparkSession
    final = f"{location}/{delivery}"
    if storage.exists(spark, final):
        return
    sketches = obs.groupBy("country").agg(F.hll_sketch_agg("city", LOG_SIZE).alias("cities"))
    staging = f"{location}-staging/{delivery}-{uuid.uuid4().hex}"
    sketches.write.parquet(staging)
    if not storage.rename(spark, staging, final):
        raise FileExistsError(f"folder appeared while writing: {final}")


def distinct_cities(spark: SparkSession, location: str, deliveries: list[str] | None = None) -> DataFrame:
    """``country, n_cities``: estimated cities that the given deliveries (or all stored ones) report together."""
    names = storage.list_names(spark, location) if deliveries is None else deliveries
    if not names:
        return spark.createDataFrame([], "country STRING, n_cities BIGINT")
    sketches = spark.read.schema("country STRING, cities BINARY").parquet(*[f"{location}/{name}" for name in names])
    united = sketches.groupBy("country").agg(F.hll_union_agg("cities").alias("cities"))
    return united.select("country", F.hll_sketch_estimate("cities").alias("n_cities"))
