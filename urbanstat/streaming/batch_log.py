"""A table kept as a log of micro-batches, folded into a base from time to time.

Each batch adds a folder with the rows that it changed; the newest row of a key counts. Every few batches
all rows that count are written as a new base, so that reading takes the base and a bounded number of batches,
however long the stream has run. Folders appear by a rename, whole or not at all. A batch that
is repeated after a restart finds its folder and changes nothing. Folders older than the newest base
aren't read any more and can be removed while nobody reads.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanstat.plans import storage

BATCH_COL = "_batch"
REMOVED_COL = "removed"
# Batches between two bases.
FOLD_EVERY = 16


class BatchLog:
    """``columns`` are the table's, as a schema string; ``keys`` name a row."""

    def __init__(self, spark: SparkSession, location: str, columns: str, keys: list[str]):
        self.spark, self.location, self.keys = spark, location, keys
        self.schema = f"{columns}, {REMOVED_COL} BOOLEAN, {BATCH_COL} BIGINT"

    def _write(self, name: str, rows: DataFrame) -> None:
        final = f"{self.location}/{name}"
        if storage.exists(self.spark, final):
            return
        staging = f"{self.location}-staging/{name}-{uuid.uuid4().hex}"
        rows.write.parquet(staging)
        storage.rename(self.spark, staging, final)
        if not storage.exists(self.spark, final):  # stop here, so that a restart repeats the batch
            raise OSError(f"cannot publish a batch: {final}")

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Add the rows that a batch changed; those with a true ``removed`` are gone from now on."""
        if REMOVED_COL not in rows.columns:
            rows = rows.withColumn(REMOVED_COL, F.lit(False))
        self._write(f"batch-{batch_id:012d}", rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long")))
        if (batch_id + 1) % FOLD_EVERY == 0:
            self._write(f"base-{batch_id:012d}", self._newest(self._rows(batch_id)))

    def batch(self, batch_id: int) -> DataFrame:
        """The rows that a batch changed."""
        return self.spark.read.schema(self.schema).parquet(f"{self.location}/batch-{batch_id:012d}")

    def _rows(self, before: int | None = None) -> DataFrame:
        """Rows of the newest base and the batches after it, up to batch ``before``."""
        found = [(int(n.rsplit("-", 1)[1]), n) for n in storage.list_names(self.spark, self.location)]
        found = [(i, n) for i, n in found if before is None or i <= before]
        base = max((i for i, n in found if n.startswith("base-")), default=-1)
        names = [n for i, n in found if i > base or (i == base and n.startswith("base-"))]
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.location}/{n}" for n in names])

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest = F.max(BATCH_COL).over(Window.partitionBy(*self.keys))
        return rows.withColumn("_newest", newest).where(f"{BATCH_COL} = _newest and not {REMOVED_COL}").drop("_newest")

    def current(self, before: int | None = None, countries: DataFrame | None = None) -> DataFrame:
        """The table as of the last batch, or of the last one up to ``before``; of all or of some countries."""
        rows = self._rows(before)
        if countries is not None:
            wanted = countries.select(F.col("country").alias("_country"))
            rows = rows.join(wanted, rows["country"].eqNullSafe(F.col("_country")), "left_semi")
        return self._newest(rows).drop(BATCH_COL, REMOVED_COL)
