"""Hilbert-curve sharding: rows that are close in several columns land in the same shard.

Each dimension is cut into equally filled bins, the bins of a row are its cell on a Hilbert
curve, and the rows, sorted by curve index, are cut into runs of equal length. A filter on
any of the dimensions then touches few shards, because each shard covers a small box of cells
and Parquet's column statistics rule out the rest.

Only built-in expressions are used. The order is made by one range-partitioned sort of narrow
rows. The row's id breaks ties, so a cell that holds a third of all rows is spread over as
many tasks as its size needs. Row numbers come from each task's row count, never from a
window over the whole table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from urbanstat.llm.expressions import let
from urbanstat.operators.joins import materialize

# monotonically_increasing_id() holds the task in its upper bits and the row's place in these lower bits.
PLACE_BITS = 33


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Index on the Hilbert curve of the cell at ``coordinates``, each from 0 to ``2**bits - 1``.

    Cells with successive indexes are neighbours: they differ by 1 in one coordinate.
    """
    n = len(coordinates)
    turns = [(1 << b, axis) for b in range(bits - 1, 0, -1) for axis in range(n)]

    def turn(x: Column, step: Column) -> Column:
        """Undo one reflection (the axis lies in the upper half) or swap (it doesn't) of the curve."""
        low = step["half"] - 1
        upper = x[step["axis"]].bitwiseAND(step["half"]) != 0
        swap = x[0].bitwiseXOR(x[step["axis"]]).bitwiseAND(low)
        return F.transform(
            x,
            lambda v, i: F.when(upper & (i == 0), v.bitwiseXOR(low))
            .when(~upper & ((i == 0) | (i == step["axis"])), v.bitwiseXOR(swap))
            .otherwise(v),
        )

    x = F.array(*[c.cast("long") for c in coordinates])
    if turns:
        steps = F.array(*[F.struct(F.lit(h).cast("long").alias("half"), F.lit(a).alias("axis")) for h, a in turns])
        x = F.aggregate(steps, x, turn)

    def gray(x: Column) -> Column:
        axes = [x[0]]
        for i in range(1, n):
            axes.append(axes[-1].bitwiseXOR(x[i]))
        return F.array(*axes)

    def correction(x: Column) -> Column:
        out = F.lit(0).cast("long")
        for b in range(1, bits):
            half = F.lit(1 << b).cast("long")
            out = out.bitwiseXOR(F.when(x[n - 1].bitwiseAND(half) != 0, half - 1).otherwise(F.lit(0).cast("long")))
        return out

    def interleaved(x: Column) -> Column:
        digits = [(b, i) for b in range(bits - 1, -1, -1) for i in range(n)]
        out = F.lit(0).cast("long")
        for place, (b, i) in enumerate(reversed(digits)):
            out = out + F.shiftleft(F.shiftright(x[i], b).bitwiseAND(F.lit(1).cast("long")), place)
        return out

    flipped = let(let(x, gray), lambda x: let(correction(x), lambda t: F.transform(x, lambda v: v.bitwiseXOR(t))))
    return let(flipped, interleaved)


def _text_limits(df: DataFrame, name: str, n: int) -> list[str]:
    """The last text of each of ``n`` equally long runs of all rows with a text, in text order; the last run's is left out.

    Texts are counted, and the counts are added up in order: within each task of a range-partitioned sort, then over the tasks.
    """
    counts = df.select(F.col(name).alias("text")).where("text is not null").groupBy("text").agg(F.count("*").alias("n"))
    counts = materialize(counts.repartitionByRange("text").withColumn("task", F.spark_partition_id()), "text-counts")
    tasks = counts.groupBy("task").agg(F.sum("n").alias("in_task"))
    before = F.sum("in_task").over(Window.orderBy("task")) - F.col("in_task")
    tasks = tasks.select("task", before.alias("before"), F.sum("in_task").over(Window.partitionBy(F.lit(1))).alias("rows"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("task").orderBy("text"))
    placed = counts.join(F.broadcast(tasks), "task").select("text", "n", "rows", upto.alias("upto"))

    def ends_here(run: Column) -> Column:
        end = run * F.floor(F.col("rows") / n) + F.least(run, F.col("rows") % n)
        return (end > F.col("upto") - F.col("n")) & (end <= F.col("upto"))

    runs = F.filter(F.sequence(F.lit(1), F.lit(n - 1)), ends_here)
    return [r["text"] for r in placed.select("text", F.explode(runs).alias("run")).orderBy("run").collect()]


def cell_coordinates(df: DataFrame, dimensions: list[str], bits: int) -> list[Column]:
    """For each dimension, the bin of a row: 0 to ``2**bits - 1``, bins about equally filled.

    Equal values share a bin, so a frequent value leaves some bins empty. Texts are compared whole. The bin limits are
    ``2**bits - 1`` quantiles of all rows: exact ones for texts, approximate ones for numbers.
    """
    n = 1 << bits
    at = F.array(*[F.lit(i / n) for i in range(1, n)])
    texts = [d for d in dimensions if isinstance(df.schema[d].dataType, StringType)]
    orders = {d: F.col(d) if d in texts else F.coalesce(F.col(d).cast("double"), F.lit(float("-inf"))) for d in dimensions}
    limits = {d: _text_limits(df, d, n) for d in texts}
    numbers = [d for d in dimensions if d not in texts]
    if numbers:
        found = df.agg(*[F.percentile_approx(orders[d], at, 10_000).alias(f"q{i}") for i, d in enumerate(numbers)]).first()
        limits |= {d: found[i] or [] for i, d in enumerate(numbers)}
    bins = []
    for d in dimensions:
        above = [F.coalesce(orders[d] > F.lit(limit), F.lit(False)).cast("int") for limit in limits[d]]
        bins.append(sum(above, F.lit(0)))
    return bins


def hilbert_shards(df: DataFrame, key: str, dimensions: list[str], shards: int, bits: int = 4) -> DataFrame:
    """``df`` with ``curve_index``, ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... in the shard).

    Shard sizes differ by at most one row; with fewer rows than shards the last shards stay
    empty. Rows with equal curve index are ordered by ``key``. Repeated rows each get a slot
    of their own. Nulls in a dimension count as its smallest value. Columns of ``df`` with the
    names of the new ones are replaced. The result is read from a table that is written
    under ``spark.checkpoint.dir``, so pass only the columns that are needed.
    """
    curve = hilbert_index(cell_coordinates(df, dimensions, bits), bits)
    # The caller's columns travel in one of their own, whatever their names.
    rows = df.select(F.struct("*").alias("row"), curve.alias("curve_index"), F.col(key).alias("key"))
    ordered = rows.repartitionByRange("curve_index", "key").sortWithinPartitions("curve_index", "key")
    placed = materialize(ordered.drop("key").withColumn("place", F.monotonically_increasing_id()), "hilbert-order")
    task = F.shiftrightunsigned("place", PLACE_BITS)
    # One row for each task of the sort.
    counts = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("task")) - F.col("n")
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    offsets = counts.select("task", before.alias("before"), total.alias("rows"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    numbered = placed.withColumn("task", task).join(F.broadcast(offsets), "task").withColumn("rank", rank)
    least, longer = F.floor(F.col("rows") / shards), F.col("rows") % shards
    behind = F.col("rank") - longer * (least + 1)
    in_longer = F.floor(F.col("rank") / (least + 1))
    shard = F.when(behind < 0, in_longer).otherwise(longer + F.floor(F.try_divide(behind, least))).cast("int")
    start = F.col("shard") * least + F.least(F.col("shard"), longer)
    new = {"curve_index": F.col("curve_index"), "shard": F.col("shard"), "slot": (F.col("rank") - start).cast("long")}
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in new]
    return numbered.withColumn("shard", shard).select(*kept, *[column.alias(name) for name, column in new.items()])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files for each shard, rows in the order of their slots."""
    (
        sharded.repartitionByRange(F.col("shard"), F.col("slot"))
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
