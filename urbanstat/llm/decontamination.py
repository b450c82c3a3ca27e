"""Benchmark decontamination by SimHash fingerprints of windows as long as the benchmark's items.

A document that shares no word shingle with an item can't be similar to it. Where one is shared, it
also says where the item would begin, and there a window of the item's length is laid. Windows
and items get SimHash fingerprints. These are cut into one block more than the bits in which
they may differ, so any two fingerprints within that radius agree in a whole block, and a
join on the item and the block finds them all. The pairs found are confirmed on their full shingles, weighted
by how often they occur.

Everything runs in built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanstat.llm.expressions import let
from urbanstat.operators.joins import join_small, materialize

SHINGLE = 5
BITS = 64
# Fingerprints at a similarity of 0.8 differ in 10 bits on average, with a standard deviation of 3.
RADIUS = 24


def words_of(text: Column) -> Column:
    """Lower-case words of a text, split at white space."""
    return F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")


def _shingles(words: Column, size: int = SHINGLE) -> Column:
    """Hashes of the shingles of ``size`` words; a shorter text has one of all its words, an empty one is null."""

    def hashes(hashed: Column) -> Column:
        last = F.greatest(F.size(hashed) - size, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(hashed, i + 1, F.lit(size))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashed: F.when(F.size(hashed) > 0, hashes(hashed)))


def _fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of each group of rows ``shingle, weight``: a bit is set if most of the weight has it set."""
    one = F.lit(1).cast("long")
    votes = [
        F.sum(F.col("weight") * (F.shiftright("shingle", b).bitwiseAND(one) * 2 - 1)).alias(f"v{b}") for b in range(BITS)
    ]
    bits = [F.when(F.col(f"v{b}") > 0, "1").otherwise("0") for b in range(BITS)]
    return shingles.groupBy(*keys).agg(*votes).select(*keys, F.concat(*bits).alias("fingerprint"))


def _blocks() -> Column:
    """The fingerprint's ``RADIUS + 1`` blocks with their numbers."""
    ends = [BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[
        F.concat(F.lit(f"{i}:"), F.substring("fingerprint", a + 1, b - a)) for i, (a, b) in enumerate(zip(ends, ends[1:]))
    ])


def _distance(a: str, b: str) -> Column:
    return F.aggregate(
        F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x != y).cast("int")), F.lit(0), lambda n, d: n + d
    )


def _short_items(docs: DataFrame, items: DataFrame) -> list[DataFrame]:
    """``doc, item, start, similarity``, one table for each length: where items without a full shingle occur."""
    found = []
    for (size,) in items.select("length").distinct().collect():
        placed = docs.select("doc", F.posexplode(_shingles(words_of(F.col("text")), size)).alias("at", "shingle"))
        hits = join_small(placed, items.where(F.col("length") == size).select("item", "shingle"), "shingle")
        found.append(hits.groupBy("doc", "item").agg(F.min("at").alias("start"), F.lit(1.0).alias("similarity")))
    return found


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, percent: int = 80, key: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """``<key>, <item>, start_word, similarity``: where documents repeat benchmark items.

    The similarity is the weighted Jaccard similarity of the shingles of the item and of the
    window, at least ``percent`` hundredths; of several windows for an item the most similar is
    returned, then the first. Null and empty texts match nothing. Repeated rows count once.
    Items of fewer than five words are found wherever they occur word for word.
    """
    items = benchmark.select(F.col(item).alias("item"), words_of(F.col(text)).alias("words")).where("size(words) > 0")
    items = items.select("item", F.size("words").alias("length"), F.posexplode(_shingles(F.col("words"))).alias("offset", "shingle"))
    items = materialize(items.distinct(), "benchmark-shingles")
    short = _short_items(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")), items.where(F.col("length") < SHINGLE))
    items = items.where(F.col("length") >= SHINGLE)
    starts = items.groupBy("shingle").agg(F.collect_set(F.struct("item", "length", "offset")).alias("places"))
    placed = docs.select(F.col(key).alias("doc"), F.posexplode(_shingles(words_of(F.col(text)))).alias("at", "shingle"))
    hits = join_small(placed, starts, "shingle").select("doc", "at", F.explode("places").alias("p"))
    start = F.greatest(F.col("at") - F.col("p.offset"), F.lit(0)).alias("start")
    windows = hits.select("doc", start, "p.length", "p.item")
    windows = materialize(windows.distinct(), "windows")
    # Only documents with windows are read again, for the shingles inside these.
    own = windows.groupBy("doc").agg(F.collect_set(F.struct("start", "length")).alias("windows"))
    texts = join_small(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")), own, "doc")
    texts = texts.distinct().select("doc", "windows", _shingles(words_of(F.col("text"))).alias("shingles"))
    inside = texts.select("doc", "shingles", F.explode("windows").alias("w")).select(
        "doc", "w.start", "w.length",
        F.explode(F.slice("shingles", F.col("w.start") + 1, F.greatest(F.col("w.length") - SHINGLE + 1, F.lit(1)))).alias("shingle"),
    )
    window = ["doc", "start", "length"]
    counted = materialize(inside.groupBy(*window, "shingle").agg(F.count("*").alias("weight")), "window-shingles")
    item_counts = items.groupBy("item", "length", "shingle").agg(F.count("*").alias("weight"))
    marks = _fingerprints(counted, window).join(windows, window).withColumn("block", F.explode(_blocks()))
    item_marks = _fingerprints(item_counts, ["item"]).withColumn("block", F.explode(_blocks()))
    item_marks = item_marks.withColumnRenamed("fingerprint", "item_fingerprint")
    near = marks.join(item_marks, ["item", "block"]).where(_distance("fingerprint", "item_fingerprint") <= RADIUS)
    near = materialize(near.select(*window, "item").distinct(), "near-windows")
    total = counted.groupBy(*window).agg(F.sum("weight").alias("total"))
    item_total = item_counts.groupBy("item").agg(F.sum("weight").alias("item_total"))
    both = near.join(counted, window).join(item_counts.select("item", "shingle", F.col("weight").alias("item_weight")), ["item", "shingle"])
    common = both.groupBy(*window, "item").agg(F.sum(F.least("weight", "item_weight")).alias("common"))
    sums = common.join(total, window).join(item_total, "item")
    union = F.col("total") + F.col("item_total") - F.col("common")
    found = sums.where(100 * F.col("common") >= percent * union).withColumn("similarity", F.col("common") / union)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("first")))
    found = found.groupBy("doc", "item").agg(best.alias("b")).select(
        "doc", "item", (-F.col("b.first")).alias("start"), F.col("b.similarity").alias("similarity")
    )
    for more in short:
        found = found.unionByName(more)
    return found.toDF(key, item, "start_word", "similarity")
