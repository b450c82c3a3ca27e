"""Near-duplicate documents by HyperMinHash registers, confirmed on their full shingle sets.

A document's set holds the hashes of its word shingles. The hash space is cut into buckets, and of
each bucket's smallest hash a register keeps the number of leading zeros and some bits behind
them. Similar sets agree in many registers. Documents that agree in all registers of a band are
candidates, those whose estimated similarity is clearly too low are left out, and the rest
are compared on their full sets.

A short document leaves most registers empty, and a line that many documents share would then fill whole
bands. For the bands an empty register takes the next filled one's value, and each band's registers
are far apart, so that documents meet by their whole sets only.

Groups of copies can be very large, so pairs within a group are not listed one by one:

* Documents with equal sets are one class, of which the first document stands for all.
* In a small bucket of a band all pairs are compared. Documents that share large ones make a family.
  Each is compared with a few hubs of its family, the documents that share the most buckets: the least changed
  copies. What two changed copies have in common, they have from there.
* The links found so far make components. Where a family still holds several, there can be
  links between documents that aren't hubs. Its documents are dealt into blocks, and the sets of
  each two blocks are compared at once, except where all of them are in one component already.

Connected components are found by alternating star contractions. Intermediate tables are written
under ``spark.checkpoint.dir``.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from urbanstat.operators.joins import join_small, materialize

# 2**BUCKET_BITS registers; each holds a count of leading zeros and MANTISSA_BITS bits behind them.
BUCKET_BITS = 8
MANTISSA_BITS = 10
# Registers in a band, and bands. Sets of similarity s agree in a band with probability s**8, so 64 bands miss
# a pair of similarity 0.85 with a probability of about 1e-8, one of 0.8 with 1e-4 at most.
BAND = 8
BANDS = 64
# Pairs go unconfirmed if their estimate is this many standard errors under the threshold.
MARGIN = 6.0
# In buckets of up to SMALL documents all pairs are compared. A family has HUBS hubs.
SMALL = 16
HUBS = 4
# Documents and shingles in a block, and distinct shingles that are counted at a time, when blocks are compared.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 20
COLUMNS = 4096
# Chance that the registers of unrelated hashes agree.
COLLISION = 2.0**-MANTISSA_BITS / 3


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles, without regard to the case of A to Z.

    Words end at ASCII white space. A text with fewer words has one shingle of all of them, one
    without words none.
    """
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return np.array([], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        out = _mixed(out + h[i : len(h) - size + 1 + i])
    return np.unique(out)


def registers(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set; 0 where a bucket is empty."""
    rest = np.uint64(64 - BUCKET_BITS)
    buckets, first = np.unique(hashes >> rest, return_index=True)
    low = (hashes[first] & ((np.uint64(1) << rest) - np.uint64(1))) | np.uint64(1)
    width = np.frexp(low.astype(np.float64))[1]
    width -= (low >> (width - 1).astype(np.uint64)) == 0  # where rounding went up to a power of two
    zeros = np.uint64(64 - BUCKET_BITS) - width.astype(np.uint64)
    mantissa = (low << (zeros + np.uint64(BUCKET_BITS + 1))) >> np.uint64(64 - MANTISSA_BITS)
    out = np.zeros(1 << BUCKET_BITS, "<u2")
    out[buckets.astype(np.int64)] = (zeros << np.uint64(MANTISSA_BITS)) + mantissa + np.uint64(1)
    return out


def _estimates_clear(percent: int):
    """Whether two registers' estimate leaves a similarity of ``percent`` possible."""

    def clear(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2")
        filled = np.count_nonzero(x | y)
        alike = np.count_nonzero((x == y) & (x > 0)) / filled
        estimate = (alike - COLLISION) / (1 - COLLISION)
        wanted = percent / 100
        return estimate >= wanted - MARGIN * np.sqrt(wanted * (1 - wanted) / filled)

    return F.pandas_udf(lambda a, b: pd.Series([clear(x, y) for x, y in zip(a, b)], dtype=bool), BooleanType())


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, digest, registers``; no digest for an empty set."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                s = shingle_set(text, words)
                digest = xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None
                out.append((doc_id, len(s), digest, registers(s).tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "registers"])

    return docs.mapInPandas(run, "doc_id long, n_shingles long, digest binary, registers binary")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, hashes``: packed shingle sets."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "hashes": [shingle_set(t, words).tobytes() for t in batch["text"]]})

    return docs.mapInPandas(run, "doc_id long, hashes binary")


def band_keys(rows: np.ndarray) -> np.ndarray:
    """A key for each band of each row of registers."""
    n = rows.shape[1]
    # Empty registers take the value of the next filled one, round the end if need be.
    twice = np.concatenate([rows, rows], axis=1)[:, ::-1]
    at = np.maximum.accumulate(np.where(twice > 0, np.arange(2 * n), 0), axis=1)
    filled = np.take_along_axis(twice, at, axis=1)[:, ::-1][:, :n].astype(np.uint64)
    # Each round deals all registers to bands in another fixed order.
    rng = np.random.Generator(np.random.PCG64(1))
    bands = np.concatenate([rng.permutation(n).reshape(-1, BAND) for _ in range(BANDS * BAND // n)])
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(rows), BANDS))
    for i in range(BAND):
        keys = _mixed(keys + filled[:, bands[:, i]])
    return keys.view(np.int64)


def _band_buckets(classes: DataFrame) -> DataFrame:
    """``bucket, doc_id``: one row for each band of a document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                rows = np.frombuffer(b"".join(part["registers"]), "<u2").reshape(-1, 1 << BUCKET_BITS)
                yield pd.DataFrame({"bucket": band_keys(rows).ravel(), "doc_id": np.repeat(part["doc_id"].to_numpy(), BANDS)})

    return classes.select("doc_id", "registers").mapInPandas(run, "bucket long, doc_id long")


def _shared_buckets(members: DataFrame) -> DataFrame:
    """``bucket, doc_id, size`` for buckets of two or more documents."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return materialize(members.join(sizes, "bucket"), "shared-buckets")


def _pairs_in_small(shared: DataFrame) -> DataFrame:
    """``hub, doc_id``: all pairs of small buckets."""
    small = shared.where(F.col("size") <= SMALL)
    listed = small.groupBy("bucket").agg(F.array_sort(F.collect_list("doc_id")).alias("ids"))  # at most SMALL
    firsts = listed.select("ids", F.posexplode("ids").alias("at", "hub"))
    return firsts.select("hub", F.explode(F.slice("ids", F.col("at") + 2, F.lit(SMALL))).alias("doc_id"))


def _families(shared: DataFrame) -> DataFrame:
    """``doc_id, shared, family``: documents that share large buckets, and with how many documents."""
    large = shared.where(F.col("size") > SMALL)
    least = large.groupBy("bucket").agg(F.min("doc_id").alias("b"))
    tied = large.join(least, "bucket").select(F.col("doc_id").alias("a"), "b").where("a != b").distinct()
    families = connected_components(tied).toDF("doc_id", "family")
    members = large.groupBy("doc_id").agg(F.sum("size").alias("shared")).join(families, "doc_id", "left")
    return materialize(members.withColumn("family", F.coalesce("family", "doc_id")), "families")


def _pairs_with_hubs(families: DataFrame) -> DataFrame:
    """``hub, doc_id``: each document with the hubs of its family."""
    order = Window.partitionBy("family").orderBy(F.desc("shared"), "doc_id")
    hubs = families.withColumn("place", F.row_number().over(order)).where(F.col("place") <= HUBS)
    return families.join(hubs.select("family", F.col("doc_id").alias("hub")), "family").where("hub != doc_id").select("hub", "doc_id")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with both documents' sets. A frequent hub's pairs are split by adaptive execution."""
    other = sets.select(F.col("doc_id").alias("hub"), F.col("hashes").alias("hub_hashes"))
    return pairs.join(sets, "doc_id").join(other, "hub")


def _linked(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have the wanted similarity."""

    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            common = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
            out.append(100 * common >= percent * (len(x) // 8 + len(y) // 8 - common))
        return pd.Series(out, dtype=bool)

    return pairs.where(F.pandas_udf(alike, BooleanType())("hashes", "hub_hashes")).select("hub", "doc_id")


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie each document's larger (or else its smaller) neighbours to the smallest of them all."""
    a, b = F.greatest("a", "b"), F.least("a", "b")
    pairs = edges.select(a.alias("a"), b.alias("b"))
    if large:
        pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = pairs.join(least, "a")
    if large:
        tied = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return tied.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``doc_id, component_id`` for edges ``a, b``: the smallest id that each end can reach.

    An id that is the smallest of its component has no row.
    """
    state = None
    while True:
        edges = materialize(_star(_star(edges, large=True), large=False), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        state = now


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = count > 1
    owner, column = owner[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, np.count_nonzero(several), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        out += held @ held.T
    return out.astype(np.int64)


def _links_of_blocks(percent: int):
    """Links that join the components among the documents of two blocks, at most one for each document."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, component = rows["doc_id"].to_numpy(), rows["component_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows["hashes"]]
        sizes, common = np.array([len(s) for s in sets]), _common(sets)
        near = 100 * common >= percent * (sizes[:, None] + sizes - common)
        near |= component[:, None] == component
        left, out = np.ones(len(ids), bool), []
        while left.any():
            first = left.argmax()
            reached = np.arange(len(ids)) == first
            group = reached
            while reached.any():
                left &= ~reached
                reached = near[reached].any(axis=0) & left
                group = group | reached
            out += [(ids[first], i) for i in ids[group & (component != component[first])]]
        return pd.DataFrame(out, columns=["hub", "doc_id"], dtype="int64")

    return run


def _further_links(families: DataFrame, sizes: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``hub, doc_id``: the links that join components within a family."""
    own = families.join(components, "doc_id", "left").join(sizes, "doc_id")
    own = own.select("family", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    own = materialize(own, "family-members")
    counts = own.groupBy("family", "component_id").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    largest = counts.groupBy("family").agg(
        F.sum("n").alias("all"), F.sum("shingles").alias("all_shingles"), F.max(F.struct("n", "component_id", "shingles")).alias("m")
    ).where(F.col("all") > F.col("m.n"))

    def blocks(n, shingles):
        return F.ceil(F.greatest(n / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")

    # The largest component's documents have blocks of their own, which aren't compared with each other.
    main = F.col("component_id") == F.col("m.component_id")
    others = blocks(F.col("all") - F.col("m.n"), F.col("all_shingles") - F.col("m.shingles"))
    mains = blocks(F.col("m.n"), F.col("m.shingles"))
    dealt = own.join(largest, "family").select(
        "family", "doc_id", "component_id", main.alias("main"), others.alias("others"), mains.alias("mains"),
        F.pmod(F.xxhash64("doc_id"), F.when(main, mains).otherwise(others)).cast("int").alias("block"),
    )
    other_blocks = F.sequence(F.lit(0), F.col("others") - 1)
    with_main = F.transform(F.sequence(F.lit(0), F.col("mains") - 1), lambda i: F.struct(F.col("block").alias("x"), (-1 - i).alias("y")))
    with_others = F.transform(other_blocks, lambda i: F.struct(F.least("block", i).alias("x"), F.greatest("block", i).alias("y")))
    of_main = F.transform(other_blocks, lambda i: F.struct(i.alias("x"), (-1 - F.col("block")).alias("y")))
    meetings = F.when(F.col("main"), of_main).otherwise(F.concat(with_others, with_main))
    rows = dealt.select("family", "doc_id", "component_id", F.explode(meetings).alias("m")).join(sets, "doc_id")
    found = rows.select("family", "m.x", "m.y", "doc_id", "component_id", "hashes").groupBy("family", "x", "y")
    return materialize(found.applyInPandas(_links_of_blocks(percent), "hub long, doc_id long"), "further-links")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each document.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of
    at least ``percent`` hundredths. ``component_id`` is the smallest id among all that links
    lead to, and that document is the one kept. A document without words (also a null text)
    has no links. ``key`` must be an integer and unique. Other columns aren't used.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signatures = materialize(_signatures(docs, words), "signatures")
    first = F.min(F.struct("doc_id", "n_shingles", "registers"))
    classes = signatures.where("digest is not null").groupBy("digest").agg(first.alias("c")).select("digest", "c.*")
    classes = materialize(classes, "set-classes")
    # A set of fewer shingles can't be this similar to another one.
    linkable = classes.where(100 * F.col("n_shingles") >= percent * (F.col("n_shingles") + 1))
    shared = _shared_buckets(_band_buckets(linkable))
    families = _families(shared)
    pairs = _pairs_in_small(shared).unionByName(_pairs_with_hubs(families)).select(
        F.least("hub", "doc_id").alias("hub"), F.greatest("hub", "doc_id").alias("doc_id")
    )
    marks = classes.select("doc_id", "registers")
    near = pairs.distinct().join(marks, "doc_id").join(marks.toDF("hub", "hub_registers"), "hub")
    near = near.where(_estimates_clear(percent)("registers", "hub_registers")).select("hub", "doc_id")
    near = materialize(near, "pairs-to-confirm")
    ids = near.select("doc_id").union(near.select("hub")).union(families.select("doc_id")).distinct()
    sets = materialize(_sets(join_small(docs, ids, "doc_id"), words), "shingle-sets")
    links = materialize(_linked(_with_sets(near, sets), percent), "links").toDF("a", "b")
    components = connected_components(links)
    further = _further_links(families, classes.select("doc_id", "n_shingles"), components, sets, percent)
    if not further.isEmpty():
        components = connected_components(components.toDF("a", "b").unionByName(further.toDF("a", "b")))
    groups = classes.join(components, "doc_id", "left").select("digest", F.coalesce("component_id", "doc_id").alias("component_id"))
    found = signatures.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
