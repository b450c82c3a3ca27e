"""Passages that documents share word for word, by sparse suffixes.

Of the places where a text's suffixes begin, only those are kept whose next words have the smallest
hash in their neighbourhood. Equal passages have equal words, so the same places are kept in
each copy, and a passage of ``MIN_WORDS`` words holds at least one, with ``HEAD`` words of the passage
after it.

Suffixes are sorted by their first words, and among those by all words that a passage of ``MIN_WORDS`` words around
their places can have. Each is compared with its neighbour in the sort, the nearest one of another document. Where
neighbours agree in their first words only, they are sorted again by each such passage around them. A place is
paired with one other document, so a passage in a thousand documents makes a thousand pairs and not a
million. Matches are extended to the left and right on full texts, which are read once for each two documents.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanstat.operators.joins import materialize

MIN_WORDS = 50
# Words that a place is known by, and places among which one is kept.
HEAD = 24
NEIGHBOURHOOD = MIN_WORDS - HEAD + 1
# Equal suffixes that one task sorts, and pairs of texts that are compared at a time.
PIECE = 1 << 20
TEXT_PAIRS = 256
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each two hashes in a row."""
    out = (left ^ (right >> np.uint64(31)) ^ (right * INVERSE)) * FACTOR
    return out ^ (out >> np.uint64(29))


def _heads(words: np.ndarray) -> np.ndarray:
    """A hash of the ``HEAD`` words from each place on that has so many."""
    if len(words) < HEAD:
        return np.zeros(0, np.uint64)
    # Hashes of 1, 2, 4, ... words are joined to those of HEAD words.
    run, size, out, done = words, 1, None, 0
    while done < HEAD:
        if HEAD & size:
            out = run if out is None else _joined(out[: len(run) - done], run[done:])
            done += size
        if done < HEAD:
            run, size = _joined(run[:-size], run[size:]), 2 * size
    return out


def _least_places(heads: np.ndarray) -> np.ndarray:
    """For each ``NEIGHBOURHOOD`` places in a row, the first one with the smallest hash."""
    if len(heads) < NEIGHBOURHOOD:
        return np.zeros(0, np.int64)
    # The least of 1, 2, 4, ... places, and at last of two such runs that overlap.
    at, least, size = np.arange(len(heads)), heads, 1
    while size < NEIGHBOURHOOD:
        step = min(size, NEIGHBOURHOOD - size)
        later = least[step:] < least[:-step]
        at, least = np.where(later, at[step:], at[:-step]), np.where(later, least[step:], least[:-step])
        size += step
    return at


def chosen_places(heads: np.ndarray) -> np.ndarray:
    """Places with the smallest hash of any ``NEIGHBOURHOOD`` places in a row."""
    return np.unique(_least_places(heads))


def _span_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from each start to its end (exclusive), wherever they stand in the text."""
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(words), FACTOR)))
    inverse = np.cumprod(np.append(np.uint64(1), np.full(len(words), INVERSE)))
    sums = np.append(np.uint64(0), np.cumsum(words * powers[:-1]))
    return (sums[end] - sums[start]) * inverse[start]


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = word_hashes(text)
            heads = _heads(words)
            at = chosen_places(heads)
            if len(at):
                start, end = np.maximum(at - NEIGHBOURHOOD + 1, 0), np.minimum(at + MIN_WORDS, len(words))
                context = _span_hashes(words, start, end) ^ ((at - start) * 64 + end - at).astype(np.uint64) * FACTOR
                yield pd.DataFrame({"head": heads[at].view(np.int64), "context": context.view(np.int64), "doc_id": doc_id, "at": at})


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows of ``MIN_WORDS`` words for which the places in ``places`` were kept."""
    for batch in batches:
        for doc_id, text, places in batch[["doc_id", "text", "places"]].itertuples(index=False):
            words = word_hashes(text)
            at = np.flatnonzero(np.isin(_least_places(_heads(words)), places))
            yield pd.DataFrame({"window": _span_hashes(words, at, at + MIN_WORDS).view(np.int64), "doc_id": doc_id, "at": at})


def _ends(rows: DataFrame, *keys: str) -> DataFrame:
    """First and last place for each key, which are in different documents if any two are, and their number."""
    place = F.struct("doc_id", "at")
    return rows.groupBy(*keys).agg(F.min(place).alias("low"), F.max(place).alias("high"), F.count("*").alias("n_places"))


def _neighbours(rows: DataFrame, *keys: str) -> DataFrame:
    """Each place with the last one before it, in the order of documents, that has the same keys in another document.

    Very many places of one key are sorted in pieces. The first document of a piece gets the key's first or else
    last place, whichever is in another document.
    """
    piece = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n_places") / PIECE)).alias("piece")
    shared = rows.where("low.doc_id != high.doc_id").select("*", piece)
    documents_before = Window.partitionBy(*keys, "piece").orderBy("doc_id").rangeBetween(Window.unboundedPreceding, -1)
    end = F.when(F.col("doc_id") != F.col("low.doc_id"), F.col("low")).otherwise(F.col("high"))
    other = F.coalesce(F.max(F.struct("doc_id", "at")).over(documents_before), end)
    return shared.withColumn("other", other).select(
        "doc_id", "at", F.col("other.doc_id").alias("other_id"), F.col("other.at").alias("other_at")
    )


def _pairs(docs: DataFrame) -> DataFrame:
    """``doc_id, at, other_id, other_at``: places that can lie in the same passage."""
    suffixes = docs.mapInPandas(_suffixes, "head long, context long, doc_id long, at int")
    suffixes = materialize(suffixes, "suffixes")
    place = F.struct("doc_id", "at")
    heads = suffixes.groupBy("head").agg(
        F.count("*").alias("n"), F.min(place).alias("low"), F.max(place).alias("high"),
        (F.min("context") != F.max("context")).alias("differ"),
    )
    heads = materialize(heads.where("low.doc_id != high.doc_id"), "shared-heads")
    two = heads.where("n = 2").select("high.*", F.col("low.doc_id").alias("other_id"), F.col("low.at").alias("other_at"))
    more = materialize(suffixes.join(heads.where("n > 2").select("head", "differ"), "head"), "shared-suffixes")
    more = materialize(more.join(_ends(more, "head", "context"), ["head", "context"]), "contexts")
    # Of places with equal contexts in several documents, two stand for all.
    open_ = more.where("differ").where((F.col("low.doc_id") == F.col("high.doc_id")) | place.isin(F.col("low"), F.col("high")))
    places = open_.groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    windows = docs.join(places, "doc_id").mapInPandas(_windows, "window long, doc_id long, at int")
    windows = materialize(windows, "passage-windows")
    around = windows.join(_ends(windows, "window"), "window")
    return two.unionByName(_neighbours(more, "head", "context")).unionByName(_neighbours(around, "window"))


def _extended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Longest runs of equal words of two texts that are shifted against each other, for both texts."""
    hashes = lru_cache(64)(word_hashes)
    for batch in batches:
        out = []
        for doc_id, other_id, shifts, text, other in batch[["doc_id", "other_id", "shifts", "text", "other"]].itertuples(index=False):
            a, b = hashes(text), hashes(other)
            for shift in shifts.tolist():
                first = max(0, shift)
                size = min(len(a) - first, len(b) - (first - shift))
                same = a[first : first + size] == b[first - shift : first - shift + size]
                turns = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
                for start, end in turns.reshape(-1, 2) + first:
                    if end - start >= MIN_WORDS:
                        out.append((doc_id, start, end, other_id, start - shift))
                        out.append((other_id, start - shift, end - shift, doc_id, start))
        yield pd.DataFrame(out, columns=["doc_id", "start_word", "end_word", "other_id", "other_start"])


def _extend(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The passages of each two documents around their matched places."""
    spark = pairs.sparkSession
    both = pairs.join(texts, "doc_id").join(texts.toDF("other_id", "other"), "other_id")
    schema = "doc_id long, start_word int, end_word int, other_id long, other_start int"
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(rows)
    spark.conf.set(rows, TEXT_PAIRS)  # each row holds two texts, which can be long
    try:
        return materialize(both.mapInPandas(_extended, schema), "passages")
    finally:
        spark.conf.set(rows, usual)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, start_word, end_word, other_id, other_start``: passages that another document has too.

    A passage has at least ``MIN_WORDS`` words, which end at ASCII white space, and is as long as the
    two documents agree. Each place where a document has such a passage is listed with at least one
    other document that has it, not with all of them. Null and short texts have none. ``key`` must be an
    integer and unique; other columns aren't used.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found, shift = _pairs(docs), F.col("at") - F.col("other_at")
    swapped = F.col("doc_id") > F.col("other_id")
    shifts = F.collect_set(F.when(swapped, -shift).otherwise(shift)).alias("shifts")  # at most one for each two words
    pairs = found.groupBy(F.least("doc_id", "other_id").alias("low_id"), F.greatest("doc_id", "other_id").alias("high_id"))
    pairs = materialize(pairs.agg(shifts).toDF("doc_id", "other_id", "shifts"), "matches")
    ids = pairs.select("doc_id").union(pairs.select("other_id")).distinct()
    return _extend(pairs, materialize(docs.join(ids, "doc_id"), "matched-texts")).distinct()
