"""How far the sources of a language differ in their words: between each other, and from the language.

Each language keeps the terms of at least a few documents. A group is a source within a language; its counts
of the kept terms, in a fixed order of terms, are the leaves of a segment tree. Trees are hash-consed: equal
subtrees are one node, whatever group or place they come from. Rare terms stand together, so most subtrees
hold nothing but zeros and ones and are shared.

Two groups are compared by walking down both trees at once. Equal pairs of nodes of a level are visited once
and carry how often they occur, so that a pair of counts is priced once for all the terms that have it.

The terms of a language are dealt into blocks, and one task holds the trees of all groups over one block. Sums
over blocks give the whole. All figures are whole numbers: a term's share is
``p = 1 + floor(SCALE * (count + 1) / (total + terms))``, and share p lies ``floor((p - q)² / q)`` from q.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanstat.operators.joins import join_small, materialize

SCALE = 1_000_000_000
# Bytes of text whose words are counted at a time.
STRETCH = 1 << 24
# Counts (terms times groups) that one task holds.
CELLS = 1_000_000

# Letters of A to Z become small, other ASCII characters blanks; bytes beyond ASCII stay.
_TERM_BYTES = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, n long, n_docs long"


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """For each word of the texts, the text it stands in and the word."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, ends, content = texts.buffers()
    plain = pa.py_buffer((content.to_pybytes() if content else b"").translate(_TERM_BYTES))
    found = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(texts), ends, plain, offset=texts.offset))
    words, owner = found.flatten(), pc.list_parent_indices(found)
    filled = pc.not_equal(words, "")
    return owner.filter(filled).to_numpy(), words.filter(filled).dictionary_encode()


def _counted(groups: pd.DataFrame, texts: pa.Array) -> pa.RecordBatch:
    """Occurrences and documents of each group's terms; each group also has a row without a term."""
    codes, names = pd.factorize(pd.MultiIndex.from_frame(groups))
    owner, words = _words(texts)
    size = max(len(words.dictionary), 1)
    in_text, n = np.unique(owner.astype(np.int64) * size + words.indices.to_numpy(), return_counts=True)
    keys, at = np.unique(codes[in_text // size] * size + in_text % size, return_inverse=True)
    total = np.bincount(at, n, len(keys)).astype(np.int64)
    documents = np.bincount(at, minlength=len(keys))
    group = np.concatenate([np.arange(len(names)), keys // size])
    nothing = np.zeros(len(names), np.int64)
    terms = pa.concat_arrays([pa.array([""] * len(names), pa.large_string()), words.dictionary.take(pa.array(keys % size))])
    columns = [
        *[pa.array(names.get_level_values(i)).cast(pa.string()).take(pa.array(group)) for i in (0, 1)],
        terms.cast(pa.string()),
        pa.array(np.concatenate([nothing, total])),
        pa.array(np.concatenate([nothing, documents])),
    ]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _COUNTS.split(", ")])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source, texts = (batch.column(batch.schema.get_field_index(c)) for c in ("lang", "source", "text"))
        groups = pd.DataFrame({"lang": lang.to_pylist(), "source": source.to_pylist()})
        stretch = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // STRETCH
        edges = [0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), len(groups)]
        for a, b in zip(edges, edges[1:]):
            if a < b:
                yield _counted(groups.iloc[a:b], texts.slice(a, b - a))


def kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """``lang, source, term, n`` of the terms in enough documents of their language.

    Each group also has a row with an empty term, so that those without terms aren't lost.
    """
    counts = docs.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    documents = F.sum("n_docs").over(Window.partitionBy("lang", "term"))
    kept = counts.withColumn("n_docs", documents).where((F.col("n_docs") >= least_documents) | (F.col("term") == ""))
    return materialize(kept.drop("n_docs"), "kept-terms")


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """The share of each count; Python's integers are exact at any size."""
    return np.array([1 + SCALE * (int(c) + 1) // int(total) for c in counts], np.int64)


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class SharedTrees:
    """Segment trees over the rows of a table of leaves, equal subtrees being one node."""

    def __init__(self, leaves: np.ndarray):
        # levels[i] has the two children of each node that is i + 1 steps above the leaves.
        self.levels: list[np.ndarray] = []
        nodes = leaves
        while nodes.shape[1] > 1:
            width = int(nodes.max()) + 1
            found, nodes = np.unique(nodes[:, ::2] * width + nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(len(leaves), -1)
            self.levels.append(np.stack([found // width, found % width]))
        self.roots = nodes[:, 0]

    def leaf_pairs(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different pairs of leaves at equal places of two trees, and how many places have each."""
        x, y, times = self.roots[[a]], self.roots[[b]], np.ones(1, np.int64)
        for children in reversed(self.levels):
            x, y = children[:, x].ravel(), children[:, y].ravel()
            times = np.concatenate([times, times])
            width = int(y.max()) + 1
            pairs = x * width + y
            order = np.argsort(pairs, kind="stable")
            pairs = pairs[order]
            first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            x, y, times = pairs[first] // width, pairs[first] % width, np.add.reduceat(times[order], first)
        return x, y, times


def _compare_groups(top_terms: int):
    """Distances of all groups over one block of terms, and each group's furthest terms there."""

    def run(entries: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("source", ignore_index=True)
        lang, n_terms = groups["lang"][0], int(groups["n_terms"][0])
        names = groups["source"].tolist()
        totals = [int(t) + n_terms for t in groups["total"]]
        out: list[tuple] = []
        if n_terms == 0 or entries.empty:
            pairs = [(a, b, 0) for a in names for b in names if a != b]
            return pd.DataFrame([(lang, a, "pair", b, v) for a, b, v in pairs], columns=_RESULT)
        row = pd.Index(names).get_indexer(entries["source"])
        column, terms = pd.factorize(entries["term"])
        n = entries["n"].to_numpy()
        in_lang = np.zeros(len(terms), np.int64)
        np.add.at(in_lang, column, n)
        order = np.argsort(-in_lang, kind="stable")  # rare terms come last, next to each other
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        values = np.unique(np.append(n, 0))
        # Places beyond the last term have a leaf of their own, which costs nothing.
        leaves = np.full((len(names), 1 << max(len(terms) - 1, 0).bit_length()), len(values))
        leaves[:, : len(terms)] = 0
        leaves[row, place[column]] = np.searchsorted(values, n)
        trees = SharedTrees(leaves)
        priced = [shares(values, t) for t in totals]
        for a in range(len(names)):
            for b in range(a):
                x, y, times = trees.leaf_pairs(a, b)
                real = x < len(values)
                p, q, times = priced[a][x[real]], priced[b][y[real]], times[real]
                out.append((lang, names[a], "pair", names[b], int((distances(p, q) * times).sum())))
                out.append((lang, names[b], "pair", names[a], int((distances(q, p) * times).sum())))
        expected = shares(in_lang, int(groups["lang_total"][0]) + n_terms)
        for a in range(len(names)):
            own = np.flatnonzero(row == a)
            p, q = priced[a][np.searchsorted(values, n[own])], expected[column[own]]
            over = p > q
            found = pd.DataFrame({"item": terms[column[own[over]]], "value": distances(p[over], q[over])})
            found = found.sort_values(["value", "item"], ascending=[False, True])[:top_terms]
            out += [(lang, names[a], "term", item, value) for item, value in zip(found["item"], found["value"])]
        return pd.DataFrame(out, columns=_RESULT)

    return run


_RESULT = ["lang", "source", "part", "item", "value"]


def source_divergence(
    docs: DataFrame,
    least_documents: int = 3,
    top_terms: int = 200,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language.

    Rows of part ``pair`` give the distance of the source's shares from those of each other source of the
    language (``item``), summed over all kept terms. Rows of part ``term`` name the terms that are more common
    in the source than in the language, with their distance, up to ``top_terms``. Ranks start with the greatest
    value, on ties with the first item in code-point order.

    A term is a run of letters, with A to Z in lower case and all characters beyond ASCII as letters. Nulls
    count as empty texts. A row is a document, also where it repeats another one. A source without any
    kept term has counts of zero.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    kept = kept_terms(rows, least_documents)
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    in_lang = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang")
    in_lang = in_lang.agg(F.sum("n").alias("lang_total"), F.count_if(F.col("term") != "").alias("n_terms"))
    sizes = totals.groupBy("lang").agg(F.count("*").alias("n_sources")).join(in_lang, "lang")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n_terms") * F.col("n_sources") / CELLS)).cast("int")
    langs = materialize(sizes.select("lang", "lang_total", "n_terms", blocks.alias("blocks")), "language-sizes")
    groups = join_small(totals, langs, "lang").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    entries = join_small(kept.where("term != ''"), langs.select("lang", "blocks"), "lang")
    entries = entries.withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int"))
    # Both sides come from one table, so the columns of one get names of their own.
    entries = entries.select("lang", "block", "source", "term", "n").toDF("in_lang", "in_block", "source", "term", "n")
    found = entries.groupBy("in_lang", "in_block").cogroup(groups.groupBy("lang", "block"))
    found = found.applyInPandas(_compare_groups(top_terms), "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
