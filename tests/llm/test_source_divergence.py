"""Distances between sources, against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from urbanstat.llm.source_divergence import SharedTrees, source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SMALL_LETTERS = {i: i + 32 for i in range(65, 91)}


def by_plain_counting(docs, least_documents, top_terms):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        words = TERM.findall((text or "").translate(SMALL_LETTERS))
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    out = set()
    for lang in documents:
        terms = [t for t, n in documents[lang].items() if n >= least_documents]
        sources = sorted(s for own, s in counts if own == lang)

        def shares(found):
            return [1 + 10**9 * (n + 1) // (sum(found) + len(terms)) for n in found]

        held = {s: [counts[lang, s][t] for t in terms] for s in sources}
        p = {s: shares(n) for s, n in held.items()}
        q = shares([sum(column) for column in zip(*held.values())])
        for a in sources:
            pairs = sorted((-sum((x - y) ** 2 // y for x, y in zip(p[a], p[b])), b) for b in sources if b != a)
            out |= {(lang, a, "pair", b, -v, i + 1) for i, (v, b) in enumerate(pairs)}
            over = sorted((-((x - y) ** 2 // y), t) for x, y, t, n in zip(p[a], q, terms, held[a]) if n and x > y)
            out |= {(lang, a, "term", t, -v, i + 1) for i, (v, t) in enumerate(over[:top_terms])}
    return out


def test_distances_equal_plain_counting(spark):
    rng = random.Random(1)
    words = ["Tree", "tree", "É", "é", "x1y", "中", "a_b", "rock's", *(f"w{chr(97 + i)}" for i in range(20))]
    docs = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None]), " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(150)]
    docs += [("fr", "s1", "once"), ("fr", "s2", None), ("en", "empty", ""), ("it", "alone", "due due due"), docs[0], docs[0]]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "lang string, source string, text string, item string, n int")
    rows = {tuple(r) for r in source_divergence(table, top_terms=5).select("lang", "source", "part", "item", "value", "rank").collect()}
    assert rows == by_plain_counting(docs, 3, 5)
    assert source_divergence(table.where("false")).count() == 0


def test_equal_subtrees_are_one_node_and_pairs_are_counted():
    leaves = np.random.default_rng(2).integers(0, 3, (4, 64)) * (np.arange(64) < 20)
    trees = SharedTrees(leaves)
    assert trees.levels[0].shape[1] == len({tuple(p) for p in leaves.reshape(-1, 2)})
    for a in range(4):
        for b in range(4):
            found = {(x, y): n for x, y, n in zip(*(v.tolist() for v in trees.leaf_pairs(a, b)))}
            assert found == Counter(zip(leaves[a].tolist(), leaves[b].tolist()))
