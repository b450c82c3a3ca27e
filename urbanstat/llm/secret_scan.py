"""Secret scan over a trigram index.

Each rule is a regular expression. From its literal parts follows a Boolean query of trigrams
that every match must contain, such as ``pas & ass & ssw & swo & wor & ord``. The index lists,
for each of the rules' trigrams, the documents that hold it. Intersecting these postings leaves
few candidates, and only they are searched with the expression. A rule without mandatory
trigrams is searched for in all documents.

Everything runs in built-in expressions. The index ignores case, which only adds candidates.
"""

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# More literal variants than this of one part of an expression count as unknown text.
MAX_VARIANTS = 64


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds candidates from left to right; those whose ``group`` is shorter than ``least`` go."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _literals(node) -> set[str] | None:
    """All texts that one part of an expression can match; None if they are too many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(c) for _, c in value}
    if kind is op.SUBPATTERN:
        return _sequence_literals(value[-1])
    if kind is op.BRANCH:
        found = [_sequence_literals(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is op.MAX_REPEAT and value[1] == 1:
        found = _sequence_literals(value[2])
        return found if found is None or value[0] else found | {""}
    return None


def _sequence_literals(nodes) -> set[str] | None:
    out = {""}
    for node in nodes:
        found = _literals(node)
        if found is None or len(out) * len(found) > MAX_VARIANTS:
            return None
        out = {a + b for a, b in product(out, found)}
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Lower-case trigrams of every match: all parts must hold, a part if one of its sets is there whole.

    An empty list means that the expression has no mandatory trigrams.
    """
    parts: list[list[frozenset[str]]] = []
    run = {""}

    def close() -> None:
        sets = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in map(str.lower, run)}
        if all(sets):
            parts.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))

    for node in _parser.parse(pattern):
        found = _literals(node)
        if found is not None and len(run) * len(found) <= MAX_VARIANTS:
            run = {a + b for a, b in product(run, found)}
        else:
            close()
            run = found if found is not None and len(found) <= MAX_VARIANTS else {""}
    close()
    return parts


def trigram_postings(docs: DataFrame, trigrams: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``trigram, <key>``: which documents hold which of the trigrams, in either case."""
    held = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(F.col("_text"), t))
    return docs.select(key, F.lower(text).alias("_text")).select(F.explode(held).alias("trigram"), key)


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, kinds``: documents that pass the trigram query of at least one rule, and of which."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    rows = [
        (kind, part, choice, trigram, len(wanted))
        for kind, parts in queries.items()
        for part, choices in enumerate(parts)
        for choice, wanted in enumerate(choices)
        for trigram in sorted(wanted)
    ]
    terms = docs.sparkSession.createDataFrame(rows, "kind string, part int, choice int, trigram string, wanted int")
    postings = trigram_postings(docs, sorted({r[3] for r in rows}), key, text)
    # The rules are few, whatever the number of documents.
    whole = (
        postings.join(F.broadcast(terms), "trigram")
        .groupBy(key, "kind", "part", "choice")
        .agg(F.count_distinct("trigram").alias("n"), F.first("wanted").alias("wanted"))
        .where("n = wanted")
    )
    parts = F.create_map(*[F.lit(x) for kind, found in queries.items() for x in (kind, len(found))])
    passed = whole.groupBy(key, "kind").agg(F.count_distinct("part").alias("n")).where(F.col("n") == parts[F.col("kind")])
    return passed.groupBy(key).agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: SecretRule) -> Column:
    """Kind, start and end (exclusive), in characters, of the rule's matches in a text, in their order."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    group = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    gaps = F.split(text, rule.pattern, -1)
    steps = F.zip_with(F.zip_with(gaps, found, lambda g, m: F.struct(F.char_length(g).alias("gap"), F.char_length(m).alias("size"))),
                       group, lambda s, g: F.struct(s["gap"].alias("gap"), s["size"].alias("size"), F.char_length(g).alias("part")))
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,part:int>>")

    def add(state: Column, s: Column) -> Column:
        start = state["at"] + s["gap"]
        end = start + s["size"]
        span = F.struct(F.lit(rule.kind).alias("kind"), start.alias("start"), end.alias("end"), s["part"].alias("part"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    # The gap behind the last match has no match.
    spans = F.aggregate(F.filter(steps, lambda s: s["size"].isNotNull()), start, add, lambda state: state["spans"])
    kept = F.filter(spans, lambda s: s["part"] >= rule.least)
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), kept).otherwise(nothing)


def find_secrets(
    docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``<key>, secrets``: for each document with secrets, their ``kind, start, end`` in characters.

    Spans are sorted by start, then in the order of the rules. Spans of different rules may
    overlap, those of one rule don't. Null and empty texts have none. ``key`` must be unique, except
    that rows may be repeated: they count once. Of ``docs``, only the two columns are used.
    """
    docs = docs.select(key, text)
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    unindexed = tuple(r for r in rules if r not in indexed)
    found = []
    if indexed:
        suspects = docs.where(F.col(text) != "").join(candidates(docs, indexed, key, text), key)
        nothing = F.array().cast("array<struct<kind:string,start:int,end:int,part:int>>")
        each = [F.when(F.array_contains("kinds", r.kind), _spans(F.col(text), r)).otherwise(nothing) for r in indexed]
        found.append(suspects.select(key, F.explode(F.concat(*each)).alias("s")))
    for rule in unindexed:
        hits = docs.where(F.regexp_like(text, F.lit(rule.pattern)))
        found.append(hits.select(key, F.explode(_spans(F.col(text), rule)).alias("s")))
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    order = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("s.kind"))
    entry = F.struct(F.col("s.start").alias("start"), order.alias("rule"), F.col("s.end").alias("end"), F.col("s.kind").alias("kind"))
    sorted_ = F.array_sort(F.collect_set(entry))
    return spans.groupBy(key).agg(
        F.transform(sorted_, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets")
    )
