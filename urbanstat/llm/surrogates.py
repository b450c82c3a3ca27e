"""Surrogates for personal data: each entity gets a replacement of its own kind.

E-mail addresses, phone numbers, IP addresses, card, account and identity numbers and personal
names are found by patterns. Names are recognised by a common given name, a title or a phrase such as "my name is"
before them; others stay. A replacement follows from a secret key and the entity alone, so an
entity has the same one in all documents, and without the key nobody can tell which. It looks like
the entity: digits stay digits, letters keep their case, given names their gender and names their script.

Names are replaced word by word, so that a family name has one surrogate with a given name, with a title and
alone. A word of a name is also replaced elsewhere in the documents that hold the name.

Replacements are checked before they are used: if two entities would get the same one, or one
would be another real entity, the later entity tries again. So different entities stay
different. Everything runs in built-in expressions.
"""

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanstat.operators.joins import materialize

# Common given names by script and gender. A capitalised word after one counts as a family name.
GIVEN_NAMES = {
    "latin-female": ["Anna", "Clara", "Emma", "Julia", "Laura", "Maria", "Marie", "Mary", "Nina", "Sarah", "Sofia", "Susan"],
    "latin-male": ["Daniel", "David", "James", "John", "Jonas", "Lukas", "Martin", "Michael", "Paul", "Peter", "Robert", "Thomas"],
    "cyrillic-female": ["Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"],
    "cyrillic-male": ["Алексей", "Андрей", "Дмитрий", "Иван", "Михаил", "Николай", "Павел", "Сергей"],
}
# Parts of made-up family names, one for each hexadecimal digit.
SYLLABLES = {
    "latin": "ba de fi go ha ke li mo na pe ri so ta ve wi zo".split(),
    "cyrillic": "ба де фи го ха ке ли мо на пе ри со та ве ви зо".split(),
}
# A capitalised word; an English genitive isn't part of it.
NAME_WORD = r"\p{Lu}(?:\p{L}|['-]\p{L}{2})+"
NAME = rf"(?:%s) {NAME_WORD}"
# What people say before a name.
PHRASES = ["[Mm]y name is", "[Mm]y name's", "[Jj]e m'appelle", "[Mm]on nom est", "[Ii]ch heiße", "[Mm]ein Name ist", "[Mm]e llamo", "[Mm]i nombre es"]
TITLE = r"(?:(?:(?:Mrs?|Ms|Dr|Prof|Sra?|Mme|Mlle)\.?|M\.|Miss|Herrn?|Frau|Monsieur|Madame|Mademoiselle|Señor(?:a|ita)?|Г-н|Г-жа|Господин|Госпожа|%s) )+" % "|".join(PHRASES)
# A common given name after a title is left to the patterns of given names.
TITLED = rf"(?<!\p{{L}}){TITLE}(?!{NAME % '|'.join(sum(GIVEN_NAMES.values(), []))}){NAME_WORD}(?: {NAME_WORD})?"

# Country codes of phone numbers: one digit, two, or else three.
COUNTRY_CODE = r"(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

PHONES = [
    r"(?:\+|00)[1-9](?:[ ./-]{0,2}\(?\d\)?){7,14}",  # international, in any groups or none
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3}[ .-]?\d{3,4}",
    r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8})",  # French
    r"0[1-9]\d{1,3}(?: ?/ ?|[ -])(?:\d{6,8}|\d{3,4} \d{3,4})",  # German, British
    r"[6-9]\d{1,2} \d{2,3} \d\d \d\d",  # Spanish
]

# Kinds in the order in which they are tried at a place.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\w)",
    "phone": rf"(?<!\w)(?:{'|'.join(PHONES)})(?!\w)",
    "identity": r"(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)",
    "titled": TITLED,
    "name": r"(?<!\p{L})" + NAME % "|".join(sum(GIVEN_NAMES.values(), [])),
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# A word of a name, as an entity of its own.
WORD = "word"


def _kind(entity: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(F.regexp_like(entity, F.lit(f"^(?:{pattern})$")), name).otherwise(kind)
    return F.coalesce(kind, F.lit(WORD))


def given_name_surrogates(key: str) -> dict[str, str]:
    """Another given name of the same script and gender for each common one, and for no two the same."""
    out = {}
    for names in GIVEN_NAMES.values():
        order = sorted(names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        out |= dict(zip(order, order[1:] + order[:1]))
    return out


def _name_words(name: Column) -> Column:
    """The words of a name without titles and phrases before it."""
    return F.split(F.regexp_replace(name, f"^{TITLE}", ""), " ")


def _disguised(text: Column, digest: Column) -> Column:
    """``text`` with other digits and letters, chosen by the digits of ``digest``."""

    def changed(c: Column, i: Column) -> Column:
        drawn = F.conv(F.substring(digest, i % 60 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        letter = F.char(drawn % 26 + 97)
        return (
            F.when(c.between("0", "9"), (drawn % 10).cast("string"))
            .when(c.between("a", "z"), letter)
            .when(c.between("A", "Z"), F.upper(letter))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(text, ""), changed), "")


def _surrogate(entity: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The entity's replacement at its ``attempt``; equal for spellings of an address that differ in case."""
    same = F.when(kind == "email", F.lower(entity)).otherwise(entity)
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, same, attempt.cast("string")), 512)

    def number(i: int, values: int) -> Column:
        return (F.conv(F.substring(digest, 4 * i + 1, 4), 16, 10).cast("int") % values).cast("int")

    email = F.concat(_disguised(F.substring_index(same, "@", 1), digest), F.lit("@m"), F.substring(digest, 121, 8), F.lit(".example.com"))
    address = F.concat_ws(".", *[(number(i, 254) + 1).cast("string") for i in range(4)])
    country = F.regexp_extract(entity, rf"^({COUNTRY_CODE}|[A-Z]{{2}}|)", 1)
    rest = F.substring(entity, F.char_length(country) + 1, F.char_length(entity))
    out = F.when(kind == "email", email).when(kind == "ip", address)
    for script, syllables in SYLLABLES.items():
        parts = F.array(*[F.lit(s) for s in syllables])
        family = F.initcap(F.concat(*[F.element_at(parts, number(i, 16) + 1) for i in range(1, 8)]))
        written = F.regexp_like(entity, F.lit(r"\p{IsCyrillic}")) == F.lit(script == "cyrillic")
        out = out.when((kind == WORD) & written, family)
    return out.otherwise(F.concat(country, _disguised(rest, digest)))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``entity, surrogate`` for distinct texts in ``entity``, without two entities sharing a surrogate."""
    made = entities.select("entity", _kind(F.col("entity")).alias("kind"), F.lit(0).alias("attempt"))
    while True:
        made = made.select("entity", "kind", "attempt", _surrogate(F.col("entity"), F.col("kind"), F.col("attempt"), key).alias("surrogate"))
        made = materialize(made, "surrogates")
        same = F.when(F.col("kind") == "email", F.lower("entity")).otherwise(F.col("entity"))
        owners = made.groupBy("surrogate").agg(F.min(same).alias("owner"), F.max(same).alias("other")).where("owner != other")
        real = made.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        checked = made.join(owners, "surrogate", "left").join(real, "surrogate", "left")
        again = F.coalesce(same != F.col("owner"), F.lit(False)) | F.col("real").isNotNull()
        checked = checked.select("entity", "kind", "attempt", again.alias("again"))
        if checked.where("again").isEmpty():
            return made.select("entity", "surrogate")
        made = checked.select("entity", "kind", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def _in_gaps(gap: Column, words: Column, surrogates: Column) -> Column:
    """``gap`` with surrogates for the words of names that stand there alone."""

    def replaced(text: Column, word: Column) -> Column:
        return F.regexp_replace(text, F.concat(F.lit(r"(?<![\p{L}'-])"), word, F.lit(r"(?![\p{L}-])")), surrogates[word])

    return F.aggregate(words, gap, replaced)


def replace_personal_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text`` for all personal data, and all other columns as they are.

    Null and empty texts stay as they are, and so do documents without personal data. Repeated rows and rows without a key
    are treated like others. Where patterns overlap, the leftmost match counts.
    """
    # The text's hash keeps apart what shares a key or has none; the key keeps copies of a text apart.
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    given = F.create_map(*[F.lit(x) for pair in given_name_surrogates(secret).items() for x in pair])
    is_name = lambda entity: ~F.regexp_like(entity, F.lit("[0-9@]"))
    entities = F.transform(found, lambda e: F.when(is_name(e), _name_words(e)).otherwise(F.array(e)))
    uses = rows.where(F.regexp_like("text", F.lit(ANY))).select("key", "hash", F.explode(F.array_distinct(F.flatten(entities))).alias("entity"))
    uses = materialize(uses.distinct(), "entities")
    known = given[F.col("entity")]
    table = surrogate_table(uses.where(known.isNull()).select("entity").distinct(), secret).toDF("_entity", "surrogate")
    paired = uses.join(table, F.col("entity") == F.col("_entity"), "left")
    entry = F.struct("entity", F.coalesce("surrogate", known).alias("surrogate"))
    maps = paired.groupBy("key", "hash").agg(F.map_from_entries(F.collect_list(entry)).alias("surrogates"))
    maps = maps.toDF("_key", "_hash", "surrogates")
    joined = rows.join(maps, F.col("key").eqNullSafe(F.col("_key")) & (F.col("hash") == F.col("_hash")), "left")
    surrogates = F.col("surrogates")

    def surrogate(entity: Column) -> Column:
        words = F.transform(F.split(entity, " "), lambda w: F.coalesce(surrogates[w], w))
        return F.when(is_name(entity), F.array_join(words, " ")).otherwise(F.coalesce(surrogates[entity], F.lit("")))

    names = F.filter(F.map_keys(surrogates), is_name)
    gaps = F.split("text", ANY, -1)
    filled = F.zip_with(gaps, found, lambda gap, e: F.concat(_in_gaps(gap, names, surrogates), F.coalesce(surrogate(e), F.lit(""))))
    replaced = F.when(surrogates.isNull(), F.col("text")).otherwise(F.array_join(filled, ""))
    return joined.select(*[replaced.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
