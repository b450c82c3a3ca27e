"""Prepares the documents table for training: filter, deduplicate, decontaminate, replace personal data, tokenise.

Each stage takes a session, the documents that the stage before has kept, and the folder of tables.
Its result is written under ``spark.checkpoint.dir`` and read again as the next one's input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanstat.llm import queries
from urbanstat.llm.decontamination import find_contamination
from urbanstat.llm.near_duplicates import near_duplicates
from urbanstat.llm.surrogates import replace_personal_data
from urbanstat.operators.joins import materialize


def with_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a negative id of its own for each document that has none, as all stages go by the ids."""
    if docs.where("doc_id is null").isEmpty():
        return docs
    return materialize(docs.withColumn("doc_id", F.coalesce("doc_id", -1 - F.monotonically_increasing_id())), "numbered-documents")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the ordinal classifier finds good enough."""
    docs = with_ids(docs)
    kept = queries.graded_documents(spark, sf_dir, docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return docs.join(find_contamination(docs, benchmark).select("doc_id"), "doc_id", "left_anti")


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give personal data surrogates."""
    replaced = replace_personal_data(docs, queries.SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.char_length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, ready for packing."""
    return queries.tokenised(docs)


STAGES = [
    ("quality", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_private),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the documents table."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
