"""The operators applied to a folder of Parquet tables.

Each function takes a session and the folder, works on the whole of its tables and returns
one row for each document, page or pair, with digests instead of long texts.
"""

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanstat.llm.byte_bpe import decode_ids, encode_texts, load_ranks
from urbanstat.llm.chat_format import ChatEncoder, format_conversations, turns_of
from urbanstat.llm.decontamination import find_contamination
from urbanstat.llm.hard_negatives import hard_negatives
from urbanstat.llm.near_duplicates import near_duplicates
from urbanstat.llm.ordinal_quality import score_documents, train_on_ratings
from urbanstat.llm.repeated_passages import repeated_passages
from urbanstat.llm.secret_scan import find_secrets
from urbanstat.llm.sharding import hilbert_shards
from urbanstat.llm.source_divergence import source_divergence
from urbanstat.llm.surrogates import replace_personal_data

SHARDS = 24
# Documents at least this likely to have the top grade are worth keeping.
LEAST_TOP_PROBABILITY = 0.5
# Replacements stay the same from run to run while this key does; set it to a secret of your own.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "urbanstat")
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and slot on a Hilbert curve through source, language and length."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select(
        "doc_id",
        "source",
        "lang",
        "n_chars",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = hilbert_shards(rows, "doc_id", ["source", "lang", "n_chars"], SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_index",
    )


def _ranks_path(vocabulary: str | None = None) -> str:
    return os.path.join(vocabulary or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)


def tokenised(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` of each document; ``vocabulary`` is the folder of the rank files."""
    encoded = encode_texts(docs.select("doc_id", "text"), _ranks_path(vocabulary))
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count, and digests of its token ids and of the bytes that they decode to."""
    decoded = decode_ids(tokenised(documents(spark, data_dir)), _ranks_path())
    ids, content = F.sha2("token_ids", 256), F.sha2("decoded", 256)
    return decoded.select("doc_id", "n_tokens", ids.alias("ids_sha256"), content.alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, by three-word shingles and a similarity of 0.85."""
    return near_duplicates(documents(spark, data_dir), words=3, percent=85)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of each document's secrets; zeros and empty texts where there are none.

    A repeated row is returned as often as the table has it.
    """
    docs = documents(spark, data_dir)
    found = docs.select("doc_id").join(find_secrets(docs), "doc_id", "left")
    secrets = F.coalesce("secrets", F.array().cast("array<struct<kind:string,start:int,end:int>>"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter(secrets, lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind):
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(secrets).alias("spans"))


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data."""
    replaced = replace_personal_data(documents(spark, data_dir), SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.char_length("text").cast("long"))


def graded_documents(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Expected grade (0 toxic, 1 poor, 2 good) of each document, and whether it is good enough to keep."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    table = documents(spark, data_dir)
    model = train_on_ratings(table, labels.select("doc_id", grade.alias("grade")), levels=3)
    scored = score_documents(table if docs is None else docs, model)
    return scored.withColumn("kept", F.col("top_probability") >= LEAST_TOP_PROBABILITY)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, and which."""
    return find_contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one."""
    return repeated_passages(documents(spark, data_dir))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation's turns and learned texts as they are read back from its formatted form, as digests.

    Digests go on from part to part of a long conversation.
    """
    path = _ranks_path()
    encoder = turns.sparkSession.sparkContext.broadcast(ChatEncoder(load_ranks(path)))
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, n_turns, turns_digest, loss_chars, loss_digest, chars = None, 0, None, 0, None, 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["part"] == 0:
                    if turns_digest:
                        out.append((key, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), chars))
                    key, n_turns, loss_chars, chars = row["conv_id"], 0, 0, 0
                    turns_digest, loss_digest = hashlib.sha256(), hashlib.sha256()
                for role, text in turns_of(row["formatted"]):
                    turns_digest.update(f"{role}\n{text}\n".encode("utf-8"))
                    n_turns += 1
                ids, mask = np.frombuffer(row["token_ids"], "<u4"), np.frombuffer(row["loss_mask"], np.uint8)
                for text in encoder.value.learned(ids, mask):
                    loss_digest.update(text.encode("utf-8"))
                    loss_chars += len(text)
                chars += len(row["formatted"])
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], arrow_schema)
        if turns_digest:
            last = (key, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), chars)
            yield pa.RecordBatch.from_pylist([dict(zip(names, last))], arrow_schema)

    types = {"long": pa.int64(), "string": pa.string()}
    arrow_schema = pa.schema([(name, types[c.split()[1]]) for name, c in zip(names, schema.split(", "))])
    return format_conversations(turns, path).mapInArrow(run, schema)


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and by which."""
    return source_divergence(documents(spark, data_dir))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row."""
    return hard_negatives(embeddings, F.col("vec_id") % 100 == 0)
