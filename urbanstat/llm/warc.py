"""Web archives (WARC): writing records, reading them back and joining a capture's records.

An archive stores a capture as several records: the request that was sent, the response (or a
revisit, when an equal response is archived already) and metadata about the fetch. Records name
the ones they belong to in ``WARC-Concurrent-To``. :func:`assemble_transactions` follows these
names and returns one nested row for each capture.

Archives are written and read by Spark's text source, cut at record starts instead of lines, so
they can lie in any store that Spark knows. A compressed archive is read by one task, as one
stream. Only one record at a time is put together in memory.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
CRLF = "\r\n"
# What starts a record, and may also stand anywhere inside one.
MARK = "WARC/"
# Blocks that are passed on together, about.
BATCH_BYTES = 4 << 20
CAPTURES = ("response", "revisit", "resource")

# Fields of a record and the headers that hold them.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = (
    ", ".join(f"{name} string" for name in HEADERS) + ", concurrent_to array<string>, block binary, truncated boolean"
)


def mark_revisits(payloads: DataFrame, key: str, payload: str, least_bytes: int) -> DataFrame:
    """``payloads`` with ``payload_sha256`` and ``same_as``: the smallest key that has an equal payload.

    ``same_as`` is null for that first one, and for payloads under ``least_bytes``. A null
    payload counts as empty. Columns with these two names are replaced.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = payloads.withColumn("payload_sha256", F.sha2(content, 256)).drop("same_as")
    long_enough = rows.where(F.octet_length(content) >= least_bytes)
    firsts = long_enough.groupBy("payload_sha256").agg(F.min(key).alias("same_as"), F.count("*").alias("_copies"))
    repeated = firsts.where("_copies > 1").drop("_copies")
    joined = rows.join(repeated, "payload_sha256", "left")
    return joined.withColumn("same_as", F.when(F.col("same_as") != F.col(key), F.col("same_as")))


def write_archives(records: DataFrame, path: str) -> None:
    """Write records (fields as in ``RECORD_SCHEMA``) as gzipped archives, one for each partition.

    Null fields give no header, a null block is empty.
    """
    block = F.coalesce("block", F.lit(b""))
    lines = [F.concat(F.lit(f"{header}: "), F.col(name)) for name, header in HEADERS.items()]
    links = F.array_join(F.transform("concurrent_to", lambda c: F.concat(F.lit("WARC-Concurrent-To: "), c)), CRLF)
    links = F.when(links != "", links)
    head = F.concat_ws(CRLF, F.lit(VERSION), *lines, links, F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    record = F.concat(F.concat(head, F.lit(CRLF + CRLF)).cast("binary"), block).cast("string")
    records.select(record.alias("value")).write.option("lineSep", CRLF + CRLF).text(path, compression="gzip")


def _head_end(record: bytes) -> int:
    """Where a record's block starts; 0 while its headers aren't complete."""
    return record.find(b"\r\n\r\n") + 4 if b"\r\n\r\n" in record else 0


def _fields(head: bytes) -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for line in head.decode("utf-8", "replace").split(CRLF)[1:]:
        name, _, value = line.partition(":")
        found.setdefault(name.strip().lower(), []).append(value.strip())
    return found


def _row(record: bytes, end: int) -> dict:
    start = _head_end(record) or len(record)
    found = _fields(record[:start])
    row = {name: found.get(header.lower(), [None])[0] for name, header in HEADERS.items()}
    links = found.get("warc-concurrent-to", [])
    return row | {"concurrent_to": links, "block": record[start:end], "truncated": not 0 < end <= len(record)}


def _put_together(pieces: Iterator[tuple[str, bytes]]) -> Iterator[dict]:
    """Records from the pieces of archives, which were cut at each mark, also at those inside records."""
    file, parts, size, end = None, [], 0, 0
    for path, piece in pieces:
        if path != file:
            if parts:
                yield _row(b"".join(parts), end)
            file, parts, size, end = path, [], 0, 0
            continue  # this is what stands before the archive's first mark
        parts.append(MARK.encode() + piece)
        size += len(parts[-1])
        if not end:
            parts = [b"".join(parts)]
            if start := _head_end(parts[0]):
                end = start + int(_fields(parts[0][:start]).get("content-length", ["0"])[0])
        if end and size >= end:
            yield _row(b"".join(parts), end)
            parts, size, end = [], 0, 0
    if parts:
        yield _row(b"".join(parts), end)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped archives at ``path``, with the fields of ``RECORD_SCHEMA``.

    A record that its archive's end cuts off is returned with what there is of it and
    ``truncated`` set. Header fields that a record lacks are null.
    """
    pieces = spark.read.option("lineSep", MARK).text(path)
    schema = spark.createDataFrame([], RECORD_SCHEMA).schema
    arrow = pa.schema(
        [(name, pa.string()) for name in HEADERS]
        + [("concurrent_to", pa.list_(pa.string())), ("block", pa.binary()), ("truncated", pa.bool_())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        batch, size = [], 0
        for row in _put_together(rows):
            batch.append(row)
            size += len(row["block"])
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(batch, arrow)
                batch, size = [], 0
        yield pa.RecordBatch.from_pylist(batch, arrow)

    return pieces.select("_metadata.file_path", F.col("value").cast("binary").alias("piece")).mapInArrow(run, schema)


def http_headers(block: Column) -> Column:
    """The HTTP headers at the start of a response's or revisit's block, as text."""
    return F.substring_index(block.cast("string"), CRLF + CRLF, 1)


def http_payload(block: Column) -> Column:
    """What follows the HTTP headers of a response's block, as bytes."""
    return F.substring(block, F.octet_length(http_headers(block)) + 5, F.octet_length(block))


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row for each capture: ``capture_id``, its record, and its ``requests`` and ``metadata`` records.

    Captures are the response, revisit and resource records. Another record belongs to a
    capture if either names the other as concurrent. Records that belong to no capture in
    ``records`` are left out, copies of a record (equal ids) count once, and a capture without
    requests or metadata gets empty lists.
    """
    fields = F.struct("record_id", *[f for f in (*HEADERS, "concurrent_to", "block", "truncated") if f != "record_id"])
    is_capture = F.col("record_type").isin(*CAPTURES)
    own = F.when(is_capture, F.array("record_id")).otherwise(F.col("concurrent_to"))
    named = records.select(F.explode(own).alias("capture_id"), fields.alias("record"))
    naming = records.where(is_capture & (F.size("concurrent_to") > 0)).select(
        F.col("record_id").alias("capture_id"), F.explode("concurrent_to").alias("_other")
    )
    others = records.where(~is_capture).select(F.col("record_id").alias("_other"), fields.alias("record"))
    together = named.unionByName(naming.join(others, "_other").drop("_other"))
    kind = F.col("record.record_type")
    grouped = together.groupBy("capture_id").agg(
        F.max(F.when(kind.isin(*CAPTURES), F.col("record"))).alias("capture"),
        F.array_distinct(F.collect_list(F.when(kind == "request", F.col("record")))).alias("requests"),
        F.array_distinct(F.collect_list(F.when(kind == "metadata", F.col("record")))).alias("metadata"),
    )
    return grouped.where(F.col("capture").isNotNull())
