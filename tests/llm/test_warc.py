"""Archives are read back as written, also when a payload looks like an archive."""

from pyspark.sql import functions as F

from urbanstat.llm.warc import RECORD_SCHEMA, assemble_transactions, mark_revisits, read_archives, write_archives


def test_round_trip_and_transactions(spark, tmp_path):
    def row(kind, name, block, concurrent_to=()):
        return (kind, name, None, None, None, None, None, list(concurrent_to), block, False)

    rows = [
        row("response", "<a>", b"x WARC/1.1\r\nWARC-Type: y\r\n\r\n \xff\xfe WARC/"),
        row("request", "<a:q>", b"", ["<a>"]),
        row("metadata", "<m>", b"m"),
        row("revisit", "<b>", None, ["<m>"]),
        row("request", "<lost>", b"", ["<none>"]),
    ]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    write_archives(records, str(tmp_path / "archives"))
    found = read_archives(spark, str(tmp_path / "archives"))
    assert {(r.record_id, bytes(r.block), r.truncated) for r in found.collect()} == {(r[1], r[8] or b"", False) for r in rows}
    captures = {r.capture_id: r for r in assemble_transactions(found).collect()}
    assert {k: ([q.record_id for q in r.requests], [m.record_id for m in r.metadata]) for k, r in captures.items()} == {
        "<a>": (["<a:q>"], []),
        "<b>": ([], ["<m>"]),
    }


def test_equal_payloads_point_to_the_first(spark):
    pages = spark.createDataFrame([(3, "long text"), (1, "long text"), (2, "a"), (4, "a"), (5, None)], "id long, html string")
    marked = mark_revisits(pages, "id", "html", 5).select("id", F.col("same_as"))
    assert {r.id: r.same_as for r in marked.collect()} == {1: None, 2: None, 3: 1, 4: None, 5: None}
