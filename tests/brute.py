"""Plain-Python statements of the ingest rules, used as brute-force checks."""

import csv
import re

import pyarrow.parquet as pq

LETTERS_ONLY = re.compile(r"[a-zA-Z]*")
INTEGER = re.compile(r" *[+-]?[0-9]+ *")
DECIMAL = re.compile(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def parse_lines(path: str, width: int = 11) -> list[tuple]:
    """``(extract, line_no, c0..c10)`` for every record line, as csv_scan defines it."""
    t = pq.read_table(path).to_pylist()
    widths = {}
    for r in t:
        if r["line_no"] == 0:
            widths[r["extract"]] = len(next(csv.reader([r["line"]])))
    out = []
    for r in t:
        if r["line_no"] == 0 or r["line"] == "":
            continue
        fields = next(csv.reader([r["line"]]))
        w = min(width, widths.get(r["extract"], width))
        vals = [(f if f != "" else None) for f in fields[:w]]
        vals += [None] * (width - len(vals))
        out.append((r["extract"], r["line_no"], *vals))
    return out


def failure_reason(f: tuple) -> str | None:
    """Reason a record (fields c0..c10) with a valid measure cannot be typed."""
    year, sex, city, value = f[1], f[3], f[4], f[9]
    if year is None:
        return "null_year"
    if not INTEGER.fullmatch(year) or not (-(2**31) <= int(year.strip()) < 2**31):
        return "bad_year"
    if sex is None:
        return "null_sex"
    if city is None:
        return "null_city"
    if not DECIMAL.fullmatch(value):
        return "bad_value"
    return None


def valid_measure(value) -> bool:
    return value is not None and not LETTERS_ONLY.fullmatch(value)
