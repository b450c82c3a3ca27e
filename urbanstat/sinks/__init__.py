"""Report writers: one headerless CSV file, tuple-shaped text lines, or whole extracts."""

from urbanstat.sinks.files import read_csv_report, write_csv_report, write_extract_csv, write_text_report

__all__ = ["read_csv_report", "write_csv_report", "write_extract_csv", "write_text_report"]
