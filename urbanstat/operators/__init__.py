"""Reusable DataFrame operators the reports are composed of."""

from urbanstat.operators.ingest import observations, typing_failures, valid_measure_rows
from urbanstat.operators.joins import checked_small, join_small
from urbanstat.operators.latest import (
    latest_record_per_key,
    latest_year_per_group,
    rows_in_latest_year,
)
from urbanstat.operators.ranking import ordered_list, top_k_per_group
from urbanstat.operators.shares import percent_pair, share_of_group_total

__all__ = [
    "checked_small",
    "join_small",
    "latest_record_per_key",
    "latest_year_per_group",
    "observations",
    "ordered_list",
    "percent_pair",
    "rows_in_latest_year",
    "share_of_group_total",
    "top_k_per_group",
    "typing_failures",
    "valid_measure_rows",
]
