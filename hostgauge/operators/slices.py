"""Slices of time, so that steps that look back a limited time share one shuffle.

Rows are dealt by key and slice. A row that later slices look back on is in
those as well, so each slice has all that its own times need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slice_start(at: Column, width: int) -> Column:
    """Start of the slice that holds ``at``; all in microseconds."""
    return at - F.pmod(at, F.lit(width))


def slices_reached(at: Column, width: int, reach: int) -> Column:
    """One row for each slice with a time from ``at`` to ``at + reach``; none if ``at`` is NULL."""
    return F.explode(F.sequence(slice_start(at, width), slice_start(at + reach, width), F.lit(width).cast("long")))
