"""Byte counts to binary gigabytes and megabytes, as the producer reports them.

Values are rounded to two decimals with exact halves going to the even digit
(``bround``), which is how Python's ``round`` treats the same doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_GB = 1073741824  # 2^30
BYTES_PER_MB = 1048576  # 2^20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_to_gb(c: Column | str) -> Column:
    return F.bround(_col(c).cast("double") / F.lit(float(BYTES_PER_GB)), 2)


def bytes_to_mb(c: Column | str) -> Column:
    return F.bround(_col(c).cast("double") / F.lit(float(BYTES_PER_MB)), 2)


def convert_bytes(c: Column | str, unit: str | None) -> Column:
    """Apply a unit name from ``schema.METRIC_SOURCES``: ``gb``, ``mb`` or None."""
    if unit == "gb":
        return bytes_to_gb(c)
    if unit == "mb":
        return bytes_to_mb(c)
    return _col(c).cast("double")
