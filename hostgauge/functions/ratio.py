"""The inbound-to-outbound traffic ratio of one sample."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``; NULL when either is NULL or the divisor is 0, never inf or NaN."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num, F.when(den != 0, den))
