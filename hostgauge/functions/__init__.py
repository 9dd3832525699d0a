"""Column expressions shared by batch and streaming jobs.

Each function takes and returns a ``Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from hostgauge.functions.ratio import safe_ratio
from hostgauge.functions.times import (
    iso_text,
    log_header,
    parse_sample_time,
    sample_day,
    stored_text,
)
from hostgauge.functions.units import bytes_to_gb, bytes_to_mb, convert_bytes

__all__ = [
    "bytes_to_gb",
    "bytes_to_mb",
    "convert_bytes",
    "iso_text",
    "log_header",
    "parse_sample_time",
    "safe_ratio",
    "sample_day",
    "stored_text",
]
