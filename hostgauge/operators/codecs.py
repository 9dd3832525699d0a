"""Encoding samples as JSON records, log blocks and warehouse text lines, and
decoding them back.

Decoding is strict where the data is dirty: a record is accepted only when it
is valid UTF-8 holding exactly one JSON object whose ``timestamp`` and ``host``
are strings or null and whose metric fields are numbers or null. The check
runs inside Spark's JSON parser; nothing is done per row in Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostgauge.functions import iso_text, log_header, parse_sample_time, stored_text
from hostgauge.operators.samples import group_columns, metric_expr, normalize_groups
from hostgauge.schema import (
    DEFAULT_TOPIC,
    METRIC_COLUMNS,
    METRIC_GROUPS,
    RAW_METRICS,
    WAREHOUSE_FIELDS,
)

NULL_MARK = r"\N"
FIELD_SEP = "\x01"

# Plain decimal text: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


# ---------------------------------------------------------------- JSON records


def sample_json(columns: Sequence[str], time_col: Column | None = None) -> Column:
    """One flat JSON object per row: ``timestamp`` first, then ``host``, then the
    given metric columns; NULL values are left out rather than written as null."""
    time_col = F.col("timestamp") if time_col is None else time_col
    fields = [time_col.alias("timestamp"), F.col("host")] + [F.col(c) for c in columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def encode_json(samples: DataFrame, groups: Iterable[str | None] = tuple(METRIC_GROUPS)) -> DataFrame:
    """Samples as JSON text carrying only the chosen metric groups."""
    return samples.select(sample_json(group_columns(normalize_groups(groups))).alias("value"))


def topic_records(values: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keyless records for a topic from a ``value`` text column, value as UTF-8 bytes."""
    return values.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )


def reading_json(groups: Iterable[str | None] = tuple(METRIC_GROUPS)) -> Column:
    """A raw reading as the producer's JSON sample with the chosen metric groups."""
    metrics = [metric_expr(m) for m in group_columns(normalize_groups(groups))]
    fields = [iso_text("ts").alias("timestamp"), F.col("host"), *metrics]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def record_text(value: Column) -> Column:
    """A record value as text, invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# One record under the name ``r``. The two text fields are read as variants,
# because a declared string would also take numbers and objects.
_RECORD = (
    "r struct<"
    + ", ".join(f"`{f.name}`: {'double' if f.name in METRIC_COLUMNS else 'variant'}" for f in RAW_METRICS.fields)
    + ">, bad string"
)
_PARSER_OPTIONS = {"columnNameOfCorruptRecord": "bad", "allowNonNumericNumbers": "false"}


def _is_text(field: Column) -> Column:
    return F.coalesce(F.schema_of_variant(field).isin("STRING", "VOID"), F.lit(True))


def decode_records(records: DataFrame, *keep: Column | str) -> DataFrame:
    """The columns ``keep``, ``ok`` and the sample fields of each record's ``value``.

    Fields of records that do not decode are NULL. The text is parsed as the only
    field of an object, which fails on cut-off or trailing text, and must also be
    the only element of a list, so that it cannot close the object around it. The
    parsed record leaves a generator: filters on it then stay above the parse
    instead of repeating it.
    """
    kept = [F.col(c) if isinstance(c, str) else c for c in keep]
    named = [c.alias(f"_keep_{i}") for i, c in enumerate(kept)]
    names = records.select(*kept).columns
    text = F.col("value").cast("string")
    parsed = F.from_json(F.concat(F.lit('{"r":'), text, F.lit("}")), _RECORD, _PARSER_OPTIONS)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    r = F.col("r")
    ok = F.col("alone") & F.col("bad").isNull() & r.isNotNull() & _is_text(r["timestamp"]) & _is_text(r["host"])
    rows = records.select(
        *named, F.inline_outer(F.array(F.struct(parsed.alias("p"), (F.is_valid_utf8(text) & alone).alias("alone"))))
    )
    rows = rows.select(*[f"_keep_{i}" for i in range(len(kept))], "p.r", "p.bad", "alone")
    fields = [
        r[f.name] if f.name in METRIC_COLUMNS else F.variant_get(r[f.name], "$", "string") for f in RAW_METRICS.fields
    ]
    ok = F.coalesce(ok, F.lit(False))
    return rows.select(
        *[F.col(f"_keep_{i}").alias(n) for i, n in enumerate(names)],
        ok.alias("ok"),
        *[F.when(ok, c).alias(f.name) for c, f in zip(fields, RAW_METRICS.fields, strict=True)],
    )


def decode_json(messages: DataFrame) -> DataFrame:
    """Topic records -> sample rows, with ``rejected`` and ``corrupt_record``.

    Accepted rows carry the fields (absent ones NULL); rejected rows have all
    sample columns NULL and the original text (NULL for a NULL value).
    """
    return decode_records(messages, "partition", "offset", "value").select(
        "partition",
        "offset",
        *RAW_METRICS.names,
        (~F.col("ok")).alias("rejected"),
        F.when(~F.col("ok"), record_text(F.col("value"))).alias("corrupt_record"),
    )


def decoded_samples(messages: DataFrame) -> DataFrame:
    """Every record as a sample row, all fields NULL for records that do not
    decode (they then have no time and count in no window)."""
    return decode_records(messages).drop("ok")


def accepted_samples(messages: DataFrame) -> DataFrame:
    """Only the records that decode into samples, in the stored sample layout."""
    return decode_records(messages).where("ok").drop("ok")


def message_rejects(messages: DataFrame) -> DataFrame:
    """Records that do not decode, with their position, record time and text."""
    position = ["partition", "offset", F.col("timestamp").alias("record_time"), "value"]
    rejects = decode_records(messages, *position).where("NOT ok")
    return rejects.select("partition", "offset", "record_time", record_text(F.col("value")).alias("raw_text"))


# ---------------------------------------------------------------- log blocks


def _value_text(c: Column) -> Column:
    return c.cast("string")


def log_block(ts: Column, metrics: Sequence[tuple[str, Column]]) -> Column:
    """The producer's log block: a ``[YYYY-MM-DD HH:MM:SS]`` header, then one
    ``  name = value`` line per non-NULL metric, the name padded to 15
    characters and never cut; lines joined by a newline, none at the end."""
    lines = [
        F.when(v.isNotNull(), F.format_string("  %-15s = %s", F.lit(name), _value_text(v)))
        for name, v in metrics
    ]
    return F.concat_ws("\n", log_header(ts), *lines)


def render_log(counters: DataFrame, groups: Iterable[str | None] = tuple(METRIC_GROUPS)) -> DataFrame:
    """Each raw reading as its log block of the chosen metric groups, with host and time."""
    metrics = [(m, metric_expr(m)) for m in group_columns(normalize_groups(groups))]
    return counters.select("host", "ts", log_block(F.col("ts"), metrics).alias("block"))


def decode_log(blocks: DataFrame) -> DataFrame:
    """Log blocks (column ``block``) back to samples: the header's time as ISO text and the nine metrics.

    A metric without a ``name = number`` line is NULL; a header alone gives a row
    of NULLs. Text that does not begin with a header is no block and gives no row.
    """
    block = F.col("block")
    header = F.regexp_extract(block, r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\]\s*(?:\n|$)", 1)

    def metric(name: str) -> Column:
        return F.regexp_extract(block, rf"(?m)^[ \t]*{name}[ \t]*=[ \t]*([^\s=]+)\s*?$", 1).try_cast("double").alias(name)

    found = blocks.where(header != "")
    return found.select(F.translate(header, " ", "T").alias("timestamp"), *[metric(m) for m in METRIC_COLUMNS])


# ---------------------------------------------------------------- warehouse text


def delimited_line(columns: Sequence[str]) -> Column:
    """Values joined by ``\\x01``, ``\\N`` for NULL, doubles as decimal text."""
    return F.concat_ws(FIELD_SEP, *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARK)) for c in columns])


def _number(field: Column) -> Column:
    return F.when(field.rlike(PLAIN_NUMBER), field.try_cast("double"))


def decode_delimited(
    lines: DataFrame,
    fields: Sequence[str] = WAREHOUSE_FIELDS,
    text_fields: Sequence[str] = ("timestamp",),
) -> DataFrame:
    """Stored lines (column ``value``) -> typed rows with the declared fields.

    A trailing carriage return is dropped, ``\\N`` is NULL, missing trailing
    fields are NULL and extra fields are ignored. Text fields stay as written;
    number fields become doubles only when they are plain decimal text.
    """
    line = F.regexp_replace(F.col("value"), "\r$", "")
    parts = F.split(line, FIELD_SEP, -1)
    out = []
    for i, name in enumerate(fields):
        raw = F.get(parts, i)
        raw = F.when(raw != NULL_MARK, raw)
        out.append((raw if name in text_fields else _number(raw)).alias(name))
    return lines.select(*out)


def delimited_time(line: Column) -> Column:
    """The sample time of a stored line, NULL when its first field is not a time."""
    return parse_sample_time(F.split(line, FIELD_SEP, 2)[0])


def format_summary(summary: DataFrame) -> DataFrame:
    """The summary in its stored form: times as text with a space, integer count, double mean."""
    return summary.select(
        stored_text("window_start_ts").alias("window_start_ts"),
        stored_text("window_end_ts").alias("window_end_ts"),
        F.col("points_count").cast("bigint").alias("points_count"),
        F.col("avg_ratio_in_out").cast("double").alias("avg_ratio_in_out"),
    )
