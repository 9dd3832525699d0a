"""Reading and appending sample tables over JDBC.

Reads can be split into parallel range scans on a numeric or time column.
Hive's JDBC driver has no Spark dialect (names would be quoted as string
literals), so ``jdbc:hive2`` URLs are refused: read such tables by catalog
name (:mod:`hostgauge.sources.catalog`) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostgauge.operators.samples import strip_qualifiers


def _check_url(url: str) -> None:
    if url.lower().startswith("jdbc:hive2"):
        raise ValueError(
            "jdbc:hive2 has no Spark JDBC dialect; register the table in the catalog and read it by name"
        )


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Read a whole table over JDBC with plain column names.

    Pass ``partition_column`` with bounds and ``num_partitions`` to read in
    parallel ranges instead of one task.
    """
    _check_url(url)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partition column needs both a lower and an upper bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return strip_qualifiers(reader.load(), prefix)


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Append rows to a database table, batched per task; never replaces rows."""
    _check_url(url)
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
