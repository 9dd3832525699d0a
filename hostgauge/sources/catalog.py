"""Catalog tables: register stored files under a name, read by name, append by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hostgauge.session import scratch_dir


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _column_list(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    move: bool = False,
) -> str:
    """Register files at ``path`` as the external catalog table ``name``, with
    the declared ``schema`` when given.

    An existing external table of that name is pointed at ``path`` only with
    ``move``; without it another location is an error. A managed table of that
    name is never replaced, so its data cannot be lost.
    """
    if spark.catalog.tableExists(name):
        info = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
        kind = next((r.data_type for r in info if r.col_name == "Type"), "")
        if kind.upper() != "EXTERNAL":
            raise ValueError(f"{name} is a {kind or 'managed'} table; not replacing it")
        location = next((r.data_type for r in info if r.col_name == "Location"), "")
        if not move and location.split(":", 1)[-1].rstrip("/") != path.split(":", 1)[-1].rstrip("/"):
            raise ValueError(f"{name} lies at {location}; give move=True to point it at {path}")
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {_quote(name)}")
    else:
        cols = f" ({_column_list(schema)})" if schema is not None else ""
        spark.sql(f"CREATE TABLE {_quote(name)}{cols} USING {fmt} LOCATION '{path}'")
    return name


def catalog_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by its catalog name (``database.table`` or ``table``)."""
    return spark.table(name)


def fresh_database(spark: SparkSession, label: str = "hostgauge") -> str:
    """Create a new, empty database in the shared scratch folder and return its name."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = scratch_dir(spark, name)
    spark.sql(f"CREATE DATABASE {_quote(name)} LOCATION '{location}'")
    return name


def create_table(spark: SparkSession, name: str, schema: StructType, fmt: str = "parquet") -> str:
    """Create an empty catalog table with the given columns, in the given order."""
    spark.sql(f"CREATE TABLE {_quote(name)} ({_column_list(schema)}) USING {fmt}")
    return name


def append_by_name(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, matching columns by name.

    Works for tables of any stored format. Nothing is merged, replaced or
    deduplicated; earlier rows stay.
    """
    df.sparkSession.sql(f"INSERT INTO {_quote(table)} BY NAME SELECT * FROM {{rows}}", rows=df)
