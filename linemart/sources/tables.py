"""Scans of the raw inputs, checked against their declared schemas.

Each input lives at ``<root>/<name>.parquet``. A scan reads the Parquet footer schema (no data),
verifies that every declared column is present with its declared type, and projects the declared
columns in declared order, so later column pruning and filter pushdown reach the file scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linemart.schemas import INPUT_SCHEMAS, INPUT_TABLES


class InputSchemaError(ValueError):
    """Raised when an input does not carry its declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def schema_conforms(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Return the problems found; an empty list means the input conforms."""
    present = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
        elif present[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {present[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def _read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def checked(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of an input, failing when it does not match its declared schema."""
    declared = INPUT_SCHEMAS[name]
    problems = schema_conforms(df.schema, declared)
    if problems:
        raise InputSchemaError(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input by name, failing when it does not match its declared schema."""
    if name not in INPUT_SCHEMAS:
        raise KeyError(f"unknown input table {name!r}")
    return checked(_read_raw(spark, root, name), name)


def load_inputs(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Map input names to checked, lazily read DataFrames."""
    return {n: scan_table(spark, root, n) for n in (names or INPUT_TABLES)}


def input_load_check(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw input: row count, schema conformance and first-column key health.

    ``rows`` counts all rows including repeats, ``null_keys`` the rows whose first column is
    NULL and ``repeated_keys`` the distinct first-column values held by more than one row.
    All twelve tables are profiled in a single job; each profile is a partial-then-final
    aggregation, so a hot key never lands in one task whole.
    """
    parts = []
    for name in INPUT_TABLES:
        declared = INPUT_SCHEMAS[name]
        raw = _read_raw(spark, root, name)
        ok = not schema_conforms(raw.schema, declared)
        key = declared.fields[0].name
        per_key = raw.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        profile = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias("null_keys"),
            F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.lit(1)))
            .cast("bigint")
            .alias("repeated_keys"),
        )
        parts.append(
            profile.select(
                F.lit(name).alias("table_name"),
                "rows",
                F.lit(ok).alias("schema_ok"),
                "null_keys",
                "repeated_keys",
            )
        )
    return reduce(DataFrame.unionByName, parts)


_DUCKDB_TYPES = {"string": "VARCHAR", "timestamp_ntz": "TIMESTAMP", "int": "INTEGER", "bigint": "BIGINT"}


def _load_check_sql() -> str:
    parts = []
    for name in INPUT_TABLES:
        declared = INPUT_SCHEMAS[name]
        key = declared.fields[0].name
        wanted = ", ".join(
            f"'{f.name}:{_DUCKDB_TYPES[f.dataType.simpleString()]}'" for f in declared.fields
        )
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
            f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{name}' "
            f"AND column_name || ':' || data_type IN ({wanted})) = {len(declared.fields)} AS schema_ok, "
            f"(SELECT count(*) FROM {name} WHERE {key} IS NULL) AS null_keys, "
            f"(SELECT count(*) FROM (SELECT {key} FROM {name} WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING count(*) > 1) t) AS repeated_keys"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL of the load check (DuckDB, inputs registered as views under their names).
RAW_INPUT_LOAD_CHECK_SQL = _load_check_sql()
