"""Schema-checked scans of the exports.

A scan only declares the read; Spark prunes columns and pushes filters into
the Parquet reader once a job selects what it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sift.schemas import EXPORTS


class SchemaMismatch(ValueError):
    """Raised when an export's columns or types differ from the fixed schema."""


def _shape(dtype: T.DataType) -> str:
    # Names and types are checked; nullability is not.
    return dtype.simpleString()


def check_schema(df: DataFrame, expected: T.StructType, name: str = "table") -> DataFrame:
    """Return df with columns in the expected order, or raise SchemaMismatch."""
    have = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        got = have.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif _shape(got.dataType) != _shape(field.dataType):
            problems.append(
                f"column {field.name} is {_shape(got.dataType)}, expected {_shape(field.dataType)}"
            )
    extra = sorted(set(have) - {f.name for f in expected.fields})
    if extra:
        problems.append("unexpected columns " + ", ".join(extra))
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([have[f.name].name for f in expected.fields]).toDF(*expected.fieldNames())


def export_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_export(
    spark: SparkSession, tables_dir: str, name: str, overrides: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Scan one export table from a folder of Parquet tables and check its
    schema. ``overrides`` swaps in other DataFrames by table name, for
    example a sample table while developing a job."""
    if overrides and name in overrides:
        return check_schema(overrides[name], EXPORTS[name], name)
    df = spark.read.parquet(export_path(tables_dir, name))
    return check_schema(df, EXPORTS[name], name)
