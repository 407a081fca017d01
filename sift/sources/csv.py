"""Reading raw CSV exports.

The search service exports CSV with an upper-case header, quoted multi-line
JSON in its custom-data columns, quotes doubled inside quoted text, UTF-8
text, and empty cells for missing values. The reader applies the fixed
schema, so nothing is inferred, and fails on a malformed row rather than
dropping it. Multi-line records make a file unsplittable, so convert the
export to Parquet once (:func:`sift.sources.loaders.load_search_events`)
and let later jobs read that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sift.schemas import EXPORTS
from sift.sources.tables import SchemaMismatch


def read_export_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV export files of one table with its fixed schema."""
    schema = EXPORTS[name]
    header = spark.read.option("header", True).option("multiLine", True).csv(path).columns
    if [h.lower() for h in header] != schema.fieldNames():
        raise SchemaMismatch(f"{name}: header {header} does not match {schema.fieldNames()}")
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS][.SS][.S]XXX")
        .option("enforceSchema", False)
        .csv(path)
    )
