"""Table writes on Parquet folders.

Daily tables are partitioned by ``date``. A day is replaced with Spark's
dynamic partition overwrite, which writes new files first and swaps only the
partitions present in the data, so other days stay readable and untouched.
A day that has become empty is cleared with a static ``INSERT OVERWRITE`` of
that one partition through a catalog entry over the folder. Jobs that read
the table they replace stage their result in a fresh folder first.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sift.sinks.workspace import new_location



def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a write of the table has finished; a folder that a stopped first
    write left behind is no table."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return False
    names = {status.getPath().getName() for status in fs.listStatus(hpath)}
    # Overwrites of single partitions leave no _SUCCESS, but no _temporary either.
    return "_SUCCESS" in names or ("_temporary" not in names and any(n[0] not in "_." for n in names))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in the same run."""
    fs, hpath = file_system(spark, path)
    fs.delete(hpath, True)


def read_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """df's columns in schema order and types (one projection)."""
    return df.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its schema, columns in schema order."""
    return read_columns(spark.read.schema(schema).parquet(path), schema)


def ensure_table(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: str | None = None
) -> None:
    """Create an empty typed table unless one exists already."""
    if table_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def sized(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Ask adaptive execution for output tasks of the advisory size per
    partition value: small days share one file, a large day is split over
    several tasks instead of landing in one."""
    return df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")


def overwrite_table(df: DataFrame, path: str, partition_by: str | None = None, even: bool = True) -> None:
    """Full rebuild of a table. Without ``even`` each task writes what it holds, which
    saves a shuffle of rows that lie by partition value already."""
    writer = (sized(df, partition_by) if even else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def stage(df: DataFrame, name: str = "stage", partition_by: str | None = None, even: bool = True) -> DataFrame:
    """Write df to a fresh folder and return it read back. Without ``even`` each task
    writes what it holds, which saves a shuffle of df.

    Cuts the lineage (a lost executor re-reads the stage rather than
    recomputing the plan) and lets a job overwrite a table it read from.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    if even:
        overwrite_table(df, path, partition_by)
    else:
        df.write.parquet(path)
    return read_table(spark, path, df.schema)


def stored_days(spark: SparkSession, path: str) -> list[dt.date | None]:
    """Days that hold data files in a date-partitioned table, from a listing
    of its partition folders (no data is read)."""
    if not table_exists(spark, path):
        return []
    fs, hpath = file_system(spark, path)
    days = set()
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("date=")):
            continue
        files = [
            f for f in fs.listStatus(status.getPath())
            if not f.getPath().getName().startswith(("_", "."))
        ]
        if files:
            value = name[len("date="):]
            days.add(None if value.startswith("__") else dt.date.fromisoformat(value))
    return _sorted_days(days)


def _sorted_days(days) -> list:
    """Days in order, a NULL day (rows without a date) last."""
    return sorted(set(days), key=lambda d: (d is None, d or dt.date.min))


def in_days(days: list) -> "F.Column":
    """Rows of some days; None stands for rows without a date."""
    real = [F.lit(d) for d in days if d is not None]
    cond = F.col("date").isin(real) if real else F.lit(False)
    if None in days:
        cond = cond | F.col("date").isNull()
    return cond


def new_rows(df: DataFrame, schema: T.StructType, days: list) -> DataFrame:
    """df as the new content of some days; a row of another day fails the write."""
    outside = F.raise_error(F.lit("row outside the days being replaced"))
    return read_columns(df, schema).withColumn(
        "date", F.when(in_days(days), F.col("date")).otherwise(outside).cast("date")
    )


def _catalog_name(path: str) -> str:
    return "sift_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def _catalog_table(spark: SparkSession, path: str, schema: T.StructType) -> str:
    """A catalog entry over a date-partitioned folder, so Spark's static
    partition overwrite can address one partition. It is external: the
    folder stays the table's only storage."""
    name = _catalog_name(path)
    if not spark.catalog.tableExists(name):
        data_fields = [f for f in schema.fields if f.name != "date"]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields)
        spark.sql(
            f"CREATE TABLE {name} ({ddl}, `date` date) USING parquet "
            f"PARTITIONED BY (`date`) LOCATION '{path}'"
        )
    return name


def _overwrite_partition(df: DataFrame, path: str, schema: T.StructType, day: dt.date) -> None:
    """Static overwrite of one date partition with df's rows (none clears it)."""
    spark = df.sparkSession
    name = _catalog_table(spark, path, schema)
    data_fields = [f for f in schema.fields if f.name != "date"]
    view = f"{name}_day_{uuid.uuid4().hex[:8]}"
    df.select(*[f.name for f in data_fields]).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE {name} PARTITION (`date` = DATE'{day.isoformat()}') SELECT * FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)
        # The entry is external (it has a LOCATION), so dropping it keeps the
        # files; it only stops a shared metastore from accumulating entries.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _clear_day(spark: SparkSession, path: str, schema: T.StructType, day: dt.date) -> None:
    """Empty one date partition with a static partition overwrite."""
    data_fields = [f for f in schema.fields if f.name != "date"]
    _overwrite_partition(spark.createDataFrame([], T.StructType(data_fields)), path, schema, day)


def replace_days(df: DataFrame, path: str, days: Iterable[dt.date], schema: T.StructType) -> None:
    """Store df as the new content of the given days of a date-partitioned
    table. Other days are untouched; a listed day without rows in df ends up
    empty. Rows of df outside ``days`` are rejected. ``None`` stands for the
    partition of rows without a date."""
    spark = df.sparkSession
    days = _sorted_days(days)
    # All new rows are written before the old ones go, so a failed write leaves
    # the stored days as they were.
    staged_path = new_location(spark, "stage")
    overwrite_table(new_rows(df, schema, days), staged_path, "date")
    ensure_table(spark, path, schema, "date")
    present = set(stored_days(spark, staged_path))
    if present:
        staged = read_table(spark, staged_path, schema)
        (
            sized(staged, "date").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(path)
        )
    for day in days:
        if day not in present:
            if day is None:
                if None in stored_days(spark, path):
                    raise ValueError("the partition of rows without a date cannot be emptied")
                continue
            _clear_day(spark, path, schema, day)
    _remove_own(spark, staged_path)


def merge_days_by_key(
    source: DataFrame, path: str, keys: list[str], schema: T.StructType
) -> None:
    """Upsert source rows into a date-partitioned table by key.

    ``keys`` must include ``date``. Within each date of the source, stored
    rows whose key matches a source row (NULLs matching NULLs) are replaced;
    all other stored rows stay. Only the source's dates are rewritten.
    """
    if "date" not in keys:
        raise ValueError("merge keys must include date")
    spark = source.sparkSession
    ensure_table(spark, path, schema, "date")
    src = stage(read_columns(source, schema), "merge-source")
    days = [r["date"] for r in src.select("date").distinct().collect()]
    if not days:
        return
    target = read_table(spark, path, schema).where(in_days(days))
    src_keys = src.select([F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(src_keys[f"_k_{k}"])
        cond = c if cond is None else cond & c
    kept = target.join(src_keys, cond, "left_anti")
    replace_days(kept.unionByName(src), path, days, schema)


def expire_days(
    spark: SparkSession, path: str, schema: T.StructType, run_date: dt.date, keep_days: int = 30
) -> list[dt.date]:
    """Delete the stored days before run_date - keep_days; returns them."""
    cutoff = run_date - dt.timedelta(days=keep_days)
    old = [d for d in stored_days(spark, path) if d is not None and d < cutoff]
    for day in old:
        _clear_day(spark, path, schema, day)
    return old


def append_rows(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append rows to an audit table, creating it typed if missing."""
    spark = df.sparkSession
    ensure_table(spark, path, schema)
    sized(read_columns(df, schema), None).write.mode("append").parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a table to SQL users of the session without storing rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
