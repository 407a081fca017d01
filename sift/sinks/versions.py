"""Tables that change by one switch.

A folder holds one or more tables partitioned by date. Each change writes the new
content of some days to folders of its own, then a version file that names all
folders of all tables. Readers follow the newest version file, so they see either
all of a change or nothing of it, and a writer that is stopped at any step leaves
the last version whole. Days that a change does not touch keep their files.

A version can carry notes, for example up to when data has been loaded, which
change in the same step as the tables.

    <root>/<table>/change=<id>/date=2025-03-01/part-*.parquet
    <root>/_versions/000000000001

One writer at a time; any number of readers. Old versions and their files stay
until the folder's owner removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sift.sinks.tables import file_system, in_days, new_rows, read_columns, sized

_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _day_name(day: dt.date | None) -> str:
    return _NO_DATE if day is None else day.isoformat()


class VersionedTables:
    """Tables under one root; ``schemas`` gives each table's columns, ``date`` among them."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def _newest(self) -> int:
        fs, folder = file_system(self.spark, f"{self.root}/_versions")
        if not fs.exists(folder):
            return 0
        names = (status.getPath().getName() for status in fs.listStatus(folder))
        return max((int(name) for name in names if name.isdigit()), default=0)

    def _version(self, number: int) -> dict:
        if not number:
            return {"tables": {}, "notes": {}}
        fs, path = file_system(self.spark, f"{self.root}/_versions/{number:012d}")
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def exists(self) -> bool:
        """Whether any change was ever published."""
        return self._newest() > 0

    def notes(self) -> dict:
        return self._version(self._newest())["notes"]

    def folders(self, name: str) -> dict[str, str]:
        """The folder of each day that a table holds, by the day's name."""
        return self._version(self._newest())["tables"].get(name, {})

    def holds(self, name: str, days: Iterable[dt.date | None]) -> bool:
        """Whether a table has rows of any of some days."""
        return not self.folders(name).keys().isdisjoint(map(_day_name, days))

    def read(self, name: str) -> DataFrame:
        """The table as of the newest version. Later changes do not affect the result."""
        schema, folders = self.schemas[name], self.folders(name)
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{name}"
        typed = T.StructType([*schema.fields, T.StructField("change", T.StringType())])
        rows = self.spark.read.schema(typed).option("basePath", base).parquet(*(f"{base}/{f}" for f in folders.values()))
        return read_columns(rows, schema)

    def publish(
        self, changes: dict[str, tuple[DataFrame, Iterable[dt.date | None]]], notes: dict | None = None
    ) -> None:
        """Replace days of some tables, all at once. ``changes`` gives for each table its
        new rows and the days they make up; a day without rows is empty afterwards.
        ``notes`` are merged into those of the version before."""
        number = self._newest()
        version = self._version(number)
        for name, (rows, days) in changes.items():
            change = f"change={uuid.uuid4().hex[:12]}"
            path = f"{self.root}/{name}/{change}"
            days = list(days)
            sized(new_rows(rows, self.schemas[name], days), "date").write.partitionBy("date").parquet(path)
            folders = version["tables"].setdefault(name, {})
            for day in days:
                folders.pop(_day_name(day), None)
            fs, folder = file_system(self.spark, path)
            for status in fs.listStatus(folder):
                kind, _, day = status.getPath().getName().partition("=")
                if kind == "date":
                    folders[day] = f"{change}/date={day}"
        version["notes"] |= notes or {}
        self._switch(number + 1, version)

    def _switch(self, number: int, version: dict) -> None:
        """Make a version the newest. The file appears under its name only when complete."""
        fs, draft = file_system(self.spark, f"{self.root}/_versions/.draft-{uuid.uuid4().hex[:12]}")
        _, final = file_system(self.spark, f"{self.root}/_versions/{number:012d}")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(version, sort_keys=True).encode()))
        stream.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another writer has changed {self.root} meanwhile")

    def merge(self, name: str, source: DataFrame, keys: list[str], open_from: dt.date | None = None) -> None:
        """Upsert ``source`` by ``keys``: stored rows whose key a source row has give way
        to the source's rows, all others stay. NULLs match NULLs.

        With ``open_from`` only days from then on may change: source rows of earlier
        days, or without a date, are left out, and stored rows of such days stay even
        where a key matches. Days without a matching key keep their files.
        """
        is_open = F.lit(True) if open_from is None else F.coalesce(F.col("date") >= F.lit(open_from), F.lit(False))
        source = read_columns(source, self.schemas[name]).where(is_open)
        wanted = source.select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct()
        stored = self.read(name).where(is_open)
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        matched = stored.join(wanted, same, "left_semi").select("date")
        days = [r["date"] for r in source.select("date").union(matched).distinct().collect()]
        if days:
            kept = stored.where(in_days(days)).join(wanted, same, "left_anti")
            self.publish({name: (kept.unionByName(source), days)})
