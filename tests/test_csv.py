"""CSV exports: multi-line JSON, doubled quotes, commas, non-ASCII text,
several fraction-digit widths, empty cells. All rows are made up for the
test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from sift.schemas import SEARCH_KEYWORDS, SEARCH_EVENTS
from sift.sinks import publish_view
from sift.sources import SchemaMismatch, read_export, read_export_csv


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="sift-csv-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def _search_row(values: dict[str, str]) -> str:
    return ",".join(values.get(f.name, "") for f in SEARCH_EVENTS.fields)


def test_search_export_csv(spark):
    header = ",".join(f.name.upper() for f in SEARCH_EVENTS.fields)
    custom = '"{\n  ""c_key"": ""va,lue"",\n  ""empty"": """"\n}"'
    rows = [
        _search_row({"id": "a1", "datetime": "2024-01-01T10:00:00.123Z", "searchcustomdata": custom,
                     "numberofresults": "12", "mobile": "TRUE", "queryexpression": '"say ""hi"", ok"'}),
        _search_row({"id": "a2", "datetime": "2024-01-01T10:00:01.12Z", "city": "Zürich"}),
        _search_row({"id": "a3", "datetime": "2024-01-01T10:00:02Z"}),
    ]
    df = read_export_csv(spark, _write("\n".join([header] + rows) + "\n"), "search_events")
    got = {r["id"]: r for r in df.collect()}
    assert got["a1"]["searchcustomdata"] == '{\n  "c_key": "va,lue",\n  "empty": ""\n}'
    assert got["a1"]["queryexpression"] == 'say "hi", ok'
    assert got["a1"]["numberofresults"] == 12 and got["a1"]["mobile"] is True
    assert got["a2"]["city"] == "Zürich" and got["a2"]["numberofresults"] is None
    utc = dt.timezone.utc
    assert got["a1"]["datetime"].replace(tzinfo=utc) == dt.datetime(2024, 1, 1, 10, 0, 0, 123000, tzinfo=utc)
    assert got["a2"]["datetime"].replace(tzinfo=utc) == dt.datetime(2024, 1, 1, 10, 0, 1, 120000, tzinfo=utc)
    assert got["a3"]["datetime"].replace(tzinfo=utc) == dt.datetime(2024, 1, 1, 10, 0, 2, tzinfo=utc)


def test_wrong_header_fails(spark):
    with pytest.raises(SchemaMismatch):
        read_export_csv(spark, _write("SEARCHID,WORD\ns1,x\n"), "search_keywords")


def test_override_and_view(spark, tables_small):
    sample = spark.createDataFrame([("s1", "red")], SEARCH_KEYWORDS)
    df = read_export(spark, tables_small, "search_keywords", overrides={"search_keywords": sample})
    view = publish_view(df, "sample_keywords")
    assert view.collect() == [("s1", "red")]
    assert spark.sql("SELECT count(*) AS n FROM sample_keywords").first()["n"] == 1
