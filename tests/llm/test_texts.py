import pyarrow.parquet as pq

from sift.llm.texts import stored, stored_meanwhile


def codecs(frame):
    files = [f.removeprefix("file://") for f in frame.inputFiles()]
    return {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files}


def test_stage_files_need_no_buffers_outside_the_heap(spark):
    rows = spark.range(100)
    assert codecs(stored(rows, "codec")) == {"ZSTD"}
    with stored_meanwhile(rows, "codec-meanwhile") as kept:
        assert codecs(kept) == {"ZSTD"}
