"""Counting the tokens of texts, with counts kept between runs.

A text's digest and that of the tokenizer name a stored count. Only the digests
that no earlier run has counted have their text encoded, once each however many
documents share it, and their counts are appended to the store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sift.llm.texts import stored, text_blocks, through_python
from sift.llm.words import LOOKUP_BYTES, gathered, word_tokens
from sift.sinks.tables import append_rows, ensure_table, read_table

CACHE = T.StructType(
    [T.StructField("tokenizer", T.StringType()), T.StructField("digest", T.BinaryType()), T.StructField("n_tokens", T.LongType())]
)


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer file and of the library that reads it."""
    with open(path, "rb") as file:
        return hashlib.sha256(f"{tokenizers.__version__}\n".encode() + file.read()).hexdigest()


def content_digest() -> Column:
    """Digest of a text up to its white space, which these tokenizers drop: runs
    of ASCII white space count as one blank, and none counts at either end."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.unhex(F.sha2(F.trim(F.regexp_replace(text, "[\\t-\\r ]+", " ")), 256))


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]):
        words = word_tokens(path)
        for batch in gathered(batches):
            for start, stop, data, offsets in text_blocks(batch["text"], LOOKUP_BYTES):
                counts = pc.divide(pc.binary_length(words.encode_block(data, offsets)), 2).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([batch["digest"][start:stop], counts], ["digest", "n_tokens"])

    return run


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8 length of the text) and n_tokens of every document.

    ``documents`` has doc_id and text; other columns are ignored. A null text
    counts as an empty one and has no tokens. Every row has a result, also where
    a doc_id is null or repeated. ``cache_path`` is a Parquet table of counts
    that this function creates if it is missing and appends to; counts by other
    tokenizers may lie in it too. Two runs at once may both append a count, which
    changes no result. The tokenizer file must be readable on every executor.
    """
    spark = documents.sparkSession
    version = tokenizer_version(tokenizer_path)
    ensure_table(spark, cache_path, CACHE)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"), content_digest().alias("digest"))
    keys = stored(
        texts.select("doc_id", "digest", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")), "text-digests"
    )

    def counted() -> DataFrame:
        rows = read_table(spark, cache_path, CACHE).where(F.col("tokenizer") == version)
        return rows.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    # One document stands for all with its text. Naming it by its id as well keeps
    # a text that very many documents share from meeting them all in one task.
    missing = stored(
        keys.groupBy("digest").agg(F.min(F.struct("doc_id")).alias("first")).join(counted(), "digest", "left_anti")
        .select(F.col("digest").alias("_digest"), F.col("first.doc_id").alias("_doc_id")),
        "texts-to-count",
    )
    wanted = texts.join(
        missing, (texts["digest"] == missing["_digest"]) & texts["doc_id"].eqNullSafe(missing["_doc_id"]), "left_semi"
    )
    new = through_python(wanted.select("digest", "text"), _count(tokenizer_path), "digest binary, n_tokens long")
    append_rows(new.withColumn("tokenizer", F.lit(version)), cache_path, CACHE)
    return keys.join(counted(), "digest").select("doc_id", "n_bytes", "n_tokens")
