"""Named jobs over a folder of corpus tables.

Each takes a SparkSession and the folder with ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``conversations`` as Parquet tables, applies one
operator to a whole table and returns its result. Hashes of texts and spans
stand for the texts themselves, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sift.llm import (
    chats, contamination, language, manifest, nearest, packing, personal_data, repeated_text, shards, similar_sets, toxicity, whitening
)
from sift.llm import token_counts as token_counting
from sift.llm.texts import read_table
from sift.sinks.workspace import new_location


def held_out() -> Column:
    """A fifth of the documents that no classifier learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are nine tenths the same."""
    return similar_sets.near_duplicate_groups(read_table(spark, tables_dir, "documents"), percent=90, width=3)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training windows of 4,096 tokens, with related documents side by side."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth one."""
    vectors = nearest.quantised(read_table(spark, tables_dir, "embeddings"))
    return nearest.top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20)


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that recur."""
    cut = repeated_text.remove_repeated_text(read_table(spark, tables_dir, "documents"), length=400)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return cut.select(
        "doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards with equal numbers of rows and the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shards.stratified_shards(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train(documents.join(labels, "doc_id").where(~held_out()))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return contamination.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training text of every logged conversation that no longer one continues."""
    return chats.render(chats.maximal_conversations(read_table(spark, tables_dir, "conversations")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learnt from four fifths of the marked ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(documents.where(~held_out()))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def verified_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' manifest, checked after the letters of a third were changed."""
    documents = read_table(spark, tables_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    made = manifest.leaf([*values, F.col("text")])
    rows = documents.select("doc_id", "lang", made.alias("leaf"), F.when(changed, manifest.leaf([*values, lower])).otherwise(made).alias("now"))
    return manifest.verify(rows)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates along the 32 leading components."""
    vectors = whitening.quantised(read_table(spark, tables_dir, "embeddings"))
    return whitening.whiten(vectors, count=32).withColumn("deviation", F.col("deviation").cast("long"))


def token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, cache_path: str | None = None
) -> DataFrame:
    """Tokens of every document, and whether they exceed 2,048. Counts are kept at
    ``cache_path`` for the next run (in a new folder, if it is not given)."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    counts = token_counting.count_tokens(
        read_table(spark, tables_dir, "documents"), path, cache_path or new_location(spark, "token-counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
