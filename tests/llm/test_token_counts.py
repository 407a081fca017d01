import os

from tokenizers import Tokenizer

from sift.llm import token_counts
from sift.sinks.workspace import new_location

PATH = f"{os.environ.get('TOKENIZER_DIR')}/word_bpe_49k.json"


def counts(spark, rows, cache):
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, digest int")
    return sorted((tuple(r) for r in token_counts.count_tokens(documents, PATH, cache).collect()), key=str)


def test_counts_are_the_tokenizers_own(spark):
    texts = ["Some words,  here.", "some\nwords", "", None, "Some words,\there. ", "x " * 70_000, "é<|endoftext|>!", "Some words,  here."]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    tokenizer = Tokenizer.from_file(PATH)
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    assert counts(spark, rows, new_location(spark, "counts")) == sorted(expected, key=str)


def test_only_new_texts_are_encoded_and_appended(spark):
    cache = new_location(spark, "counts")
    first = counts(spark, [(1, "a b", "", 0), (2, "a  b", "", 0), (None, "c", "", 0), (None, "c", "", 0)], cache)
    assert [r[2] for r in first] == [2, 2, 1, 1]
    stored = lambda: spark.read.parquet(cache).select("digest").distinct().count()
    assert stored() == 2
    before = spark.read.parquet(cache).count()
    assert counts(spark, [(5, "a b", "", 0)], cache) == [(5, 3, 2)]
    assert spark.read.parquet(cache).count() == before
    assert [r[2] for r in counts(spark, [(5, "a b", "", 0), (6, "d e f", "", 0)], cache)] == [2, 3]
    assert stored() == 3


def test_no_documents_have_no_counts(spark):
    assert counts(spark, [], new_location(spark, "counts")) == []
