import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sift.llm.words import WordTokens, word_tokens


@pytest.fixture(scope="module")
def words():
    return WordTokens(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def same(words, texts):
    expected = words.tokenizer.encode_batch(texts, add_special_tokens=False)
    found = words.encode([t.encode() for t in texts])
    assert [np.frombuffer(f, "<u2").tolist() for f in found] == [e.ids for e in expected]


def test_marks_and_marker_tokens_keep_their_ids(words):
    same(words, ["DERGİSİ. DERGİSİ, x", "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>.", "J̌H̱ ǰ", "it's, IT'S. 'LL", "", " \n"])


PIECES = st.sampled_from(["A", "b", "İ", "ß", "́", "̱", "H", ".", "!?", "'s", " ", "\n", " ", "7", "½", "<|endoftext|>", "漢"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.lists(PIECES, max_size=12).map("".join), st.text(max_size=12)), max_size=5))
def test_any_text_has_the_tokenizers_ids(words, texts):
    same(words, [t.encode("utf-8", "ignore").decode() for t in texts])


def test_words_return_after_the_table_is_set_aside(words, monkeypatch):
    monkeypatch.setattr("sift.llm.words.TABLE_WORDS", 3)
    for text in ["one two three four", "two five.", "one five. six", "one two"]:
        same(words, [text])


def test_a_workers_next_task_knows_the_words():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    word_tokens(path).encode([b"one two, three"])
    assert {"one", "two", "three", ","} <= set(word_tokens(path).words.to_pylist())


def test_texts_of_a_block_are_told_apart(words):
    same(words, ["one", ".two", "", "J\u030c. Three", "\u00e9.", "!", "four<|endoftext|>", ", five"] * 3)
