"""Token ids of texts, looked up word by word.

Some tokenizers drop white space and never join two words in a token. A text's
ids are then those of its words one after another, so a word that occurs a
million times is encoded once. Words are split, numbered and looked up as Arrow
columns; only new ones go to the tokenizer.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

from sift.llm.texts import text_blocks

#: With so many words, the table is cut to those of the latest block of text.
TABLE_WORDS = 600_000
#: Text whose words are looked up at once.
LOOKUP_BYTES = 1 << 23
#: Words that the tokenizer gets in one text.
TOGETHER = 2_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_MARKS = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
#: Two-byte letters up to U+027F, by their bytes. Not U+0130: its lower case is a
#: letter and a combining mark.
_DOTTED_I = "\u0130"
_LETTERS = np.zeros(1 << 16, bool)
_LETTERS[[int.from_bytes(chr(c).encode()) for c in range(0xC0, 0x280) if chr(c).isalpha() and chr(c) != _DOTTED_I]] = True
#: First bytes of the combining marks that make one letter of an ASCII letter and
#: themselves, for some letters only in lower case.
_COMBINING = (0xCC, 0xCD)


def _before_marks(data: np.ndarray) -> np.ndarray:
    """Places of ASCII marks that follow a letter or digit, and so surely start a
    token of their own."""
    marks = np.flatnonzero(_MARKS[data[1:]]) + 1
    before = data[marks - 1]
    after = _ALNUM[before]
    wide = np.flatnonzero((before >= 128) & (marks > 1))
    after[wide] = _LETTERS[data[marks[wide] - 2].astype(int) << 8 | before[wide]]
    return marks[after]


class WordTokens:
    """Token ids of words, as bytes of little-endian 16-bit integers.

    ``encode`` gives exactly the tokenizer's own ids without added begin or end
    tokens. Special tokens spelt out in a text are read as the tokenizer does.
    """

    def __init__(self, path: str):
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        if max(vocabulary.values()) >= 1 << 16:
            raise ValueError("the vocabulary has more than 65,536 ids")
        for probe in ("One two,\n three.", "A  b\tc"):
            if self._ids(probe) != [i for w in probe.split() for i in self._ids(w.lower())]:
                raise ValueError("the tokenizer does not treat words on their own")
        # Lower-case letters are what normalising would make of them, and that is half the work.
        self.direct = Tokenizer.from_file(path)
        self.direct.normalizer = normalizers.Sequence([])
        probe = f"{ascii_lowercase} the end \u00e9\u00df\u00f1 \u0436\u03c9 \u6f22\u5b57"
        if self._ids(probe) != self.direct.encode(probe, add_special_tokens=False).ids:
            self.direct = self.tokenizer
        self.ends = np.zeros(1 << 16, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        added = json.loads(self.tokenizer.to_str())["added_tokens"]
        lower = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
        self.special = [t["content"].encode().translate(lower) for t in added if t["content"]]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
        """New words and their ids. Those of letters only are encoded together, which is faster."""
        simple = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        others = words.filter(pc.invert(simple)).to_pylist()
        lower, letters, rest = [], [], []
        for w in others:
            (rest if not w.isalpha() or _DOTTED_I in w else lower if w == w.lower() and is_normalized("NFC", w) else letters).append(w)
        groups = (self.direct, words.filter(simple)), (self.direct, pa.array(lower, pa.string())), (self.tokenizer, pa.array(letters, pa.string()))
        for tokenizer, group in groups:
            for k in range(0, len(group), TOGETHER):
                some = group[k : k + TOGETHER]
                text = pc.binary_join(pa.ListArray.from_arrays([0, len(some)], some), " ")[0].as_py()
                ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u2")
                stops = np.flatnonzero(self.ends[ids]) + 1
                # Every word has an end, so with as many ends as words each has one.
                if len(stops) == len(some):
                    yield some, _slices(ids.tobytes(), np.concatenate(([0], 2 * stops)))
                else:
                    rest += some.to_pylist()
        if rest:
            found = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
            yield pa.array(rest, pa.string()), pa.array([np.array(e.ids, "<u2").tobytes() for e in found], pa.binary())

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Each text's words, in lower case and apart from marks that follow them. Texts
        that hold combining marks or special tokens keep their words as written."""
        lower = _LOWER[data]
        cuts = _before_marks(data)
        odd = [np.flatnonzero((data == _COMBINING[0]) | (data == _COMBINING[1]))]
        text = lower.tobytes()
        for special in self.special:
            at = text.find(special)
            while at >= 0:
                odd.append([at])
                at = text.find(special, at + 1)
        if len(odd := np.concatenate(odd).astype(int)):
            written = np.zeros(len(offsets) - 1, bool)
            written[np.searchsorted(offsets, odd, "right") - 1] = True
            written = np.repeat(written, np.diff(offsets))
            lower[written] = data[written]
            cuts = cuts[~written[cuts]]
        spaced = np.insert(lower, cuts, ord(" "))
        ends = (offsets + np.searchsorted(cuts, offsets)).astype(np.int32)
        return pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(spaced)))

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """The ids of the UTF-8 texts that lie between the offsets."""
        split = self._split(data, offsets)
        numbered = split.values.dictionary_encode()
        words = numbered.dictionary
        places = pc.index_in(words, self.words)
        if places.null_count:
            new, ids = map(pa.concat_arrays, zip(*self._learn(words.filter(places.is_null()))))
            places = pc.coalesce(places, pc.add(pc.index_in(words, new), pa.scalar(len(self.words), pa.int32())))
            self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, ids])
        known = self.ids.take(places)
        if len(self.words) > TABLE_WORDS:
            self.words, self.ids = words, known
        ids = known.take(numbered.indices)
        _, ends, found = ids.buffers()
        return _slices(found, np.frombuffer(ends, np.int32)[split.offsets.to_numpy()])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of UTF-8 texts."""
        column = pa.array(texts, pa.binary()).cast(pa.string())
        return [ids for *_, data, offsets in text_blocks(column, LOOKUP_BYTES) for ids in self.encode_block(data, offsets).to_pylist()]


def _slices(data, offsets: np.ndarray) -> pa.BinaryArray:
    """The stretches of data between offsets."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are large enough to look words up."""
    some, size = [], 0
    for batch in batches:
        some.append(batch)
        size += batch.nbytes
        if size >= LOOKUP_BYTES:
            yield from pa.Table.from_batches(some).combine_chunks().to_batches()
            some, size = [], 0
    if some:
        yield from pa.Table.from_batches(some).combine_chunks().to_batches()


_loaded: dict[str, WordTokens] = {}


def word_tokens(path: str) -> WordTokens:
    """The tokenizer and its table of words, some 20 MB at most, which a worker's tasks share."""
    if path not in _loaded:
        _loaded[path] = WordTokens(path)
    return _loaded[path]
