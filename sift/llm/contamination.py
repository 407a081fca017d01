"""Finding benchmark passages in documents, small edits included.

Texts are compared in lower case with every run of other characters than
letters and digits read as one blank. A passage is a stretch of an item of a given
length, wherever in the item it starts. By the q-gram lemma, a passage of w bytes
and a stretch of text within e edits share at least w + 1 - q - q * e q-grams, and
these lie on neighbouring diagonals. Shared q-grams are therefore counted in
overlapping bands of diagonals, along each item; only where w bytes of an item
reach the bound are they compared by an alignment that stays inside the band.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.llm.texts import BASE, PUNCTUATION, text_blocks, through_python

Q = 10
FILTER_BITS = 20
#: Benchmark text held by a task at once; a larger benchmark takes several passes.
INDEX_BYTES = 8_000_000
#: Starts in an item that are aligned at once.
STARTS = 4096
#: Pairs of equal q-grams that are looked at together, as far as passages allow.
PAIRS = 2_000_000
#: Repetitions of so many bytes at most are shortened, in texts that are full of them.
PERIOD = 8

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[PUNCTUATION] = 32
_FOLD[ord("A") : ord("Z") + 1] += 32


def normalise(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(compared bytes, offsets of the rows in them, their places in ``data``)."""
    folded = _FOLD[data]
    blank = folded == 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    places = np.flatnonzero(keep)
    return folded[places], np.searchsorted(places, offsets), places


def _shortened(text: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Places that are left when long repetitions of a few bytes, such as rows of
    zeros, are cut to about twice ``length``. Any stretch of up to ``length`` bytes is
    still found where it first occurs: before the cut, or after it with what follows."""
    left = np.arange(len(text))
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for period in range(1, PERIOD + 1):
        bytes_, rows = text[left], row[left]
        again = np.zeros(len(left) + 1, np.int8)
        again[period:-1] = (bytes_[period:] == bytes_[:-period]) & (rows[period:] == rows[:-period])
        edges = np.diff(again, prepend=np.int8(0))
        starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        gone = (stops - starts - 2 * length) // period * period
        keep = np.ones(len(left), bool)
        for a, n in zip(starts[gone > 0].tolist(), gone[gone > 0].tolist()):
            keep[a + length : a + length + n] = False
        left = left[keep]
    return left


def _grams(text: np.ndarray) -> np.ndarray:
    """The q bytes from each position on as one integer."""
    n = max(0, len(text) - Q + 1)
    eight = np.zeros(n + Q - 8 if n else 0, np.uint64)
    for k in range(8):
        eight |= text[k : k + len(eight)].astype(np.uint64) << np.uint64(8 * k)
    return eight[:n] * np.uint64(BASE) ^ eight[Q - 8 :]


def _slots(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


@dataclasses.dataclass(frozen=True)
class Items:
    """Benchmark items and an index of all their q-grams."""

    ids: list[int]
    texts: list[np.ndarray]
    sizes: np.ndarray  # bytes of a passage
    edits: np.ndarray
    least: np.ndarray  # q-grams that a match shares with the passage
    grams: np.ndarray  # sorted
    owners: np.ndarray
    places: np.ndarray
    known: np.ndarray

    @staticmethod
    def of(items: list[tuple[int, str]], window: int, edit_percent: int) -> "Items":
        ids, texts = [], []
        for item, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            plain = normalise(data, np.array([0, len(data)]))[0].tobytes().strip()
            if len(plain) >= Q:
                whole = np.frombuffer(plain, np.uint8)
                ids.append(item)
                texts.append(whole[_shortened(whole, np.array([0, len(whole)]), 2 * window)])
        sizes = np.minimum(np.array([len(t) for t in texts], np.int64), window)
        edits = np.maximum(np.minimum(sizes * edit_percent // 100, (sizes - 2 * Q) // Q), 0)
        grams = [_grams(t) for t in texts] or [np.zeros(0, np.uint64)]
        owners = np.repeat(np.arange(len(texts)), [len(g) for g in grams][: len(texts)])
        places = np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        known = np.zeros(1 << FILTER_BITS, bool)
        known[_slots(grams)] = True
        least = sizes + 1 - Q - Q * edits
        return Items(ids, texts, sizes, edits, least, grams[order], owners[order], places[order], known)

    def longest(self) -> int:
        """Bytes of the longest stretch of text that a passage can match."""
        return int((self.sizes + self.edits).max(initial=Q))

    def occurrences(self, grams: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.grams, grams, "right") - np.searchsorted(self.grams, grams, "left")

    def chunks(self, at: np.ndarray, grams: np.ndarray) -> Iterator[slice]:
        """Runs of q-grams with a bounded number of equal ones in the items. ``at`` are
        their places in the texts. Each matching stretch lies within one of the runs."""
        total = np.cumsum(self.occurrences(grams))
        first, span = 0, self.longest()
        while first < len(at):
            full = np.searchsorted(total, (total[first - 1] if first else 0) + PAIRS, "right")
            stop = max(int(full), int(np.searchsorted(at, at[first] + 2 * span, "right")))
            yield slice(first, stop)
            if stop >= len(at):
                return
            first = int(np.searchsorted(at, at[stop] - span, "left"))

    def candidates(self, rows: np.ndarray, places: np.ndarray, grams: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item, first diagonal of a band, first and last start in the item)
        of passages that share enough q-grams, given the rows and places in them
        of q-grams that may occur in an item."""
        low = np.searchsorted(self.grams, grams, "left")
        counts = np.searchsorted(self.grams, grams, "right") - low
        total = int(counts.sum())
        if not total:
            return
        entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(total)
        pair = np.repeat(rows, counts) * len(self.texts) + self.owners[entry]
        found, shared = np.unique(pair, return_counts=True)
        found = found[shared >= self.least[found % len(self.texts)]]
        if not len(found):
            return
        many = np.flatnonzero(found[np.minimum(np.searchsorted(found, pair), len(found) - 1)] == pair)
        pair, at = pair[many], self.places[entry[many]]
        band = (np.repeat(places, counts)[many] - at) // (self.edits[pair % len(self.texts)] + 1)
        # Each band is counted together with the next one.
        pair, at, band = np.tile(pair, 2), np.tile(at, 2), np.concatenate([band, band - 1])
        order = np.lexsort((at, band, pair))
        pair, at, band = pair[order], at[order], band[order]
        new = np.ones(len(pair), bool)
        new[1:] = (np.diff(pair) != 0) | (np.diff(band) != 0) | (np.diff(at) != 0)
        pair, at, band = pair[new], at[new], band[new]
        item = pair % len(self.texts)
        size = self.sizes[item]
        last = np.arange(len(pair)) + self.least[item] - 1
        first = np.flatnonzero(last < len(pair))
        last = last[first]
        near = (pair[first] == pair[last]) & (band[first] == band[last]) & (at[last] - at[first] <= size[first] - Q)
        first, last = first[near], last[near]
        pair, band, item, size = pair[first], band[first], item[first], size[first]
        lengths = np.array([len(t) for t in self.texts])[item]
        begin, end = np.maximum(at[last] + Q - size, 0), np.minimum(at[first], lengths - size)
        # Starts that overlap or touch are compared at once.
        cut = np.ones(len(pair) + 1, bool)
        cut[1:-1] = (np.diff(pair) != 0) | (np.diff(band) != 0) | (begin[1:] > end[:-1] + 1)
        heads, tails = np.flatnonzero(cut[:-1]), np.flatnonzero(cut[1:])
        diagonal = band * (self.edits[item] + 1)
        columns = (pair // len(self.texts))[heads], item[heads], diagonal[heads], begin[heads], end[tails]
        yield from zip(*(c.tolist() for c in columns))


def _nearest(item: np.ndarray, text: np.ndarray, size: int, edits: int) -> tuple[int, int, int] | None:
    """(edits, start, stop) of the stretch of ``text`` nearest to any ``size`` bytes
    of ``item``, if that near; the first such stretch.

    ``text`` begins at the band's first diagonal and is longer than the item by the
    band's other diagonals. All starts in the item are aligned at once. A cost holds
    the edits and, in its lower part, the place where the stretch began.
    """
    differs = np.lib.stride_tricks.sliding_window_view(text, len(item)) != item
    diagonals, starts = len(differs), len(item) - size + 1
    sums = np.zeros((diagonals, len(item) + 1), np.int64)
    np.cumsum(differs, axis=1, out=sums[:, 1:])
    diagonal, start = np.nonzero(sums[:, size:] == sums[:, :starts])
    if len(start):
        first = int((diagonal + start).min())
        return 0, first, first + size
    edit = 1 << len(text).bit_length()
    steps = np.arange(diagonals)[:, None]
    cost = steps + np.arange(starts)
    for k in range(size):
        below = cost + differs[:, k : k + starts] * edit
        below[:-1] = np.minimum(below[:-1], cost[1:] + edit)
        # The running minimum carries bytes that only the text has.
        cost = np.minimum.accumulate(below - steps * edit) + steps * edit
        if k % 16 == 0 and cost.min() >= (edits + 1) * edit:
            return None
    best = int(cost.min())
    if best >= (edits + 1) * edit:
        return None
    diagonal, start = np.nonzero(cost == best)
    return best // edit, best % edit, int((diagonal + start).min()) + size


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 200, edit_percent: int = 7) -> DataFrame:
    """One row for each document and benchmark item that share a passage:
    doc_id, item_id, edits, and start and stop, the bytes of the passage in the
    UTF-8 text (the first with the fewest edits).

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. A passage is any ``window`` compared bytes of an item, or
    the whole item if it is shorter, within ``edit_percent`` edits (somewhat
    fewer for items so short that the lemma's bound would vanish). Items of less
    than 30 compared bytes must occur unchanged, and not inside longer words; those of
    less than 10 are too common to count. Null texts hold nothing.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // INDEX_BYTES + 1
    documents = documents.select("doc_id", "text")
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        index = Items.of(sorted((r["item_id"], r["text"]) for r in part), window, edit_percent)
        hits = through_python(documents, _search(index), "doc_id long, item_id long, edits int, start long, stop long")
        found = hits if found is None else found.union(hits)
    best = F.min(F.struct("edits", "start", "stop"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def _likely(index: Items, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, places in the block, values) of the q-grams that may occur in an item."""
    grams = _grams(text)
    likely = np.flatnonzero(index.known[_slots(grams)])
    rows = np.searchsorted(bounds, likely, "right") - 1
    inside = likely + Q <= bounds[rows + 1]
    return rows[inside], likely[inside], grams[likely[inside]]


def _inside_word(text: np.ndarray, start: int, stop: int) -> bool:
    """Whether ASCII letters or digits go on beyond either end of a stretch."""
    plain = lambda k: 0 <= k < len(text) and text[k] < 128 and text[k] != 32
    return (plain(start - 1) and plain(start)) or (plain(stop - 1) and plain(stop))


def _search(index: Items):
    def run(batches):
        for batch in batches:
            for start, _, data, offsets in text_blocks(batch["text"]):
                text, bounds, places = normalise(data, offsets)
                rows, likely, grams = _likely(index, text, bounds)
                if index.occurrences(grams).sum() > PAIRS:
                    left = _shortened(text, bounds, index.longest())
                    text, bounds, places = text[left], np.searchsorted(left, bounds), places[left]
                    rows, likely, grams = _likely(index, text, bounds)
                found, exact = [], {}
                near = (c for part in index.chunks(likely, grams) for c in index.candidates(rows[part], (likely - bounds[rows])[part], grams[part]))
                for row, item, diagonal, first, last in near:
                    edits, size = int(index.edits[item]), int(index.sizes[item])
                    begin, end = int(bounds[row]), int(bounds[row + 1])
                    for head in range(first, last + 1, STARTS):
                        part = index.texts[item][head : min(last + 1, head + STARTS) + size - 1]
                        low = begin + head + diagonal
                        # An unchanged passage was found, and none of these begins before it.
                        if exact.get((row, item), low) < low:
                            continue
                        high = low + len(part) + 2 * edits + 1
                        # Zeros, which no compared text holds, stand for what lies outside the row.
                        around = np.zeros(high - low, np.uint8)
                        inner = slice(max(low, begin), min(high, end))
                        around[inner.start - low : inner.stop - low] = text[inner]
                        if match := _nearest(part, around, size, edits):
                            start_at, stop_at = max(low + match[1], begin), min(low + match[2], end)
                            if size < 3 * Q and _inside_word(text[begin:end], start_at - begin, stop_at - begin):
                                continue
                            if match[0] == 0:
                                exact[row, item] = min(start_at, exact.get((row, item), start_at))
                            found.append((start + row, index.ids[item], match[0], places[start_at] - offsets[row], places[stop_at - 1] + 1 - offsets[row]))
                if found:
                    which, *rest = zip(*found)
                    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(which)), *(pa.array(c, k) for c, k in zip(rest, kinds))],
                        ["doc_id", "item_id", "edits", "start", "stop"],
                    )

    return run
