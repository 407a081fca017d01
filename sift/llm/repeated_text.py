"""Removing every passage that occurs more than once in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
else. A suffix array of the corpus would show these strings as neighbours; here
its construction is cut into pieces that each fit in a task:

- Only suffixes that start at a difference cover are compared at first: 17 of
  every 273 places, chosen so that any two places reach the cover together
  within 272 steps. Equal strings therefore agree in the text that follows a
  cover place in both, and text without such a partner is done with.
- Suffixes are dealt into buckets by a hash of their first bytes, and one bucket
  is sorted at a time to find its ties.
- A tie over ``length + 272`` bytes at a cover place settles the 273 starts that
  follow it. What is left, at the ends of repeated passages, is compared start
  by start, with those places in other passages where its partners may lie.

Each chunk of text names a suffix once however often it holds it, so a passage
that very many documents share does not fill its bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.llm.ties import BUCKET_BYTES, SENT, Hashes, batch_of, find_ties, with_ties
from sift.llm.texts import BLOCK_ROWS, prefix_hashes, span_hashes, stored, text_blocks, through_python

PERIOD = 273
#: A perfect difference set: every distance modulo 273 occurs once.
COVER = (1, 2, 4, 8, 16, 32, 64, 91, 117, 128, 137, 182, 195, 205, 234, 239, 256)
CHUNK_BYTES = 1 << 20

#: The comparisons. COVER_OPEN asks for ties with suffixes near open starts only.
COVER_START, COVER_RUN, COVER_OPEN, SINGLE = range(4)
_WIDTHS = {COVER_START: 4, COVER_RUN: 8, COVER_OPEN: 4, SINGLE: 8}
#: What the cover tells about a chunk, kept for the later comparisons: the edges of its
#: runs of settled starts and of open ones, and a bit for each cover place with a tie.
SETTLED, OPEN, TIED = range(4, 7)


def _chunks(batches):
    """Documents put together to chunks of text."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, stop, data, offsets in text_blocks(batch["text"], CHUNK_BYTES):
            ids = batch["doc_id"][start:stop].to_numpy()
            columns = [pa.array([number]), *(pa.array([x.tobytes()], pa.binary()) for x in (ids, offsets, data))]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "doc_ids", "offsets", "data"])
            number += 1


def _edges(mask: np.ndarray) -> np.ndarray:
    """Where each run of marked places starts and stops."""
    padded = np.concatenate(([False], mask, [False]))
    return np.flatnonzero(padded[1:] != padded[:-1])


class _Chunk:
    """One chunk's text and what is known about its suffixes."""

    def __init__(self, row: dict, length: int, buckets: int):
        self.chunk, self.length, self.buckets = row["chunk"], length, buckets
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.offsets = np.frombuffer(row["offsets"], np.int64)
        self.data = np.frombuffer(row["data"], np.uint8)
        self.sums = prefix_hashes(self.data)
        self.ties = row.get("ties")
        self.told = {tie["kind"]: tie["repeated"] for tie in self.ties or () if tie["kind"] in (SETTLED, OPEN, TIED)}

    def suffixes(self, places: np.ndarray, length: int, kind: int, marked=None) -> Hashes:
        hashes = span_hashes(self.sums, places, places + length)
        return Hashes(hashes, kind, _WIDTHS[kind], self.buckets, marked).note(self.ties)

    def _cover(self, length: int) -> np.ndarray:
        """The places of the cover from which ``length`` bytes follow in the same document."""
        sizes = np.diff(self.offsets)
        cover = (np.arange(sizes.max(initial=0) // PERIOD + 1)[:, None] * PERIOD + np.array(COVER)).ravel()
        counts = np.searchsorted(cover, sizes - length, "right")
        earlier = np.cumsum(counts) - counts
        return cover[np.arange(counts.sum()) - np.repeat(earlier, counts)] + np.repeat(self.offsets[:-1], counts)

    def at_cover(self) -> list[tuple[np.ndarray, Hashes]]:
        """Places of the cover and their suffixes, for both lengths compared."""
        lengths = {COVER_START: self.length - PERIOD + 1, COVER_RUN: self.length + PERIOD - 1}
        return [(p := self._cover(n), self.suffixes(p, n, kind)) for kind, n in lengths.items()]

    def _marked(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Whether each place lies in one of some spans, whose starts and stops are both
        in order. Costs little where spans are few, however long the text."""
        if not len(starts):
            return np.zeros(len(self.data), bool)
        apart = np.flatnonzero(starts[1:] > stops[:-1]) + 1  # spans that do not touch the one before
        edges = np.column_stack((starts[np.append(0, apart)], stops[np.append(apart - 1, -1)])).ravel()
        lengths = np.diff(edges, prepend=0, append=len(self.data))
        return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)

    def _before(self, places: np.ndarray) -> np.ndarray:
        """The first start whose string reaches the cover at each place."""
        return np.maximum(places - PERIOD + 1, self.offsets[np.searchsorted(self.offsets, places, "right") - 1])

    def look_at_cover(self) -> None:
        """From the cover's ties, tell starts of repeated strings that are settled from
        those that are open."""
        (cover, found), (places, long) = self.at_cover()
        tied, runs = found.tied(), places[long.tied()]
        ties = cover[tied]
        settled = self._marked(runs, runs + PERIOD)
        too_late = self._marked(np.maximum(self.offsets[1:] - self.length + 1, self.offsets[:-1]), self.offsets[1:])
        open_ = self._marked(self._before(ties), ties + 1) & ~settled & ~too_late
        told = {SETTLED: _edges(settled), OPEN: _edges(open_), TIED: np.packbits(tied)}
        self.told = {kind: values.tobytes() for kind, values in told.items()}

    def at_ties(self) -> tuple[np.ndarray, Hashes]:
        """The cover places with a tie and their suffixes, marked if near an open start."""
        cover = self._cover(self.length - PERIOD + 1)
        ties = cover[np.unpackbits(np.frombuffer(self.told[TIED], np.uint8), count=len(cover)) > 0]
        open_ = np.frombuffer(self.told[OPEN], np.int64)
        next_run = np.searchsorted(open_[1::2], self._before(ties), "right")
        near = np.append(open_[::2], len(self.data))[next_run] <= ties
        return ties, self.suffixes(ties, self.length - PERIOD + 1, COVER_OPEN, near)

    def singles(self) -> tuple[np.ndarray, np.ndarray, Hashes]:
        """The settled starts; and all starts that are open or that an open
        start, here or in another chunk, may be equal to."""
        ties, near = self.at_ties()
        asked = ties[near.tied()]
        edges = (np.frombuffer(self.told[kind], np.int64) for kind in (SETTLED, OPEN))
        settled, open_ = (self._marked(e[::2], e[1::2]) for e in edges)
        places = np.flatnonzero(open_ | settled & self._marked(self._before(asked), asked + 1))
        return settled, places, self.suffixes(places, self.length, SINGLE)

    def removed(self) -> np.ndarray:
        settled, places, singles = self.singles()
        settled[places[singles.tied()]] = True
        starts = np.flatnonzero(settled)
        return self._marked(starts, starts + self.length)


def _each_chunk(batches, length: int, buckets: int):
    for batch in batches:
        for k in range(len(batch)):
            yield _Chunk(batch.slice(k, 1).to_pylist()[0], length, buckets)


def _send(length: int, buckets: int, step: int):
    """The suffixes to compare next: all of the cover, its open ones, the rest. With the
    open ones go rows of what the cover told."""

    def run(batches):
        for chunk in _each_chunk(batches, length, buckets):
            rows = []
            if step == 0:
                found = [hashes for _, hashes in chunk.at_cover()]
            elif step == 1:
                chunk.look_at_cover()
                rows = [(kind, 0, chunk.chunk, None, told, None) for kind, told in chunk.told.items()]
                found = [chunk.at_ties()[1]]
            else:
                found = [chunk.singles()[-1]]
            if rows := rows + [r for hashes in found for r in hashes.rows(chunk.chunk)]:
                yield batch_of(rows)

    return run


def _cut(length: int, buckets: int):
    def run(batches):
        for chunk in _each_chunk(batches, length, buckets):
            gone = chunk.removed()
            rows = []
            for doc_id, a, b in zip(chunk.doc_ids.tolist(), chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist()):
                out = gone[a:b]
                if not out.any():
                    rows.append((doc_id, b - a, [], chunk.data[a:b].tobytes()))
                    continue
                rows.append((doc_id, b - a, _edges(out).reshape(-1, 2).tolist(), chunk.data[a:b][~out].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "n_bytes", "removed", "kept"])

    return run


def remove_repeated_text(documents: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: doc_id, n_bytes, removed (the [start, stop) runs of
    bytes that went) and kept, the remaining bytes of the UTF-8 text.

    Strings are judged on the input and never cross documents; two of them may
    overlap in one document. ``documents`` has doc_id and text (null: empty);
    other columns are ignored. What is kept may cut a character in two.
    """
    if length < PERIOD + 64:
        raise ValueError(f"length must be at least {PERIOD + 64}")
    chunks = stored(
        through_python(documents.select("doc_id", "text"), _chunks, "chunk long, doc_ids binary, offsets binary, data binary"), "text-chunks"
    )
    size = chunks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    buckets = size * len(COVER) // PERIOD * 12 // BUCKET_BYTES + 1

    def sent(ties: DataFrame | None, step: int) -> DataFrame:
        known = chunks if ties is None else with_ties(chunks, ties)
        return through_python(known, _send(length, buckets, step), SENT, BLOCK_ROWS)

    # The cover's ties are looked at once: what they tell is kept, and takes less space.
    near = stored(sent(find_ties(sent(None, 0)), 1), "open-starts")
    told = near.where(F.col("kind") >= SETTLED).select("chunk", "kind", "bucket", F.col("hashes").alias("repeated"))
    ties = told.union(find_ties(near.where(F.col("kind") == COVER_OPEN)))
    ties = ties.union(find_ties(sent(ties, 2)))
    return through_python(
        with_ties(chunks, ties), _cut(length, buckets), "doc_id long, n_bytes long, removed array<array<long>>, kept binary", BLOCK_ROWS
    )
