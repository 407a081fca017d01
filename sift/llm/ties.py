"""Finding hashes that occur more than once across chunks of a corpus.

Every chunk names each of its distinct hashes once. The hashes are dealt into
buckets by their value, a chunk sending one array to each bucket; a bucket is
sorted as a whole, and each chunk gets back a bit for every hash it sent. A hash
costs a few bytes that way rather than a row, and one that very many rows share
counts once per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sift.llm.texts import stored

BUCKET_BYTES = 8 << 20
#: Up to this size, what is known about hashes goes to every task; beyond it, it
#: is joined to the chunks by a shuffle of both.
BROADCAST_BYTES = 48 << 20

SENT = "kind int, bucket int, chunk long, width int, hashes binary, marked binary"
_TIES = "chunk long, kind int, bucket int, repeated binary"


class Hashes:
    """The hashes at some places of a chunk, and which of them have a tie.

    ``kind`` tells comparisons apart. ``width`` is how many bytes of a hash are
    sent: 4 where a rare false tie only costs time, else 8. With ``marked`` (a
    flag for each place) only ties with marked hashes count.
    """

    def __init__(self, hashes: np.ndarray, kind: int, width: int, buckets: int, marked: np.ndarray | None = None):
        self.kind, self.width, self.marks = kind, width, marked is not None
        self.order = np.argsort(hashes)
        ordered = hashes[self.order]
        first = np.flatnonzero(np.append(np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1]))
        self.hashes, self.counts = ordered[first], np.diff(first, append=len(ordered))
        self.found = np.logical_or.reduceat(marked[self.order], first) if self.marks else self.counts > 1
        edges = [((b << 64) + buckets - 1) // buckets for b in range(1, buckets)]
        self.cuts = [0, *np.searchsorted(self.hashes, np.array(edges, np.uint64)).tolist(), len(self.hashes)]

    def rows(self, chunk: int):
        """What each bucket gets from this chunk."""
        for bucket, (a, b) in enumerate(zip(self.cuts[:-1], self.cuts[1:])):
            if a < b:
                marked = np.packbits(self.found[a:b]).tobytes() if self.marks else None
                yield self.kind, bucket, chunk, self.width, self.hashes[a:b].astype(f"<u{self.width}").tobytes(), marked

    def note(self, ties: list[dict] | None) -> Hashes:
        """Take in what the buckets found."""
        for tie in ties or ():
            if tie["kind"] == self.kind:
                a, b = self.cuts[tie["bucket"]], self.cuts[tie["bucket"] + 1]
                self.found[a:b] |= np.unpackbits(np.frombuffer(tie["repeated"], np.uint8), count=b - a).astype(bool)
        return self

    def tied(self) -> np.ndarray:
        """Whether each place's hash has a tie."""
        tied = np.empty(len(self.order), bool)
        tied[self.order] = np.repeat(self.found, self.counts)
        return tied


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
    names = ["kind", "bucket", "chunk", "width", "hashes", "marked"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _in_bucket(key: tuple, sent: pa.Table) -> pa.Table:
    kind, bucket = (k.as_py() for k in key)
    arrays = [np.frombuffer(h.as_buffer(), f"<u{w}") for h, w in zip(sent["hashes"], sent["width"].to_pylist())]
    if sent["marked"].null_count:
        together = np.sort(np.concatenate(arrays))
        shared = together[1:][together[1:] == together[:-1]]
    else:
        marks = [np.unpackbits(np.frombuffer(m, np.uint8), count=len(h)) for m, h in zip(sent["marked"].to_pylist(), arrays)]
        shared = np.sort(np.concatenate([h[m > 0] for h, m in zip(arrays, marks)]))
    found = []
    for chunk, hashes in zip(sent["chunk"].to_pylist(), arrays) if len(shared) else ():
        repeated = shared[np.searchsorted(shared, hashes).clip(max=len(shared) - 1)] == hashes
        if repeated.any():
            found.append((chunk, kind, bucket, np.packbits(repeated).tobytes()))
    columns = zip(*found) if found else ([],) * 4
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["chunk", "kind", "bucket", "repeated"])


def find_ties(sent: DataFrame) -> DataFrame:
    """For each chunk, kind and bucket, which of the hashes sent have a tie."""
    return stored(sent.groupBy("kind", "bucket").applyInArrow(_in_bucket, _TIES), "ties")


def with_ties(chunks: DataFrame, ties: DataFrame, *more: Column) -> DataFrame:
    """The chunks with all that was found about them in a column ``ties``. ``more`` are
    further aggregates of ``ties``, for rows with other columns and nothing repeated."""
    size = ties.agg(F.sum(F.coalesce(F.octet_length("repeated"), F.lit(0)) + 48)).first()[0] or 0
    found = F.when(F.col("repeated").isNotNull(), F.struct("kind", "bucket", "repeated"))
    by_chunk = ties.groupBy("chunk").agg(F.collect_list(found).alias("ties"), *more)
    return chunks.join(F.broadcast(by_chunk) if size <= BROADCAST_BYTES else by_chunk, "chunk", "left")
