"""Reading document text in blocks of bytes, and hashing its words.

Python stages get text as Arrow columns. ``text_blocks`` cuts a column into
blocks of whole documents of a few megabytes, so the arrays derived from them
stay small however long the documents are; the other functions work on one
block with numpy.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sift.sinks.workspace import new_location, remove_location

#: Stage files hold rows of whole blocks, so their pages are large. Snappy takes buffers
#: outside the heap as large as a page, and executors keep them; this codec does not.
STAGE_CODEC = "zstd"
BLOCK_BYTES = 1 << 20
#: Text whose shingles are taken at once: some twenty times its size in arrays.
SET_BYTES = 1 << 17
#: Documents in a batch that goes to Python.
TEXT_ROWS = 256
#: Rows in a batch whose rows hold data of a whole block of documents each.
BLOCK_ROWS = 1
#: Base of the polynomial hashes; odd, so it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII other than letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one-to-one, so that every bit depends on all."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


#: A random value for each byte, and the same with A-Z read as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a stage to the shared folder and read it back: later stages then
    restart from files rather than from the rows' whole history."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path, compression=STAGE_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a stage whose files go as soon as the block ends. What is
    made from it must be stored within the block."""
    path = new_location(df.sparkSession, name)
    try:
        df.write.parquet(path, compression=STAGE_CODEC)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        remove_location(df.sparkSession, path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def through_python(rows: DataFrame, run, schema: str, at_once: int = TEXT_ROWS) -> DataFrame:
    """``mapInArrow`` for rows that carry whole texts, or data of many. Far fewer of them
    than usual go to Python at once (in this session until the next call): buffers on
    both sides are as large as a batch, and executors keep them."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", at_once)

    def tidied(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(tidied, schema)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, UTF-8 bytes, offsets of the rows in them)."""
    flat = column.fill_null("").cast(pa.large_string())
    _, ends, data = flat.buffers()
    if not len(flat):
        return
    ends = np.frombuffer(ends, np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(flat):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, stop, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


class Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            grown = np.full(max(n, 2 * len(self.up)), BASE, np.uint64)
            grown[0] = 1
            self.up = np.cumprod(grown, dtype=np.uint64)
            grown[1:] = _INVERSE
            self.down = np.cumprod(grown, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_powers = Powers()


def prefix_hashes(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span."""
    up, _ = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of data[start:stop] that does not depend on where it lies."""
    _, down = _powers.upto(len(sums))
    return mix((sums[stops] - sums[starts]) * down[starts])


def word_spans(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, stop, row) of every run of bytes that are not among ``breaks``."""
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    stops = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return starts, stops, np.searchsorted(offsets, starts, "right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its ``width``-word shingles,
    with A-Z read as a-z. Fewer words make one shingle; none make none."""
    starts, stops, rows = word_spans(data, offsets)
    words = span_hashes(prefix_hashes(data, FOLDED_VALUES), starts, stops)
    first = np.searchsorted(rows, np.arange(len(offsets)))
    base = np.uint64(BASE)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = runs * base + words[k : k + len(runs)]
    runs = mix(runs)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            found = np.sort(runs[a : b - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for w in words[a:b]:
                    whole = whole * base + w
            yield mix(np.array([whole]))
        else:
            yield np.zeros(0, np.uint64)
