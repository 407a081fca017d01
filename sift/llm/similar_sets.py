"""Near-duplicate documents by an exact Jaccard join over word shingles.

Two documents link when their sets of shingles have a Jaccard similarity of at
least ``percent`` / 100; linked documents form groups. Candidates come from
partition-and-enumerate signatures: sets of a size band that are similar enough
differ in at most k shingles. The space of shingle hashes is cut into
(k + 2) // 2 parts, so in one part at least the sets differ in one shingle at
most; each part is cut into three, of which two then agree. One signature for
each part and each choice of two thirds is therefore shared by every pair that
links, and no link is lost.

A linked document shares nearly all of its shingles with another one. So shingles
that no other document has are counted first, and documents with too many of them
get no signatures: texts that only quote the same passage are never compared.

Comparing all documents that share a signature would take the square of a
group's size. Instead each is compared with one document of the signature, the
links found are joined up, and only documents that still lie in different
groups are compared with each other.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sift.llm.components import components
from sift.llm.ties import BUCKET_BYTES, SENT, Hashes, batch_of, find_ties, with_ties
from sift.llm.texts import BLOCK_ROWS, SET_BYTES, mix, shingle_sets, stored, stored_meanwhile, text_blocks, through_python

#: Ratio of the largest to the smallest set of a size band.
BAND_GROWTH = 1.25
#: Longs in the short sketches that are compared within a join.
BRIEF_WORDS = 8
_LAST_THIRD = np.uint64(1 << 39)
#: Up to so many candidates, their ids go to every task that reads the documents;
#: beyond, both sides are shuffled.
BROADCAST_ROWS = 2_000_000


class Signatures:
    """Signatures of sets of hashes for one similarity threshold in percent."""

    def __init__(self, percent: int):
        if not 0 < percent <= 100:
            raise ValueError("percent must lie between 1 and 100")
        self.percent = percent
        self.tops = [1]
        self.cuts: list[np.ndarray] = []

    def differing(self, sizes: int) -> int:
        """Most elements that two linked sets of together ``sizes`` differ in."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def band(self, size: int) -> int:
        while self.tops[-1] < size:
            self.tops.append(max(self.tops[-1] + 1, int(self.tops[-1] * BAND_GROWTH)))
        return int(np.searchsorted(self.tops, size))

    def cells(self, band: int) -> np.ndarray:
        """Upper ends of the thirds of all parts, for a band's sets."""
        while len(self.cuts) <= band:
            parts = (self.differing(2 * self.tops[len(self.cuts)]) + 2) // 2
            width = (1 << 64) // (3 * parts)
            self.cuts.append(np.array([width * i for i in range(1, 3 * parts)], np.uint64))
        return self.cuts[band]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Signatures of one set, given as sorted distinct hashes."""
        if not len(hashes):
            return np.zeros(0, np.uint64)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)))
        found = []
        # A partner may be larger and lie in a later band; the pair then meets there.
        for band in range(self.band(len(hashes)), self.band(len(hashes) * 100 // self.percent) + 1):
            salt = np.uint64(band << 40)
            if self.differing(2 * self.tops[band]) == 0:
                found.append(mix(sums[-1:] + salt))
                continue
            ends = np.concatenate(([0], np.searchsorted(hashes, self.cells(band)), [len(hashes)]))
            thirds = np.diff(sums[ends])
            parts = np.repeat(thirds.reshape(-1, 3).sum(axis=1, dtype=np.uint64), 3)
            places = np.arange(len(thirds), dtype=np.uint64)
            sizes = np.diff(ends)
            empty = np.repeat(sizes.reshape(-1, 3).sum(axis=1), 3) == sizes
            found.append(mix(mix(parts - thirds) + salt + places)[~empty])
            # Two thirds without elements say nothing. The last third then holds the
            # part's one difference, so it agrees as it is or less one element.
            for k in np.flatnonzero(empty).tolist():
                less = np.append(thirds[k] - mix(hashes[ends[k] : ends[k + 1]]), thirds[k])
                found.append(mix(mix(less) + salt + places[k] + _LAST_THIRD))
        return np.concatenate(found)


def _full_size(hashes: np.ndarray) -> int:
    """One to two cells for each hash, and a power of two, so that the two halves
    of a sketch combine to the sketch with half the cells."""
    return max(64, 1 << max(len(hashes) - 1, 0).bit_length())


def _sketch(hashes: np.ndarray, cells: int) -> np.ndarray:
    """Whether each cell holds an odd number of hashes. Two sets' sketches
    differ in no more bits than the sets differ in elements."""
    odd = np.bincount((hashes % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sets(texts: pa.Array, width: int):
    return itertools.chain.from_iterable(shingle_sets(data, offsets, width) for *_, data, offsets in text_blocks(texts, SET_BYTES))


def _describe(width: int):
    """Documents and the names of their sets, a chunk of documents in a row."""

    def run(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, stop, *_ in text_blocks(batch["text"]):
                texts = batch["text"][start:stop].fill_null("")
                found = [(len(hashes), hashes.sum(dtype=np.uint64) + np.uint64(len(hashes))) for hashes in _sets(texts, width)]
                sizes, nodes = (np.array(x, np.uint64) for x in zip(*found))
                columns = [
                    pa.array([number]),
                    _lists([batch["doc_id"][start:stop].to_numpy()]),
                    _lists([sizes.view(np.int64)]),
                    _lists([mix(nodes).view(np.int64)]),
                    pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "doc_ids", "sizes", "nodes", "texts"])
                number += 1

    return run


class _Watched:
    """The shingles of a chunk's distinct sets by which unshared ones are counted.

    A document without partners has all of its shingles to itself, a linked one at
    most 100 - ``percent`` of 100. Counting in twice that part of the hashes tells
    them apart, and never finds more unshared shingles than there are.
    """

    def __init__(self, sets: list[np.ndarray], percent: int, buckets: int):
        self.sizes = np.array([len(x) for x in sets])
        hashes = np.concatenate(sets)
        watched = (hashes >> np.uint64(32)) % np.uint64(100) < np.uint64(2 * (100 - percent))
        self.rows = np.repeat(np.arange(len(sets)), self.sizes)[watched]
        self.hashes = Hashes(hashes[watched], 0, 4, buckets)

    def unshared(self, ties: list[dict] | None) -> np.ndarray:
        return np.bincount(self.rows[~self.hashes.note(ties).tied()], minlength=len(self.sizes))


def _distinct(batches, width: int):
    """Each chunk with documents that stand for their set: row, places and sets."""
    for batch in batches:
        for k in range(len(batch)):
            if places := batch["first"][k].as_py():
                yield batch.slice(k, 1), np.array(places), list(_sets(batch["texts"][k].values.take(pa.array(places)), width))


def _send_watched(percent: int, width: int, buckets: int):
    def run(batches):
        for row, _, sets in _distinct(batches, width):
            if rows := list(_Watched(sets, percent, buckets).hashes.rows(row["chunk"][0].as_py())):
                yield batch_of(rows)

    return run


def _sign(percent: int, width: int, buckets: int):
    """Signatures of the sets that share enough shingles to have a partner."""

    def run(batches):
        signatures = Signatures(percent)
        for row, places, sets in _distinct(batches, width):
            watched = _Watched(sets, percent, buckets)
            unshared = watched.unshared(row["ties"][0].as_py())
            kept = np.flatnonzero(unshared * 100 <= watched.sizes * (100 - percent))
            if not len(kept):
                continue
            sets = [sets[k] for k in kept.tolist()]
            briefs = [_sketch(hashes, 64 * BRIEF_WORDS) for hashes in sets]
            sketches = [_sketch(hashes, _full_size(hashes)) for hashes in sets]
            found = [signatures.of(hashes) for hashes in sets]
            columns = [
                row["chunk"],
                *(_lists([row[c][0].values.to_numpy()[places[kept]]]) for c in ("doc_ids", "sizes", "nodes")),
                _lists([unshared[kept]]),
                *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), _lists(x)) for x in (briefs, sketches)),
                _lists([np.array([len(x) for x in found])]),
                pa.array([np.concatenate(found).tobytes()], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, ["chunk", "doc_ids", "sizes", "nodes", "unshared", "briefs", "sketches", "counts", "signatures"]
            )

    return run


def _send(buckets: int):
    def run(batches):
        for batch in batches:
            for chunk, signatures in zip(batch["chunk"].to_pylist(), batch["signatures"]):
                hashes = np.frombuffer(signatures.as_buffer(), np.uint64)
                if len(hashes):
                    yield batch_of(list(Hashes(hashes, 0, 4, buckets).rows(chunk)))

    return run


def _tied(buckets: int):
    """A row for each signature that may have a tie, and its set."""

    def run(batches):
        for batch in batches:
            for k in range(len(batch)):
                hashes = np.frombuffer(batch["signatures"][k].as_buffer(), np.uint64)
                if len(hashes):
                    tied = Hashes(hashes, 0, 4, buckets).note(batch["ties"][k].as_py()).tied()
                    nodes = np.repeat(batch["nodes"][k].values.to_numpy(), batch["counts"][k].values.to_numpy())
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[tied].view(np.int64)), pa.array(nodes[tied])], ["signature", "node"])

    return run


def _lists(arrays) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays), pa.int64()))


def _shingles(width: int):
    def run(batches):
        for batch in batches:
            for start, stop, data, offsets in text_blocks(batch["text"], SET_BYTES):
                sets = [x.view(np.int64) for x in shingle_sets(data, offsets, width)]
                yield pa.RecordBatch.from_arrays([batch["node"][start:stop], _lists(sets)], ["node", "shingles"])

    return run


def _linked(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, percent: int, width: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough."""
    of = lambda frame, side: frame.select(*[F.col(c).alias(side if c == "node" else f"{c}_{side}") for c in frame.columns])
    sketched = nodes.drop("doc_id", "brief")
    sides = pairs.join(of(sketched, "a"), "a").join(of(sketched, "b"), "b")
    near = stored(sides.where(_sizes_allow(percent) & _sketches_allow(percent)).select("a", "b"), "near-pairs")
    ends = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(nodes.select("node", "doc_id").join(ends, "node"), "near-nodes")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    sets = stored(
        through_python(
            documents.select("doc_id", "text").join(wanted, "doc_id").select("node", "text"),
            _shingles(width), "node long, shingles array<long>",
        ),
        "shingle-sets",
    )
    both = near.join(of(sets, "a"), "a").join(of(sets, "b"), "b")
    linked = both.select(
        "a", "b", (F.size("shingles_a") + F.size("shingles_b")).cast("long").alias("sizes"),
        F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long").alias("common"),
    ).where(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent)
    return stored(linked.select("a", "b"), "shingle-links")


def _may_link(differing: Column, percent: int) -> Column:
    """Whether sets that differ in at least so many elements can be similar enough."""
    return differing * (100 + percent) <= (F.col("n_shingles_a") + F.col("n_shingles_b")) * (100 - percent)


def _sizes_allow(percent: int) -> Column:
    shared = lambda side: F.col(f"n_shingles_{side}") - F.col(f"unshared_{side}")
    return _may_link(F.col("unshared_a") + F.col("unshared_b") + F.abs(shared("a") - shared("b")), percent)


def _briefs_allow(percent: int) -> Column:
    bits = [F.bit_count(F.col("brief_a")[i].bitwiseXOR(F.col("brief_b")[i])) for i in range(BRIEF_WORDS)]
    return _may_link(sum(bits), percent)


def _sketches_allow(percent: int) -> Column:
    """Sketches of sizes further apart than a factor of two rule nothing out."""
    xor = lambda x, y: x.bitwiseXOR(y)

    def like(sketch: str, other: str) -> Column:
        half = (F.size(sketch) / 2).cast("int")
        halved = F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), xor)
        return F.when(F.size(sketch) > F.size(other), halved).otherwise(F.col(sketch))

    bits = F.zip_with(like("sketch_a", "sketch_b"), like("sketch_b", "sketch_a"), lambda x, y: F.bit_count(xor(x, y)))
    return _may_link(F.coalesce(F.aggregate(bits, F.lit(0), lambda total, n: total + n), F.lit(0)), percent)


def _signatures(chunks: DataFrame, firsts: DataFrame, percent: int, width: int) -> DataFrame:
    """Chunks of the distinct sets that may have a partner, with their signatures."""
    size = firsts.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = size * 8 * (100 - percent) // 100 // BUCKET_BYTES + 1
    places = firsts.select("chunk", "place", *[F.lit(None).cast(t).alias(c) for c, t in (("kind", "int"), ("bucket", "int"), ("repeated", "binary"))])
    first = F.collect_list("place").alias("first")
    sent = through_python(with_ties(chunks, places, first), _send_watched(percent, width, buckets), SENT, BLOCK_ROWS)
    return through_python(
        with_ties(chunks, places.unionByName(find_ties(sent), allowMissingColumns=True), first),
        _sign(percent, width, buckets),
        "chunk long, doc_ids array<long>, sizes array<long>, nodes array<long>, unshared array<long>, briefs array<array<long>>, "
        "sketches array<array<long>>, counts array<long>, signatures binary",
        BLOCK_ROWS,
    )


def _tied_signatures(chunks: DataFrame) -> DataFrame:
    """(signature, node) wherever other sets may share the signature."""
    size = chunks.agg(F.sum(F.octet_length("signatures"))).first()[0] or 0
    buckets = size // 2 // BUCKET_BYTES + 1
    ties = find_ties(through_python(chunks.select("chunk", "signatures"), _send(buckets), SENT, BLOCK_ROWS))
    return through_python(
        with_ties(chunks.select("chunk", "nodes", "counts", "signatures"), ties), _tied(buckets), "signature long, node long", BLOCK_ROWS
    )


def near_duplicate_groups(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles (size of its set) and
    component_id, the smallest doc_id that links reach from it.

    ``documents`` needs doc_id (distinct, not null) and text; other columns are
    ignored. Words are runs of bytes other than ASCII white space, with A-Z read
    as a-z. A text of fewer than ``width`` words is one shingle. A null text, or
    one without words, has none and is its own group.
    """
    described = through_python(
        documents.select("doc_id", "text"),
        _describe(width),
        "chunk long, doc_ids array<long>, sizes array<long>, nodes array<long>, texts array<string>",
    )
    with stored_meanwhile(described, "text-chunks") as chunks:
        sets = chunks.select("chunk", F.posexplode(F.arrays_zip("doc_ids", "sizes", "nodes")).alias("place", "d"))
        sets = stored(
            sets.select(
                F.col("d.doc_ids").alias("doc_id"),
                F.col("d.sizes").alias("n_shingles"),
                F.when(F.col("d.sizes") > 0, F.col("d.nodes")).alias("node"),
                "chunk", "place",
            ),
            "document-sets",
        )
        # Documents with equal sets are one node from here on.
        firsts = stored(
            sets.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "chunk", "place", "n_shingles")).alias("first")).select("first.*"),
            "distinct-sets",
        )
        with stored_meanwhile(_signatures(chunks, firsts, percent, width), "shingle-signatures") as signatures:
            signed = stored(_tied_signatures(signatures), "tied-signatures")
            node = F.explode(F.arrays_zip("nodes", "doc_ids", "sizes", "unshared", "briefs", "sketches")).alias("d")
            nodes = stored(
                signatures.select(node).select(
                    F.col("d.nodes").alias("node"),
                    F.col("d.doc_ids").alias("doc_id"),
                    F.col("d.sizes").alias("n_shingles"),
                    F.col("d.unshared").alias("unshared"),
                    F.col("d.briefs").alias("brief"),
                    F.col("d.sketches").alias("sketch"),
                ),
                "shingle-nodes",
            )
    centres = signed.groupBy("signature").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    shared = stored(signed.join(centres.select("signature", "b"), "signature"), "shared-signatures")

    to_centre = shared.where("node != b").select(F.col("node").alias("a"), "b").distinct()
    links = _linked(to_centre, nodes, documents, percent, width)
    labels = components(links)

    # What is left to compare: documents of one signature in different groups.
    placed = (
        shared.select("signature", "node").join(labels, "node", "left")
        .select("signature", "node", F.coalesce("label", "node").alias("label"))
    )
    mixed = placed.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    open_ = stored(placed.join(mixed.select("signature"), "signature", "left_semi").join(nodes.select("node", "n_shingles", "unshared", "brief"), "node"), "open-signatures")
    side = lambda s: open_.select("signature", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "label", "n_shingles", "unshared", "brief")])
    across = (
        side("a").join(side("b"), "signature").where((F.col("label_a") < F.col("label_b")) & _sizes_allow(percent) & _briefs_allow(percent))
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        .distinct()
    )
    further = _linked(across, nodes, documents, percent, width)
    if not further.isEmpty():
        labels = components(links.union(further))

    grouped = sets.select("doc_id", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "node").alias("group")
    )
    first = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )
