"""Exact top-k inner products with a pivot-distance index.

An extra coordinate gives all stored vectors the same length, which makes the
largest inner product the smallest distance. Every vector is keyed by its
nearest pivot and its distance from it; sorted by that key, the vectors form
annuli around the pivots. A query at distance d from a pivot is at least
``d - far`` or ``near - d`` away from all of an annulus, so it reads annuli from
the nearest outwards and leaves out those that cannot improve its k results.

Queries and annuli are both handled in blocks of bounded size. Only the pivots
and a sample of fixed size are sent to every task.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sift.llm.texts import stored

SAMPLE_ROWS = 2_000
PIVOTS = 32
BLOCK_ROWS = 1_024
BLOCKS_PER_GROUP = 8
#: Relative slack for rounding in distances; scores themselves are exact.
SLACK = 1e-9

_BLOCK = "block long, pivot int, near double, far double, ids binary, vectors binary"


@dataclasses.dataclass(frozen=True)
class _Space:
    pivots: np.ndarray  # with the extra coordinate
    square: float  # squared length of all stored vectors, extra coordinate included
    sample: np.ndarray
    sample_ids: np.ndarray

    def distances(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """From each vector (a row) to each pivot. A query's extra coordinate is 0."""
        squares = (vectors**2).sum(axis=1)
        extra = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.square - squares, 0))
        to = squares[:, None] + extra[:, None] ** 2 + (self.pivots**2).sum(axis=1)
        return np.sqrt(np.maximum(to - 2 * (vectors @ self.pivots[:, :-1].T + extra[:, None] * self.pivots[:, -1]), 0))

    def reach(self, squares: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distance of stored vectors with these scores from queries with these squared lengths."""
        return np.sqrt(np.maximum(squares + self.square - 2 * scores, 0) + SLACK * (squares + self.square))


def quantised(embeddings: DataFrame, steps: int = 64) -> DataFrame:
    """vec_id and vector: floor(steps * x) of each component, as double. Rows
    whose embedding is null or holds a null or non-finite component are left out."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double"))
    fine = F.col("embedding").isNotNull() & ~F.coalesce(F.exists("embedding", bad), F.lit(False))
    return embeddings.where(fine).select("vec_id", whole.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def _space(vectors: DataFrame, seed: int = 11) -> _Space:
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    total, square, width = vectors.agg(F.count("*"), F.max(norm), F.max(F.size("vector"))).first()
    width = max(width or 1, 1)
    drawn = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1_000_003))
    rows = vectors.where(drawn <= int(1_000_003 * min(1.0, SAMPLE_ROWS / max(total, 1)))).toPandas()
    sample = np.zeros((len(rows), width))
    for row, v in zip(sample, rows["vector"]):
        row[: len(v)] = v
    space = _Space(np.zeros((1, width + 1)), square or 0.0, sample, rows["vec_id"].to_numpy(np.int64))
    if not len(sample):
        return space
    lifted = np.column_stack((sample, np.sqrt(np.maximum(space.square - (sample**2).sum(axis=1), 0))))
    rng = np.random.default_rng(seed)
    pivots = lifted[rng.choice(len(lifted), min(PIVOTS, len(lifted)), replace=False)]
    for _ in range(5):
        near = ((lifted[:, None] - pivots) ** 2).sum(axis=2).argmin(axis=1)
        pivots = np.array([lifted[near == k].mean(axis=0) if (near == k).any() else p for k, p in enumerate(pivots)])
    return dataclasses.replace(space, pivots=pivots)


def _keyed(space: _Space, query: bool):
    def run(batches):
        for batch in batches:
            m = _matrix(batch["vector"], space.sample.shape[1])
            to = space.distances(m, query)
            pivot = to.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(pivot.astype(np.int32)), pa.array(to[np.arange(len(to)), pivot]), pa.array([r.tobytes() for r in m], pa.binary())],
                ["vec_id", "pivot", "distance", "vector"],
            )

    return run


def _blocks(batches):
    """Annuli: runs of rows with one pivot, in order of distance."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        pivot, distance = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
        cuts = np.union1d(np.flatnonzero(np.diff(pivot)) + 1, np.arange(0, len(pivot) + BLOCK_ROWS, BLOCK_ROWS).clip(max=len(pivot)))
        rows = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            rows.append((number, int(pivot[a]), float(distance[a]), float(distance[b - 1]), batch["vec_id"][a:b].to_numpy().tobytes(), b"".join(batch["vector"][a:b].to_pylist())))
            number += 1
        if rows:
            kinds = (pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["block", "pivot", "near", "far", "ids", "vectors"])


def _indexed(vectors: DataFrame, space: _Space, rows: int, query: bool) -> DataFrame:
    keyed = vectors.mapInArrow(_keyed(space, query), "vec_id long, pivot int, distance double, vector binary")
    # vec_id in the key lets a value that very many rows share be cut as well.
    order = ("pivot", "distance", "vec_id")
    parts = rows // (8 * BLOCK_ROWS) + 1
    return stored(keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_blocks, _BLOCK), "annuli")


def _ranges(space: _Space, k: int):
    """For each block of queries and each pivot, the distances worth reading."""

    def run(batches):
        for batch in batches:
            for block, ids, data in zip(*(batch[c].to_pylist() for c in ("block", "ids", "vectors"))):
                ids, m = np.frombuffer(ids, np.int64), np.frombuffer(data).reshape(-1, space.sample.shape[1])
                scores = np.where(space.sample_ids == ids[:, None], -np.inf, m @ space.sample.T)
                enough = scores.shape[1] > k
                least = np.partition(scores, -k, axis=1)[:, -k] if enough else np.full(len(m), -np.inf)
                reach = space.reach((m**2).sum(axis=1), least)
                to = space.distances(m, True)
                low, high = (to - reach[:, None]).min(axis=0), (to + reach[:, None]).max(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(low), block)), pa.array(np.arange(len(low), dtype=np.int32)), pa.array(low), pa.array(high)],
                    ["queries", "pivot", "low", "high"],
                )

    return run


def _search(space: _Space, k: int):
    def run(queries: pa.Table, annuli: pa.Table) -> pa.Table:
        width = space.sample.shape[1]
        query_ids = np.frombuffer(queries["ids"][0].as_py(), np.int64)
        m = np.frombuffer(queries["vectors"][0].as_py()).reshape(-1, width)
        squares, to = (m**2).sum(axis=1), space.distances(m, True)
        pivot, near, far = (annuli[c].to_numpy() for c in ("pivot", "near", "far"))
        gaps = np.maximum(np.maximum(to[:, pivot] - far, near - to[:, pivot]), 0)
        owner, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        least = np.full(len(m), -np.inf)
        for a in gaps.min(axis=0).argsort(kind="stable"):
            open_ = np.flatnonzero(gaps[:, a] <= space.reach(squares, least))
            if not len(open_):
                continue
            stored_ids = np.frombuffer(annuli["ids"][int(a)].as_py(), np.int64)
            found = m[open_] @ np.frombuffer(annuli["vectors"][int(a)].as_py()).reshape(-1, width).T
            row, column = np.nonzero((found >= least[open_, None]) & (stored_ids != query_ids[open_, None]))
            owner = np.concatenate((owner, open_[row]))
            ids = np.concatenate((ids, stored_ids[column]))
            scores = np.concatenate((scores, found[row, column]))
            order = np.lexsort((ids, -scores, owner))
            rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
            order, rank = order[rank < k], rank[rank < k]
            owner, ids, scores = owner[order], ids[order], scores[order]
            least[owner[rank == k - 1]] = scores[rank == k - 1]
        return pa.table({"query_id": query_ids[owner], "vec_id": ids, "score": scores.astype(np.int64)})

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` other rows with the largest inner product for every query row:
    query_id, rank (from 1), vec_id, score; equal scores by smaller vec_id.

    ``vectors`` is the result of ``quantised``: vec_id (distinct) and vector, an
    array of whole doubles without nulls. With fewer than k other rows all are
    returned. Vectors of unequal length are compared as if filled up with zeros.
    """
    vectors = stored(vectors.select("vec_id", "vector", is_query.alias("is_query")), "vectors")
    space = _space(vectors)
    annuli = _indexed(vectors, space, vectors.count(), query=False)
    queries = _indexed(vectors.where("is_query"), space, vectors.where("is_query").count(), query=True)

    groups = annuli.count() // BLOCKS_PER_GROUP + 1
    keys = annuli.select("block", "pivot", "near", "far", F.pmod(F.xxhash64("block"), F.lit(groups)).alias("part"))
    ranges = queries.mapInArrow(_ranges(space, k), "queries long, pivot int, low double, high double")
    pairs = stored(
        ranges.join(keys, "pivot").where("near <= high and far >= low").select("queries", "part", "block"), "annuli-to-read"
    )
    left = pairs.select("queries", "part").distinct().join(queries.select(F.col("block").alias("queries"), "ids", "vectors"), "queries")
    right = pairs.join(annuli, "block").select(
        F.col("queries").alias("readers"), F.col("part").alias("piece"), "pivot", "near", "far", "ids", "vectors"
    )
    found = left.groupBy("queries", "part").cogroup(right.groupBy("readers", "piece")).applyInArrow(
        _search(space, k), "query_id long, vec_id long, score long"
    )
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
