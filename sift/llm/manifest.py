"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are leaves. Each group's leaves form a tree whose nodes have up to eight
children, and the groups' roots form one more tree above them.

A leaf's place is its rank among its group's ids, and it is found without sorting
the leaves. The ids are kept as a compressed bitmap: one 64-bit word for every 64
neighbouring ids of which any is present, with a directory of the ids before each
word. A rank is then a word's entry in the directory plus the bits below the id.
Leaves meet in slot arrays of 4,096 neighbours, in which four levels of the tree
are reduced at once; the roots of these arrays are slots of the next ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sift.llm.texts import stored

FANOUT = 8
#: Levels that are reduced within a slot array, and its slots.
LEVELS = 4
SLOTS = FANOUT**LEVELS
#: So many of a word's low bits tell the words within one part of the directory.
PART_BITS = 16
#: Below every word of an id: where rows without an id are counted.
_NO_ID = -(1 << 58)


def _group_key(group: Column) -> Column:
    """A text for each group that is never null; that of null sorts first."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def _hash(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf(columns: list[Column]) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and the value,
    or a hyphen for null, so that no two rows read the same."""
    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return _hash(F.concat(*map(part, columns)))


def _bitmaps(rows: DataFrame) -> DataFrame:
    """Per group and word: the bits of the ids in it, how many rows they stand for,
    and how many of the group's rows come before them."""
    words = stored(
        rows.groupBy("group", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"), F.count("*").alias("rows")),
        "id-bitmaps",
    ).withColumn("part", F.shiftright("word", PART_BITS))
    parts = words.groupBy("group", "part").agg(F.sum("rows").alias("_rows"))
    ahead = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("group", "part", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_ahead"))
    within = Window.partitionBy("group", "part").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_ahead") + F.coalesce(F.sum("rows").over(within), F.lit(0))
    return words.join(parts, ["group", "part"]).select("group", "word", "bits", "rows", before.alias("before"))


def ranks(rows: DataFrame, group: str, key: str, tie: str) -> DataFrame:
    """``rows`` with ``slot``: how many rows of the same group have a smaller ``key``
    (a whole number; null is smallest). Rows that share a key follow each other by ``tie``."""
    given = [c for c in rows.columns if c != group]
    key_ = F.col(key).cast("long")
    placed = rows.withColumns(
        {
            "group": _group_key(F.col(group)),
            "word": F.coalesce(F.shiftright(key_, 6), F.lit(_NO_ID)),
            "bit": F.coalesce(key_.bitwiseAND(F.lit(63)), F.lit(0)).cast("int"),
        }
    )
    found = placed.join(_bitmaps(placed), ["group", "word"])
    below = F.expr("bit_count(bits & ~shiftleft(-1L, bit))")
    shared = F.col("rows") > F.bit_count("bits")
    slot = lambda place: (F.col("before") + place).cast("long").alias("slot")
    # Only words in which an id occurs more than once need an order of their rows.
    order = Window.partitionBy("group", "word").orderBy("bit", tie)
    return found.where(~shared).select("group", *given, slot(below)).unionByName(
        found.where(shared).select("group", *given, slot(F.row_number().over(order) - 1))
    )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], count: int) -> list[list[str]]:
    """The nodes of each level, the last included."""
    levels = [nodes]
    for _ in range(count):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _depth(slots: int, whole: bool) -> int:
    """Levels to reduce in an array: all, if it is part of a larger tree; else until one node is left."""
    depth = 0
    while depth < LEVELS and (not whole or slots > 1):
        depth, slots = depth + 1, -(-slots // FANOUT)
    return depth


def _beside(levels: list[list[str]], slot: int) -> Iterator[str]:
    """On each level below the last, the nodes left and right of this slot's in its run."""
    for nodes in levels[:-1]:
        start = slot - slot % FANOUT
        yield "".join(nodes[start:slot])
        yield "".join(nodes[slot + 1 : start + FANOUT])
        slot //= FANOUT


def _roots(batches):
    for batch in batches:
        found = [_levels(h, _depth(len(h), w))[-1][0] for h, w in zip(batch["hashes"].to_pylist(), batch["whole"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["group"], batch["block"], pa.array(found, pa.string())], ["group", "slot", "hash"])


def _paths(batches):
    """For every node of a slot array, its siblings on each level up to the root."""
    for batch in batches:
        for group, block, hashes, whole, above in zip(*(batch[c].to_pylist() for c in ("group", "block", "hashes", "whole", "path"))):
            levels = _levels(hashes, _depth(len(hashes), whole))
            paths = [[*_beside(levels, k), *above] for k in range(len(hashes))]
            slots = range(SLOTS * block, SLOTS * block + len(hashes))
            columns = [pa.array([group] * len(hashes), pa.string()), pa.array(slots, pa.int64()), pa.array(paths, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["group", "slot", "path"])


def _proofs(batches):
    """For every leaf of a slot array, the digest of its siblings and the root that
    its present content leads to."""
    for batch in batches:
        for row in range(batch.num_rows):
            one = {name: batch[name][row].as_py() for name in batch.schema.names}
            hashes = one["hashes"]
            levels = _levels(hashes, _depth(len(hashes), one["whole"]))
            proofs, folded = [], []
            for k, node in enumerate(one["now"]):
                path = [*_beside(levels, k), *one["path"]]
                for left, right in zip(path[::2], path[1::2]):
                    node = _digest(left + node + right)
                proofs.append(_digest("".join(path)))
                folded.append(node)
            texts = [hashes, [one["subroot"]] * len(hashes), [one["root"]] * len(hashes), proofs, folded]
            columns = [pa.array(one["id"], pa.int64()), *(pa.array(t, pa.string()) for t in texts)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def _slot_arrays(nodes: DataFrame, *more: str) -> DataFrame:
    """Arrays of up to 4,096 neighbouring nodes, keyed by group and block. ``whole``
    tells whether an array has all nodes of its group."""
    arrays = nodes.groupBy("group", F.floor(F.col("slot") / F.lit(SLOTS)).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("slot", "hash", *more))).alias("_nodes")
    )
    counts = arrays.groupBy("group").agg((F.max("block") == 0).alias("whole"))
    return arrays.join(counts, "group").select(
        "group", "block", "whole", F.col("_nodes.hash").alias("hashes"), *(F.col(f"_nodes.{c}").alias(c) for c in more)
    )


def _reduced(arrays: DataFrame) -> DataFrame:
    return stored(arrays.select("group", "block", "hashes", "whole").mapInArrow(_roots, "group string, slot long, hash string"), "tree-nodes")


def _above(arrays: DataFrame, nodes: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Each group's root (group, hash), and the siblings above every slot array
    (group, slot, path), or above every node in them. No siblings: None."""
    above = _reduced(arrays)
    if arrays.where("not whole").isEmpty():
        roots, paths = above.select("group", "hash"), None
    else:
        roots, paths = _above(stored(_slot_arrays(above), "slot-arrays"), nodes=True)
    if nodes:
        paths = _with_paths(arrays, paths).select("group", "block", "hashes", "whole", "path").mapInArrow(
            _paths, "group string, slot long, path array<string>"
        )
    return roots, paths


def _with_paths(arrays: DataFrame, paths: DataFrame | None) -> DataFrame:
    if paths is None:
        return arrays.withColumn("path", F.array().cast("array<string>"))
    return arrays.join(paths.withColumnRenamed("slot", "block"), ["group", "block"])


def verify(rows: DataFrame, group: str = "lang", key: str = "doc_id") -> DataFrame:
    """Build the manifest of ``rows`` and check every row against it.

    ``rows`` has ``group``, ``key``, ``leaf`` (its digest when the manifest was made)
    and ``now`` (its digest today). The result has ``key``, ``leaf``, ``subroot`` (its group's
    root), ``root``, ``proof_sha256`` (digest of the siblings from the leaf to the
    root), ``folded_root`` (what ``now`` leads to with these siblings) and ``verified``.

    A null group is a group of its own and comes first; other groups follow in
    bytewise order. Rows without a key come first in their group. Rows with the same
    key are all leaves, in order of their digests. No rows give no rows.
    """
    named = rows.select(F.col(group).alias("of"), F.col(key).cast("long").alias("id"), F.col("leaf").alias("hash"), "now")
    arrays = stored(_slot_arrays(ranks(named, "of", "id", "hash"), "now", "id"), "slot-arrays")
    roots, paths = _above(arrays)
    # One row for each group; the groups' tree is built like any other.
    order = Window.orderBy("of")
    tops = stored(
        roots.select(
            F.lit("").alias("group"), F.col("group").alias("of"), "hash"
        ).withColumn("slot", (F.row_number().over(order) - 1).cast("long")),
        "group-roots",
    )
    root, over = _above(stored(_slot_arrays(tops), "slot-arrays"), nodes=True)
    tops = tops.join(over, ["group", "slot"]).join(root.withColumnRenamed("hash", "root"), "group")
    tops = tops.select(F.col("of").alias("group"), F.col("hash").alias("subroot"), "root", F.col("path").alias("over"))
    whole = _with_paths(arrays, paths).join(tops, "group").withColumn("path", F.concat("path", "over")).drop("over", "group", "block")
    proofs = whole.mapInArrow(
        _proofs, "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", key)
