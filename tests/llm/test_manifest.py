import hashlib

import pytest
from pyspark.sql import functions as F

from sift.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, place):
    for nodes in levels[:-1]:
        start = place - place % 8
        yield "".join(nodes[start:place]), "".join(nodes[place + 1 : start + 8])
        place //= 8


def expected(rows):
    """(doc_id, lang, leaf, now) -> the manifest, built in the plainest way."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    trees = [tree([r[2] for r in members]) for members in groups.values()]
    top = tree([t[-1][0] for t in trees])
    out = []
    for k, (members, levels) in enumerate(zip(groups.values(), trees)):
        for place, (doc_id, _, leaf, now) in enumerate(members):
            path = [*siblings(levels, place), *siblings(top, k)]
            for left, right in path:
                now = digest(left + now + right)
            out.append((doc_id, leaf, levels[-1][0], top[-1][0], digest("".join(a + b for a, b in path)), now, now == top[-1][0]))
    return sorted(out, key=str)


def built(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, now string")
    # Columns of other tables that share names with the operator's own.
    frame = frame.withColumns({c: F.lit("extra") for c in ("group", "slot", "hash", "id", "root")})
    return sorted((tuple(r) for r in manifest.verify(frame).collect()), key=str)


def row(doc_id, lang, changed=False):
    leaf = digest(f"{doc_id} {lang}")
    return doc_id, lang, leaf, digest(leaf) if changed else leaf


def test_groups_of_every_depth(spark):
    sizes = {None: 1, "": 2, "de": 8, "en": 9, "fr": 65, "zz": 700, "é": 7}
    rows = [row(97 * i - 3000, lang, i % 3 == 0) for lang, size in sizes.items() for i in range(size)]
    assert built(spark, rows) == expected(rows)


def test_trees_larger_than_one_slot_array(spark):
    """More leaves than slots, so that the arrays' roots form further arrays."""
    rows = [row(i * i, "en" if i % 5 else "de", i == 77) for i in range(9000)]
    assert built(spark, rows) == expected(rows)


def test_missing_and_repeated_ids_are_leaves_of_their_own(spark):
    rows = [row(None, "en"), (None, "en", digest("x"), digest("x")), row(5, "en"), (5, "en", digest("y"), digest("z")), row(-(1 << 63), "en"), row((1 << 63) - 1, "en")]
    assert built(spark, rows) == expected(rows)


def test_no_rows(spark):
    assert built(spark, []) == []


@pytest.mark.parametrize("values, text", [((7, None, "é"), "1:7-2:é"), ((None, "", "a:b"), "-0:3:a:b")])
def test_leaf_digests_tell_null_from_empty(spark, values, text):
    rows = spark.createDataFrame([values], "a long, b string, c string")
    assert rows.select(manifest.leaf([F.col(c) for c in "abc"])).first()[0] == digest(text)
