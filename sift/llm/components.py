"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (columns a, b): two nodes have
    the same label exactly if links connect them.

    Each round a node takes the smallest label among its neighbours, then that
    label's own label, which about halves the depth of a long chain. Minima are
    combined before the shuffle, so a node with very many links is no single
    task. Labels only fall, so the rounds end.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = (
        both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label"))
    ).checkpoint()
    while True:
        offered = (
            both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("offer"))
        )
        nearer = labels.join(offered, labels["node"] == offered["a"], "left").select(
            "node", "label", F.least("label", "offer").alias("next")
        )
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("jump"))
        moved = (
            nearer.join(jump, nearer["next"] == jump["via"], "left")
            .select("node", F.least("next", "jump").alias("label"), F.col("label").alias("old"))
            .checkpoint()
        )
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels
