"""Connected components of the visitor-user graph.

Nodes are visitor ids and user ids (two separate kinds, even for equal
text); each search row carrying both links them. Every visitor's component
is labelled with its smallest visitor id by label propagation: each round a
user takes the smallest label among its visitors, each visitor the smallest
label among its users, and then each visitor also takes its label's own
label (pointer jumping), which roughly halves the depth of a long chain per
round instead of advancing it by two hops. Rounds are grouped aggregates
(min combines before the shuffle, so a user with millions of visitors is not
one task) and each round's labels are checkpointed to the shared checkpoint
folder, which cuts the lineage and lets a lost executor resume from the last
round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def visitor_components(edges: DataFrame, visitors: DataFrame, max_rounds: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(visitor labels, user labels) for the bipartite graph.

    ``edges`` has columns visitor, user (distinct, non-NULL); ``visitors``
    has column visitor (every distinct non-NULL visitor id). Labels only fall,
    so the rounds end; with ``max_rounds``, it raises if that takes longer.
    """
    labels = visitors.select("visitor", F.col("visitor").alias("label")).checkpoint()
    user_labels = None
    for round_ in itertools.count(1):
        user_labels = (
            edges.join(labels, "visitor").groupBy("user").agg(F.min("label").alias("label")).checkpoint()
        )
        offered = edges.join(user_labels, "user").groupBy("visitor").agg(F.min("label").alias("_offer"))
        propagated = labels.join(offered, "visitor", "left").select(
            "visitor",
            "label",
            F.least("label", F.coalesce("_offer", "label")).alias("_new"),
        )
        # Labels are visitor ids of the same component, so a label's label
        # is too; taking the smaller keeps every label inside its component.
        lookup = propagated.select(F.col("visitor").alias("_via"), F.col("_new").alias("_jump"))
        new_labels = (
            propagated.join(lookup, propagated["_new"] == lookup["_via"], "left")
            .select(
                "visitor",
                F.least("_new", F.coalesce("_jump", "_new")).alias("label"),
                F.col("label").alias("_old"),
            )
            .checkpoint()
        )
        moved = new_labels.where(F.col("label") < F.col("_old")).limit(1).count()
        labels = new_labels.select("visitor", "label")
        if moved == 0:
            return labels, user_labels
        if round_ == max_rounds:
            raise RuntimeError(f"labels did not settle in {max_rounds} rounds")


def stitch_visitors(searches: DataFrame) -> DataFrame:
    """One row per visitor id: person_id (smallest visitor id of its
    component), and the component's numbers of visitors and users."""
    visitors = searches.where(F.col("visitorid").isNotNull()).select(F.col("visitorid").alias("visitor")).distinct()
    edges = (
        searches.where(F.col("visitorid").isNotNull() & F.col("userid").isNotNull())
        .select(F.col("visitorid").alias("visitor"), F.col("userid").alias("user"))
        .distinct()
    )
    labels, user_labels = visitor_components(edges, visitors)
    visitor_counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_visitors"))
    user_counts = user_labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_users"))
    return (
        labels.join(visitor_counts, "label")
        .join(user_counts, "label", "left")
        .select(
            "visitor",
            "label",
            "component_visitors",
            F.coalesce(F.col("component_users"), F.lit(0)).alias("component_users"),
        )
        .select(
            F.col("visitor").alias("visitorid"),
            F.col("label").alias("person_id"),
            F.col("component_visitors").cast("bigint"),
            F.col("component_users").cast("bigint"),
        )
    )
