"""Rendering logged conversations once, although each was logged many times.

Chat services log the whole conversation again after every turn, so most logged
conversations are prefixes of longer ones. Each turn gets a hash of its
position, role and text; the exclusive-or of a conversation's first k hashes
identifies its first k turns. A conversation whose hash equals that of a
prefix of a longer one is dropped, as are all but the first of equal ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sift.llm.texts import stored

TURNS_PER_BLOCK = 256


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of the conversations that are no prefix of another:
    conv_id, position (from 1), role and text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Repeated rows count once. Turns are ordered by turn (null first), and
    within one turn by role and text. Null and empty texts differ. Rows without
    a conv_id are left out. A conversation is ranked in blocks of turn
    numbers, so a very long one is spread over tasks.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-(1 << 40))))
    sizes = turns.groupBy("conv_id", "block").count()
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("conv_id", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = turns.join(sizes, ["conv_id", "block"]).select(
        "conv_id", "block", "role", "text",
        (F.col("before") + F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text"))).alias("position"),
    )
    said = [F.col("position"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    ranked = stored(ranked.withColumns({"h1": F.xxhash64(*said), "h2": F.xxhash64(F.lit("second"), *said)}), "ranked-turns")

    hashes = ranked.drop("role", "text")
    blocks = hashes.groupBy("conv_id", "block").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.count("*").alias("n"))
    whole = blocks.groupBy("conv_id").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.sum("n").alias("position"))
    offsets = blocks.select(
        "conv_id", "block", *[F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"{h}_before") for h in ("h1", "h2")]
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = hashes.join(offsets, ["conv_id", "block"]).select(
        "conv_id", "position", *[F.bit_xor(h).over(so_far).bitwiseXOR(F.col(f"{h}_before")).alias(h) for h in ("h1", "h2")]
    )
    lengths = whole.select("conv_id", F.col("position").alias("length"))
    known = prefixes.join(lengths, "conv_id").groupBy("position", "h1", "h2").agg(
        F.max("length").alias("longest"), F.min(F.when(F.col("length") == F.col("position"), F.col("conv_id"))).alias("first")
    )
    covered = whole.join(known, ["position", "h1", "h2"]).where("longest > position or first < conv_id")
    return ranked.join(covered.select("conv_id"), "conv_id", "left_anti").select("conv_id", "position", "role", "text")


def render(turns: DataFrame) -> DataFrame:
    """Chat-template text of conversations: conv_id, n_turns, text.

    A turn becomes ``<|role|>``, its text and ``<|end|>`` on lines of their own;
    a null role reads ``unknown`` and a null text is empty. ``<|`` inside a turn
    is written ``< |``, so no text can end its turn. The
    turns of a very long conversation are put together in parts, and these then.
    """
    plain = lambda c, other: F.replace(F.coalesce(F.col(c), F.lit(other)), F.lit("<|"), F.lit("< |"))
    line = F.concat(F.lit("<|"), plain("role", "unknown"), F.lit("|>\n"), plain("text", ""), F.lit("\n<|end|>\n"))
    part = F.floor((F.col("position") - 1) / TURNS_PER_BLOCK).alias("part")
    said = F.array_sort(F.collect_list(F.struct("position", line.alias("line"))))
    parts = turns.groupBy("conv_id", part).agg(F.count("*").alias("n"), F.array_join(said["line"], "").alias("said"))
    return parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.array_join(F.array_sort(F.collect_list(F.struct("part", "said")))["said"], "").alias("text")
    )
