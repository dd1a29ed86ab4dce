"""Render logged chat conversations for training, without snapshots of longer ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.shared import materialise, number_within

#: Turns hashed or rendered together; longer conversations are handled in parts of this size.
PART = 512


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: conv_id, turns (so many up to here) and the prefix's hash (a, b).

    The hash is rolled over the turns: each adds a hash of its role, text and position by
    exclusive or. Long conversations are hashed in parts, and the parts are then chained.
    """
    content = [F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    hashed = turns.where("conv_id is not null").select("conv_id", "turn", F.xxhash64(*content).alias("h"), F.xxhash64(F.lit(1), *content).alias("g")).distinct()
    placed = number_within(hashed, ["conv_id"], F.coalesce(F.floor(F.col("turn") / PART), F.lit(-1)), ["turn", "h", "g"], "place")
    part = F.floor(F.col("place") / PART)
    steps = placed.select(
        "conv_id", "place", part.alias("part"), F.xxhash64("place", "h", "g").alias("a"), F.xxhash64("g", "place", "h").alias("b")
    )
    inside = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = steps.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    starts = parts.select(
        F.col("conv_id").alias("_conv"),
        F.col("part").alias("_part"),
        F.coalesce(F.bit_xor("a").over(before), F.lit(0)).alias("a0"),
        F.coalesce(F.bit_xor("b").over(before), F.lit(0)).alias("b0"),
    )
    rolled = steps.withColumns({"a": F.bit_xor("a").over(inside), "b": F.bit_xor("b").over(inside)})
    same = rolled["conv_id"].eqNullSafe(starts["_conv"]) & rolled["part"].eqNullSafe(starts["_part"])
    return rolled.join(starts, same).select(
        "conv_id",
        (F.col("place") + 1).alias("turns"),
        F.col("a").bitwiseXOR(F.col("a0")).alias("a"),
        F.col("b").bitwiseXOR(F.col("b0")).alias("b"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, turns and copies of the conversations that no longer one begins with.

    Of equal conversations the one with the smallest conv_id stays; ``copies`` counts them.
    """
    prefixes = materialise(turn_prefixes(turns), "prefixes")
    passed = prefixes.groupBy("turns", "a", "b").agg(F.count(F.lit(1)).alias("passing"))
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("turns", "a", "b")).alias("end")).select("conv_id", "end.*")
    ended = ends.groupBy("turns", "a", "b").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    longer = (
        (ended["turns"] == passed["turns"]) & (ended["a"] == passed["a"]) & (ended["b"] == passed["b"]) & (passed["passing"] > ended["copies"])
    )
    return ended.join(passed, longer, "left_anti").select("conv_id", "turns", "copies")


def render_conversations(turns: DataFrame, part_turns: int = PART) -> DataFrame:
    """Conversations worth training on, as text: conv_id, part, turns, copies, text.

    Logs often hold a conversation again after each turn; only its longest state stays.
    Each turn becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>``; such
    markers inside a text get a space, so they can't end a turn. Turns follow their number;
    a turn logged twice with the same content counts once, and one without conv_id belongs to
    no conversation. A turn without number comes first. A null role is ``unknown``, a null
    text is empty. ``part`` is 0 but for conversations whose turns reach the number ``part_turns``, which are
    rendered in parts so that no row grows without bound.
    """
    kept = maximal_conversations(turns)
    quoted = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")
    line = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), quoted, F.lit("<|im_end|>\n"))
    lines = turns.select("conv_id", "turn", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).alias("part"), line.alias("line"))
    texts = (
        lines.join(kept.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id", "part")
        .agg(F.array_sort(F.collect_set(F.struct("turn", "line"))).alias("lines"))
        .select("conv_id", "part", F.concat_ws("", "lines.line").alias("text"))
    )
    return texts.join(kept, "conv_id").select("conv_id", "part", "turns", "copies", "text")
