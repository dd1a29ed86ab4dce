"""Repair the turns of logged conversations with the fewest and lightest edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.shared import materialise

SPACE = " \t\n\x0b\x0c\r"
#: Power of two of how many consecutive rows are brought together at most.
BLOCK_BITS = 8

#: A conversation so far is empty, or ends with a system, user or assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: What follows when a user or assistant turn is added where one may stand.
NEXT = (USER, USER, ASSISTANT, USER)
#: Cost of the turns missing at the end, as a conversation ends with an assistant turn or is empty.
AT_END = (0, 4, 2, 0)
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1

# Each row is one letter to the search: the initial of its role (o for any other), in upper case
# if its text is cut off, or as a digit in the same order if the row must be deleted.
INITIALS = "suao"
MUST_DELETE = "0123"
KEEPS = {("s", EMPTY): SYSTEM, ("u", EMPTY): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}

#: What becomes of a row or stands beside it: each step's letter and its edit. Rows are deleted,
#: kept, or made user or assistant turns; empty user or assistant turns are inserted.
EDITS = {"D": "D", "=": "K", "U": "R", "A": "R", "u": "I", "a": "I"}

Costs = tuple[int, int, int, int]


def _ways(row: str, state: int, after: Costs) -> list[tuple[str, int, int]]:
    """(edit, cost to the end, state after it) of what may be done with a row."""
    ways = [("D", DELETE + after[state], state)]
    if row not in MUST_DELETE:
        cut = TRUNCATED * row.isupper()
        kept = KEEPS.get((row.lower(), state))
        if kept is not None:
            ways.append(("K", cut + after[kept], kept))
        ways.append(("R", REROLE + cut + after[NEXT[state]], NEXT[state]))
    return ways


def _before(row: str, after: Costs) -> Costs:
    """The least cost to the end from each state before ``row``, from those after it."""
    own = [min(cost for _, cost, _ in _ways(row, state, after)) for state in range(4)]
    user, assistant = min(own[USER], INSERT + own[ASSISTANT]), min(own[ASSISTANT], INSERT + own[USER])
    return min(own[EMPTY], INSERT + user), min(own[SYSTEM], INSERT + user), user, assistant


@lru_cache(maxsize=20_000)
def cheapest_edits(rows: str) -> tuple[int, tuple[str, ...]]:
    """Cost of the cheapest repair and its steps for each row (see EDITS).

    Of equally cheap repairs it is the one whose edits are ASCII-least. Turns inserted before a
    row belong to its steps, those inserted at the end to the last row's. The costs to the end
    are found backwards but kept only at about the square root of all rows; walking
    forwards, those within a block are found again from the checkpoint at its end.
    """
    size = isqrt(len(rows)) + 1
    begins = range(0, len(rows), size)
    costs, checkpoints = AT_END, []
    for begin in reversed(begins):
        checkpoints.append(costs)
        for row in reversed(rows[begin : begin + size]):
            costs = _before(row, costs)
    total, state, steps = costs[EMPTY], EMPTY, []
    for begin in begins:
        block = rows[begin : begin + size]
        ahead = [checkpoints.pop()]
        for row in reversed(block):
            ahead.append(_before(row, ahead[-1]))
        for row in block:
            before, after, done = ahead.pop(), ahead[-1], ""
            while not done or done[-1] in "ua":
                ways = [*_ways(row, state, after), ("I", INSERT + before[NEXT[state]], NEXT[state])]
                edit, _, state = min(way for way in ways if way[1] == before[state])
                role = "a" if state == ASSISTANT else "u"
                done += {"D": "D", "K": "=", "R": role.upper(), "I": role}[edit]
            steps.append(done)
    steps[-1] += {EMPTY: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}[state]
    return total, tuple(steps)


def judged(turns: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) in the order of their turns, with ``row`` and ``fault``.

    Null roles and texts count as empty; rows without conv_id are left out. Order: conv_id, turn (null first),
    role, text. ``row`` grows in that order. ``fault`` is the first that holds: ``blank`` (only
    white space), ``duplicate`` (role and text occur earlier in the conversation), ``truncated``
    (doesn't end in a full stop, question or exclamation mark), or null. The table is sorted by
    ranges, so a conversation of any length is spread over tasks.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    plain = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), *said)
    order = ["conv_id", "turn", "role", "text", "nth"]  # the last parts rows that are repeated very often
    ordered = plain.withColumn("nth", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    whole = F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)
    marks = {"row": F.monotonically_increasing_id(), "end": end, "said": whole}
    ordered = materialise(ordered.drop("nth").withColumns(marks), "turns")
    firsts = ordered.groupBy("conv_id", "said").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    again = ordered.select("conv_id", "said", "row").join(firsts.where("n > 1").drop("n"), ["conv_id", "said"]).where("row > first")
    known = ordered.join(materialise(again.select("row", F.lit(True).alias("again")), "again"), "row", "left")
    fault = F.when(F.col("end") == "", "blank").when(F.col("again"), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    return known.select("conv_id", "turn", "role", "text", "row", fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns, and one row of findings per conversation.

    A repaired conversation is empty, or an optional system turn and then user and assistant
    turns by turns, as told by the initials of their roles. A kept row costs nothing, another role 2, a deleted row 3, an inserted
    empty turn 2, and a truncated row that stays 1; blank and duplicate rows must go. See
    ``judged`` for nulls, faults and order, and ``cheapest_edits`` for the choice.

    Repaired turns: conv_id, row and part (their order), edit (K, R or I), role and text.
    Findings: conv_id, gaps (turn numbers missing between first and last), blank, duplicate,
    truncated, illegal (neighbours whose roles can't follow each other), cost, and audit (all
    edits in order: D, I, K or R). An empty table gives two empty ones.

    Of each conversation one task holds a letter per row, about as much as its audit.
    """
    rows = materialise(judged(turns), "judged")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    gone = F.translate(initial, INITIALS, MUST_DELETE)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), gone).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    blocks = (
        rows.groupBy("conv_id", F.shiftright("row", BLOCK_BITS).alias("block"))
        .agg(F.min("row").alias("first"), F.array_sort(F.collect_list(F.struct("row", letter.alias("letter")))).alias("rows"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("first", F.array_join("rows.letter", "").alias("letters")))).alias("blocks"))
    )

    @F.pandas_udf("illegal long, cost long, audit string, steps array<array<string>>")
    def plan(conversations: pd.Series) -> pd.DataFrame:
        out = []
        for parts in conversations:
            letters = "".join(parts)
            initials = letters.translate(str.maketrans(MUST_DELETE, INITIALS)).lower()
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
            cost, steps = cheapest_edits(letters)
            cuts = [0, *accumulate(map(len, parts))]
            out.append((illegal, cost, "".join(steps).translate(str.maketrans(EDITS)), [steps[a:b] for a, b in pairwise(cuts)]))
        return pd.DataFrame(out, columns=["illegal", "cost", "audit", "steps"])

    plans = materialise(blocks.select("conv_id", "blocks.first", plan("blocks.letters").alias("plan")), "plans")
    parts = plans.select(F.explode(F.arrays_zip("first", "plan.steps")).alias("block"))
    steps = parts.select("block.first", F.posexplode("block.steps").alias("at", "steps")).select((F.col("first") + F.col("at")).alias("row"), "steps")
    turned = rows.join(steps, "row").select("conv_id", "row", "role", "text", F.posexplode(F.split("steps", "")).alias("part", "step")).where("step != 'D'")
    role = F.when(F.lower("step") == "u", "user").when(F.lower("step") == "a", "assistant").otherwise(F.col("role"))
    edit = F.translate("step", "=UAua", "KRRII")
    repaired = turned.select("conv_id", "row", "part", edit.alias("edit"), role.alias("role"), F.when(edit != "I", F.col("text")).otherwise("").alias("text"))
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    findings = counts.join(plans.select("conv_id", "plan.illegal", "plan.cost", "plan.audit"), "conv_id")
    return repaired, findings


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 (``sha256``, in hex) of each conversation's turns as ``role:text``, joined by newlines.

    ``repaired`` comes from ``repair_conversations``. A digest needs the turns one after another:
    blocks of them are joined in parallel, and a conversation's blocks then pass through one task.
    """
    line = F.struct("row", "part", F.concat("role", F.lit(":"), "text").alias("line"))
    blocks = repaired.groupBy("conv_id", F.shiftright("row", BLOCK_BITS).alias("block")).agg(F.array_sort(F.collect_list(line)).alias("lines"))
    blocks = blocks.select("conv_id", "block", F.array_join("lines.line", "\n").alias("text")).repartition("conv_id").sortWithinPartitions("conv_id", "block")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for batch in batches:
            done = []
            for conv_id, text in zip(batch["conv_id"], batch["text"], strict=True):
                if state is not None and conv_id == last:
                    state.update(b"\n")
                else:
                    if state is not None:
                        done.append((last, state.hexdigest()))
                    last, state = conv_id, hashlib.sha256()
                state.update(text.encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if state is not None:
            yield pd.DataFrame([(last, state.hexdigest())], columns=["conv_id", "sha256"])

    return blocks.mapInPandas(digest, f"conv_id {dict(repaired.dtypes)['conv_id']}, sha256 string")
