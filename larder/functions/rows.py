"""Row-level helpers: keep one row per key, month labels, null-safe change tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc(c: str | Column) -> list[str | Column]:
    """Ascending, nulls first (the order ``min`` of a struct uses)."""
    return [c]


def asc_nulls_last(c: str | Column) -> list[str | Column]:
    return [(F.col(c) if isinstance(c, str) else c).isNull(), c]


def desc_timestamp(c: str | Column) -> list[Column]:
    """Newest first, nulls last, for a TIMESTAMP_NTZ column (no time-zone conversion)."""
    column = F.col(c) if isinstance(c, str) else c
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return [column.isNull(), -F.timestamp_diff("MICROSECOND", epoch, column)]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``, then by the remaining columns.

    This is an aggregation (``min`` of a struct), not a window, so each task
    first reduces its own rows to one per key before the shuffle. A key that
    holds a third of all rows costs one row per task to move, not a third of the
    table in one sort. Columns that ``order`` names aren't carried again beside it.
    """
    named = dict.fromkeys(o for o in order if isinstance(o, str) and o not in keys)
    payload = [c for c in df.columns if c not in keys and c not in named]
    fields = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    ranked = F.struct(*fields, *[F.col(c).alias(f"_c{i}") for i, c in enumerate(payload)])
    picked = df.groupBy(*keys).agg(F.min(ranked).alias("_pick"))
    places = {o: f"_o{i}" for i, o in reversed(list(enumerate(order))) if isinstance(o, str)} | {c: f"_c{i}" for i, c in enumerate(payload)}
    return picked.select(*[F.col(c) if c in keys else F.col("_pick")[places[c]].alias(c) for c in df.columns])


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_label(c: str | Column) -> Column:
    """'yyyy-MM' of a TIMESTAMP_NTZ or DATE, with no time-zone shift."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def month_start(c: str | Column) -> Column:
    """First day of the month of a TIMESTAMP_NTZ, as a DATE.

    Grouping on this (4 bytes, no formatting) and labelling only the aggregated
    rows with ``month_label`` keeps string formatting out of the per-row path.
    """
    return F.trunc((F.col(c) if isinstance(c, str) else c).cast("date"), "month")


def null_safe_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, where null equals null."""
    out = F.lit(False)
    for a, b in zip(left, right, strict=True):
        out = out | ~a.eqNullSafe(b)
    return out
