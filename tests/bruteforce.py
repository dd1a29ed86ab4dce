"""Plain-Python statements of the feed rules, used to check the Spark validators row by row."""

from __future__ import annotations

import datetime as dt
import re

SKU = re.compile(r"SKU-[0-9]{5}")
INTEGER = re.compile(r"-?[0-9]+(\.0)?")
ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?(Z|([+-])([0-9]{2}):([0-9]{2}))?"
)


def integer(text):
    if text is None or not INTEGER.fullmatch(text):
        return None
    value = int(text[:-2] if text.endswith(".0") else text)
    return value if -(2**31) <= value < 2**31 else None


def timestamp(text):
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = int((m.group(7) or "0").ljust(6, "0"))
    try:
        local = dt.datetime(y, mo, d, h, mi, s, frac)
    except ValueError:
        return None
    if m.group(9):
        oh, om = int(m.group(10)), int(m.group(11))
        if oh > 23 or om > 59:
            return None
        sign = -1 if m.group(9) == "-" else 1
        local = local - sign * dt.timedelta(hours=oh, minutes=om)
    return local


def catalogue_failures(row, version_rule):
    fails = []
    v = row["schema_version"]
    if v is None or v not in version_rule:
        fails.append("schema_version")
    if row["sku"] is None or not SKU.fullmatch(row["sku"]):
        fails.append("sku")
    if row["label"] is None or not 3 <= len(row["label"]) <= 200:
        fails.append("label")
    if row["category"] not in ("FOOD", "ELEC", "TOOLS", "CLOTHING", "OTHER"):
        fails.append("category")
    if row["unit"] not in ("PCS", "KG", "L", "BOX"):
        fails.append("unit")
    ms = integer(row["min_stock"])
    if ms is None or ms < 0:
        fails.append("min_stock")
    if timestamp(row["published_at"]) is None:
        fails.append("published_at")
    return fails


def by_version_failures(row):
    v = row["schema_version"]
    if v == "1.0":
        return catalogue_failures(row, ("1.0",))
    if v == "2.0":
        return catalogue_failures(row, ("1.0", "2.0"))
    return ["schema_version"]


def movement_failures(row):
    fails = []
    if row["schema_version"] != "1.0":
        fails.append("schema_version")
    if row["movement_id"] is None:
        fails.append("movement_id")
    if row["sku"] is None or not SKU.fullmatch(row["sku"]):
        fails.append("sku")
    if row["movement_type"] not in ("IN", "OUT", "ADJUST"):
        fails.append("movement_type")
    q = integer(row["quantity"])
    if q is None:
        fails.append("quantity")
    if row["reason"] is None or not 1 <= len(row["reason"]) <= 500:
        fails.append("reason")
    if timestamp(row["occurred_at"]) is None:
        fails.append("occurred_at")
    if not fails:  # the rules are separate: an OUT row of 0 breaks both
        fails += ["quantity"] * ((q == 0) + (row["movement_type"] == "OUT" and q >= 0))
    return fails
