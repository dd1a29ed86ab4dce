"""Declarative data contracts and the built-in catalogue and movement contracts.

A contract is a list of fields, each with rules written as Spark column
predicates, plus cross-field checks that run only once every field passes.
Versioned contracts pick a row's contract from its version field. Nothing here
runs Python per row: a contract compiles to one projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import rules


@dataclass(frozen=True)
class Rule:
    """One check on a non-null value; ``message`` explains a failure."""

    message: str
    ok: Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """A contract field: its rules, whether it is required, and how to type it."""

    name: str
    rules: tuple[Rule, ...] = ()
    required: bool = True
    parse: Callable[[Column], Column] | None = None
    dtype: str = "string"

    def typed(self, value: Column) -> Column:
        out = self.parse(value) if self.parse else value
        return out.cast(self.dtype)


@dataclass(frozen=True)
class Check:
    """A cross-field rule over typed values, reported under ``field``."""

    field: str
    message: str
    ok: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class Contract:
    name: str
    fields: tuple[Field, ...]
    checks: tuple[Check, ...] = ()

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def get(self, name: str) -> Field | None:
        return next((f for f in self.fields if f.name == name), None)


@dataclass(frozen=True)
class VersionedContract:
    """Contracts keyed by the text of a version field; other versions are rejected."""

    version_field: str
    versions: Mapping[str, Contract] = field(default_factory=dict)

    def storage_fields(self) -> list[Field]:
        """Union of the versions' fields in version order, first occurrence wins."""
        seen: dict[str, Field] = {}
        for version in sorted(self.versions):
            for f in self.versions[version].fields:
                if f.name != self.version_field and f.name not in seen:
                    seen[f.name] = f
        return list(seen.values())


# Rule constructors ---------------------------------------------------------


def exactly(*values: str) -> Rule:
    return Rule(f"not {' or '.join(repr(v) for v in values)}", lambda c: rules.one_of(c, values))


def pattern(regex: str, message: str) -> Rule:
    return Rule(message, lambda c: rules.matches(c, regex))


def length(low: int, high: int) -> Rule:
    return Rule(f"length not {low} to {high}", lambda c: rules.length_between(c, low, high))


def member(values: Iterable[str]) -> Rule:
    values = tuple(values)
    return Rule(f"not one of {', '.join(values)}", lambda c: rules.one_of(c, values))


def integer_text(minimum: int | None = None) -> Rule:
    def ok(c: Column) -> Column:
        value = rules.integer_text_value(c)
        test = value.isNotNull()
        if minimum is not None:
            test = test & (value >= minimum)
        return F.coalesce(test, F.lit(False))

    bound = "" if minimum is None else f" >= {minimum}"
    return Rule(f"not a 32-bit integer{bound}", ok)


def iso_datetime() -> Rule:
    return Rule("not an ISO date-time", rules.is_iso_datetime)


# Built-in contracts --------------------------------------------------------

# Allowed values of the catalogue and movement enumerations.
CATEGORIES = ("FOOD", "ELEC", "TOOLS", "CLOTHING", "OTHER")
UNITS = ("PCS", "KG", "L", "BOX")
MOVEMENT_TYPES = ("IN", "OUT", "ADJUST")

# A product code: 'SKU-' and five ASCII digits, nothing more.
SKU_PATTERN = r"\ASKU-[0-9]{5}\z"

_SKU = Field("sku", (pattern(SKU_PATTERN, "not SKU- and five digits"),))
_LABEL = Field("label", (length(3, 200),))
_CATEGORY = Field("category", (member(CATEGORIES),))
_UNIT = Field("unit", (member(UNITS),))
_MIN_STOCK = Field("min_stock", (integer_text(minimum=0),), parse=rules.integer_text_value, dtype="int")
_PUBLISHED_AT = Field(
    "published_at", (iso_datetime(),), parse=rules.iso_datetime_value, dtype="timestamp_ntz"
)

CATALOGUE_V1 = Contract(
    "catalogue 1.0",
    (Field("schema_version", (exactly("1.0"),)), _SKU, _LABEL, _CATEGORY, _UNIT, _MIN_STOCK, _PUBLISHED_AT),
)

CATALOGUE_V2 = Contract(
    "catalogue 2.0",
    (
        Field("schema_version", (exactly("1.0", "2.0"),)),
        _SKU,
        _LABEL,
        _CATEGORY,
        _UNIT,
        _MIN_STOCK,
        _PUBLISHED_AT,
        Field("supplier_id", required=False),
    ),
)

CATALOGUE_CONTRACTS = VersionedContract("schema_version", {"1.0": CATALOGUE_V1, "2.0": CATALOGUE_V2})

MOVEMENT_V1 = Contract(
    "movement 1.0",
    (
        Field("schema_version", (exactly("1.0"),)),
        Field("movement_id"),
        _SKU,
        Field("movement_type", (member(MOVEMENT_TYPES),)),
        Field("quantity", (integer_text(),), parse=rules.integer_text_value, dtype="int"),
        Field("reason", (length(1, 500),)),
        Field("occurred_at", (iso_datetime(),), parse=rules.iso_datetime_value, dtype="timestamp_ntz"),
    ),
    (
        Check("quantity", "must not be 0", lambda v: v["quantity"] != 0),
        Check(
            "quantity",
            "OUT requires quantity < 0",
            lambda v: ~((v["movement_type"] == "OUT") & (v["quantity"] >= 0)),
        ),
    ),
)

# Dead-letter statuses and the reason an orphan is parked with.
PENDING = "PENDING"
REPLAYED = "REPLAYED"
ABANDONED = "ABANDONED"
UNKNOWN_SKU = "unknown_sku"

# Column limits of the stored tables, in code points.
PRODUCT_LIMITS = {"sku": 20, "label": 200, "category": 20, "unit": 10, "supplier_id": 50}
MOVEMENT_LIMITS = {"movement_id": 36, "sku": 20, "movement_type": 10}
DEAD_LETTER_LIMITS = {"movement_id": 36, "sku": 20, "movement_type": 10, "status": 20}

# Extra checks a feed row must pass before it is stored.
CATALOGUE_STORE_LIMITS = {"supplier_id": 50}
MOVEMENT_STORE_LIMITS = {"movement_id": 36}
