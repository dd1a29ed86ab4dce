"""Small made-up feed and table rows for tests (none of it is real data)."""

from __future__ import annotations

import datetime as dt

from larder.schemas import CATALOGUE_FEED, DEAD_LETTERS, MOVEMENT_FEED, MOVEMENTS, PRODUCTS

LANDED = dt.datetime(2024, 2, 1, 12, 0, 0)


def catalogue_rows(spark, rows, feed_file="catalogue_test.csv", landed_at=LANDED):
    """rows: dicts of text fields; missing fields are null."""
    names = CATALOGUE_FEED.fieldNames()[2:]
    data = [(feed_file, landed_at, *[r.get(n) for n in names]) for r in rows]
    return spark.createDataFrame(data, CATALOGUE_FEED)


def movement_rows(spark, rows, feed_file="movements_test.csv", landed_at=LANDED):
    names = MOVEMENT_FEED.fieldNames()[2:]
    data = [(feed_file, landed_at, *[r.get(n) for n in names]) for r in rows]
    return spark.createDataFrame(data, MOVEMENT_FEED)


def products(spark, rows):
    names = PRODUCTS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PRODUCTS)


def ledger(spark, rows):
    names = MOVEMENTS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], MOVEMENTS)


def dead_letters(spark, rows):
    names = DEAD_LETTERS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], DEAD_LETTERS)


def cat(sku, label="Widget", category="FOOD", unit="PCS", min_stock="3", published_at="2024-01-15T08:00:00", version="1.0", supplier_id=None):
    return {
        "schema_version": version,
        "sku": sku,
        "label": label,
        "category": category,
        "unit": unit,
        "min_stock": min_stock,
        "published_at": published_at,
        "supplier_id": supplier_id,
    }


def mov(sku, kind="IN", quantity="10", movement_id=None, reason="restock", occurred_at="2024-02-10T10:00:00", version="1.0"):
    return {
        "schema_version": version,
        "movement_id": movement_id or f"m-{sku}-{kind}-{quantity}"[:36],
        "sku": sku,
        "movement_type": kind,
        "quantity": quantity,
        "reason": reason,
        "occurred_at": occurred_at,
    }
