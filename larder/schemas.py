"""Schemas of the stored tables and of the raw feed rows."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("sku", StringType()),
    ("label", StringType()),
    ("category", StringType()),
    ("unit", StringType()),
    ("min_stock", IntegerType()),
    ("supplier_id", StringType()),
    ("published_at", TimestampNTZType()),
    ("inserted_at", TimestampNTZType()),
)

MOVEMENTS = _schema(
    ("movement_id", StringType()),
    ("sku", StringType()),
    ("movement_type", StringType()),
    ("quantity", IntegerType()),
    ("reason", StringType()),
    ("occurred_at", TimestampNTZType()),
    ("inserted_at", TimestampNTZType()),
)

DEAD_LETTERS = _schema(
    ("id", LongType()),
    ("movement_id", StringType()),
    ("sku", StringType()),
    ("movement_type", StringType()),
    ("quantity", IntegerType()),
    ("reason", StringType()),
    ("occurred_at", TimestampNTZType()),
    ("rejection_reason", StringType()),
    ("rejected_at", TimestampNTZType()),
    ("status", StringType()),
)

CATALOGUE_FEED = _schema(
    ("feed_file", StringType()),
    ("landed_at", TimestampNTZType()),
    ("schema_version", StringType()),
    ("sku", StringType()),
    ("label", StringType()),
    ("category", StringType()),
    ("unit", StringType()),
    ("min_stock", StringType()),
    ("published_at", StringType()),
    ("supplier_id", StringType()),
)

MOVEMENT_FEED = _schema(
    ("feed_file", StringType()),
    ("landed_at", TimestampNTZType()),
    ("schema_version", StringType()),
    ("movement_id", StringType()),
    ("sku", StringType()),
    ("movement_type", StringType()),
    ("quantity", StringType()),
    ("reason", StringType()),
    ("occurred_at", StringType()),
)

# The movement feed with quantity and occurred_at typed.
TYPED_MOVEMENT_FEED = StructType(
    [
        StructField(f.name, {"quantity": IntegerType(), "occurred_at": TimestampNTZType()}.get(f.name, f.dataType), True)
        for f in MOVEMENT_FEED.fields
    ]
)

TABLES = {
    "products": PRODUCTS,
    "movements": MOVEMENTS,
    "dead_letters": DEAD_LETTERS,
    "catalogue_feed": CATALOGUE_FEED,
    "movement_feed": MOVEMENT_FEED,
}

PRODUCT_COLUMNS = PRODUCTS.fieldNames()
MOVEMENT_COLUMNS = MOVEMENTS.fieldNames()
DEAD_LETTER_COLUMNS = DEAD_LETTERS.fieldNames()
CATALOGUE_FEED_COLUMNS = CATALOGUE_FEED.fieldNames()
MOVEMENT_FEED_COLUMNS = MOVEMENT_FEED.fieldNames()

__all__ = [
    "BooleanType",
    "CATALOGUE_FEED",
    "CATALOGUE_FEED_COLUMNS",
    "DEAD_LETTERS",
    "DEAD_LETTER_COLUMNS",
    "MOVEMENTS",
    "MOVEMENT_COLUMNS",
    "MOVEMENT_FEED",
    "MOVEMENT_FEED_COLUMNS",
    "PRODUCTS",
    "PRODUCT_COLUMNS",
    "TABLES",
    "TYPED_MOVEMENT_FEED",
]
