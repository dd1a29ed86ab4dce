"""Every feed row validated by Spark equals the plain-Python statement of the rules."""

import pytest

from larder.operators import validate
from larder.sources.tables import Tables
from tests import bruteforce
from tests.conftest import data_dir


def fields_of(reason):
    if reason is None:
        return []
    return [part.split(":", 1)[0] for part in reason.split("; ")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_by_version(spark, folder):
    t = Tables(spark, data_dir(folder))
    for r in validate.validate_catalogue_by_version(t.catalogue_feed).collect():
        expected = bruteforce.by_version_failures(r.asDict())
        assert fields_of(r["rejection_reason"]) == expected, r
        assert r["is_valid"] == (not expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_v1_and_v2(spark, folder):
    t = Tables(spark, data_dir(folder))
    for r in validate.validate_catalogue_v1(t.catalogue_feed).collect():
        assert fields_of(r["rejection_reason"]) == bruteforce.catalogue_failures(r.asDict(), ("1.0",)), r
    for r in validate.validate_catalogue_v2(t.catalogue_feed).collect():
        assert fields_of(r["rejection_reason"]) == bruteforce.catalogue_failures(r.asDict(), ("1.0", "2.0")), r


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movements(spark, folder):
    t = Tables(spark, data_dir(folder))
    for r in validate.validate_movements(t.movement_feed).collect():
        assert fields_of(r["rejection_reason"]) == bruteforce.movement_failures(r.asDict()), r


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_catalogue_rows(spark, folder):
    t = Tables(spark, data_dir(folder))
    raw = [r.asDict() for r in t.catalogue_feed.collect()]
    expected = [
        (
            r["sku"],
            bruteforce.integer(r["min_stock"]),
            bruteforce.timestamp(r["published_at"]),
            r["supplier_id"] if r["schema_version"] == "2.0" else None,
        )
        for r in raw
        if not bruteforce.by_version_failures(r)
    ]
    got = [
        (r["sku"], r["min_stock"], r["published_at"], r["supplier_id"])
        for r in validate.align_catalogue_to_storage(t.catalogue_feed).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_movement_history(spark, folder):
    t = Tables(spark, data_dir(folder))
    raw_rows = t.movement_feed.collect()
    typed_rows = validate.feed_to_typed_history(t.movement_feed).collect()
    expected = sorted(
        (x["movement_id"] or "", repr(bruteforce.integer(x["quantity"])), repr(bruteforce.timestamp(x["occurred_at"])))
        for x in raw_rows
    )
    got = sorted((x["movement_id"] or "", repr(x["quantity"]), repr(x["occurred_at"])) for x in typed_rows)
    assert got == expected
