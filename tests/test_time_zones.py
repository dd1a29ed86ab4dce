"""Results do not depend on the session time zone."""

import pytest

from larder.plans import runs
from tests.conftest import data_dir
from tests.helpers import rows_of

QUERIES = ["align_catalogue_to_storage", "feed_to_typed_history", "catalogue_upsert", "movements_by_month", "dead_letter_aging", "stock_as_of"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_in_another_time_zone(spark, name):
    query = getattr(runs, name)
    where = data_dir("odd")
    utc = rows_of(query(spark, where))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = rows_of(query(spark, where))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
