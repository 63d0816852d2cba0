"""Listings restored from a dump of texts; the rows are made up for the tests."""

from __future__ import annotations

import pytest

from roomflow.settings import LISTING_COLUMNS
from roomflow.sources.dump import restore_types


def dump(spark, *rows: dict):
    return spark.createDataFrame([tuple(r.get(c) for c in LISTING_COLUMNS) for r in rows],
                                 ", ".join(f"{c} string" for c in LISTING_COLUMNS))


def test_values_get_their_types_back(spark):
    texts = {"room_id": "7", "title": " two\nlines ", "address": "", "deposit": "9007199254740993", "area": "0.1"}
    counts = {"subway_count": "3.0", "nearest_subway_distance": "3.0m", "cafe_count": "2.5", "store_count": "4",
              "market_count": "9007199254740993.0", "hospital_count": ""}
    row, again, plain = restore_types(dump(
        spark, *[{"platform": "다방", **texts, **counts}] * 2, {"platform": "직방", "cafe_count": "5"})).collect()
    assert row == again and plain.cafe_count == 5 and plain.title is None
    assert (row.title, row.address, row.deposit, row.area) == (" two\nlines ", "", 9007199254740993, 0.1)
    assert [row[c] for c in counts] == [3, None, None, 4, 9007199254740993, None]


@pytest.mark.parametrize("row", [
    {"platform": "직방", "cafe_count": "3.0m"}, {"platform": "직방", "cafe_count": "3.5"},
    {"platform": "다방", "deposit": "much"}, {"platform": "다방", "latitude": "north"}])
def test_a_value_that_does_not_fit_stops_the_job(spark, row):
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        restore_types(dump(spark, row)).collect()
