"""Column profiles against SQL and made-up rows."""

from __future__ import annotations

import pytest

from quayside.plans import profile
from quayside.plans.feeds import LINK

from conftest import assert_matches_sql, rows_of


@pytest.mark.parametrize("size", ["small_dir", "odd_dir"])
def test_profile_matches_sql(spark, request, size):
    data_dir = request.getfixturevalue(size)
    assert_matches_sql(profile.feed_column_profile(spark, data_dir), data_dir, profile.FEED_COLUMN_PROFILE_SQL)


def test_odd_values(spark):
    rows = [("", "  ", None), ("7", "\n", None), ("7", "é🙂", None), ("b", "é🙂", None), ("b", "A", None), ("+1.5", "a", None)]
    got = rows_of(profile.column_profile(spark.createDataFrame(rows, "mid string, id string, sid string"), LINK))
    assert got == [
        ("link", "id", 1, 6, 0, 1, 0, 5, 2, "é🙂", 2),
        ("link", "mid", 0, 6, 0, 1, 3, 4, 4, "7", 2),
        ("link", "sid", 2, 6, 6, 0, 0, 0, None, None, 0),
    ]
    empty = rows_of(profile.column_profile(spark.createDataFrame([], "mid string, id string, sid string"), LINK))
    assert [r[3:] for r in empty] == [(0, 0, 0, 0, 0, None, None, 0)] * 3
