"""Days that close once, and database tables read by key range."""

from __future__ import annotations

import pytest

from eddyflow.plans import day_close
from eddyflow.sources.databases import key_ranges
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_days_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(day_close.balance_day_close(spark, data_dir), day_close.DAY_CLOSE_SQL, data_dir)


def test_ranges_of_few_keys():
    assert key_ranges("k", None, None, 4) == key_ranges("k", 3, 3, 4) == ["1 = 1"]
    assert key_ranges("k", 1, 2, 8) == ["k < 2 OR k IS NULL", "k >= 2"]
