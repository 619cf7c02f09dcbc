"""Glucose jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from eddyflow.plans import glucose as G
from tests.compare import assert_same

CASES = [
    (G.glucose_reading_parse, G.PARSED_READINGS_SQL),
    (G.glucose_positive_readings, G.POSITIVE_READINGS_SQL),
    (G.glucose_device_mean_30s, G.DEVICE_MEAN_30S_SQL),
    (G.glucose_device_mean_all_time, G.DEVICE_MEAN_ALL_TIME_SQL),
    (G.glucose_arrival_second_totals, G.ARRIVAL_SECOND_TOTALS_SQL),
    (G.glucose_arrival_sliding, G.ARRIVAL_SLIDING_SQL),
    (G.glucose_arrival_tumbling, G.ARRIVAL_TUMBLING_SQL),
    (G.glucose_device_outages, G.DEVICE_OUTAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_late_windows_never_exceed_complete_counts(spark, small):
    late = {(r.window_start, r.device_id): r.readings for r in G.glucose_late_reading_windows(spark, small).collect()}
    full = {(r.window_start, r.device_id): r.readings for r in G.glucose_device_mean_30s(spark, small).collect()}
    assert late
    # 10-second windows nest inside 30-second ones: summed per 30 s they never exceed the complete count
    from collections import Counter
    import datetime as dt

    agg = Counter()
    for (ws, dev), n in late.items():
        base = ws - dt.timedelta(seconds=ws.timestamp() % 30)
        agg[(base, dev)] += n
    for k, n in agg.items():
        assert n <= full[k]
