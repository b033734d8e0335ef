"""Latency percentiles, with expected figures worked out by hand."""

import pytest

from paytrail.plans.metrics import latency_percentiles


def figures(spark, latencies):
    rows = [(1_000_000, 1_000_000 + ms) for ms in latencies]
    (row,) = latency_percentiles(spark.createDataFrame(rows, "event_ts long, processed_ts long")).collect()
    return row.versions, row.p50_s, row.p99_s


@pytest.mark.parametrize("latencies, expected", [
    ([], (0, None, None)),
    ([-5], (0, None, None)),
    ([0], (1, 0.0, 0.0)),
    ([3000, 1000, -1, 2000], (3, 2.0, 3.0)),
    # The two middle values lie far apart, in different slices.
    ([1000, 2000, 500_000, 90_000_000], (4, 251.0, 90_000.0)),
    # Of 200 values, the 198th counts.
    ([1000 * i for i in range(200, 0, -1)], (200, 100.5, 198.0)),
    ([7000] * 99 + [9000], (100, 7.0, 7.0)),
])
def test_percentiles(spark, latencies, expected):
    assert figures(spark, latencies) == expected
