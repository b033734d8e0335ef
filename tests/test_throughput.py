"""Trailing-minute rates, with expected rows written by hand."""

import scenarios as sc

from paytrail.plans import metrics
from paytrail.plans.flow import PaymentRun


def seconds(df):
    """(stream, seconds since the scenario's start, items) of each row."""
    return sorted((r.stream, round(r.ts.timestamp() - sc.T0 / 1000), r["items"]) for r in df.collect())


def test_rates_follow_the_message_that_causes_an_item(spark):
    opened = sc.event(event_id="a")
    settled = sc.event(event_id="b", status="SETTLED", event_ts=sc.T0 + 1, ingestion_ts=sc.T0 + 30_000)
    rejected = sc.event(event_id="c", currency="ZZZ", ingestion_ts=sc.T0 + 30_000)
    late = sc.event(event_id="d", status="VOID", event_ts=sc.T0 - sc.HOUR, ingestion_ts=sc.T0 + 59_999)
    run = PaymentRun(spark, sc.raw_df(spark, sc.messages([opened, settled, rejected, late])), sc.fx_df(spark), sc.merchants_df(spark))
    found = seconds(metrics.throughput_rate(metrics.stream_items(run), step_seconds=30))
    # An item counts from the next multiple of the step to a minute after it; one at a multiple not yet there.
    assert found == sorted([
        ("raw", 30, 1), ("raw", 60, 4), ("raw", 90, 3), ("dlq", 60, 1), ("dlq", 90, 1), ("late", 60, 1), ("late", 90, 1),
        ("versions", 30, 1), ("versions", 60, 3), ("versions", 90, 2), ("processed", 30, 1), ("processed", 60, 5), ("processed", 90, 4),
    ])


def test_each_item_counts_in_six_rows_by_default(spark):
    items = spark.sql("select 'raw' stream, timestamp_millis(1706745600000 + id * 777) timestamp, 1 n from range(1000)")
    rows = metrics.throughput_rate(items).collect()
    assert sum(r["items"] for r in rows) == 6000
    assert all(r.ts.timestamp() % 10 == 0 and r.per_second == r["items"] / 60 for r in rows)
