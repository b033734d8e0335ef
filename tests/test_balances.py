"""Daily balances, with expected rows written by hand."""

import datetime as dt
from decimal import Decimal

from paytrail.plans.balances import daily_status_balance

SCHEMA = """payment_id string, source_system string, version long, status_normalized string, amount_rub string,
    event_ts timestamp, effective_from timestamp, effective_to timestamp, processed_at timestamp"""


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def version(payment, number, status, amount, start, end=None):
    return payment, "ACQUIRING", number, status, amount, start, start, end, at(9)


def balances(spark, rows):
    found = daily_status_balance(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted((r.day.day, r.status_normalized, r.payments, r.amount_rub) for r in found)


def test_days_without_events_and_a_change_at_midnight(spark):
    rows = [
        version("a", 1, "PENDING", "10.5", at(1, 8), at(4)), version("a", 2, "COMPLETED", "10.5", at(4)),
        version("b", 1, "PENDING", "n/a", at(1, 9), at(1, 10)), version("b", 2, "FAILED", "n/a", at(1, 10)),
    ]
    ten, none = Decimal("10.5000"), Decimal("0.0000")
    assert balances(spark, rows) == [
        (1, "FAILED", 1, none), (1, "PENDING", 1, ten), (2, "FAILED", 1, none), (2, "PENDING", 1, ten),
        (3, "FAILED", 1, none), (3, "PENDING", 1, ten), (4, "COMPLETED", 1, ten), (4, "FAILED", 1, none),
    ]


def test_the_highest_version_counts_where_intervals_overlap(spark):
    rows = [
        version("a", 1, "PENDING", "1", at(1)), version("a", 2, "AUTHORIZED", "2", at(2), at(4)),
        version("a", 3, "FAILED", "3", at(5), at(3)),
    ]
    assert [(d, s) for d, s, *_ in balances(spark, rows)] == [(1, "PENDING"), (2, "AUTHORIZED"), (3, "AUTHORIZED"), (4, "PENDING"), (5, "PENDING")]


def test_an_empty_history_gives_no_rows(spark):
    assert balances(spark, []) == []
