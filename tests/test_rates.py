"""Conversion at the rate in force, with expected rates written by hand."""

import datetime as dt
from decimal import Decimal

from paytrail.operators import enrich


def at(*when):
    return dt.datetime(*when, tzinfo=dt.timezone.utc)


def rates_at(spark, rates, moments, currency="USD"):
    fx = spark.createDataFrame(rates, "currency string, valid_from timestamp, rate_to_rub double")
    events = spark.createDataFrame(
        [(i, currency, "2.00", int(m.timestamp() * 1000)) for i, m in enumerate(moments)], "id int, currency string, amount string, event_ts long"
    )
    found = enrich.convert_as_of(events, enrich.rate_intervals(fx)).orderBy("id").collect()
    assert all(r.amount_rub == 2 * r.exchange_rate for r in found)
    return [r.exchange_rate for r in found]


def test_a_rate_holds_until_the_next_across_months(spark):
    rates = [("USD", at(2023, 11, 10), 90.0), ("USD", at(2024, 2, 3, 12), 91.0), ("USD", at(2024, 2, 3, 12), 92.0), ("EUR", at(2024, 5, 1), 99.0)]
    moments = [at(2023, 11, 9), at(2023, 11, 10), at(2023, 12, 31), at(2024, 2, 3, 11), at(2024, 2, 3, 12), at(2024, 5, 2), at(2031, 1, 1)]
    assert rates_at(spark, rates, moments) == [Decimal(r) for r in (90, 90, 90, 90, 92, 92, 92)]
    assert rates_at(spark, rates, [at(2024, 4, 30), at(2024, 5, 1), at(2031, 1, 1)], "EUR") == [Decimal(r) for r in (97, 99, 99)]


def test_without_rates_the_fallback_applies(spark):
    assert rates_at(spark, [], [at(2024, 1, 1)]) == [Decimal(90)]
    assert rates_at(spark, [("USD", at(2024, 1, 1), 80.0)], [at(2024, 1, 1)], "RUB") == [Decimal(1)]
