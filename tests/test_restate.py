"""A stored history restated with corrected dimensions, checked by hand. The
payments, rates and merchants are made up for the tests."""

import datetime as dt

import scenarios as sc
from paytrail.plans.restate import RESTATED, reenrich_history
from paytrail.streaming.job import enriched_history_schema


def at(month, day=1):
    return dt.datetime(2024, month, day, tzinfo=dt.timezone.utc)


def stored(payment, currency, amount, rate, rub, merchant="", name="", category=""):
    values = dict(
        payment_id=payment, version=1, event_id=payment, source_system="ACQUIRING", event_type="CARD_PURCHASE", status_normalized="COMPLETED",
        event_ts=at(2), effective_from=at(2), effective_to=None, processed_ts=at(2), amount_original=amount, currency_original=currency,
        amount_rub=rub, exchange_rate=rate, payer_id="", payee_id="", merchant_id=merchant, merchant_name=name, merchant_category=category,
        card_token="", is_current=1, field_hash="old", processed_at=at(2),
    )
    return tuple(values.values())


def test_rates_and_merchants_are_corrected_once(spark):
    rates = spark.createDataFrame(
        [("USD", at(1), 80.0), ("USD", at(1, 20), 0.0), ("USD", at(3), 95.0), ("EUR", at(3), 99.0), ("GBP", at(3), 110.0)],
        "currency string, valid_from timestamp, rate_to_rub double",
    )
    log = spark.createDataFrame([
        stored("usd", "USD", "2.5", "0.000000", "0.0000", "MCH-0001 ", "old name", "OLD"),
        stored("eur", "EUR", "2", "90.000000", "1.0000", "MCH-9999", "kept", "KEPT"),
        stored("gbp", "GBP", "1", "0.000000", "0.0000"),
        stored("rub", "RUB", "3", "5.000000", "15.0000"),
        stored("text", "USD", "1e3", "80.000000", "7.0000"),
    ], enriched_history_schema())
    first = reenrich_history(log, rates, sc.merchants_df(spark)).persist()
    found = {r.payment_id: r for r in first.collect()}
    assert {k: (r.exchange_rate, r.amount_rub, r.merchant_name, r.merchant_category) for k, r in found.items()} == {
        "usd": ("80.000000", "200.0000", "Лавка у дома", "GROCERY"), "eur": ("90.000000", "180.0000", "kept", "KEPT"),
        "gbp": ("113.000000", "113.0000", "", ""), "rub": ("1.000000", "3.0000", "", ""), "text": ("80.000000", "7.0000", "", ""),
    }
    assert {k for k, r in found.items() if not r.changed} == {"text"} and found["text"].field_hash == "old"
    again = reenrich_history(first.drop("changed"), rates, sc.merchants_df(spark))
    assert again.filter("changed").count() == 0
    assert sorted(again.select("payment_id", *RESTATED).collect()) == sorted(first.select("payment_id", *RESTATED).collect())
