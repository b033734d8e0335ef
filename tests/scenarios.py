"""Builders of small raw-topic inputs for scenario tests. All payments,
merchants and rates here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

T0 = 1_706_745_600_000  # 2024-02-01 00:00:00 UTC in epoch ms
HOUR = 3_600_000

def event(**changes) -> dict:
    """A card purchase at a till in Shenzhen, as the acquiring system reports it, with changes."""
    purchase = {
        "payment_id": "PAY-T1", "event_id": "evt-1", "source_system": "ACQUIRING", "event_type": "CARD_PURCHASE",
        "status": "NEW", "currency": "CNY", "amount": "249.90", "card_token": "tok-41", "payee_id": "till-7",
        "event_ts": T0, "ingestion_ts": T0,
    }
    return purchase | changes


def messages(events, partition: int = 0, start_offset: int = 0, raw_values=()):
    """Raw rows: each event as JSON at consecutive offsets; ``raw_values``
    adds rows with the given bytes verbatim."""
    rows = []
    off = start_offset
    for e in events:
        value = json.dumps(e).encode()
        ts = dt.datetime.fromtimestamp(e.get("ingestion_ts", T0) / 1000 if isinstance(
            e.get("ingestion_ts"), int) else T0 / 1000, dt.timezone.utc)
        key = e.get("payment_id")
        rows.append((key.encode() if isinstance(key, str) else None, value, "payments.raw",
                     partition, off, ts))
        off += 1
    for v in raw_values:
        rows.append((None, v, "payments.raw", partition, off, dt.datetime.fromtimestamp(T0 / 1000, dt.timezone.utc)))
        off += 1
    return rows


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def fx_df(spark, rates=(("USD", 91.0), ("CNY", 12.5), ("EUR", 99.0))):
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    far = dt.datetime(2099, 12, 31, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(c, 1.0, r, when, far) for c, r in rates],
        "currency string, rate_to_eur double, rate_to_rub double, valid_from timestamp, valid_to timestamp",
    )


def merchants_df(spark):
    when = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [("MCH-0001", "Лавка у дома", "GROCERY", when), ("MCH-0002", "Joe's Diner", "FOOD", when)],
        "merchant_id string, merchant_name string, merchant_category string, valid_from timestamp",
    )
