"""Payer activity against a plain look at every earlier payment."""

import random
import re
from decimal import Decimal

import pytest

import model
from folders import data_dir
from paytrail import jobs
from paytrail.plans import activity

HOUR = 3_600_000


def expected(payments):
    """{(payment, source): (payments_1h, payments_24h, amount, merchants, since_last_s)} by looking back from each payment."""
    by_payer, out = {}, {}
    for p in payments:
        if p["payer_id"]:
            by_payer.setdefault(p["payer_id"], []).append(p)
    for group in by_payer.values():
        for p in group:
            earlier = [q for q in group if q["event_ts"] < p["event_ts"]]
            day = [q for q in earlier if p["event_ts"] - q["event_ts"] <= 24 * HOUR]
            shops = {re.sub(r"[^\w-]", "", q["merchant_id"] or "") for q in day} - {""}
            since = (p["event_ts"] - max(q["event_ts"] for q in earlier)) / 1000 if earlier else None
            out[p["payment_id"], p["source_system"]] = (
                sum(p["event_ts"] - q["event_ts"] <= HOUR for q in day), len(day), sum((q["amount_rub"] or Decimal(0) for q in day), Decimal(0)), len(shops), since,
            )
    return out


def found(df):
    rows = df.collect()
    result = {(r.payment_id, r.source_system): (r.payments_1h, r.payments_24h, r.amount_rub_24h, r.merchants_24h, r.since_last_s) for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_topic(spark, folder):
    path = data_dir(folder)
    versions = model.run(path)[2]
    assert found(jobs.payer_activity(spark, path)) == expected([v for v in versions if v["version"] == 1])


def test_busy_payer_with_ties_bounds_and_gaps(spark):
    rng = random.Random(3)
    times = [rng.choice([HOUR // 2, HOUR, 24 * HOUR, 1]) * rng.randrange(60) for _ in range(400)]
    payments = [
        {"payment_id": f"p{i}", "source_system": "ACQUIRING", "version": 1, "payer_id": rng.choice(["busy", "busy", "busy", "quiet", "", None]),
         "merchant_id": rng.choice(["m1", "m 1", "m2", "m3", "", " ", None]), "event_ts": at, "amount_rub": rng.choice([Decimal("1.5000"), Decimal("20.0001"), None])}
        for i, at in enumerate(times)
    ]
    schema = "payment_id string, source_system string, version long, payer_id string, merchant_id string, event_ts long, amount_rub decimal(18,4)"
    df = spark.createDataFrame([tuple(p.values()) for p in payments], schema)
    assert found(activity.payer_activity(df)) == expected(payments)
    assert found(activity.payer_activity(df, slot_ms=7)) == expected(payments)
    assert found(activity.payer_activity(df.limit(0))) == {}
