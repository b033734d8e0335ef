"""A plain row-by-row model of the payment job, written independently of the
Spark operators, for comparing their results on small tables."""

from __future__ import annotations

import hashlib
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

SOURCES = ("ACQUIRING", "MOBILE_APP", "INTERNET_BANKING", "BATCH_TRANSFER")
CURRENCIES = ("RUB", "USD", "EUR", "CNY", "GBP", "CHF", "JPY", "AED", "TRY", "KZT")
NORMALISED = ("PENDING", "AUTHORIZED", "COMPLETED", "FAILED", "REFUNDED", "CANCELLED")
WORDS = {
    "ACQUIRING": ("NEW", "AUTH_OK", "SETTLED", "DECLINED", "REVERSED", "VOID"),
    "MOBILE_APP": ("processing", "authorized", "done", "failed", "refund", "cancelled"),
    "INTERNET_BANKING": ("INIT", "CONFIRMED", "EXECUTED", "ERROR", "REVERSED", "CANCELED"),
}
STATUS = {(s, w): n for s, ws in WORDS.items() for w, n in zip(ws, NORMALISED)}
STATUS.update({("BATCH_TRANSFER", "QUEUED"): "PENDING", ("BATCH_TRANSFER", "PROCESSED"): "COMPLETED",
               ("BATCH_TRANSFER", "REJECTED"): "FAILED"})
FALLBACK = {"USD": Decimal("90"), "EUR": Decimal("97"), "CNY": Decimal("12.5"), "GBP": Decimal("113")}
REQUIRED = ("event_id", "payment_id", "source_system", "event_type", "event_ts", "ingestion_ts",
            "amount", "currency", "status")
DAY_MS = 24 * 3600 * 1000
Q4 = Decimal("0.0001")
Q6 = Decimal("0.000001")


class Num(str):
    """A JSON number kept as its literal text."""

    def __new__(cls, text, integer):
        s = super().__new__(cls, text)
        s.integer = integer
        return s


def load(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def decode(value: bytes | None):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"), parse_int=lambda t: Num(t, True),
                         parse_float=lambda t: Num(t, False), parse_constant=lambda t: Num(t, False))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(obj, dict) or any(k not in obj for k in REQUIRED):
        return None
    ev = {}
    for k in ("event_ts", "ingestion_ts"):
        v = obj[k]
        if isinstance(v, Num) and v.integer:
            ev[k] = int(v)
        elif isinstance(v, str) and not isinstance(v, Num) and re.fullmatch("[0-9]+", v):
            ev[k] = int(v)
        else:
            return None
        if not -(2 ** 63) <= ev[k] < 2 ** 63:
            return None
    for k in ("event_id", "payment_id", "source_system", "event_type", "amount", "currency", "status",
              "payer_id", "payee_id", "merchant_id", "card_token"):
        v = obj.get(k)
        ev[k] = None if v is None else (str(v) if isinstance(v, str) else json.dumps(v))
    meta = obj.get("metadata")
    ev["metadata"] = {str(a): (b if isinstance(b, str) or b is None else str(b)) for a, b in meta.items()} \
        if isinstance(meta, dict) else {}
    return ev


def quoted(v: str) -> str:
    return repr(v)


def parse_amount(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    try:
        d = Decimal(text).quantize(Q4, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 14 else None


def verdict(ev):
    if ev is None:
        return "E001", None
    for f in ("event_id", "payment_id", "source_system", "event_type", "amount", "currency"):
        if not ev[f]:
            return "E002", f"Required field '{f}' is null or empty"
    if not ev["payment_id"].strip():
        return "E002", "payment_id is blank"
    if ev["source_system"] not in SOURCES:
        return "E004", f"Unknown source_system: {quoted(ev['source_system'])}"
    if ev["currency"] not in CURRENCIES:
        return "E003", f"Unknown currency: {quoted(ev['currency'])}"
    a = parse_amount(ev["amount"])
    if a is None:
        return "E001", f"amount is not a valid decimal: {quoted(ev['amount'])}"
    if a <= 0:
        return "E001", f"amount must be > 0, got {quoted(ev['amount'])}"
    if ev["event_ts"] > ev["ingestion_ts"] + 60_000:
        return "E001", f"event_ts is too far in future: {ev['event_ts']}"
    if ev["event_ts"] < ev["ingestion_ts"] - 30 * DAY_MS:
        return "E001", f"event_ts is older than 30 days: {ev['event_ts']}"
    if not ev["status"]:
        return "E002", "Required field 'status' is null or empty"
    return None, None


def latest_rates(fx_rows):
    best = {}
    for r in fx_rows:
        c = r["currency"]
        k = (r["valid_from"], r["rate_to_rub"])
        if c in CURRENCIES and (c not in best or k > best[c]):
            best[c] = k
    out = {}
    for c in CURRENCIES:
        if c == "RUB":
            out[c] = Decimal(1)
        elif c in best:
            out[c] = Decimal(repr(best[c][1])).quantize(Q6, rounding=ROUND_HALF_UP)
        else:
            out[c] = FALLBACK.get(c, Decimal(1))
    return out, set(best)


def latest_merchants(rows):
    best = {}
    for r in rows:
        k = (r["valid_from"], r["merchant_name"], r["merchant_category"])
        if r["merchant_id"] not in best or k > best[r["merchant_id"]]:
            best[r["merchant_id"]] = k
    return {m: (k[1], k[2]) for m, k in best.items()}


def content_hash(e):
    parts = [e["payment_id"], e["status_normalized"], e["event_type"],
             None if e["amount_rub"] is None else format(e["amount_rub"], "f"), e["merchant_id"],
             e["currency"]]
    return hashlib.sha256("|".join("None" if p is None else p for p in parts).encode()).hexdigest()


def run(folder):
    """(verdicts by (partition, offset), enriched valid events, versions)."""
    raw = load(folder, "raw_messages")
    rates, with_rows = latest_rates(load(folder, "fx_rates"))
    merchants = latest_merchants(load(folder, "merchant_dict"))
    verdicts, enriched = {}, []
    for r in raw:
        ev = decode(r["value"])
        code, msg = verdict(ev)
        verdicts[(r["partition"], r["offset"])] = (code, msg)
        if code is not None:
            continue
        e = dict(ev, partition=r["partition"], offset=r["offset"])
        e["status_normalized"] = STATUS.get((e["source_system"], e["status"]), e["status"].upper())
        e["amount_original"] = parse_amount(e["amount"])
        rate = rates[e["currency"]]
        e["exchange_rate"] = rate
        e["amount_rub"] = e["amount_original"] if e["currency"] == "RUB" else (
            e["amount_original"] * rate).quantize(Q4, rounding=ROUND_HALF_UP)
        mid = e["merchant_id"]
        look = re.sub(r"[^\w-]", "", mid) if mid is not None else None
        name_cat = merchants.get(look) if look else None
        e["merchant_name"], e["merchant_category"] = name_cat if name_cat else (None, None)
        e["field_hash"] = content_hash(e)
        enriched.append(e)
    return verdicts, enriched, versions(enriched)


def versions(enriched, event_time=False):
    by_key = {}
    for e in enriched:
        by_key.setdefault((e["payment_id"], e["source_system"]), []).append(e)
    out = []
    for key, evs in by_key.items():
        evs.sort(key=lambda e: (e["offset"], e["partition"]))
        memory, kept = {}, []
        for e in evs:
            t = memory.get(e["event_id"])
            if t is not None and e["ingestion_ts"] - t < DAY_MS:
                continue
            memory[e["event_id"]] = e["ingestion_ts"]
            kept.append(e)
        if event_time:
            kept.sort(key=lambda e: (e["event_ts"], e["offset"], e["partition"]))
        vs, last = [], None
        for e in kept:
            if last is not None and e["field_hash"] == last:
                continue
            last = e["field_hash"]
            vs.append(dict(e, version=len(vs) + 1))
        for i, v in enumerate(vs):
            v["effective_to"] = vs[i + 1]["event_ts"] if i + 1 < len(vs) else None
        out.extend(vs)
    return out
