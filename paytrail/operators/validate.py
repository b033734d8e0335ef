"""Validation of decoded events and the dead letters of rejected ones.

Every message gets exactly one verdict: valid (null code and message) or the
code and message of the first failing rule. Rules are plain column
expressions, so the whole verdict is one ``CASE`` evaluated in the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.functions import b64_plain, from_epoch_ms, parse_amount, py_quoted
from paytrail.vocab import (
    ALLOWED_CURRENCIES,
    ALLOWED_SOURCES,
    E_CURRENCY,
    E_INVALID,
    E_MISSING,
    E_SOURCE,
    MAX_AGE_MS,
    MAX_FUTURE_SKEW_MS,
)

# Fields that must be present and non-empty, checked in this order.
REQUIRED_FIELDS = ("event_id", "payment_id", "source_system", "event_type", "amount", "currency")

UNDECODABLE_MESSAGE = "event could not be decoded: not a JSON object with all required fields"


def _rules(
    clock_ms: Column,
    sources: tuple[str, ...],
    currencies: tuple[str, ...],
) -> list[tuple[Column, str, Column]]:
    """(failure condition, code, message) in the order they are checked."""
    rules: list[tuple[Column, str, Column]] = [
        (~F.col("decoded"), E_INVALID, F.lit(UNDECODABLE_MESSAGE)),
    ]
    for name in REQUIRED_FIELDS:
        c = F.col(name)
        rules.append(
            (c.isNull() | (c == ""), E_MISSING, F.lit(f"Required field '{name}' is null or empty"))
        )
    rules.append((F.col("payment_id").rlike(r"(?U)^\s*$"), E_MISSING, F.lit("payment_id is blank")))
    rules.append(
        (
            ~F.col("source_system").isin(*sources),
            E_SOURCE,
            F.concat(F.lit("Unknown source_system: "), py_quoted("source_system")),
        )
    )
    rules.append(
        (
            ~F.col("currency").isin(*currencies),
            E_CURRENCY,
            F.concat(F.lit("Unknown currency: "), py_quoted("currency")),
        )
    )
    amount = parse_amount("amount")
    rules.append(
        (
            amount.isNull(),
            E_INVALID,
            F.concat(F.lit("amount is not a valid decimal: "), py_quoted("amount")),
        )
    )
    rules.append(
        (amount <= 0, E_INVALID, F.concat(F.lit("amount must be > 0, got "), py_quoted("amount")))
    )
    ts = F.col("event_ts")
    rules.append(
        (
            ts > clock_ms + F.lit(MAX_FUTURE_SKEW_MS),
            E_INVALID,
            F.concat(F.lit("event_ts is too far in future: "), ts.cast("string")),
        )
    )
    rules.append(
        (
            ts < clock_ms - F.lit(MAX_AGE_MS),
            E_INVALID,
            F.concat(F.lit("event_ts is older than 30 days: "), ts.cast("string")),
        )
    )
    status = F.col("status")
    rules.append(
        (status.isNull() | (status == ""), E_MISSING, F.lit("Required field 'status' is null or empty"))
    )
    return rules


def with_verdict(
    decoded: DataFrame,
    clock: Column | None = None,
    sources: tuple[str, ...] = ALLOWED_SOURCES,
    currencies: tuple[str, ...] = ALLOWED_CURRENCIES,
) -> DataFrame:
    """Add ``error_code`` and ``error_message``: the first failing rule, or nulls.

    ``clock`` is the validation time in epoch milliseconds; it defaults to the
    event's own ``ingestion_ts`` so that replays judge events as they were
    judged live. Pass ``F.unix_millis(F.current_timestamp())`` for wall time.
    """
    clock_ms = F.col("ingestion_ts") if clock is None else clock
    code: Column | None = None
    message: Column | None = None
    for cond, c, m in _rules(clock_ms, tuple(sources), tuple(currencies)):
        cond = F.coalesce(cond, F.lit(False))
        if code is None:
            code, message = F.when(cond, F.lit(c)), F.when(cond, m)
        else:
            code, message = code.when(cond, F.lit(c)), message.when(cond, m)
    # Valid messages, by far the most, don't go through the rules again for a message.
    message = F.when(F.col("error_code").isNotNull(), message)
    return decoded.withColumn("error_code", code).withColumn("error_message", message)


def split_valid(verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) streams of messages that carry a verdict."""
    return (
        verdicts.filter(F.col("error_code").isNull()),
        verdicts.filter(F.col("error_code").isNotNull()),
    )


def failure_time_ms(invalid: DataFrame, clock: Column | None = None) -> Column:
    """Processing time of a rejection: the clock column when given, otherwise
    the event's ingestion time when it decodes, else the broker timestamp."""
    if clock is not None:
        return clock
    return F.coalesce(
        F.when(F.col("decoded"), F.col("ingestion_ts")), F.unix_millis(F.col("timestamp"))
    )


def dead_letter_feed(invalid: DataFrame, clock: Column | None = None) -> DataFrame:
    """Dead-letter records: origin coordinates, verdict, failure time and the
    exact original bytes as base64."""
    return invalid.select(
        F.col("topic").alias("original_topic"),
        F.col("partition").alias("original_partition"),
        F.col("offset").alias("original_offset"),
        "error_code",
        "error_message",
        failure_time_ms(invalid, clock).alias("failed_at_ts"),
        F.coalesce(b64_plain(F.col("value")), F.lit("")).alias("original_payload_b64"),
    )


def dead_letter_json(feed: DataFrame) -> DataFrame:
    """Dead-letter records as topic messages (``key`` null, ``value`` JSON)."""
    return feed.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct(*feed.columns)).cast("binary").alias("value"),
    )


def utf8_text(c: Column) -> Column:
    """Bytes as UTF-8 text, each malformed sequence replaced by U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def dead_letter_rows(invalid: DataFrame, clock: Column | None = None) -> DataFrame:
    """Rows of the stored dead-letter table; null strings never appear."""
    return invalid.select(
        "partition",
        "offset",
        F.coalesce(F.col("event_id"), F.lit("")).alias("event_id"),
        F.coalesce(utf8_text(F.col("value")), F.lit("")).alias("payload"),
        "error_code",
        "error_message",
        F.coalesce(F.col("topic"), F.lit("")).alias("source_topic"),
        from_epoch_ms(failure_time_ms(invalid, clock)).alias("received_at"),
    )
