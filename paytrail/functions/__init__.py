"""Column expressions shared by the operators; all are Spark built-ins."""

from paytrail.functions.columns import (
    amount_col,
    b64_plain,
    decimal_text,
    epoch_ms,
    from_epoch_ms,
    parse_amount,
    parse_plain_decimal,
    py_quoted,
    rate_col,
)

__all__ = [
    "amount_col",
    "b64_plain",
    "decimal_text",
    "epoch_ms",
    "from_epoch_ms",
    "parse_amount",
    "parse_plain_decimal",
    "py_quoted",
    "rate_col",
]
