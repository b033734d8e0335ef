"""Small column helpers built from Spark's own functions, so that every
expression stays inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytrail.vocab import AMOUNT_PRECISION, AMOUNT_SCALE, RATE_PRECISION, RATE_SCALE

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_quoted(c) -> Column:
    """Quote a string the way Python's ``repr`` does for text values: single
    quotes, double quotes when the text holds a single quote but no double
    quote, and backslash escapes for backslash, tab, newline and carriage
    return. Error messages quote offending values this way."""
    c = _col(c)
    esc = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    esc = F.replace(esc, F.lit("\t"), F.lit("\\t"))
    esc = F.replace(esc, F.lit("\n"), F.lit("\\n"))
    esc = F.replace(esc, F.lit("\r"), F.lit("\\r"))
    has_single = F.instr(c, "'") > 0
    has_double = F.instr(c, '"') > 0
    return (
        F.when(has_single & ~has_double, F.concat(F.lit('"'), esc, F.lit('"')))
        .otherwise(F.concat(F.lit("'"), F.replace(esc, F.lit("'"), F.lit("\\'")), F.lit("'")))
    )


def b64_plain(c) -> Column:
    """Standard base64 with padding and without the line breaks that Spark's
    ``base64`` inserts every 76 characters."""
    return F.regexp_replace(F.base64(_col(c)), r"[\r\n]", "")


def parse_plain_decimal(c, precision: int, scale: int) -> Column:
    """Read text as ``decimal(precision, scale)``, rounding half-up; null when
    the text is not a plain decimal or does not fit."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def parse_amount(c) -> Column:
    """Amount text as ``decimal(18,4)``, half-up; null if not a plain decimal."""
    return parse_plain_decimal(c, AMOUNT_PRECISION, AMOUNT_SCALE)


def amount_col(c) -> Column:
    """Round any numeric column half-up to the stored amount shape; null when
    it does not fit, so that one huge amount does not end the job."""
    return F.round(_col(c), AMOUNT_SCALE).try_cast(f"decimal({AMOUNT_PRECISION},{AMOUNT_SCALE})")


def rate_col(c) -> Column:
    """Round any numeric column half-up to the stored rate shape."""
    return F.round(_col(c).try_cast("decimal(38,18)"), RATE_SCALE).try_cast(
        f"decimal({RATE_PRECISION},{RATE_SCALE})"
    )


def decimal_text(c) -> Column:
    """Decimal as plain text with exactly its scale's digits, e.g. ``12.5000``."""
    return _col(c).cast("string")


def epoch_ms(c) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(_col(c))


def from_epoch_ms(c) -> Column:
    """Epoch milliseconds to timestamp."""
    return F.timestamp_millis(_col(c))
