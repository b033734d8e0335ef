"""Vocabularies and constants of the payment job.

Every value here must match what the upstream payment sources and the stored
tables use; callers may pass their own lists instead of these defaults.
"""

from __future__ import annotations

# Currencies the job accepts, as ISO 4217 codes (matched case-sensitively).
ALLOWED_CURRENCIES = ("RUB", "USD", "EUR", "CNY", "GBP", "CHF", "JPY", "AED", "TRY", "KZT")

# Source systems the job accepts (matched case-sensitively).
ALLOWED_SOURCES = ("ACQUIRING", "MOBILE_APP", "INTERNET_BANKING", "BATCH_TRANSFER")

# Roubles per unit used when the rate table has no row for a currency;
# any other currency without a row converts at 1.
FALLBACK_RATES = {"USD": "90", "EUR": "97", "CNY": "12.5", "GBP": "113"}

# Base currency of the rouble amounts.
BASE_CURRENCY = "RUB"

# The six normalised statuses.
NORMALISED_STATUSES = ("PENDING", "AUTHORIZED", "COMPLETED", "FAILED", "REFUNDED", "CANCELLED")

# Each source's own status words, mapped to the normalised status.
STATUS_MAP = {
    "ACQUIRING": {
        "NEW": "PENDING", "AUTH_OK": "AUTHORIZED", "SETTLED": "COMPLETED",
        "DECLINED": "FAILED", "REVERSED": "REFUNDED", "VOID": "CANCELLED",
    },
    "MOBILE_APP": {
        "processing": "PENDING", "authorized": "AUTHORIZED", "done": "COMPLETED",
        "failed": "FAILED", "refund": "REFUNDED", "cancelled": "CANCELLED",
    },
    "INTERNET_BANKING": {
        "INIT": "PENDING", "CONFIRMED": "AUTHORIZED", "EXECUTED": "COMPLETED",
        "ERROR": "FAILED", "REVERSED": "REFUNDED", "CANCELED": "CANCELLED",
    },
    "BATCH_TRANSFER": {
        "QUEUED": "PENDING", "PROCESSED": "COMPLETED", "REJECTED": "FAILED",
    },
}

# Statuses the stored history may hold: the normalised six plus three legacy words.
KNOWN_HISTORY_STATUSES = NORMALISED_STATUSES + ("INITIATED", "PROCESSING", "REVERSED")

# Statuses of a finished payment, for reports.
FINISHED_STATUSES = ("COMPLETED", "REFUNDED")

# Error codes of rejected events.
E_INVALID = "E001"   # malformed event, bad amount or event time
E_MISSING = "E002"   # required field null, empty or blank
E_CURRENCY = "E003"  # currency not allowed
E_SOURCE = "E004"    # source system not registered

# Topics of the job.
RAW_TOPIC = "payments.raw"
PROCESSED_TOPIC = "payments.processed"
DLQ_TOPIC = "payments.dlq"
LATE_TOPIC = "payments.late"

# Time limits, in milliseconds unless named otherwise.
MAX_FUTURE_SKEW_MS = 60_000
MAX_AGE_MS = 30 * 24 * 60 * 60 * 1000
EVENT_ID_MEMORY_MS = 24 * 60 * 60 * 1000
WATERMARK_DELAY_MS = 10 * 60 * 1000

# Decimal shapes of stored amounts and rates.
AMOUNT_PRECISION, AMOUNT_SCALE = 18, 4
RATE_PRECISION, RATE_SCALE = 18, 6
