"""The payment job as one batch plan: decode, validate, enrich, deduplicate
and version. The same functions run inside each streaming micro-batch.

:class:`PaymentRun` names the intermediate DataFrames of one run; each is a
lazy plan, so a query that needs only the verdicts never enriches.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.operators import decode, enrich, scd2, validate
from paytrail.session import overwritten
from paytrail.vocab import ALLOWED_CURRENCIES, ALLOWED_SOURCES, EVENT_ID_MEMORY_MS, STATUS_MAP


class PaymentRun:
    """One run of the payment job over a set of raw messages.

    ``clock`` is the processing time in epoch milliseconds, used for
    validation, ``processed_ts`` and the event-id memory. It defaults to each
    event's ``ingestion_ts`` so that replays reproduce the live run.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: DataFrame,
        fx_rates: DataFrame,
        merchant_dict: DataFrame,
        clock: Column | None = None,
        sources: tuple[str, ...] = ALLOWED_SOURCES,
        currencies: tuple[str, ...] = ALLOWED_CURRENCIES,
        status_map: dict = STATUS_MAP,
        memory_ms: int = EVENT_ID_MEMORY_MS,
        chunk_bits: int = scd2.DEFAULT_CHUNK_BITS,
        stage_dir: str | None = None,
    ):
        self.spark = spark
        self.raw = raw
        self.fx_rates = fx_rates
        self.merchant_dict = merchant_dict
        self.clock = clock
        self.sources = tuple(sources)
        self.currencies = tuple(currencies)
        self.status_map = status_map
        self.memory_ms = memory_ms
        self.chunk_bits = chunk_bits
        self.stage_dir = stage_dir

    @cached_property
    def decoded(self) -> DataFrame:
        return decode.decode_events(self.raw)

    @cached_property
    def verdicts(self) -> DataFrame:
        return validate.with_verdict(self.decoded, self.clock, self.sources, self.currencies)

    @cached_property
    def valid(self) -> DataFrame:
        return validate.split_valid(self.verdicts)[0]

    @cached_property
    def invalid(self) -> DataFrame:
        return validate.split_valid(self.verdicts)[1]

    @cached_property
    def rates(self) -> DataFrame:
        return enrich.latest_rates(self.spark, self.fx_rates, self.currencies)

    @cached_property
    def merchants(self) -> DataFrame:
        return enrich.latest_merchants(self.merchant_dict)

    def _enriched(self, events: DataFrame, *extra: str | Column) -> DataFrame:
        out = enrich.enrich_events(events, self.rates, self.merchants, self.clock, self.status_map)
        out = scd2.content_hash(out)
        return out.select(*STAGED_COLUMNS, F.col("processed_ts").alias("clock_ms"), *extra)

    @cached_property
    def enriched_plan(self) -> DataFrame:
        """Every valid event, enriched and hashed, with ``clock_ms``."""
        return self._enriched(self.valid)

    @cached_property
    def enriched_verdicts(self) -> DataFrame:
        """Every message as in ``enriched_plan``, with :data:`VERDICT_COLUMNS`.
        One pass over the raw messages then serves the valid events and the
        dead letters; only rejected messages keep their bytes."""
        value = F.when(F.col("error_code").isNotNull(), F.col("value")).alias("value")
        return self._enriched(self.verdicts, *[value if c == "value" else c for c in VERDICT_COLUMNS])

    @cached_property
    def enriched(self) -> DataFrame:
        """The enriched events. With a ``stage_dir`` they are written once as a
        Parquet table and read back, so that the several passes of
        deduplication and versioning are column-pruned scans instead of
        repeated JSON decoding."""
        if self.stage_dir is None:
            return self.enriched_plan
        path = self.stage_dir.rstrip("/") + "/enriched"
        return overwritten(self.enriched_plan, path)

    @cached_property
    def versions(self) -> DataFrame:
        """One row per version, epoch-ms times."""
        return scd2.scd2_versions(
            self.enriched, "clock_ms", scd2.KEY, self.memory_ms, self.chunk_bits
        )

    @cached_property
    def event_time_versions(self) -> DataFrame:
        return scd2.scd2_versions(
            self.enriched, "clock_ms", scd2.KEY, self.memory_ms, self.chunk_bits,
            event_time_order=True,
        )

    @cached_property
    def changelog(self) -> DataFrame:
        return scd2.changelog(self.versions)

    @cached_property
    def dead_letter_feed(self) -> DataFrame:
        return validate.dead_letter_feed(self.invalid)

    @cached_property
    def dead_letter_rows(self) -> DataFrame:
        return validate.dead_letter_rows(self.invalid)


# Columns kept from enrichment for the history and the quality checks.
CHECK_COLUMNS = ("topic", "timestamp", "status", "mapped", "rate_source")
STAGED_COLUMNS = enrich.ENRICHED_COLUMNS + CHECK_COLUMNS + ("field_hash",)

# What a dead letter needs to know besides.
VERDICT_COLUMNS = ("decoded", "error_code", "error_message", "value")

# Columns of a version as reported by history queries, in output order.
VERSION_COLUMNS = (
    "payment_id", "source_system", "version", "event_id", "event_type", "status_normalized",
    "event_ts", "effective_from", "effective_to", "processed_ts", "amount_rub", "merchant_id",
    "field_hash",
)


def version_report(versions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Versions with epoch-ms times turned into timestamps."""
    ts = ("event_ts", "effective_from", "effective_to", "processed_ts")
    return versions.select(
        *[F.timestamp_millis(c).alias(c) if c in ts else F.col(c) for c in VERSION_COLUMNS],
        *extra,
    )
