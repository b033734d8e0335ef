"""Decoding of raw payment messages into typed event columns.

The raw topic carries one JSON object per message. Decoding keeps the exact
text of every string, reads the two epoch-millisecond times as integers (a
string of digits is accepted) and marks messages that cannot be decoded, so
that validation can dead-letter them instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys every event must carry (their values may be null).
REQUIRED_KEYS = (
    "event_id", "payment_id", "source_system", "event_type", "event_ts", "ingestion_ts",
    "amount", "currency", "status",
)
# Optional party and instrument ids.
OPTIONAL_KEYS = ("payer_id", "payee_id", "merchant_id", "card_token")

# The newest message schema. Every field is read as text so that nothing is
# rejected by the JSON reader itself; types are applied afterwards.
EVENT_JSON_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in REQUIRED_KEYS + OPTIONAL_KEYS]
    + [
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("channel", T.StringType()),
    ]
)

# Decoded event columns, in output order.
EVENT_COLUMNS = (
    "event_id", "payment_id", "source_system", "event_type", "event_ts", "ingestion_ts",
    "amount", "currency", "status", "payer_id", "payee_id", "merchant_id", "card_token",
    "metadata",
)

_INTEGER_TEXT = r"^-?[0-9]+$"
_DIGITS_TEXT = r"^[0-9]+$"


def _number_literal(text: Column, key: str) -> Column:
    """The literal text of a top-level JSON number for ``key``, or ''."""
    return F.regexp_extract(text, '"' + key + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)


def _is_quoted(text: Column, key: str) -> Column:
    """Whether ``key`` holds a JSON string in the message text."""
    return text.rlike('"' + key + r'"\s*:\s*"')


def _epoch_field(text: Column, value: Column, key: str) -> tuple[Column, Column]:
    """(parsed long, acceptable) for an epoch-millisecond field: a JSON integer
    or a string of digits."""
    acceptable = F.when(
        _is_quoted(text, key), value.rlike(_DIGITS_TEXT)
    ).otherwise(value.rlike(_INTEGER_TEXT))
    parsed = value.try_cast("long")
    return parsed, F.coalesce(acceptable & parsed.isNotNull(), F.lit(False))


def decode_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode the ``value`` bytes of raw messages into event columns.

    Adds ``decoded`` and the columns of :data:`EVENT_COLUMNS` plus ``channel``
    and ``source_version``; undecodable messages get nulls (and an empty
    ``metadata``). The raw envelope columns are kept.
    """
    text = F.col("value").cast("string")
    keys = F.json_object_keys(text)
    j = F.from_json(text, EVENT_JSON_SCHEMA)

    # The parse sits inside a one-row generator. Filters on decoded columns
    # (valid or rejected events) then stay above it instead of being rewritten
    # into the scan with the parse repeated once per referenced column.
    staged = raw.select(
        *raw.columns,
        F.inline(F.array(F.struct(text.alias("_text"), keys.alias("_keys"), j.alias("_j")))),
    )
    t = F.col("_text")
    jf = F.col("_j")

    has_all = F.lit(True)
    for k in REQUIRED_KEYS:
        has_all = has_all & F.array_contains(F.col("_keys"), k)
    event_ts, event_ts_ok = _epoch_field(t, jf["event_ts"], "event_ts")
    ingestion_ts, ingestion_ts_ok = _epoch_field(t, jf["ingestion_ts"], "ingestion_ts")
    decoded = F.coalesce(F.col("_keys").isNotNull() & has_all & event_ts_ok & ingestion_ts_ok,
                         F.lit(False))

    # A JSON number keeps its literal text rather than Spark's re-rendering.
    literal = _number_literal(t, "amount")
    amount = F.when(
        (literal != "")
        & ~_is_quoted(t, "amount")
        & (literal.try_cast("double") == jf["amount"].try_cast("double")),
        literal,
    ).otherwise(jf["amount"])

    def when_decoded(c: Column) -> Column:
        return F.when(F.col("decoded"), c)

    empty_map = F.create_map().cast("map<string,string>")
    fields = [
        F.col("decoded"),
        when_decoded(jf["event_id"]).alias("event_id"),
        when_decoded(jf["payment_id"]).alias("payment_id"),
        when_decoded(jf["source_system"]).alias("source_system"),
        when_decoded(jf["event_type"]).alias("event_type"),
        when_decoded(event_ts).alias("event_ts"),
        when_decoded(ingestion_ts).alias("ingestion_ts"),
        when_decoded(amount).alias("amount"),
        when_decoded(jf["currency"]).alias("currency"),
        when_decoded(jf["status"]).alias("status"),
        when_decoded(jf["payer_id"]).alias("payer_id"),
        when_decoded(jf["payee_id"]).alias("payee_id"),
        when_decoded(jf["merchant_id"]).alias("merchant_id"),
        when_decoded(jf["card_token"]).alias("card_token"),
        F.when(F.col("decoded"), F.coalesce(jf["metadata"], empty_map))
        .otherwise(empty_map)
        .alias("metadata"),
        when_decoded(F.when(_is_quoted(t, "channel"), jf["channel"])).alias("channel"),
    ]
    # A second one-row generator: ``decoded`` is evaluated once per message
    # rather than inlined into every field and every downstream predicate.
    out = staged.withColumn("decoded", decoded).select(
        *[F.col(c) for c in raw.columns],
        F.inline(F.array(F.struct(*fields))),
        *[F.col(c) for c in keep],
    )
    return out.withColumn("source_version", F.try_element_at("metadata", F.lit("source_version")))


def decoded_view(decoded: DataFrame) -> DataFrame:
    """The decoded columns of every message, keyed by partition and offset."""
    return decoded.select("partition", "offset", "decoded", *EVENT_COLUMNS)


def schema_evolution_view(decoded: DataFrame) -> DataFrame:
    """Decoded messages of every schema version: ``channel`` (added later) is
    null in older messages, which are neither dropped nor rejected."""
    return decoded.filter("decoded").select(
        "partition", "offset", "payment_id", "source_version", "channel"
    )


def tokenize_pii(decoded: DataFrame, salt: str = "", columns=("payer_id", "payee_id")) -> DataFrame:
    """Replace party ids with salted one-way tokens ``TOK-`` + 16 upper-case hex
    digits of SHA-256(salt + value). Null and '' stay; existing tokens stay."""
    out = decoded
    for c in columns:
        v = F.col(c)
        token = F.concat(
            F.lit("TOK-"),
            F.upper(F.substring(F.sha2(F.concat(F.lit(salt), v).cast("binary"), 256), 1, 16)),
        )
        out = out.withColumn(
            c,
            F.when(v.isNull() | (v == "") | v.rlike(r"^TOK-[0-9A-F]{16}$"), v).otherwise(token),
        )
    return out


#: The agreed event schema: the JSON types that each top-level key may have.
AGREED_TYPES = {
    "event_id": ("string",), "payment_id": ("string",), "source_system": ("string",), "event_type": ("string",),
    "amount": ("string",), "currency": ("string",), "status": ("string",),
    "event_ts": ("number",), "ingestion_ts": ("number",),
    "payer_id": ("string", "null"), "payee_id": ("string", "null"), "merchant_id": ("string", "null"),
    "card_token": ("string", "null"), "metadata": ("object",),
}


def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}
    return F.coalesce(*[F.when(kind == k, v) for k, v in named.items()], F.lit("number"))


def schema_drift(raw: DataFrame) -> DataFrame:
    """Per source, top-level key and JSON type: how many raw messages have it,
    when it was first and last seen, and whether the event schema agrees. A
    mandatory key that a message lacks counts as type 'missing'. Messages
    that are no JSON object are left out."""
    event = F.try_parse_json(F.col("value").cast("string")).try_cast("map<string,variant>")
    fields = F.transform(F.map_entries(event), lambda e: F.struct(
        e["key"].alias("field"), _json_type(e["value"]).alias("json_type"), F.try_variant_get(e["value"], "$", "string").alias("text")))
    mandatory = F.array(*[F.lit(k) for k, types in AGREED_TYPES.items() if types in (("string",), ("number",))])
    seen = raw.select("timestamp", F.inline(F.array(F.struct(fields.alias("fields")))))
    source = F.filter("fields", lambda f: (f["field"] == "source_system") & (f["json_type"] == "string"))
    missing = F.transform(F.array_except(mandatory, F.col("fields.field")), lambda k: F.struct(k.alias("field"), F.lit("missing").alias("json_type")))
    present = F.transform("fields", lambda f: F.struct(f["field"].alias("field"), f["json_type"].alias("json_type")))
    agreed = F.struct("field", "json_type").isin(*[F.struct(F.lit(k), F.lit(t)) for k, types in AGREED_TYPES.items() for t in types])
    return (
        seen.filter("fields is not null")
        .select("timestamp", F.get(source, F.lit(0))["text"].alias("source_system"), F.inline(F.concat(present, missing)))
        .groupBy("source_system", "field", "json_type")
        .agg(F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
        .withColumn("agreed", agreed)
    )
