"""Change records of the core-banking payments table, turned into payment events.

A change record is ``{before, after, op, ts_ms, source}``. Snapshot, create
and update records (``r``, ``c``, ``u``) carry the new row in ``after``;
deletes and the tombstones that follow them give no event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytrail.vocab import RAW_TOPIC

ROW_FIELDS = (
    "event_id", "payment_id", "source_system", "event_type", "event_ts", "amount", "currency",
    "status", "payer_id", "payee_id", "merchant_id", "card_token",
)

CHANGE_SCHEMA = T.StructType([
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("after", T.StructType(
        [T.StructField(f, T.LongType() if f == "event_ts" else T.StringType()) for f in ROW_FIELDS]
    )),
    T.StructField("source", T.StructType([T.StructField("lsn", T.LongType())])),
])

UNWRAPPED_COLUMNS = (
    "partition", "offset", "op", "lsn", "event_id", "payment_id", "source_system", "event_type",
    "event_ts", "ingestion_ts", "amount", "currency", "status", "payer_id", "payee_id",
    "merchant_id", "card_token",
)


def unwrap(changes: DataFrame) -> DataFrame:
    """One payment event per snapshot, create or update record. Fields come
    from ``after`` as they are; ``ingestion_ts`` is the record's ``ts_ms``.
    Unparseable records, deletes and tombstones give no row."""
    text = F.col("value").cast("string")
    parsed = changes.select(
        "partition", "offset",
        F.inline(F.array(F.struct(F.from_json(text, CHANGE_SCHEMA).alias("c"),
                                  F.json_object_keys(text).alias("_keys")))),
    )
    ok = F.col("_keys").isNotNull() & F.col("c.op").isin("r", "c", "u") & F.col("c.after").isNotNull()
    return parsed.filter(ok).select(
        "partition", "offset", F.col("c.op").alias("op"), F.col("c.source.lsn").alias("lsn"),
        *[F.col(f"c.after.{f}").alias(f) for f in ROW_FIELDS[:5]],
        F.col("c.ts_ms").alias("ingestion_ts"),
        *[F.col(f"c.after.{f}").alias(f) for f in ROW_FIELDS[5:]],
    ).select(*UNWRAPPED_COLUMNS)


def latest_rows(changes: DataFrame) -> DataFrame:
    """Each payment's newest change record, deletes included, as
    :func:`unwrap` gives it: the greatest ``lsn``, then the last delivered. A
    delete shows the row as it was before. Rows without a payment id are left out."""
    row = CHANGE_SCHEMA["after"].dataType
    text = F.col("value").cast("string")
    parsed = changes.select(
        "partition", "offset",
        F.inline(F.array(F.struct(F.from_json(text, T.StructType([*CHANGE_SCHEMA, T.StructField("before", row)])).alias("c"),
                                  F.json_object_keys(text).alias("_keys")))),
    )
    state = F.when(F.col("c.op") == "d", F.col("c.before")).when(F.col("c.op").isin("r", "c", "u"), F.col("c.after"))
    records = parsed.filter("_keys is not null").select(
        "partition", "offset", F.col("c.op").alias("op"), F.col("c.source.lsn").alias("lsn"), F.col("c.ts_ms").alias("ingestion_ts"), state.alias("row"),
    ).select("*", "row.*").drop("row").filter("payment_id is not null").select(*UNWRAPPED_COLUMNS)
    newest = F.max_by(F.struct(*UNWRAPPED_COLUMNS), F.struct("lsn", "partition", "offset"))
    return records.groupBy("payment_id").agg(newest.alias("newest")).select("newest.*")


EVENT_KEYS = (
    "event_id", "payment_id", "source_system", "event_type", "event_ts", "ingestion_ts", "amount",
    "currency", "status", "payer_id", "payee_id", "merchant_id", "card_token",
)


def payment_topic(unwrapped: DataFrame, partitions: int = 12) -> DataFrame:
    """Raw-topic records of unwrapped changes, as a Kafka source delivers them.

    The key is the payment id as UTF-8 (null without one); the value is the
    event JSON with explicit nulls and an empty metadata object. Offsets rise
    with ``lsn`` (ties: the change record's partition and offset), so that a
    payment's messages arrive in the order of its changes; ``lsn`` is kept."""
    order = ("lsn", "partition", "offset")
    body = F.struct(
        *[F.col(c) for c in EVENT_KEYS],
        F.create_map().cast("map<string,string>").alias("metadata"),
    )
    return unwrapped.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.col("payment_id").cast("binary").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
        F.lit(RAW_TOPIC).alias("topic"),
        F.pmod(F.xxhash64("payment_id"), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.timestamp_millis("ingestion_ts").alias("timestamp"),
        "lsn",
    )


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = RAW_TOPIC) -> None:
    """Publish messages to a Kafka topic (needs the Kafka connector)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


# Oracle SQL (DuckDB) of the unwrapped change records, as a test of unwrap.
CDC_UNWRAP_SQL = """
WITH j AS (SELECT partition, "offset", TRY_CAST(decode(value) AS JSON) AS v FROM cdc_changes
           WHERE value IS NOT NULL)
SELECT partition, "offset", v->>'op' AS op, TRY_CAST(v->'source'->>'lsn' AS BIGINT) AS lsn,
       v->'after'->>'event_id' AS event_id, v->'after'->>'payment_id' AS payment_id,
       v->'after'->>'source_system' AS source_system, v->'after'->>'event_type' AS event_type,
       TRY_CAST(v->'after'->>'event_ts' AS BIGINT) AS event_ts,
       TRY_CAST(v->>'ts_ms' AS BIGINT) AS ingestion_ts, v->'after'->>'amount' AS amount,
       v->'after'->>'currency' AS currency, v->'after'->>'status' AS status,
       v->'after'->>'payer_id' AS payer_id, v->'after'->>'payee_id' AS payee_id,
       v->'after'->>'merchant_id' AS merchant_id, v->'after'->>'card_token' AS card_token
FROM j WHERE v IS NOT NULL AND v->>'op' IN ('r', 'c', 'u') AND json_type(v->'after') = 'OBJECT'
"""
