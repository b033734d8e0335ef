"""Runnable jobs: each takes a session and a table folder and returns a
DataFrame. Jobs that write (sinks, compaction, retention, streams) write into
a new folder under the session's checkpoint root and return the written
table as read back.

The table folder holds the raw topic snapshot (``raw_messages``), the change
records (``cdc_changes``), the stored tables (``history_log``,
``current_log``, ``dead_letters``), the monitoring samples and the two
dimensions (``fx_rates``, ``merchant_dict``).
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail import session as sess
from paytrail.operators import decode, enrich, late, resolve, scd2
from paytrail.plans import activity, balances, maintenance, metrics, quality, restate, serving, tracing
from paytrail.plans.flow import PaymentRun, version_report
from paytrail.sinks import tables as sinks
from paytrail.sinks.stored import StoredTables
from paytrail.sources import cdc, tables
from paytrail.vocab import ALLOWED_CURRENCIES, ALLOWED_SOURCES

# Parameters of the registered reports over the stored tables, which end
# where the live window (February 2024) begins.
REPORT_MOMENT = dt.datetime(2024, 1, 15, 12, 0, tzinfo=dt.timezone.utc)
PERIOD_START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
PERIOD_END = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
RETENTION_AS_OF = dt.date(2024, 3, 1)
DLQ_NEEDLE = "XXX"


def payment_run(spark: SparkSession, folder: str, stage: bool = True, **kw) -> PaymentRun:
    """The payment job over a table folder's raw topic snapshot. With
    ``stage`` the enriched events are written once under the checkpoint root."""
    sess.apply_job_conf(spark)
    raw = tables.spread(tables.raw_messages(spark, folder))
    stage_dir = sess.run_folder(spark, "enriched") if stage else None
    return PaymentRun(
        spark, raw, tables.fx_rates(spark, folder), tables.merchant_dict(spark, folder),
        stage_dir=stage_dir, **kw,
    )


def _write_history_and_current(spark: SparkSession, history: DataFrame,
                               write=sinks.write_history) -> tuple[DataFrame, DataFrame]:
    """Write history rows (or, with ``write_changelog``, those of versions), then
    the open ones as current state, into new tables; returns both as read back."""
    paths = [sess.run_folder(spark, name) for name in ("history", "current")]
    write(history, paths[0])
    stored = sinks.read_partitioned(spark, paths[0], schema=history.schema).select(*tables.HISTORY_COLUMNS)
    current = sinks.current_rows(stored)
    sinks.write_current(current, paths[1])
    return stored, spark.read.schema(current.schema).parquet(paths[1])


# --- decoding and validation ------------------------------------------------


def decode_events(spark, folder):
    run = payment_run(spark, folder, stage=False)
    return decode.decoded_view(run.decoded)


def validate_events(spark, folder):
    run = payment_run(spark, folder, stage=False)
    return run.verdicts.select("partition", "offset", "error_code", "error_message")


def dead_letter_feed(spark, folder):
    """Publish dead letters as JSON messages and return them as read back."""
    letters = payment_run(spark, folder, stage=False).dead_letter_feed
    topic = sess.written(sinks.json_messages(letters), "dead_letter_topic")
    return topic.select(F.from_json(F.col("value").cast("string"), letters.schema).alias("m")).select("m.*")


def dead_letter_table(spark, folder):
    """Write the dead-letter table partitioned by month of receipt, into a
    fresh folder (a rerun replaces it), and read it back."""
    run = payment_run(spark, folder, stage=False)
    path = sess.run_folder(spark, "dead_letters")
    sinks.write_dead_letters(run.dead_letter_rows, path, mode="overwrite")
    return sinks.read_partitioned(spark, path, schema=run.dead_letter_rows.schema).select(
        "partition", "offset", *tables.DEAD_LETTER_COLUMNS
    )


def schema_evolution(spark, folder):
    return decode.schema_evolution_view(payment_run(spark, folder, stage=False).decoded)


def message_schema_drift(spark, folder):
    return decode.schema_drift(tables.spread(tables.raw_messages(spark, folder)))


def tokenize_pii(spark, folder, salt: str = ""):
    run = payment_run(spark, folder, stage=False)
    return decode.tokenize_pii(run.decoded.filter("decoded"), salt).select(
        "partition", "offset", "payer_id", "payee_id"
    )


# --- enrichment -------------------------------------------------------------


def normalize_status(spark, folder):
    run = payment_run(spark, folder, stage=False)
    return enrich.normalize_status(run.valid).select(
        "partition", "offset", "source_system", "status", "status_normalized", "mapped"
    )


def fx_latest_rate(spark, folder):
    return enrich.latest_rates(spark, tables.fx_rates(spark, folder))


def convert_amount(spark, folder):
    run = payment_run(spark, folder, stage=False)
    return enrich.convert_amount(run.valid, run.rates).select(
        "partition", "offset", "currency", "amount_original", "exchange_rate", "amount_rub"
    )


def fx_as_of_rate(spark, folder):
    run = payment_run(spark, folder, stage=False)
    intervals = enrich.rate_intervals(run.fx_rates)
    return enrich.convert_as_of(run.valid, intervals).select(
        "partition", "offset", "currency", F.timestamp_millis("event_ts").alias("event_ts"),
        "exchange_rate", "amount_rub",
    )


def merchant_lookup(spark, folder):
    run = payment_run(spark, folder, stage=False)
    return enrich.merchant_lookup(run.valid, run.merchants).select(
        "partition", "offset", "merchant_id", "merchant_name", "merchant_category"
    )


def enrich_events(spark, folder):
    return payment_run(spark, folder, stage=False).enriched.select(*enrich.ENRICHED_COLUMNS)


def dq_enrichment_misses(spark, folder):
    return quality.enrichment_misses(payment_run(spark, folder, stage=False).enriched)


def content_hash(spark, folder):
    return payment_run(spark, folder, stage=False).enriched.select("partition", "offset", "field_hash")


# --- deduplication and history ---------------------------------------------


def dedup_event_id(spark, folder):
    run = payment_run(spark, folder)
    drops = scd2.id_drop_list(run.enriched, "clock_ms", scd2.KEY, run.memory_ms)
    return run.enriched.join(drops, [*scd2.KEY, *scd2.ARRIVAL], "left_anti").select(
        "partition", "offset", "payment_id", "source_system", "event_id"
    )


def dedup_content(spark, folder):
    run = payment_run(spark, folder)
    return run.versions.select("partition", "offset", "payment_id", "source_system", "field_hash")


def scd2_history(spark, folder):
    return version_report(payment_run(spark, folder).versions)


def scd2_changelog(spark, folder):
    return version_report(payment_run(spark, folder).changelog, ("is_current",))


def trace_messages(spark, folder):
    """The fate of every raw message in the payment job."""
    return tracing.trace_messages(payment_run(spark, folder))


def payer_activity(spark, folder):
    """Every new payment of the raw topic with its payer's recent activity.
    Only the columns that this takes are stored on the way."""
    run = payment_run(spark, folder, stage=False)
    run.enriched = sess.written(run.enriched_plan.select(*activity.EVENT_COLUMNS), "enriched")
    return activity.payer_activity(sess.written(activity.new_payments(run.versions), "new_payments"))


def scd2_event_time(spark, folder):
    return version_report(payment_run(spark, folder).event_time_versions)


def history_sink(spark, folder):
    """Append the changelog to a new history table and read it back."""
    run = payment_run(spark, folder)
    path = sess.run_folder(spark, "history")
    sinks.write_changelog(sinks.history_rows(run.versions), path)
    return sinks.read_partitioned(spark, path).select(*tables.HISTORY_COLUMNS)


def current_sink(spark, folder):
    """History rows first, then the open rows to a new current table."""
    run = payment_run(spark, folder)
    return _write_history_and_current(spark, sinks.history_rows(run.versions), sinks.write_changelog)[1]


def processed_feed(spark, folder):
    """Publish every changelog row as a JSON message and return them as read back."""
    run = payment_run(spark, folder)
    return sinks.parse_feed(sess.written(sinks.processed_feed_json(run.changelog), "processed_topic"))


def _append_changes(store: StoredTables, changes: DataFrame, write=sinks.write_history) -> DataFrame:
    """Append changelog rows to the stored history and the open ones to the
    current table, in one step; returns the appended history rows."""
    history, current = store.new_folder("history"), store.new_folder("current")
    write(changes, history)
    appended = sinks.read_partitioned(store.spark, history, schema=changes.schema)
    sinks.write_current(sinks.current_rows(appended), current, placed=True)
    before = store.folders()
    store.switch(history=[*before["history"], history], current=[*before["current"], current])
    return appended


def continue_stored_history(spark, folder):
    """Continue the stored tables with the raw messages: new rows are appended
    to history and current state, whose earlier files stay as they are.
    Returns the new history rows."""
    run = payment_run(spark, folder)
    store = StoredTables(spark, sess.run_folder(spark, "payments"))
    store.switch(history=[tables.table_path(folder, tables.HISTORY_LOG)], current=[tables.table_path(folder, tables.CURRENT_LOG)])
    stored = resolve.history_final(store.read("history", tables.HISTORY_COLUMNS))
    new_versions, closed, _ = scd2.continue_versions(
        run.enriched, stored, stage=lambda judged: sess.written(judged, "judged")
    )
    changes = late.continued_rows(new_versions, closed, F.current_timestamp())
    return _append_changes(store, sinks.empty_when_absent(changes)).select(
        "payment_id", "source_system", "version", "event_id", "status_normalized", "event_ts",
        "effective_from", "effective_to", "field_hash", "is_current",
    )


# --- event time and late events --------------------------------------------


def event_time_watermark(spark, folder):
    run = payment_run(spark, folder, stage=False)
    return late.watermarks(run.valid).select(
        "partition", "offset", F.timestamp_millis("event_ts").alias("event_ts"), "watermark_ts"
    )


def late_event_routing(spark, folder):
    """Flag late events, write them to a late output and version only the
    on-time ones into a new history table; return every valid event's flag."""
    run = payment_run(spark, folder)
    flagged = sess.written(late.route_late(late.watermarks(run.enriched)), "flagged")
    versions, late_events = late.route_and_version(run, flagged)
    sinks.write_changelog(sinks.history_rows(versions), sess.run_folder(spark, "on_time_history"))
    late_events.select(*enrich.ENRICHED_COLUMNS, "watermark_ts").write.parquet(sess.run_folder(spark, "late"))
    return flagged.select(
        "partition", "offset", F.timestamp_millis("event_ts").alias("event_ts"), "watermark_ts", "is_late"
    )


def late_correction(spark, folder):
    """Correct a stored history for late events: the history in arrival order
    is stored, then the rows of payments with late events are replaced, and
    readers see both tables change at once. Returns the corrected versions."""
    run = payment_run(spark, folder)
    store = StoredTables(spark, sess.run_folder(spark, "payments"))
    store.switch(history=[], current=[])
    run.versions = sess.written(run.versions, "versions")
    _append_changes(store, sinks.history_rows(run.versions), partial(sinks.write_changelog, placed=True))
    affected = sess.written(late.late_keys(run.enriched), "late_keys")
    corrected = sess.written(late.late_correction(run, affected), "corrected")
    rewritten = late.rewrite_affected(store.read("history", tables.HISTORY_COLUMNS), corrected)
    history, current = store.new_folder("history"), store.new_folder("current")
    sinks.write_history(rewritten, history)
    sinks.write_current(sinks.current_rows(sinks.read_partitioned(spark, history, schema=rewritten.schema)), current, placed=True)
    store.switch(history=[history], current=[current])
    return version_report(corrected, ("corrected",))


# --- change records ---------------------------------------------------------


def cdc_unwrap(spark, folder):
    return cdc.unwrap(tables.cdc_changes(spark, folder))


def _payment_topic(spark, folder):
    return sess.written(cdc.payment_topic(cdc.unwrap(tables.cdc_changes(spark, folder))), "payment_topic")


def cdc_to_payment_topic(spark, folder):
    """Write the change records as a raw payment topic and return its messages."""
    return _payment_topic(spark, folder).select("key", "value", "lsn")


def _topic_run(spark, folder, topic: DataFrame) -> PaymentRun:
    """The payment job over a written topic, with a table folder's dimensions."""
    sess.apply_job_conf(spark)
    return PaymentRun(
        spark, topic, tables.fx_rates(spark, folder), tables.merchant_dict(spark, folder),
        stage_dir=sess.run_folder(spark, "enriched"),
    )


def reconcile_corebank(spark, folder):
    """Check the payment history built from change records against the source
    table's latest rows, and say why a payment differs."""
    latest = sess.written(cdc.latest_rows(tables.cdc_changes(spark, folder)), "latest_rows")
    judged = _topic_run(spark, folder, sess.written(cdc.payment_topic(latest.filter("op <> 'd'")), "latest_topic"))
    return tracing.reconcile_source(latest, judged, _topic_run(spark, folder, _payment_topic(spark, folder)).versions)


def cdc_payment_history(spark, folder):
    """Run the payment job over the topic written from change records: dead
    letters, history and current state are written; returns the versions."""
    run = _topic_run(spark, folder, _payment_topic(spark, folder))
    sinks.write_dead_letters(run.dead_letter_rows, sess.run_folder(spark, "dead_letters"))
    _write_history_and_current(spark, sinks.history_rows(run.versions), sinks.write_changelog)
    return version_report(run.versions)


def dlq_replay(spark, folder):
    """Validate stored dead letters under wider vocabularies. Those now valid
    run through the history job into new history and current tables; the
    dead-letter table is written anew without them."""
    sess.apply_job_conf(spark)
    letters = tables.dead_letters(spark, folder)
    replayed = sess.written(maintenance.dlq_replay(letters), "replayed")
    run = PaymentRun(
        spark, sess.written(maintenance.replay_messages(replayed), "replay_topic"),
        tables.fx_rates(spark, folder), tables.merchant_dict(spark, folder),
        sources=ALLOWED_SOURCES + maintenance.REPLAY_EXTRA_SOURCES,
        currencies=ALLOWED_CURRENCIES + maintenance.REPLAY_EXTRA_CURRENCIES,
        stage_dir=sess.run_folder(spark, "enriched"),
    )
    _write_history_and_current(spark, sinks.history_rows(run.versions), sinks.write_changelog)
    sinks.write_dead_letters(maintenance.still_failing(letters, replayed), sess.run_folder(spark, "dead_letters"))
    return replayed


# --- stored-table resolution and serving -----------------------------------


def history_final(spark, folder):
    return resolve.history_final(tables.history_log(spark, folder))


def current_final(spark, folder):
    return resolve.current_final(tables.current_log(spark, folder))


def logical_history(spark, folder):
    return resolve.logical_history(tables.history_log(spark, folder))


def point_in_time(spark, folder):
    return serving.point_in_time(tables.history_log(spark, folder), REPORT_MOMENT)


def latest_version(spark, folder):
    return serving.latest_version(tables.history_log(spark, folder))


def current_by_status(spark, folder):
    return serving.current_by_status(tables.current_log(spark, folder), PERIOD_START)


def payment_durations(spark, folder):
    return serving.payment_durations(tables.history_log(spark, folder))


def daily_status_balance(spark, folder):
    return balances.daily_status_balance(tables.history_log(spark, folder))


def merchant_totals(spark, folder):
    return serving.merchant_totals(tables.history_log(spark, folder), PERIOD_START, PERIOD_END)


def audit_trail(spark, folder):
    """The audit trail of the payment with the most stored versions (ties:
    the smallest key); only that one key reaches the driver."""
    log = tables.history_log(spark, folder)
    top = (
        log.groupBy("payment_id", "source_system")
        .agg(F.countDistinct("version").alias("n"))
        .orderBy(F.col("n").desc(), "payment_id", "source_system")
        .limit(1)
        .collect()
    )
    if not top:
        return serving.audit_trail(log, "", "")
    return serving.audit_trail(log, top[0]["payment_id"], top[0]["source_system"])


def dlq_search(spark, folder):
    return serving.dlq_search(tables.dead_letters(spark, folder), DLQ_NEEDLE)


def dlq_by_error_code(spark, folder):
    return serving.dlq_by_error_code(tables.dead_letters(spark, folder))


def category_month_totals(spark, folder):
    return serving.category_month_totals(tables.history_log(spark, folder))


def report_view(spark, folder):
    return serving.report_view(tables.history_log(spark, folder))


def reconcile_delivery(spark, folder):
    return serving.reconcile_delivery(tables.history_log(spark, folder), tables.current_log(spark, folder))


def status_transitions(spark, folder):
    return serving.status_transitions(tables.history_log(spark, folder))


def table_profile(spark, folder):
    return serving.table_profile({
        "history_log": (tables.history_log(spark, folder), "event_ts"),
        "current_log": (tables.current_log(spark, folder), "event_ts"),
        "dead_letters": (tables.dead_letters(spark, folder), "received_at"),
    })


# --- quality checks (whole tables: the look-back starts at the epoch) -------


def dq_duplicate_event_ids(spark, folder):
    return quality.duplicate_event_ids(tables.history_log(spark, folder), quality.BEGINNING)


def dq_version_gaps(spark, folder):
    return quality.version_gaps(tables.history_log(spark, folder), quality.BEGINNING)


def dq_interval_continuity(spark, folder):
    return quality.interval_continuity(tables.history_log(spark, folder), quality.BEGINNING)


def dq_single_open_version(spark, folder):
    return quality.single_open_version(tables.history_log(spark, folder), tables.current_log(spark, folder))


def dq_positive_amounts(spark, folder):
    return quality.positive_amounts(tables.history_log(spark, folder), quality.BEGINNING)


def dq_current_consistency(spark, folder):
    return quality.current_consistency(
        tables.history_log(spark, folder), tables.current_log(spark, folder), quality.BEGINNING
    )


def dq_exchange_rate(spark, folder):
    return quality.exchange_rate_check(tables.history_log(spark, folder), quality.BEGINNING)


def dq_known_status(spark, folder):
    return quality.known_status(tables.history_log(spark, folder), quality.BEGINNING)


def dq_dlq_volume(spark, folder):
    return quality.dlq_volume(tables.dead_letters(spark, folder), quality.BEGINNING)


def dq_report(spark, folder):
    return quality.report(
        tables.history_log(spark, folder), tables.current_log(spark, folder), quality.BEGINNING
    )


# --- maintenance ------------------------------------------------------------


def compact_history(spark, folder):
    path = sess.run_folder(spark, "history_compacted")
    return maintenance.compact_history(spark, tables.history_log(spark, folder), path)


def compact_current(spark, folder):
    path = sess.run_folder(spark, "current_compacted")
    return maintenance.compact_current(spark, tables.current_log(spark, folder), path)


def repair_history(spark, folder):
    """Write the repaired history and a current state that agrees with it to
    new tables; the old ones stay as they are."""
    return _write_history_and_current(spark, maintenance.repair_history(tables.history_log(spark, folder)))[0]


def reenrich_history(spark, folder):
    """Write the history restated with corrected rates and merchants, and a
    current state that agrees with it, to new tables; the old ones stay."""
    paths = [sess.run_folder(spark, name) for name in ("history", "current")]
    restated = restate.reenrich_history(
        tables.history_log(spark, folder), tables.fx_rates(spark, folder), tables.merchant_dict(spark, folder)
    )
    sinks.write_history(restated, paths[0])
    stored = sinks.read_partitioned(spark, paths[0], schema=restated.schema)
    sinks.write_current(sinks.current_rows(resolve.latest_per_key(stored.filter("effective_to is null"))), paths[1])
    return stored.select("payment_id", "source_system", "version", *restate.RESTATED, "changed")


def retain_history(spark, folder):
    path = sess.run_folder(spark, "history_retained")
    return maintenance.retain_history(tables.history_log(spark, folder), RETENTION_AS_OF, path)


def retain_dead_letters(spark, folder):
    path = sess.run_folder(spark, "dead_letters_retained")
    return maintenance.retain_dead_letters(tables.dead_letters(spark, folder), RETENTION_AS_OF, path)


def tier_and_archive(spark, folder):
    path = sess.run_folder(spark, "tiers")
    as_of = dt.datetime.combine(RETENTION_AS_OF, dt.time(), dt.timezone.utc)
    return maintenance.tier_and_archive(spark, tables.history_log(spark, folder), as_of, path)


def ndjson_export(spark, folder):
    path = sess.run_folder(spark, "ndjson")
    lines = sinks.ndjson_lines(tables.history_log(spark, folder))
    sinks.write_ndjson(lines, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


# --- metrics ----------------------------------------------------------------


def job_counters(spark, folder):
    run = payment_run(spark, folder)
    outcomes = scd2.outcome_counts(run.enriched, run.versions, "clock_ms", scd2.KEY, run.memory_ms)
    return metrics.job_counters(run.verdicts, outcomes)


def latency_percentiles(spark, folder):
    return metrics.latency_percentiles(payment_run(spark, folder).versions)


def approx_arrival_delay(spark, folder):
    return metrics.approx_arrival_delay(payment_run(spark, folder, stage=False).valid)


def raw_arrival_rate(spark, folder):
    return metrics.raw_arrival_rate(payment_run(spark, folder, stage=False).verdicts)


def throughput_rate(spark, folder):
    """Trailing-minute rates of the raw, dead-letter, late and processed
    streams and of new versions, every ten seconds."""
    return metrics.throughput_rate(metrics.stream_items(payment_run(spark, folder)))


def dlq_ratio(spark, folder):
    return metrics.dlq_ratio(payment_run(spark, folder, stage=False).verdicts)


def counter_rates(spark, folder):
    return metrics.counter_rates(tables.metric_samples(spark, folder))


def consumer_lag(spark, folder):
    return metrics.consumer_lag(tables.metric_samples(spark, folder))


def sustained_alerts(spark, folder):
    return metrics.sustained_alerts(tables.metric_samples(spark, folder))


def sla_verdict(spark, folder):
    return metrics.sla_verdict(tables.metric_samples(spark, folder))


def rebuild_summary(spark, folder):
    run = payment_run(spark, folder)
    return maintenance.rebuild_summary(run)


# --- streaming --------------------------------------------------------------


def _stream_job(spark, folder, name: str):
    from paytrail.streaming.job import PaymentStreamJob

    sess.apply_job_conf(spark)
    out = sess.run_folder(spark, name)
    return PaymentStreamJob(
        spark, out, tables.table_path(folder, tables.FX_RATES),
        tables.table_path(folder, tables.MERCHANT_DICT),
    )


def stream_payment_history(spark, folder):
    """Run the streaming job over the raw topic snapshot until all input is
    processed, then return the resolved history it wrote."""
    from paytrail.streaming.job import file_raw_stream

    job = _stream_job(spark, folder, "stream")
    job.run_available(file_raw_stream(spark, tables.table_path(folder, tables.RAW_MESSAGES)))
    return job.history()


def replay_rebuild(spark, folder):
    """Rebuild every output from the start of the raw log with empty state,
    into new locations, and return the rebuilt resolved history."""
    return maintenance.rebuild_tables(spark, payment_run(spark, folder), sess.run_folder(spark, "rebuild"))


def stream_scd2(spark, folder):
    """The changelog maintained by keyed state over the raw topic read as a
    stream; returns every row the stream appended."""
    from paytrail.streaming import stateful
    from paytrail.streaming.job import file_raw_stream

    sess.apply_job_conf(spark)
    out = sess.run_folder(spark, "stateful")
    raw = file_raw_stream(spark, tables.table_path(folder, tables.RAW_MESSAGES))
    stateful.run_changelog_stream(
        spark, raw, tables.fx_rates(spark, folder), tables.merchant_dict(spark, folder), out
    )
    return stateful.read_changelog(spark, out)


def dimension_refresh(spark, folder):
    """The streaming job with dimensions re-read for every micro-batch (the
    refresh interval set to zero); returns the enriched history it wrote."""
    job = _stream_job(spark, folder, "refresh")
    job.refresh_seconds = 0.0
    from paytrail.streaming.job import file_raw_stream

    job.run_available(file_raw_stream(spark, tables.table_path(folder, tables.RAW_MESSAGES)))
    return job.history()
