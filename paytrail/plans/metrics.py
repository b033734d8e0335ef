"""Pipeline metrics computed as table operators.

Job outcomes and latencies come from the job's own DataFrames; rates, lag,
alerts and service-level verdicts come from the monitoring samples table
``(ts, metric, labels, value)``. Series are small (one sample per scrape),
so per-series windows are cheap; everything else is partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytrail.operators import late
from paytrail.session import written

RAW_TOPIC = "payments.raw"
DLQ_TOPIC = "payments.dlq"
PRODUCED_OFFSET = "kafka_topic_partition_current_offset"
CONSUMED_OFFSET = "kafka_consumergroup_current_offset"

# Latencies are first counted in slices of this many bits of milliseconds.
SLICE_BITS = 16

# Alert rules: name, monitored series, threshold, hold in seconds, severity.
ALERT_RULES = (
    ("latency", "pipeline_e2e_latency_seconds", 30.0, 300, "critical"),
    ("lag", "lag:" + RAW_TOPIC, 10000.0, 300, "warning"),
    ("dlq_growing", "lag:" + DLQ_TOPIC, 0.0, 60, "info"),
    ("dlq_large", "lag:" + DLQ_TOPIC, 100.0, 900, "warning"),
    ("insert_errors", "insert_errors_2m", 0.0, 120, "critical"),
    ("slow_checkpoint", "checkpoint_duration_ms", 25000.0, 180, "warning"),
    ("heap", "jvm_heap_used_ratio", 0.8, 300, "warning"),
)


def _label(name: str) -> Column:
    return F.try_element_at(F.col("labels"), F.lit(name))


def _nearest_rank(col: str, q: float) -> Column:
    """The ``ceil(q * n)``-th smallest value."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})")


# ---------------------------------------------------------------------------
# Job outcomes
# ---------------------------------------------------------------------------


def job_counters(verdicts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Events read, validation errors, both kinds of duplicates and new
    versions, in one row. ``outcomes`` is the one-row result of
    :func:`paytrail.operators.scd2.outcome_counts`."""
    read = verdicts.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("error_code").isNotNull()).alias("validation_errors"),
    )
    both = read.unionByName(
        outcomes.select("id_duplicates", "content_duplicates", "new_versions"),
        allowMissingColumns=True,
    )
    return both.agg(
        *[
            F.max(c).cast("long").alias(c)
            for c in ("events", "validation_errors", "id_duplicates", "content_duplicates",
                      "new_versions")
        ]
    )


def latency_percentiles(versions: DataFrame) -> DataFrame:
    """Latency of new versions, ``(processed_ts - event_ts) / 1000`` s with
    negatives left out: count, exact median and nearest-rank p99.

    The ranks are found in two steps: latencies are counted in slices of
    ``2**SLICE_BITS`` ms first, and only the slices that hold a wanted rank
    are then looked into. No task holds all distinct latencies."""
    latency = F.col("processed_ts") - F.col("event_ts")
    counts = written(versions.select(latency.alias("ms")).filter("ms >= 0").groupBy("ms").agg(F.count(F.lit(1)).alias("n")), "latencies")
    counts = counts.withColumn("slice", F.shiftright("ms", SLICE_BITS))
    # One row per slice, about a minute of latency each: few enough for one ordered window.
    slices = counts.groupBy("slice").agg(F.sum("n").alias("held")).select(
        "slice", "held", F.sum("held").over(Window.orderBy("slice")).alias("upto"),
        F.sum("held").over(Window.partitionBy(F.lit(0))).alias("versions"),
    )
    # The median is the mean of two ranks, which are the same when the count is odd.
    ranks = F.expr("""explode(array(struct('p50_s' as name, 0 as half, (versions + 1) div 2 as rank),
        struct('p50_s' as name, 1 as half, versions div 2 + 1 as rank), struct('p99_s' as name, 0 as half, (99 * versions + 99) div 100 as rank)))""")
    wanted = slices.select("*", ranks.alias("want")).filter("want.rank > upto - held and want.rank <= upto").select(
        "slice", "versions", (F.col("upto") - F.col("held")).alias("before"), "want.*"
    )
    inside = Window.partitionBy("name", "half").orderBy("ms")
    found = (
        counts.join(wanted, "slice").withColumn("reached", F.col("before") + F.sum("n").over(inside)).filter("reached >= rank")
        .groupBy("name", "half", "versions").agg((F.min("ms") / 1000.0).cast("double").alias("s"))
    )
    return found.agg(
        F.coalesce(F.max("versions"), F.lit(0)).cast("long").alias("versions"),
        F.avg(F.when(F.col("name") == "p50_s", F.col("s"))).alias("p50_s"),
        F.max(F.when(F.col("name") == "p99_s", F.col("s"))).alias("p99_s"),
    )


def approx_arrival_delay(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source and UTC day of ``event_ts``: exact count and approximate
    median and p99 of ``timestamp - event_ts`` in seconds. ``accuracy``
    10,000 bounds the rank error by 1/10,000 of the group, far inside 1%;
    the sketches merge map-side, so a hot source costs no more than others."""
    delay = (F.unix_micros("timestamp") / 1e6) - (F.col("event_ts") / 1000.0)
    rows = valid.select(
        "source_system",
        F.to_date(F.timestamp_millis("event_ts")).alias("day"),
        delay.cast("double").alias("delay_s"),
    )
    return rows.groupBy("source_system", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay_s", [0.5, 0.99], accuracy).alias("_q"),
    ).select(
        "source_system", "day", "n", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p99_s")
    )


def raw_arrival_rate(verdicts: DataFrame) -> DataFrame:
    """Messages per broker-time minute for the raw and dead-letter streams."""
    per_minute = verdicts.groupBy(F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("error_code").isNotNull()).alias("dlq"),
    )
    return (
        per_minute.select(
            "minute",
            F.inline(F.array(
                F.struct(F.lit("raw").alias("stream"), F.col("raw").alias("messages")),
                F.struct(F.lit("dlq").alias("stream"), F.col("dlq").alias("messages")),
            )),
        )
        .filter(F.col("messages") > 0)
        .withColumn("messages", F.col("messages").cast("long"))
        .withColumn("per_second", F.col("messages") / 60.0)
    )


def stream_items(run) -> DataFrame:
    """(stream, timestamp, n): the items of the payment job's streams by the
    broker time of the message that causes them. ``run`` is a
    :class:`paytrail.plans.flow.PaymentRun`. A version beyond the first causes
    two changelog rows: its own and the closing row of the one before."""
    def items(df: DataFrame, stream: str, n=None) -> DataFrame:
        return df.select(F.lit(stream).alias("stream"), "timestamp", (F.lit(1) if n is None else n).alias("n"))

    versions = run.versions.select("timestamp", "version")
    late_events = late.route_late(late.watermarks(run.enriched.select("partition", "offset", "timestamp", "event_ts"))).filter("is_late")
    return (
        items(run.raw, "raw")
        .unionByName(items(run.invalid, "dlq"))
        .unionByName(items(late_events, "late"))
        .unionByName(items(versions, "versions"))
        .unionByName(items(versions, "processed", F.when(F.col("version") > 1, 2).otherwise(1)))
    )


def throughput_rate(items: DataFrame, step_seconds: int = 10) -> DataFrame:
    """Trailing-minute rate of each stream at every whole multiple of
    ``step_seconds`` (60 at most) with an item in the minute before it."""
    start = -60 % step_seconds
    minute = F.window("timestamp", "60 seconds", f"{step_seconds} seconds", f"{start} seconds")
    return (
        items.groupBy("stream", minute.alias("minute"))
        .agg(F.sum("n").alias("items"))
        .select("stream", F.col("minute.end").alias("ts"), "items", (F.col("items") / 60).alias("per_second"))
    )


def dlq_ratio(verdicts: DataFrame) -> DataFrame:
    """Per UTC day of broker time: raw messages, dead letters and their ratio."""
    return (
        verdicts.groupBy(F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("raw"),
            F.count_if(F.col("error_code").isNotNull()).alias("dlq"),
        )
        .withColumn("ratio", F.col("dlq") / F.greatest(F.col("raw"), F.lit(1)))
    )


# ---------------------------------------------------------------------------
# Monitoring samples
# ---------------------------------------------------------------------------


def counter_rates(samples: DataFrame) -> DataFrame:
    """Per-second rates of the job's counters (``pipeline_*_total``), per
    series (cluster, run, instance, metric) in time order. A negative
    difference is a restart from zero, so the new value is the increase.
    Repeated samples of a series at one time count once."""
    ctr = samples.filter(F.col("metric").startswith("pipeline_") & F.col("metric").endswith("_total"))
    series = ctr.select(
        _label("cluster").alias("cluster"), _label("run_id").alias("run_id"),
        _label("instance").alias("instance"), "metric", "ts", "value",
    ).groupBy("cluster", "run_id", "instance", "metric", "ts").agg(F.max("value").alias("value"))
    w = Window.partitionBy("cluster", "run_id", "instance", "metric").orderBy("ts")
    return (
        series.withColumn("_pv", F.lag("value").over(w))
        .withColumn("_pt", F.lag("ts").over(w))
        .filter(F.col("_pt").isNotNull())
        .withColumn(
            "increase",
            F.when(F.col("value") - F.col("_pv") < 0, F.col("value")).otherwise(F.col("value") - F.col("_pv")),
        )
        .withColumn(
            "per_second",
            F.col("increase") / ((F.unix_micros("ts") - F.unix_micros("_pt")) / 1e6),
        )
        .select("cluster", "run_id", "instance", "metric", "ts", "increase", "per_second")
    )


def consumer_lag(samples: DataFrame) -> DataFrame:
    """Produced minus consumed offsets per partition at each 10-second
    scrape, summed and at the worst partition per (cluster, run, topic,
    consumer group). Partitions missing either side are left out."""
    scrape = F.timestamp_seconds(F.floor(F.unix_micros("ts") / 10_000_000) * 10)
    base = samples.select(
        "metric", _label("cluster").alias("cluster"), _label("run_id").alias("run_id"),
        _label("topic").alias("topic"), _label("partition").alias("partition"),
        _label("consumergroup").alias("consumergroup"), scrape.alias("scrape"), "value",
    )
    key = ["cluster", "run_id", "topic", "partition", "scrape"]
    produced = (
        base.filter(F.col("metric") == PRODUCED_OFFSET)
        .groupBy(*key).agg(F.max("value").alias("produced"))
    )
    consumed = (
        base.filter(F.col("metric") == CONSUMED_OFFSET)
        .groupBy(*key, "consumergroup").agg(F.max("value").alias("consumed"))
    )
    return (
        consumed.join(produced, key, "inner")
        .withColumn("lag", F.col("produced") - F.col("consumed"))
        .groupBy("cluster", "run_id", "topic", "consumergroup", "scrape")
        .agg(
            F.sum("lag").cast("double").alias("total_lag"),
            F.max("lag").cast("double").alias("max_partition_lag"),
            F.count(F.lit(1)).cast("int").alias("partitions"),
        )
    )


def _alert_inputs(samples: DataFrame) -> DataFrame:
    """Every monitored series as ``(source, cluster, run_id, series, ts, value)``."""
    gauges = samples.filter(
        F.col("metric").isin("pipeline_e2e_latency_seconds", "checkpoint_duration_ms", "jvm_heap_used_ratio")
    ).select(
        F.col("metric").alias("source"), _label("cluster").alias("cluster"),
        _label("run_id").alias("run_id"), _label("instance").alias("series"), "ts", "value",
    )
    lag = consumer_lag(samples).groupBy("cluster", "run_id", "topic", "scrape").agg(
        F.max("total_lag").alias("value")
    ).select(
        F.concat(F.lit("lag:"), F.col("topic")).alias("source"), "cluster", "run_id",
        F.col("topic").alias("series"), F.col("scrape").alias("ts"), "value",
    )
    errors = counter_rates(samples).filter(F.col("metric") == "pipeline_insert_errors_total")
    w = (
        Window.partitionBy("cluster", "run_id", "instance")
        .orderBy(F.unix_millis("ts"))
        .rangeBetween(-119_999, 0)
    )
    errors_2m = errors.select(
        F.lit("insert_errors_2m").alias("source"), "cluster", "run_id",
        F.col("instance").alias("series"), "ts", F.sum("increase").over(w).alias("value"),
    )
    return gauges.unionByName(lag).unionByName(errors_2m)


def sustained_alerts(samples: DataFrame, rules=ALERT_RULES) -> DataFrame:
    """One row per firing stretch: a maximal run of consecutive samples above
    the rule's threshold (NaN is not above; repeated samples count once) whose
    last sample is at least the hold time after its first. ``fired_at`` is the
    first sample at least the hold time into the stretch."""
    inputs = _alert_inputs(samples).groupBy("source", "cluster", "run_id", "series", "ts").agg(
        F.max("value").alias("value")
    )
    out = None
    for rule, source, threshold, hold_s, severity in rules:
        s = inputs.filter(F.col("source") == source)
        above = F.coalesce(~F.isnan("value") & (F.col("value") > threshold), F.lit(False))
        w = Window.partitionBy("cluster", "run_id", "series").orderBy("ts")
        marked = (
            s.withColumn("_up", above)
            .withColumn("_start", F.col("_up") & ~F.coalesce(F.lag("_up").over(w), F.lit(False)))
            .withColumn("_stretch", F.sum(F.col("_start").cast("int")).over(w))
            .filter("_up")
        )
        stretches = marked.groupBy("cluster", "run_id", "series", "_stretch").agg(
            F.min("ts").alias("started_at"), F.max("ts").alias("ended_at")
        )
        fired = (
            marked.join(stretches, ["cluster", "run_id", "series", "_stretch"])
            .filter(F.unix_micros("ts") - F.unix_micros("started_at") >= hold_s * 1_000_000)
            .groupBy("cluster", "run_id", "series", "started_at", "ended_at")
            .agg(F.min("ts").alias("fired_at"))
            .select(
                F.lit(rule).alias("rule"), F.lit(severity).alias("severity"), "cluster", "run_id",
                "series", "started_at", "fired_at", "ended_at",
            )
        )
        out = fired if out is None else out.unionByName(fired)
    return out


def sla_verdict(samples: DataFrame, p99_max_s: float = 30.0, error_max: float = 0.01,
                lag_max: float = 1000.0) -> DataFrame:
    """Per load-test run: nearest-rank p99 of the latency gauge, error rate
    (dead-letter increase over raw increase, at least 1) and greatest raw-topic
    lag; steady runs pass on latency and errors, ramps on lag and errors. A
    missing metric skips its check."""
    run_key = ["cluster", "run_id"]
    modes = samples.select(
        _label("cluster").alias("cluster"), _label("run_id").alias("run_id"), _label("mode").alias("mode")
    ).filter(F.col("mode").isNotNull()).groupBy(*run_key).agg(F.max("mode").alias("mode"))
    lat = (
        samples.filter((F.col("metric") == "pipeline_e2e_latency_seconds") & ~F.isnan("value"))
        .select(_label("cluster").alias("cluster"), _label("run_id").alias("run_id"),
                _label("instance").alias("instance"), "ts", "value")
        .dropDuplicates(["cluster", "run_id", "instance", "ts", "value"])
        .groupBy(*run_key)
        .agg(_nearest_rank("value", 0.99).cast("double").alias("p99_latency_s"))
    )
    inc = counter_rates(samples).groupBy(*run_key).agg(
        F.sum(F.when(F.col("metric") == "pipeline_events_dlq_total", F.col("increase"))).alias("_dlq"),
        F.sum(F.when(F.col("metric") == "pipeline_events_raw_total", F.col("increase"))).alias("_raw"),
    ).select(
        *run_key,
        (F.coalesce("_dlq", F.lit(0.0)) / F.greatest(F.coalesce("_raw", F.lit(0.0)), F.lit(1.0)))
        .alias("error_rate"),
    )
    lag = (
        consumer_lag(samples).filter(F.col("topic") == RAW_TOPIC)
        .groupBy(*run_key).agg(F.max("total_lag").alias("max_lag"))
    )
    runs = samples.select(_label("cluster").alias("cluster"), _label("run_id").alias("run_id")).distinct()
    joined = (
        runs.join(modes, run_key, "left").join(lat, run_key, "left")
        .join(inc, run_key, "left").join(lag, run_key, "left")
    )

    def ok(metric: str, cond: Column) -> Column:
        return F.col(metric).isNull() | cond

    err_ok = ok("error_rate", F.col("error_rate") < error_max)
    steady = ok("p99_latency_s", F.col("p99_latency_s") <= p99_max_s) & err_ok
    ramp = ok("max_lag", F.col("max_lag") < lag_max) & err_ok
    passed = F.when(F.col("mode") == "ramp", ramp).otherwise(steady)
    return joined.select(
        *run_key, "mode", "p99_latency_s", "error_rate", "max_lag", passed.alias("passed")
    )


# Oracle SQL (DuckDB) of the sample-table metrics, as tests of the above.
COUNTER_RATES_SQL = """
WITH s AS (
  SELECT labels['cluster'] AS cluster, labels['run_id'] AS run_id, labels['instance'] AS instance,
         metric, ts, max(value) AS value
  FROM metric_samples WHERE metric LIKE 'pipeline\\_%\\_total' ESCAPE '\\'
  GROUP BY ALL),
p AS (SELECT *, lag(value) OVER w AS pv, lag(ts) OVER w AS pt FROM s
      WINDOW w AS (PARTITION BY cluster, run_id, instance, metric ORDER BY ts))
SELECT cluster, run_id, instance, metric, ts,
       CASE WHEN value - pv < 0 THEN value ELSE value - pv END AS increase,
       (CASE WHEN value - pv < 0 THEN value ELSE value - pv END)
         / (epoch_us(ts) - epoch_us(pt)) * 1e6 AS per_second
FROM p WHERE pt IS NOT NULL
"""

CONSUMER_LAG_SQL = """
WITH b AS (
  SELECT metric, labels['cluster'] AS cluster, labels['run_id'] AS run_id, labels['topic'] AS topic,
         labels['partition'] AS partition, labels['consumergroup'] AS consumergroup,
         make_timestamptz(CAST(floor(epoch_us(ts) / 10000000) * 10000000 AS BIGINT)) AS scrape, value
  FROM metric_samples),
p AS (SELECT cluster, run_id, topic, partition, scrape, max(value) AS produced FROM b
      WHERE metric = 'kafka_topic_partition_current_offset' GROUP BY ALL),
c AS (SELECT cluster, run_id, topic, partition, consumergroup, scrape, max(value) AS consumed FROM b
      WHERE metric = 'kafka_consumergroup_current_offset' GROUP BY ALL)
SELECT cluster, run_id, topic, consumergroup, scrape, sum(produced - consumed) AS total_lag,
       max(produced - consumed) AS max_partition_lag, CAST(count(*) AS INTEGER) AS partitions
FROM c JOIN p USING (cluster, run_id, topic, partition, scrape) GROUP BY ALL
"""
