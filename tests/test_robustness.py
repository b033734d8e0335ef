"""Inputs that must not end a job: huge amounts, only rejected messages, none rejected, many files."""

from paytrail import jobs
from paytrail.streaming.job import PaymentStreamJob, file_raw_stream
from scenarios import event, messages, raw_df


def tables_with(spark, folder, raw, files):
    """A folder with the raw topic in `files` files and a rate and a merchant made up for the test."""
    raw.repartition(files).write.parquet(f"{folder}/raw_messages.parquet")
    spark.sql("select 'USD' currency, 0.9D rate_to_eur, 90D rate_to_rub, timestamp'2024-01-01' valid_from, timestamp'2099-12-31' valid_to").write.parquet(f"{folder}/fx_rates.parquet")
    spark.sql("select 'MCH-1' merchant_id, 'Shop' merchant_name, 'food' merchant_category, timestamp'2023-01-01' valid_from").write.parquet(f"{folder}/merchant_dict.parquet")
    return str(folder)


def test_huge_amount_and_no_rejects(spark, tmp_path):
    rows = messages([event(event_id="a", currency="USD", amount="5000000000000"), event(event_id="b", payment_id="PAY-2")])
    folder = tables_with(spark, tmp_path, raw_df(spark, rows), 3)
    found = {r["event_id"]: r["amount_rub"] for r in jobs.enrich_events(spark, folder).collect()}
    assert found["a"] is None and found["b"] is not None
    assert jobs.dead_letter_table(spark, folder).count() == 0
    assert jobs.stream_payment_history(spark, folder).count() == 2


def test_first_batch_of_rejects_only(spark, tmp_path):
    folder = tables_with(spark, tmp_path, raw_df(spark, messages([event(currency="none")])), 1)
    job = PaymentStreamJob(spark, f"{folder}/out", f"{folder}/fx_rates.parquet", f"{folder}/merchant_dict.parquet")
    job.run_available(file_raw_stream(spark, f"{folder}/raw_messages.parquet"))
    raw_df(spark, messages([event()], start_offset=5)).write.mode("append").parquet(f"{folder}/raw_messages.parquet")
    job.run_available(file_raw_stream(spark, f"{folder}/raw_messages.parquet"))
    assert job.history().count() == 1
