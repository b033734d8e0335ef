"""The corpus pipeline: from raw documents to a mixed, tokenized training corpus.

Each stage takes what the one before kept. `run` writes every stage's result
into the shared checkpoint folder and reads it again, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from paytrail.llm import jobs, line_spread, near_duplicates, token_reuse, toxicity
from paytrail.llm.store import stored
from paytrail.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not called toxic; the labels are learnt from on all documents."""
    model = toxicity.fit(jobs.documents(spark, sf_dir), read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(model) < toxicity.THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many sources share, with n_chars brought up to date."""
    cleaned = line_spread.remove_widespread_lines(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars"))).drop("n_removed_lines")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with a similarity of 0.8 or more.

    Of rows that repeat a doc_id, the one whose text has the least digest stays (a null text before any other).
    """
    kept = near_duplicates.near_duplicates(docs, percent=80).where("kept and doc_id is not null").select("doc_id").distinct()
    rest = docs.where("doc_id is null")
    once = Window.partitionBy("doc_id").orderBy(F.sha2("text", 256))
    return docs.join(kept, "doc_id", "left_semi").withColumn("_copy", F.row_number().over(once)).where("_copy = 1").drop("_copy").select(*docs.columns).unionByName(rest)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed to target weights; one drawn in several passes comes several times."""
    return jobs.mix_documents(docs).drop("epoch")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the mixed documents."""
    return token_reuse.encode_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
