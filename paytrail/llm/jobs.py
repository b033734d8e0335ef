"""Corpus jobs over a folder of tables: one function per job, `(spark, folder) -> DataFrame`.

The tokenizer's file is looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.llm import (
    alignment, collocations, fingerprints, line_labels, line_spread, mixing, near_duplicates, repeated_passages, secrets, simhash, token_counts, token_reuse, toxicity,
)
from paytrail.sources.tables import read_table

#: Weights of the mix: long forms over short ones, English over other languages, sources alike.
MIX_WEIGHTS = {"form": {"book": 2.0, "article": 2.0, "note": 1.0}, "lang": {"en": 3.0}}


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    return token_counts.count_tokens(documents(spark, folder), tokenizer_path())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one to keep of each."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    return toxicity.score_documents(documents(spark, folder), read_table(spark, folder, "labels"))


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return line_spread.remove_widespread_lines(documents(spark, folder))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether its lines are mostly content."""
    return line_labels.rate_documents(documents(spark, folder), read_table(spark, folder, "labels"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.find_secrets(documents(spark, folder), tokenizer_path())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and how they withstand an edit."""
    return fingerprints.fingerprint_documents(documents(spark, folder))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents mixed by form, language and source."""
    size = F.coalesce(F.char_length("text"), F.lit(0))
    form = F.when(size >= 20_000, "book").when(size >= 1_000, "article").otherwise("note")
    return mixing.mix(docs, {"form": form, "lang": F.col("lang"), "source": F.col("source")}, MIX_WEIGHTS)


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table mixed to target weights."""
    return mix_documents(documents(spark, folder))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return token_reuse.encode_documents(documents(spark, folder), tokenizer_path())


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document holds."""
    return repeated_passages.remove_repeats(documents(spark, folder)).drop("kept_text")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The most tightly bound phrases of each language."""
    return collocations.collocations(documents(spark, folder))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with SimHash fingerprints at most three bits apart."""
    return simhash.similar_documents(documents(spark, folder))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer line up in every document."""
    return alignment.align_tokenizers(documents(spark, folder), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
