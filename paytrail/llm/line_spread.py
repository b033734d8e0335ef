"""Removal of boilerplate lines that many sites share.

How many sites carry a line is estimated by a HyperLogLog sketch for each
line hash, merged by aggregation; lines whose estimate lies close to the
threshold get an exact distinct count. Spread alone would also hit documents
that were copied to many sites, so a second sketch counts the different whole
texts that hold a line: all exact copies of a document count as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.store import stored

#: Sketch precision: 2^12 registers, a standard error of 1.6 %.
PRECISION = 12
ERROR = 3 * 1.04 / 2 ** (PRECISION / 2)


def _lines(text: str = "text") -> F.Column:
    return F.transform(F.split(text, "\n", -1), lambda line: F.xxhash64(F.trim(line)))


def widespread_lines(documents: DataFrame, site: str, sites: int) -> DataFrame:
    """Hashes of non-blank lines that stand on `sites` sites or more, in as many different texts or more."""
    blank = F.xxhash64(F.lit(""))
    lines = (
        documents.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.xxhash64("text").alias("whole"), F.array_distinct(_lines()).alias("lines"))
        .select("site", "whole", F.explode("lines").alias("line")).where(F.col("line") != blank)
    )
    repeated = stored(lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= sites).select("line"), "repeated-lines")
    lines = lines.join(repeated, "line")
    estimated = stored(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", PRECISION)).alias("sites"),
            F.hll_sketch_estimate(F.hll_sketch_agg("whole", PRECISION)).alias("texts"),
        ), "line-spread",
    )
    low = F.least("sites", "texts") / sites
    near = estimated.where((low >= 1 - ERROR) & (low < 1 + ERROR)).select("line")
    exact = (
        lines.join(near, "line", "left_semi").groupBy("line")
        .agg(F.countDistinct("site").alias("sites"), F.countDistinct("whole").alias("texts"))
        .where(F.least("sites", "texts") >= sites).select("line")
    )
    return estimated.where(low >= 1 + ERROR).select("line").unionByName(exact)


def remove_widespread_lines(documents: DataFrame, site: str = "source", sites: int = 5) -> DataFrame:
    """The documents without boilerplate lines, and n_removed_lines.

    A line is boilerplate when it stands on `sites` sites or more, in as many
    different texts or more. Lines of a document that was copied unchanged
    stay; those of copies that were edited differently may go.
    Lines are compared without outer spaces; blank lines stay. A null site
    counts as one site of its own. A null text stays null; a text made of
    boilerplate only becomes empty, and its row stays. Rows without doc_id
    and repeated rows are cleaned like others. All columns are kept.
    """
    spread = stored(widespread_lines(documents, site, sites), "boilerplate")
    found = (
        documents.select("doc_id", F.explode(_lines()).alias("line")).join(spread, "line")
        .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_lines"))
    )
    joined = documents.join(found, documents["doc_id"].eqNullSafe(found["_id"]), "left")
    text = F.split("text", "\n", -1)
    kept = F.filter(text, lambda line: ~F.array_contains("_lines", F.xxhash64(F.trim(line))))
    removed = F.when(F.col("_lines").isNull() | F.col("text").isNull(), 0).otherwise(F.size(text) - F.size(kept))
    return joined.select(
        *[(F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text" else documents[c]) for c in documents.columns],
        removed.alias("n_removed_lines"),
    )
