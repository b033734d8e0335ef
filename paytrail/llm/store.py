"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from paytrail.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as Parquet into the shared checkpoint folder and read it back.

    This cuts the lineage and survives lost executors: later steps read files
    that every executor can reach.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
