"""Keyed state of the streaming payment job, as files in hash buckets.

The state is what a new event of a payment needs to know: the payment's newest
version and the event ids admitted so far, each with its clock. Every
micro-batch leaves a small delta. From time to time the deltas are merged into
a base that is partitioned by a hash of the payment, so that a batch opens only
the buckets of its own payments and the few deltas since; its work doesn't
grow with the stored history. Ids are never dropped: an event is compared with
its own earlier copies only, whatever other events' clocks say.

State is read as it was before a given batch. A base counts once it is
complete, and deltas are overwritten by batch id, so a batch that stops and is
tried again finds and leaves the same state.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.operators import resolve
from paytrail.operators.scd2 import KEY
from paytrail.session import matching


class PaymentState:
    """Newest versions (stored history rows) and admitted event ids under one folder.

    ``buckets`` should grow with the number of payments, about one for 128 MB
    of state. A base is written every ``merge_every`` batches.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64, merge_every: int = 20):
        self.spark, self.root = spark, root
        self.buckets, self.merge_every = buckets, merge_every

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*KEY), F.lit(self.buckets))

    def _complete(self, kind: str, part: str) -> list[int]:
        """Numbers of the complete bases or deltas of one kind, in order."""
        found = matching(self.spark, os.path.join(self.root, kind, f"{part}=*", "_SUCCESS"))
        return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)

    def _rows(self, kind: str, batch_id: int, touched: list[int] | None = None) -> DataFrame | None:
        """State rows left by batches before ``batch_id``: the newest base and the deltas since."""
        base = max((b for b in self._complete(kind, "base") if b <= batch_id), default=0)
        paths = [f"delta={b}" for b in self._complete(kind, "delta") if base <= b < batch_id]
        frames = [self.spark.read.parquet(*[os.path.join(self.root, kind, p) for p in paths])] if paths else []
        if base:
            frames.append(self.spark.read.parquet(os.path.join(self.root, kind, f"base={base}")))
        rows = None
        for df in frames:
            df = df if touched is None else df.filter(F.col("bucket").isin(touched))
            rows = df if rows is None else rows.unionByName(df)
        return rows

    def before(self, batch_id: int, events: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
        """(newest versions, admitted ids) that batches before ``batch_id``
        left in the buckets of the events' payments; (None, None) at the start.
        A payment may have several rows, of which the highest version counts."""
        if batch_id and batch_id % self.merge_every == 0:
            self.merge(batch_id)
        # At most as many numbers as there are buckets come to the driver, to prune the files.
        touched = [r[0] for r in events.select(self._bucket()).distinct().collect()]
        found = [self._rows(kind, batch_id, touched) for kind in ("versions", "ids")]
        return tuple(df if df is None else df.drop("bucket") for df in found)

    def write(self, batch_id: int, newest: DataFrame, admitted: DataFrame) -> None:
        """Leave one batch's newest versions and admitted ids."""
        for kind, df in (("versions", newest), ("ids", admitted)):
            df.withColumn("bucket", self._bucket()).write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(self.root, kind, f"delta={batch_id}"))

    def merge(self, batch_id: int) -> None:
        """Write a base of all that batches before ``batch_id`` left, unless there is one."""
        for kind in ("versions", "ids"):
            rows = self._rows(kind, batch_id)
            if rows is None or batch_id in self._complete(kind, "base"):
                continue
            if kind == "versions":
                rows = resolve.latest_per_key(rows)
            else:
                rows = rows.groupBy(*KEY, "event_id", "bucket").agg(F.max("clock_ms").alias("clock_ms"))
            path = os.path.join(self.root, kind, f"base={batch_id}")
            rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
