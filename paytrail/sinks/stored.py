"""Stored tables that change in one step.

A set of tables lives under one root. A numbered manifest names the folders
that make up each table. A change writes new folders first, which no reader
sees yet, and then one new manifest for all tables; a job that stops before
that leaves the tables as they were. Folders are never changed in place, so
readers that began earlier go on with what they saw. One job at a time may
change a set of tables.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from paytrail.session import matching


class StoredTables:
    """The tables under ``root``; each has the folders that the newest manifest names."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _manifests(self) -> dict[int, str]:
        found = matching(self.spark, os.path.join(self.root, "manifest-*.json"))
        return {int(f.getPath().getName()[len("manifest-"):-len(".json")]): f.getPath().toString() for f in found}

    def folders(self) -> dict[str, list[str]]:
        """The folders of each table."""
        manifests = self._manifests()
        if not manifests:
            return {}
        return json.loads(self.spark.read.text(manifests[max(manifests)], wholetext=True).first()[0])

    def read(self, table: str, columns: tuple[str, ...]) -> DataFrame:
        """All rows of a table, whose folders may be partitioned in different ways."""
        rows = None
        for folder in self.folders()[table]:
            part = self.spark.read.parquet(folder).select(*columns)
            rows = part if rows is None else rows.unionByName(part)
        return rows

    def new_folder(self, table: str) -> str:
        """A place for new files of a table, unseen until :meth:`switch` names it."""
        return os.path.join(self.root, table, uuid.uuid4().hex[:12])

    def switch(self, **tables: list[str]) -> None:
        """Make the given folders the content of the given tables, all at once; other tables stay."""
        number = max(self._manifests(), default=0) + 1
        text = json.dumps(self.folders() | tables)
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        draft = hadoop.Path(os.path.join(self.root, f"draft-{uuid.uuid4().hex}"))
        files = draft.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        out = files.create(draft)
        out.write(bytearray(text.encode()))
        out.close()
        if not files.rename(draft, hadoop.Path(os.path.join(self.root, f"manifest-{number:08d}.json"))):
            raise RuntimeError(f"the tables under {self.root} were changed by another job")
