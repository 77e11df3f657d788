"""Versioned tables in the shared folder.

Parquet has no MERGE and a path cannot be overwritten while it is read, so a
table is a folder of immutable versions plus a small log table. Writing puts
the new rows into a fresh ``v-<version>`` folder and then appends one row
``(version, batch_id, written_at)`` to ``_log``; readers take the latest
logged version. A crash between the two steps leaves an unlogged folder that
nobody reads. The log also records batch ids, so a replayed batch is seen
and skipped (exactly-once edits from streams).
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there; any other failure must not pass for that."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")  # no folder, or one without files


class VersionedTable:
    """A table under ``root`` whose versions are listed in ``root/_log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last_written: int | None = None

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None  # no version written yet

    def current_version(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/v-{version}")

    def read_version(self, version: int, schema: T.StructType | None = None) -> DataFrame:
        """One given version (for a writer that must read back exactly what it wrote)."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/v-{version}")

    def write_and_read(self, df: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Write ``df`` as the next version and read that version back."""
        return self.read_version(self.write(df, batch_id=batch_id))

    def write(self, df: DataFrame, batch_id: str | None = None, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and log it; returns the version number.

        Versions are microsecond timestamps: increasing for a writer, and
        picked without reading the log first.
        """
        version = max(time.time_ns() // 1000, (self._last_written or 0) + 1)
        self._last_written = version
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/v-{version}")
        entry = self.spark.createDataFrame(
            [(version, batch_id, datetime.now(timezone.utc))], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        return version


def key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Null-safe equality on ``keys``: null keys form their own group, as in a grouping."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_rows(current: DataFrame | None, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """``$merge`` semantics: incoming rows replace rows with the same key; the rest are kept."""
    if current is None:
        return incoming
    kept = current.join(incoming.select(*keys), key_match(current, incoming.select(*keys), keys), "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def merge_mart(table: VersionedTable, incoming: DataFrame, keys: list[str], batch_id: str | None = None) -> int:
    """Merge ``incoming`` into a versioned mart on ``keys`` and write the new version."""
    merged = merge_rows(table.read(), incoming, keys)
    return table.write(merged, batch_id=batch_id)


def overwrite_mart(table: VersionedTable, df: DataFrame, batch_id: str | None = None) -> int:
    """``$out``: the mart becomes exactly ``df``."""
    return table.write(df, batch_id=batch_id)
