"""Where jobs keep the tables they write.

Every table lives under ``<shared folder>/inkwell/warehouse/<store>/<name>``,
``<store>`` naming the input folder, so marts built from different stores
never mix. Tables are ``VersionedTable``s: a rerun writes a new version and
merges or replaces as the job requires.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from inkwell.session import new_run_dir, shared_dir, table_path
from inkwell.sources.store import VersionedTable


def store_tag(data_dir: str) -> str:
    """A name for a store: the same wherever the job starts, also for a URI."""
    where = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    base = os.path.basename(where) or "store"
    digest = hashlib.sha1(where.encode()).hexdigest()[:8]
    return f"{base}-{digest}"


def table(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{shared_dir(spark)}/inkwell/warehouse/{store_tag(data_dir)}/{name}")


def stage(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once into a fresh folder and read it back, cutting the lineage.

    Jobs with side effects (writes of their own) stage their result first, so
    the result is computed once and what they write is what they return.
    """
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Derived tables built in this application: (application id, store, name) -> state of the source tables, version.
_BUILT: dict[tuple[str, str, str], tuple[str, int]] = {}


def tables_state(spark: SparkSession, data_dir: str, sources: tuple[str, ...]) -> str:
    """A digest of the files of the given tables, their sizes and times: it changes whenever a table does."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    found = []
    for name in sources:
        path = hadoop.Path(table_path(data_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()


def built_once(spark: SparkSession, data_dir: str, name: str, sources: tuple[str, ...],
               build: Callable[[], DataFrame]) -> DataFrame:
    """A derived table (graph edges, search postings), built again only after one of its ``sources`` has changed.

    Later jobs of the same application read the stored version instead of
    deriving it again; a new application builds it afresh.
    """
    key, state = (spark.sparkContext.applicationId, store_tag(data_dir), name), tables_state(spark, data_dir, sources)
    if _BUILT.get(key, ("", 0))[0] != state:
        return rebuild(spark, data_dir, name, sources, build)
    return table(spark, data_dir, name).read_version(_BUILT[key][1])


def rebuild(spark: SparkSession, data_dir: str, name: str, sources: tuple[str, ...],
            build: Callable[[], DataFrame]) -> DataFrame:
    """Build the derived table now and make it the one later jobs of this application read."""
    key, state = (spark.sparkContext.applicationId, store_tag(data_dir), name), tables_state(spark, data_dir, sources)
    target = table(spark, data_dir, name)
    _BUILT[key] = state, target.write(build())
    return target.read_version(_BUILT[key][1])
