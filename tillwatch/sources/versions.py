"""Tables that are replaced as a whole and stay readable while that happens.

A table is a folder with a folder for each version and ``commits``, a small log with a
row per published version. A new version is written completely before its row is
added, so a run that stops half-way leaves the version before it in force, and readers
that began with an older version keep it. Rows of the log come as one file each, which
appears at once or not at all on any storage that Spark writes to.

Superseded versions are kept; ``superseded_versions`` lists them for whoever decides
how long they may be needed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tillwatch.sources.sinks import remove_folders

_LOG_SCHEMA = "version bigint, folder string"


def _published(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(number, folder) of every published version, oldest first: one row per replacement of the table."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(os.path.join(path, "commits"))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted((r["version"], r["folder"]) for r in log.collect())


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a version of the table at ``path`` that no reader sees yet; return its folder's name.

    If the write fails, what it left is removed.
    """
    folder = f"version-{uuid.uuid4().hex}"
    try:
        df.write.parquet(os.path.join(path, folder))
    except Exception:
        remove_folders(df.sparkSession, [os.path.join(path, folder)])
        raise
    return folder


def publish_version(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Make a written version the current one; return it."""
    last = max((number for number, _ in _published(spark, path)), default=0)
    entry = spark.createDataFrame([(last + 1, folder)], _LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(os.path.join(path, "commits"))
    return spark.read.parquet(os.path.join(path, folder))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``df``, which may be made from it; return the stored table."""
    return publish_version(df.sparkSession, path, write_version(df, path))


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``, or None before the first."""
    published = _published(spark, path)
    return spark.read.parquet(os.path.join(path, published[-1][1])) if published else None


def superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of versions that a later one replaced, oldest first."""
    return [os.path.join(path, folder) for _, folder in _published(spark, path)[:-1]]
