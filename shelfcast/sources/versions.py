"""Tables whose content is replaced without deleting anything.

A table is a folder that its owner names. Each write goes to a new folder in it, and an empty
marker file in ``_versions`` names that folder once it is complete. The marker with the
highest number is the current version, so a write that breaks off leaves the earlier one
current, and readers of an earlier version are not disturbed. An update is a version that
replaces only some keys of the one before. Old folders stay until the owner removes them;
``outdated`` lists them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKERS = "_versions"


@dataclass(frozen=True)
class Version:
    number: int
    update: bool
    folder: str


def _path(spark: SparkSession, path: str):
    """The path and its file system (local, HDFS or object store)."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, path: str) -> list[Version]:
    """All complete versions of the table at ``path``, the current one last."""
    markers, files = _path(spark, f"{path}/{MARKERS}")
    if not files.exists(markers):
        return []
    found = []
    for status in files.listStatus(markers):
        number, kind, folder = status.getPath().getName().split("-")
        found.append(Version(int(number), kind == "update", f"{path}/{folder}"))
    return sorted(found, key=lambda v: (v.number, v.folder))


def new_folder(path: str) -> str:
    """Where to write the next version of the table at ``path``; it counts only once it is published."""
    return f"{path}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, path: str, folder: str, update: bool = False) -> str:
    """Make ``folder``, now complete, the current version."""
    number = max((v.number for v in versions(spark, path)), default=0) + 1
    marker, files = _path(spark, f"{path}/{MARKERS}/{number:010d}-{'update' if update else 'whole'}-{folder.rsplit('/', 1)[1]}")
    files.create(marker, False).close()
    return folder


def current(spark: SparkSession, path: str) -> list[str]:
    """The folders that make up the current version: the last whole one, then its updates in order."""
    known = versions(spark, path)
    whole = [i for i, v in enumerate(known) if not v.update]
    if not whole:
        raise FileNotFoundError(f"no complete version at {path}")
    return [v.folder for v in known[whole[-1]:]]


def outdated(spark: SparkSession, path: str) -> list[str]:
    """Folders of versions that the current one no longer needs, for the owner to remove."""
    needed = set(current(spark, path))
    return [v.folder for v in versions(spark, path) if v.folder not in needed]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table that is only replaced as a whole."""
    return spark.read.parquet(current(spark, path)[-1])


def read_updated(spark: SparkSession, folders: list[str], table: str, key: list[str]) -> DataFrame:
    """``table`` of a version of several tables, with the rows of each ``key`` from the last update that names it.

    An update's folder holds the new rows as ``table`` and the keys that they replace as
    ``table_keys``, also those without a row any more. Keys are never null.
    """
    base, *updates = folders
    rows = spark.read.parquet(f"{base}/{table}")
    if not updates:
        return rows
    names = rows.columns
    rows = rows.withColumn("_update", F.lit(0))
    keys = None
    for number, folder in enumerate(updates, 1):
        rows = rows.unionByName(spark.read.parquet(f"{folder}/{table}").withColumn("_update", F.lit(number)))
        named = spark.read.parquet(f"{folder}/{table}_keys").select(*key, F.lit(number).alias("_last"))
        keys = named if keys is None else keys.unionByName(named)
    last = keys.groupBy(*key).agg(F.max("_last").alias("_last"))
    return rows.join(last, key, "left").where(F.col("_update") == F.coalesce("_last", F.lit(0))).select(*names)
