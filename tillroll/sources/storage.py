"""Warehouse tables on a shared file system.

Dimensions and rejects are replaced whole on every run, so each write goes
to a new numbered folder (``v000001``, ``v000002``, ...) and readers take
the highest folder that Spark marked complete with ``_SUCCESS``: a reader
never sees a half-written table and never reads a folder being replaced.
A table that does not exist yet reads as empty with its declared schema.

The fact is appended to, so it is a table of parts.  Each write adds a folder
``batch=000001``, ``batch=000002``, ... partitioned by month, and then a new
version of the list of parts that make up the table.  Readers see either list
whole.  A month is replaced by listing its new part instead of the old one,
and an earlier state of the table is back as soon as its list is.  No file is
ever changed or removed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{6})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, hpath = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0


def complete_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of the complete versions of a replaced-whole table, ascending."""
    fs, hpath = _fs(spark, table_path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        match = _VERSION.match(name)
        if status.isDirectory() and match:
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(match.group(1)))
    return sorted(found)


def all_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Numbers of every version folder, complete or not."""
    fs, hpath = _fs(spark, table_path)
    if not fs.exists(hpath):
        return []
    return sorted(int(m.group(1)) for s in fs.listStatus(hpath)
                  if (m := _VERSION.match(s.getPath().getName())))


def version_path(table_path: str, version: int) -> str:
    return f"{table_path}/v{version:06d}"


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_version(spark: SparkSession, table_path: str, schema: T.StructType,
                 version: int | None = None) -> DataFrame:
    """Read one version (default: the latest complete one) or an empty table."""
    if version is None:
        versions = complete_versions(spark, table_path)
        if not versions:
            return empty(spark, schema)
        version = versions[-1]
    if version == 0:
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(version_path(table_path, version))


def write_version(df: DataFrame, table_path: str) -> int:
    """Write ``df`` as the next version of a replaced-whole table; returns its number."""
    spark = df.sparkSession
    existing = all_versions(spark, table_path)
    version = (existing[-1] if existing else 0) + 1
    df.write.mode("errorifexists").parquet(version_path(table_path, version))
    return version


PARTS = T.StructType([T.StructField("folder", T.StringType())])
_BATCH = re.compile(r"^batch=(\d{6,})$")


def _folders(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()) if fs.exists(hpath) else []


def parts(spark: SparkSession, table_path: str, version: int | None = None) -> list[str]:
    """Folders that make up a table of parts (default: now), relative to its path: a few for each month."""
    return sorted(r.folder for r in read_version(spark, f"{table_path}_parts", PARTS, version).collect())


def list_parts(spark: SparkSession, table_path: str, folders: list[str]) -> int:
    """Make ``folders`` the table's content; returns the number of this list."""
    return write_version(spark.createDataFrame([(f,) for f in folders], PARTS).coalesce(1), f"{table_path}_parts")


def write_parts(df: DataFrame, table_path: str, partition: str, max_rows: int) -> list[str]:
    """Write ``df`` as a new batch, partitioned, in files of at most ``max_rows``; returns its folders, not listed yet."""
    spark = df.sparkSession
    batch = 1 + max((int(m.group(1)) for f in _folders(spark, table_path) if (m := _BATCH.match(f))), default=0)
    name = f"batch={batch:06d}"
    df.write.option("maxRecordsPerFile", max_rows).partitionBy(partition).parquet(f"{table_path}/{name}")
    return [f"{name}/{f}" for f in _folders(spark, f"{table_path}/{name}") if f.startswith(f"{partition}=")]


def read_parts(spark: SparkSession, table_path: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """Read a table of parts, with its partition column, as it is now or as an earlier list has it."""
    folders = parts(spark, table_path, version)
    if not folders:
        return empty(spark, schema)
    return spark.read.schema(schema).option("basePath", table_path).parquet(*[f"{table_path}/{f}" for f in folders]).select(*schema.names)


def read_partitioned(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """Read an appended, partitioned table, or an empty one if nothing was written."""
    if not path_exists(spark, table_path):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(table_path)


def write_numbered(df: DataFrame, table_path: str, version: int) -> None:
    """Write ``df`` as version ``version``, replacing an earlier attempt at the same number."""
    df.write.mode("overwrite").parquet(version_path(table_path, version))


def latest_before(spark: SparkSession, table_path: str, version: int) -> int:
    """Highest complete version below ``version`` (0 if none)."""
    earlier = [v for v in complete_versions(spark, table_path) if v < version]
    return earlier[-1] if earlier else 0
