"""Folders of immutable versions.

A job that "replaces" a stored table never deletes the earlier one: each
write goes to a fresh sub-folder ``v=<time>-<random>`` (written with
``errorifexists``, so nothing is ever overwritten), and readers take the
latest version whose ``_SUCCESS`` marker exists.  A rerun therefore shows
only its own rows, a failed write is never read, and older versions stay
for audit until an operator removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def new_version_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of sub-folders starting with ``prefix`` that hold a ``_SUCCESS`` marker, sorted."""
    fs, path, jvm = _fs(spark, folder)
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def save_version(write: Callable[[str], None], folder: str) -> str:
    """Run ``write(path)`` on a fresh version path of ``folder``; returns the path."""
    path = new_version_path(folder)
    write(path)
    return path


def latest_version(spark: SparkSession, folder: str) -> str | None:
    names = complete_children(spark, folder, VERSION_PREFIX)
    return f"{folder.rstrip('/')}/{names[-1]}" if names else None


def read_latest(spark: SparkSession, folder: str, read: Callable[[str], DataFrame],
                empty: Callable[[], DataFrame]) -> DataFrame:
    """``read(path)`` of the latest complete version, or ``empty()`` when there is none."""
    path = latest_version(spark, folder)
    return read(path) if path else empty()


def save_parquet(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Store ``df`` as a new Parquet version of ``folder``."""

    def write(path: str) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    return save_version(write, folder)


def read_parquet(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """The latest Parquet version of ``folder`` (empty with ``schema`` when none)."""

    def read(path: str) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    return read_latest(spark, folder, read, lambda: spark.createDataFrame([], schema))


MANIFEST_PREFIX = "m="
MANIFEST_SCHEMA = "value string, version string, rows long"


def save_covering_version(df: DataFrame, folder: str, partition_col: str, covered: list,
                          version_key: str | None = None, row_counts: dict | None = None) -> str:
    """Store ``df`` partitioned by ``partition_col`` as a new version that
    covers the partition values ``covered``.

    A manifest beside it names, for every partition value so far, the latest
    version covering it, so a version replaces exactly the partitions it
    covers, including ones it leaves empty, and readers need one manifest
    only.  ``version_key`` orders versions (default: the time); of several
    with one key, a batch that ran again, the last one counts.  The manifest
    can hold the ``row_counts`` of the covered values, so that readers get
    rows and counts that belong together.
    """
    spark, folder = df.sparkSession, folder.rstrip("/")
    key = version_key or f"{time.time_ns():020d}"
    suffix = f"{key}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{folder}/{VERSION_PREFIX}{suffix}"
    df.write.mode("errorifexists").partitionBy(partition_col).parquet(path)
    counts = {str(value): count for value, count in (row_counts or {}).items()}
    parts = covering_parts(spark, folder, key) | {str(value): (VERSION_PREFIX + suffix, counts.get(str(value))) for value in covered}
    spark.createDataFrame([(value, *part) for value, part in sorted(parts.items())], MANIFEST_SCHEMA).coalesce(1) \
        .write.mode("errorifexists").json(f"{folder}/{MANIFEST_PREFIX}{suffix}")
    return path


def covering_parts(spark: SparkSession, folder: str, before_key: str | None = None) -> dict[str, tuple[str, int | None]]:
    """Partition value -> name of the latest complete version covering it, and its row count if stored."""
    folder = folder.rstrip("/")
    # A manifest is written after its version, so a complete one names complete versions.
    manifests = [name for name in complete_children(spark, folder, MANIFEST_PREFIX)
                 if before_key is None or name[len(MANIFEST_PREFIX):].split("-", 1)[0] < before_key]
    if not manifests:
        return {}
    # It lists partition values, so it stays small.
    rows = spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{manifests[-1]}").collect()
    return {row["value"]: (row["version"], row["rows"]) for row in rows}


def covering_owners(spark: SparkSession, folder: str, before_key: str | None = None) -> dict[str, str]:
    """Partition value -> name of the latest complete version covering it."""
    return {value: version for value, (version, _) in covering_parts(spark, folder, before_key).items()}


def read_covering(spark: SparkSession, folder: str, schema: str, partition_col: str, before_key: str | None = None,
                  values: list | None = None, owners: dict[str, str] | None = None) -> DataFrame:
    """Rows of every partition value (or of ``values``) from the latest version
    covering it, or from the given ``owners``.  ``schema`` includes ``partition_col``."""
    owner = covering_owners(spark, folder, before_key) if owners is None else owners
    if values is not None:
        wanted = {str(v) for v in values}
        owner = {v: o for v, o in owner.items() if v in wanted}
    result = spark.createDataFrame([], schema)
    for version in sorted(set(owner.values())):
        mine = [v for v, o in owner.items() if o == version]
        part = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{version}")
        result = result.unionByName(part.where(F.col(partition_col).cast("string").isin(mine)))
    return result


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    This cuts the lineage like a checkpoint, but computes the plan only once
    (an eager checkpoint computes it for its count and again for its write),
    and stores it columnar.  A lost executor re-reads the files.
    """
    from orderlens.session import new_work_dir

    path = f"{new_work_dir(df.sparkSession, purpose)}/data"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
