"""Path-based table storage with all-or-nothing appends and replacements.

Two kinds of table live under a folder:

- **Append-only** (the fact table): each append is one Spark write into a new
  ``load_id=<seq>-<uuid>`` subfolder. Readers open only loads that carry
  Spark's ``_SUCCESS`` marker, so an interrupted append leaves nothing they
  see, even if it stopped while committing; a rerun simply writes a new load.
  A load may also take the place of a time range of the loads before it. Its
  folder's name carries the range, so both become visible at once; the files
  of earlier loads stay as they are, and readers skip their rows in the range.
- **Replaced** (staged tables): each replacement writes a complete new
  ``v-<seq>-<uuid>`` version folder; the current version is the newest one
  carrying Spark's ``_SUCCESS`` marker. A failed write never becomes current,
  so readers see either the old or the new content.

A ``_table.json`` file marks that a table exists and records its schema, so an
empty table can be read and a missing one is an error rather than a silent
no-op. File-system calls go through the Hadoop ``FileSystem`` API, which works
the same on HDFS, object stores and local disk.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_table.json"
LOAD_COLUMN = "load_id"


class TableMissingError(RuntimeError):
    """The target table has not been created."""


# --- file-system helpers -------------------------------------------------

def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the subfolders of ``path`` (empty if it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent folders; fails if it exists."""
    fs, p = _path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _sequence_name(prefix: str) -> str:
    # Sortable by creation time; the random suffix keeps concurrent names apart.
    return f"{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


# --- table metadata ------------------------------------------------------

def create_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table at ``path`` unless one exists. Returns True if created."""
    if exists(spark, f"{path}/{MARKER}"):
        return False
    write_text(spark, f"{path}/{MARKER}", json.dumps({"schema": schema.jsonValue()}))
    return True


def table_exists(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{MARKER}")


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    if not table_exists(spark, path):
        raise TableMissingError(f"no table at {path}")
    return T.StructType.fromJson(json.loads(read_text(spark, f"{path}/{MARKER}"))["schema"])


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the target's columns by name, in its order and types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"result lacks target columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# --- append-only tables --------------------------------------------------

_REPLACES = "-replaces-"
_INSTANT = "%Y%m%dT%H%M%S%f"


def _outside(column: str, low: str, high: str):
    """Rows whose time is not in ``[low, high)``; a NULL time is outside."""
    times = [F.to_timestamp(F.lit(t + "Z"), "yyyyMMdd'T'HHmmssSSSSSSX") for t in (low, high)]
    return F.coalesce((F.col(column) < times[0]) | (F.col(column) >= times[1]), F.lit(True))


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All committed loads of an append-only table, without the rows that later loads replaced."""
    schema = table_schema(spark, path)
    loads = [d for d in list_dirs(spark, path) if d.startswith(f"{LOAD_COLUMN}=") and exists(spark, f"{path}/{d}/_SUCCESS")]
    # Loads between two replacements are read together.
    parts, names, replaced = [], [], []

    def add_part():
        if names:
            rows = spark.read.schema(schema).parquet(*[f"{path}/{d}" for d in names])
            for bounds in dict.fromkeys(replaced):
                rows = rows.where(_outside(*bounds))
            parts.append(rows)
            names.clear()

    for name in reversed(loads):
        names.append(name)
        if _REPLACES in name:
            add_part()
            column, low, high = name.split(_REPLACES)[1].rsplit("-", 2)
            replaced.append((column, low, high))
    add_part()
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def replace_range(spark: SparkSession, df: DataFrame, path: str, column: str, low: dt.datetime, high: dt.datetime) -> DataFrame:
    """Put ``df`` in the place of all rows whose UTC time ``column`` lies in ``[low, high)``; return it as stored.

    Readers see the old or the new rows of the range, never both or neither. No
    stored file is rewritten. ``df`` may read the table itself.
    """
    schema = table_schema(spark, path)
    name = _sequence_name(LOAD_COLUMN + "=") + _REPLACES + "-".join([column, low.strftime(_INSTANT), high.strftime(_INSTANT)])
    _conform(df, schema).write.mode("errorifexists").parquet(f"{path}/{name}")
    return spark.read.schema(schema).parquet(f"{path}/{name}")


def append_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path``, binding columns by name.

    Fails if the table does not exist. Returns the appended rows, read back
    from the load's own folder (so later appends do not change them).
    """
    schema = table_schema(spark, path)
    load_path = f"{path}/{_sequence_name(LOAD_COLUMN + '=')}"
    _conform(df, schema).write.mode("errorifexists").parquet(load_path)
    return spark.read.schema(schema).parquet(load_path)


# --- replaced tables -----------------------------------------------------

def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version, or None."""
    for name in reversed(list_dirs(spark, path)):
        if name.startswith("v-") and exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The current content of a replaced table (empty before the first load)."""
    schema = table_schema(spark, path)
    version = current_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version)


def replace_table(spark: SparkSession, df: DataFrame | None, path: str) -> dict:
    """Swap in ``df`` as the table's whole content, all or nothing.

    ``df`` must already be validated. ``None`` means there is nothing to load:
    a reported skip that leaves the table unchanged. Returns a load report
    with the number of rows loaded, counted while writing.
    """
    schema = table_schema(spark, path)
    if df is None:
        return {"status": "skipped", "rows_loaded": 0, "version": current_version(spark, path)}
    version = f"{path}/{_sequence_name('v-')}"
    rows = F.count(F.lit(1)).alias("rows")
    observation = Observation("load")
    _conform(df, schema).observe(observation, rows).write.mode("errorifexists").parquet(version)
    return {"status": "loaded", "rows_loaded": int(observation.get["rows"]), "version": version}
