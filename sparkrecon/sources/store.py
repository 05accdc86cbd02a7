"""Versioned Parquet tables with an atomic commit marker.

A dataset that jobs replace, or that a stream merges into, is kept as a series
of immutable versions under one folder::

    <path>/data/<version>-<run id>/   Parquet files of one version
    <path>/_log/<version>.json        commit marker

A version becomes visible only when its marker exists, and the marker is
created after its data is fully written. Readers take the highest committed
version, so nobody ever sees a partly written dataset, and a job stopped
part-way leaves an unreferenced data folder that no reader reaches. Markers
are created with ``overwrite=false`` on the Hadoop file system, so two writers
cannot both commit the same version; the loser moves to the next number. A
marker that cannot be parsed (a writer died while creating it) is ignored.

Each marker carries a small JSON ``info`` dict in which jobs record what the
version covers (a stream batch id, the highest ids processed, ...), which
makes a repeated run detectable.

A table that jobs merge new rows into is kept in parts, such as months. Its
marker names the one current folder of each part; a merge rewrites the parts
that its rows touch and leaves the others as they are.

Where Delta Lake or Apache Iceberg is available the same guarantees come from
the table format; this class gives them on plain Spark and any Hadoop file
system. Old versions are kept; retention is left to the operator.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partition column of merged tables.
PART = "_part"


def month_of(date_column: str) -> Column:
    """The part of a table kept by month, such as ``2024-03``; ``none`` for NULL."""
    return F.coalesce(F.date_format(date_column, "yyyy-MM"), F.lit("none"))


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    Read from ``spark.checkpoint.dir``, or from the SparkContext's checkpoint
    directory when it was set programmatically. There is no local fallback:
    on a cluster every executor must see the folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return "/".join([base.rstrip("/"), *parts])


class VersionedTable:
    """A Parquet dataset replaced or merged one committed version at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._log_dir = self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_log")
        self._fs = self._log_dir.getFileSystem(sc._jsc.hadoopConfiguration())

    def _marker_names(self) -> list[str]:
        if not self._fs.exists(self._log_dir):
            return []
        names = [st.getPath().getName() for st in self._fs.listStatus(self._log_dir)]
        return sorted(n for n in names if n.endswith(".json") and n[:-5].isdigit())

    def _read_marker(self, name: str) -> dict | None:
        path = self._jvm.org.apache.hadoop.fs.Path(self._log_dir, name)
        stream = self._fs.open(path)
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            marker = json.loads(text)
        except ValueError:
            return None
        return marker if isinstance(marker, dict) and "data" in marker else None

    def log(self) -> list[dict]:
        """Committed markers, oldest first (one small file per commit)."""
        markers = (self._read_marker(n) for n in self._marker_names())
        return [m for m in markers if m is not None]

    def current(self) -> dict | None:
        for name in reversed(self._marker_names()):
            marker = self._read_marker(name)
            if marker is not None:
                return marker
        return None

    def _next_version(self) -> int:
        names = self._marker_names()
        return int(names[-1][:-5]) + 1 if names else 1

    def read(self, schema: T.StructType | None = None, parts=None) -> DataFrame | None:
        """The current version, or None when nothing is committed yet.

        ``parts`` reads only these parts of a merged table.
        """
        marker = self.current()
        if marker is None:
            return None
        data = marker["data"]
        paths = [data] if isinstance(data, str) else [f for p, f in data.items() if parts is None or p in parts]
        if not paths:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def read_or_empty(self, schema: T.StructType, parts=None) -> DataFrame:
        df = self.read(schema, parts)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def _folder(self, version: int) -> str:
        return f"{self.path}/data/{version:012d}-{uuid.uuid4().hex[:12]}"

    def commit(self, df: DataFrame, info: dict | None = None, partition_by=None) -> dict:
        """Write ``df`` as the next version and make it current (a replacement)."""
        version = self._next_version()
        data = self._folder(version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(data)
        return self._mark(version, data, info)

    def replace_parts(self, rows: DataFrame, part: Column, info: dict | None = None, gathered: bool = False) -> dict:
        """Make ``rows`` the whole content of the parts they belong to; other parts stay.

        ``part`` gives a row's part, a text that can stand in a folder name. The marker lists the parts,
        so their number must be bounded, as months are. ``gathered`` rows lie together by part already, as those
        read from another table with the same parts do, and are written without a shuffle.
        """
        version, last = self._next_version(), self.current()
        folder = self._folder(version)
        # Rebalancing gives each part few files, and splits a part too large for one task.
        rows = rows.withColumn(PART, part)
        rows = rows if gathered else rows.hint("rebalance", PART)
        rows.write.partitionBy(PART).parquet(folder)
        found = self._fs.listStatus(self._jvm.org.apache.hadoop.fs.Path(folder))
        names = [st.getPath().getName() for st in found if st.isDirectory()]
        data = dict(last["data"]) if last else {}
        data.update({n.removeprefix(f"{PART}="): f"{folder}/{n}" for n in names if n.startswith(PART)})
        return self._mark(version, data, info, take_next=False)

    def merge(self, rows: DataFrame, part: Column, combine: Callable[[DataFrame], DataFrame],
              info: dict | None = None) -> list[str]:
        """Merge ``rows`` into the table and return the parts they touched.

        Each touched part becomes ``combine`` of its stored rows and the new ones, with the same columns.
        """
        touched = [r[0] for r in rows.select(part.alias(PART)).distinct().collect()]
        stored = self.read_or_empty(rows.schema, touched)
        self.replace_parts(combine(stored.unionByName(rows)), part, {**(info or {}), "touched": touched})
        return touched

    def _mark(self, version: int, data, info: dict | None, take_next: bool = True) -> dict:
        """Create the marker of ``version``.

        When the number is taken by a valid marker, a replacement moves on to
        the next number (last writer wins), while a merge fails: its parts
        were built on the version it read. A torn marker is always skipped.
        """
        for _ in range(64):
            marker = {"version": version, "data": data, "info": info or {},
                      "committed_at": datetime.now(timezone.utc).isoformat()}
            path = self._jvm.org.apache.hadoop.fs.Path(self._log_dir, f"{version:012d}.json")
            try:
                out = self._fs.create(path, False)
            except Exception:
                if not take_next and self._read_marker(f"{version:012d}.json") is not None:
                    raise RuntimeError(f"{self.path}: version {version} was committed by another writer")
                version += 1
                continue
            try:
                out.write(bytearray(json.dumps(marker, sort_keys=True).encode("utf-8")))
            finally:
                out.close()
            return marker
        raise RuntimeError(f"could not commit a version of {self.path}")
