"""Versioned snapshots on plain files: readers see one complete version, never a mix.

Layout below a snapshot root:

    versions/<version>/<table>/...     table files of one version (written first)
    versions/<version>/_MANIFEST.json  row counts, and for partitioned tables the folder of
                                       every partition (which may belong to an older version)
    _current/<sequence>                pointer files; the highest sequence names the current version
    _expired/<version>                 versions that can't be read any more, with their unneeded folders

A partitioned table lists one folder per partition value, so a load that changes a few
partitions writes only those and refers to the unchanged folders of the version before it.

A pointer is written to a hidden temporary name and renamed into place as the last step, so a
reader either sees the previous pointer or the new complete one. A run that stops midway
leaves an unreferenced version folder that no reader looks at; the next run takes a new
version number above every folder it finds. Old versions are kept for readers in flight until they
are told to expire.
All metadata operations go through the Hadoop FileSystem API, so the same code works on
HDFS, object stores and local disks. One writer at a time: a second writer's pointer rename
fails instead of overwriting.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radarwatch.session import small_tasks

MANIFEST = "_MANIFEST.json"
# Spark's folder name for rows whose partition column is NULL.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


# Version folders that this process has made. Only these are ever deleted.
_made: set[str] = set()


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- file-system helpers -------------------------------------------------------------
    def _p(self, *parts: str):
        return self._Path("/".join([self.root, *parts]))

    def _names(self, *parts: str) -> list[str]:
        path = self._p(*parts)
        if not self._fs.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(path)]

    def _write_text(self, path, text: str, overwrite: bool) -> None:
        out = self._fs.create(path, overwrite)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path) -> str:
        stream = self._fs.open(path)
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            reader.close()

    # -- versions and pointers -----------------------------------------------------------
    def _pointer_sequences(self) -> list[int]:
        return sorted(int(n) for n in self._names("_current") if n.isdigit())

    def current(self) -> str | None:
        """The current version, or None before the first publish."""
        seqs = self._pointer_sequences()
        if not seqs:
            return None
        return self._read_text(self._p("_current", f"{seqs[-1]:020d}")).strip()

    def begin(self) -> str:
        """A new version id above every existing version folder, finished or not."""
        taken = [int(n) for n in self._names("versions") if n.isdigit()]
        version = f"{(max(taken) + 1) if taken else 1:06d}"
        self._fs.mkdirs(self._p("versions", version))
        _made.add("/".join([self.root, "versions", version]))
        return version

    def table_path(self, version: str, table: str) -> str:
        return "/".join([self.root, "versions", version, table])

    def write(self, version: str, table: str, df: DataFrame, partition_by: list[str] | None = None,
              options: dict[str, str] | None = None) -> int:
        """Write one table of a version that is not yet published; returns its row count."""
        seen = Observation(f"{table}_{version}_{uuid.uuid4().hex[:6]}")
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_path(version, table))
        return int(seen.get["rows"])

    def write_partitioned(self, version: str, table: str, df: DataFrame, column: str,
                          inherited: dict[str, str] | None = None, options: dict[str, str] | None = None) -> tuple[int, dict]:
        """Write `df` partitioned by `column` into `version`; returns (rows written, partition
        entry for `commit`). `inherited` maps partition values to folders of an older version
        that stay part of the table unchanged (values written now replace them)."""
        with small_tasks(self.spark):
            rows = self.write(version, table, df, [column], options)
        prefix = column + "="
        written = {n[len(prefix):]: self.table_path(version, table) + "/" + n
                   for n in self._names("versions", version, table) if n.startswith(prefix)}
        paths = {**(inherited or {}), **written}
        schema = T.StructType([f for f in df.schema.fields if f.name != column])
        return rows, {"column": column, "type": df.schema[column].dataType.simpleString(),
                      "schema": schema.json(), "paths": paths}

    def partitions(self, table: str, version: str | None = None) -> dict | None:
        """The partition entry of a partitioned table in the current (or given) version."""
        return self._manifest(version).get("partitions", {}).get(table)

    def commit(self, version: str, row_counts: dict[str, int], partitions: dict[str, dict] | None = None,
               keep_from: str | None = None, keep: tuple[str, ...] | None = None) -> None:
        """Record the manifest, then switch the current pointer to `version` (the last step).

        Tables of the version `keep_from` that weren't written anew stay part of this one where
        they lie: all of them, or only those named by `keep`.
        """
        body = {"rows": row_counts, "partitions": partitions or {}, "paths": {}}
        if keep_from is not None:
            old = self._manifest(keep_from)
            kept = {t: n for t, n in old["rows"].items() if t not in row_counts and (keep is None or t in keep)}
            body["rows"] = {**kept, **row_counts}
            body["partitions"].update({t: e for t, e in old["partitions"].items() if t in kept})
            body["paths"] = {t: old.get("paths", {}).get(t, self.table_path(keep_from, t)) for t in kept}
        self._write_text(self._p("versions", version, MANIFEST), json.dumps(body, sort_keys=True), True)
        seqs = self._pointer_sequences()
        final = self._p("_current", f"{(seqs[-1] + 1) if seqs else 1:020d}")
        tmp = self._p("_current", f".pending-{uuid.uuid4().hex}")
        self._write_text(tmp, version, False)
        if self._fs.exists(final) or not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)
            raise RuntimeError(f"another writer published {final.getName()} first")

    def _manifest(self, version: str | None = None) -> dict:
        version = version or self.current()
        if version is None:
            return {}
        return json.loads(self._read_text(self._p("versions", version, MANIFEST)))

    def manifest(self, version: str | None = None) -> dict[str, int]:
        """Row counts of every table of the current (or given) version."""
        return self._manifest(version).get("rows", {})

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """A table of the current (or given) version.

        A partitioned table is the union of its partition folders, each with the partition
        value as a literal column, so a filter on that column removes whole branches.
        """
        version = version or self.current()
        if version is None:
            raise LookupError(f"nothing published under {self.root}")
        if self._fs.exists(self._p("_expired", version)):
            raise LookupError(f"version {version} has expired")
        entry = self.partitions(table, version)
        if entry is None:
            kept = self._manifest(version).get("paths", {})
            return self.spark.read.parquet(kept.get(table, self.table_path(version, table)))
        return self.read_entry(entry)

    def read_entry(self, entry: dict) -> DataFrame:
        """The table a partition entry describes (written or inherited folders)."""
        schema = T.StructType.fromJson(json.loads(entry["schema"]))
        column, kind = entry["column"], entry["type"]
        parts = [
            self.spark.read.schema(schema).parquet(path).withColumn(
                column, F.lit(None if value == NULL_FOLDER else value).cast(kind))
            for value, path in sorted(entry["paths"].items())
        ]
        if not parts:
            return self.spark.createDataFrame([], schema).withColumn(column, F.lit(None).cast(kind))
        return reduce(DataFrame.unionByName, parts)


    # -- expiry --------------------------------------------------------------------------
    def history(self) -> list[tuple[int, str, bool]]:
        """Every published version in order: its number from 1, the version, whether it has expired."""
        expired = set(self._names("_expired"))
        versions = [self._read_text(self._p("_current", f"{n:020d}")).strip() for n in self._pointer_sequences()]
        return [(number, version, version in expired) for number, version in enumerate(versions, 1)]

    def _folders(self, version: str) -> set[str]:
        """The folders of a version that hold rows: one per table, or one per partition."""
        partitioned = self._manifest(version)["partitions"]
        found = set()
        for table in self._names("versions", version):
            if table in partitioned:
                found |= {f"{self.table_path(version, table)}/{name}" for name in self._names("versions", version, table) if "=" in name}
            elif table != MANIFEST:
                found.add(self.table_path(version, table))
        return found

    def _read_from(self, version: str) -> set[str]:
        """Every folder that readers of a version need, whichever version wrote it."""
        body = self._manifest(version)
        own = {self.table_path(version, t) for t in body["rows"] if t not in body["partitions"]}
        return own | set(body["paths"].values()) | {path for entry in body["partitions"].values() for path in entry["paths"].values()}

    def expire(self, keep: int = 2) -> list[str]:
        """Let all but the newest `keep` published versions expire; the current one always stays.

        Folders that a kept version shares stay too. The others are listed in `_expired/<version>` first,
        which also ends reading that version, and then deleted if this process has made them. Folders of
        earlier runs are left to whoever owns the storage. Returns the folders that are listed but still
        there. After a stop midway the next call goes on with the rest.
        """
        versions = [version for _, version, _ in self.history()]
        kept = set(versions[-max(1, keep):])
        needed = set().union(*[self._read_from(version) for version in kept])
        left = []
        for version in sorted(set(versions) - kept):
            unneeded = sorted(self._folders(version) - needed)
            self._write_text(self._p("_expired", version), json.dumps(unneeded), True)
            for folder in unneeded:
                if "/".join([self.root, "versions", version]) in _made:
                    self._fs.delete(self._Path(folder), True)
                else:
                    left.append(folder)
        return left


def publish_snapshot(store: SnapshotStore, name: str, df: DataFrame,
                     derive: Callable[[DataFrame], dict[str, DataFrame]]) -> DataFrame:
    """Write the table `name` and what `derive` makes of it as a new version, and make it current
    in one switch. The other tables are computed from the written one, so all agree.

    Returns one row per table: table_name, row_count as a reader now sees it, version.
    If any write fails the pointer is untouched and the previous version stays current.
    """
    version = store.begin()
    counts = {name: store.write(version, name, df)}
    written = store.spark.read.parquet(store.table_path(version, name))
    counts |= {other: store.write(version, other, table) for other, table in derive(written).items()}
    store.commit(version, counts)
    return store.spark.createDataFrame(
        [(name, counts[name], version) for name in counts], "table_name string, row_count bigint, version string")
