"""Table state as immutable run folders of Parquet, with a single writer.

A table is a folder of runs named ``<seq>-<kind>-<job>-<key>-<nonce>``, where
job and key are digests, so any text can be a key: file names of any length and
script keep their own runs. The part of a key before its first ``/`` is its job;
the whole key is also written beside the data, as ``_key`` or, where one write made many runs, in ``_SUCCESS``. A run is
complete once it holds ``_SUCCESS``; incomplete runs are ignored, never
deleted. A ``snapshot`` run replaces everything before it, an ``append`` run
adds rows, and an ``update`` run holds new versions of rows of a keyed table.
A reader takes the newest complete snapshot (or the table's base, a path given
by the caller), adds the appends after it, and swaps in the latest update of
each key: one anti join against the update keys, so changing a few rows of a
large table costs those rows, not a rewrite. Nothing is ever
written over a path being read. A later run with the same key takes an earlier one's place, which is
how rows are taken back. A run key lets a retried job see that its
work is already done and skip it, which makes every writer idempotent.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.rows import first_per_key

SNAPSHOT = "snapshot"
APPEND = "append"
UPDATE = "update"


#: File calls under way at the same time when many files are handled: each mostly waits for the file system.
CALLS = 16
#: Folders whose files Spark lists by itself; for more, it runs a job with a task for each.
LISTED_BY_SPARK = 32


def at_once(work: Callable, items: Iterable) -> list:
    """The results of ``work`` on every item, several at a time; for calls to the file system, one or more a landed file."""
    with ThreadPoolExecutor(CALLS) as pool:
        return list(pool.map(work, items))


@lru_cache(8)
def _file_system(context: SparkContext, root: str):
    """The file system of ``root`` and the maker of its paths, kept as finding them takes longer than most file calls."""
    make = context._jvm.org.apache.hadoop.fs.Path
    return make(root).getFileSystem(context._jsc.hadoopConfiguration()), make


def _jvm_fs(spark: SparkSession, path: str):
    root = re.match(r"(\w[\w+.-]*:(//[^/]*)?)?", path)[0]
    fs, make = _file_system(spark.sparkContext, f"{root}/")
    return fs, make(path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path`` (empty when it does not exist), fetched in one piece."""
    fs, hpath = _jvm_fs(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hpath)))
    names = found[1:-1].split(f"{fs.makeQualified(hpath).toString()}/")[1:]
    return sorted(name.removesuffix(",") for name in names)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def modification_time(spark: SparkSession, path: str) -> int | None:
    """Newest modification time (ms) of a file or of the files in a folder."""
    fs, hpath = _jvm_fs(spark, path)
    if not fs.exists(hpath):
        return None
    status = fs.getFileStatus(hpath)
    if not status.isDirectory():
        return int(status.getModificationTime())
    times = [int(s.getModificationTime()) for s in fs.listStatus(hpath) if not s.getPath().getName().startswith(".")]
    return max(times) if times else int(status.getModificationTime())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file."""
    fs, hpath = _jvm_fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, found = _jvm_fs(spark, source)
    if not fs.rename(found, _jvm_fs(spark, target)[1]):
        raise OSError(f"{source} could not be renamed to {target}")


def read_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file in UTF-8, without its end and byte order mark."""
    fs, hpath = _jvm_fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return (reader.readLine() or "").removeprefix("\ufeff")
    finally:
        reader.close()


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()[:32]


def job_of(key: str) -> str:
    return key.partition("/")[0]


#: Holds the key of a run that is in its place but not yet complete; its new name then makes the run complete.
MOVED = "_MOVED"
RUN_NAME = re.compile(r"(\d+)-(snapshot|append|update)-([0-9a-f]{32})-([0-9a-f]{32})-[0-9a-f]{8}")


def _run_of_row() -> Column:
    """The name of the run folder that a row is read from."""
    return F.element_at(F.split("_metadata.file_path", "/"), -2)


@dataclass(frozen=True)
class Run:
    """One run folder; ``job`` and ``key`` are digests of the run key's job and of the whole key."""

    seq: int
    kind: str
    job: str
    key: str
    name: str


@dataclass
class TableStore:
    """Runs of several tables under one root folder."""

    spark: SparkSession
    root: str
    bases: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)
    keys: dict[str, str] = field(default_factory=dict)
    _complete: set[str] = field(default_factory=set, repr=False)
    _listed: dict[str, tuple[StructType | str, set[str], DataFrame]] = field(default_factory=dict, repr=False)

    def folder(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _runs(self, table: str) -> list[tuple[Run, bool]]:
        found = {}
        for name in list_names(self.spark, self.folder(table)):
            if name.startswith(("_", ".")):
                continue
            path, match = f"{self.folder(table)}/{name}", RUN_NAME.fullmatch(name)
            if match:
                found[path] = Run(int(match[1]), match[2], match[3], match[4], name)
            elif not is_file(self.spark, path):
                raise ValueError(f"{path} is not a run folder")
        unsure = [path for path in found if path not in self._complete]
        marked = at_once(lambda path: exists(self.spark, f"{path}/_SUCCESS"), unsure)
        self._complete.update(path for path, done in zip(unsure, marked, strict=True) if done)  # complete runs never change
        return sorted(((run, path in self._complete) for path, run in found.items()), key=lambda r: r[0].seq)

    def runs(self, table: str) -> list[Run]:
        """Complete runs in order; of runs with the same key only the newest counts."""
        complete = [run for run, done in self._runs(table) if done]
        newest = {run.key: run for run in complete}
        return [run for run in complete if newest[run.key] is run]

    def has_run(self, table: str, key: str) -> bool:
        return any(r.key == digest(key) for r in self.runs(table))

    def run_path(self, table: str, run: Run) -> str:
        return f"{self.folder(table)}/{run.name}"

    def _empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schemas[table])

    def _read(self, table: str, path: str) -> DataFrame:
        schema = self.schemas.get(table)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def read(self, table: str) -> DataFrame:
        """The current table: newest snapshot (or base) plus the appends after it."""
        runs = self.runs(table)
        last_snapshot = max((i for i, r in enumerate(runs) if r.kind == SNAPSHOT), default=None)
        parts: list[DataFrame] = []
        if last_snapshot is None:
            if table in self.bases:
                parts.append(self._read(table, self.bases[table]))
            tail = runs
        else:
            parts.append(self._read(table, self.run_path(table, runs[last_snapshot])))
            tail = runs[last_snapshot + 1 :]
        paths = [self.run_path(table, r) for r in tail if r.kind == APPEND]
        if paths:
            parts.append(self._read(table, paths[0]) if len(paths) == 1 else self._read_many(table, paths))
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else self._empty(table)
        updates = [r for r in tail if r.kind == UPDATE]
        if not updates:
            return rows
        key = self.keys[table]
        seq = F.regexp_extract("_run", r"^\d+", 0).cast("bigint")
        versions = self.rows_with_run(table, updates).withColumn("_seq", -seq).drop("_run")
        latest = first_per_key(versions, [key], [F.col("_seq")]).drop("_seq")
        return rows.join(latest.select(key), key, "left_anti").unionByName(latest).select(*rows.columns)

    def _read_many(self, table: str, paths: list[str]) -> DataFrame:
        return self._with_run(table, paths).drop("_run")

    def _with_run(self, table: str, paths: list[str]) -> DataFrame:
        """The rows of complete runs, with the run's name as ``_run``.

        Such runs never change, so the files of many are listed once: later reads only list those of new runs.
        """

        def listed(some: list[str]) -> DataFrame:
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            return reader.parquet(*some).withColumn("_run", _run_of_row())

        schema = self.schemas.get(table)
        if schema is None or len(paths) <= LISTED_BY_SPARK:
            return listed(paths)
        as_schema, known, rows = self._listed.get(table, (None, set(), None))
        new = [path for path in paths if path not in known]
        if as_schema != schema or not known.issubset(paths) or len(new) > LISTED_BY_SPARK:
            rows = listed(paths)
            self._listed[table] = schema, set(paths), rows
            return rows
        return rows.unionByName(listed(new)) if new else rows

    def read_runs(self, table: str, job: str) -> DataFrame:
        """Union of the complete append runs of ``job``."""
        return self.rows_of(table, [r for r in self.runs(table) if r.kind == APPEND and r.job == digest(job)])

    def rows_of(self, table: str, runs: list[Run]) -> DataFrame:
        return self._read_many(table, [self.run_path(table, r) for r in runs]) if runs else self._empty(table)

    def rows_with_run(self, table: str, runs: list[Run]) -> DataFrame:
        """The rows of one or more runs, with the run's name as ``_run``."""
        return self._with_run(table, [self.run_path(table, r) for r in runs])

    def write(
        self, df: DataFrame, table: str, kind: str, key: str, partition_by: list[str] | None = None, again: bool = False
    ) -> str | None:
        """Write ``df`` as a new run unless a complete run with ``key`` exists (``again``: replace that run).

        Returns the run folder, or None when the run was already done.
        """
        if not again and self.has_run(table, key):
            return None
        seq = max((r.seq for r, _ in self._runs(table)), default=0) + 1
        name = f"{seq:08d}-{kind}-{digest(job_of(key))}-{digest(key)}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder(table)}/{name}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        write_text(self.spark, f"{path}/_key", key)
        return path

    def snapshot(self, df: DataFrame, table: str, key: str) -> str | None:
        return self.write(df, table, SNAPSHOT, key)

    def snapshot_partitioned(self, df: DataFrame, table: str, key: str, columns: list[str]) -> str | None:
        return self.write(df, table, SNAPSHOT, key, columns)

    def compact(self, table: str, key: str) -> str | None:
        """Fold the appends and updates into one snapshot of the current table.

        The snapshot is written to a new run folder from the runs it replaces,
        which stay on disk untouched; readers switch once it is complete.
        """
        return self.snapshot(self.read(table), table, key)

    def update(self, df: DataFrame, table: str, key: str) -> str | None:
        """New versions of existing rows of a keyed table (see ``keys``)."""
        if table not in self.keys:
            raise ValueError(f"{table} has no key for updates")
        return self.write(df, table, UPDATE, key)

    def append(self, df: DataFrame, table: str, key: str) -> str | None:
        return self.write(df, table, APPEND, key)

    def append_parts(self, df: DataFrame, table: str, part: str, keys: dict[int, str], again: bool = False) -> None:
        """Append one run for each of ``keys``: the rows whose column ``part`` has its number."""
        self.write_parts(df.hint("rebalance", part), table, APPEND, part, keys, again)

    def update_parts(self, df: DataFrame, table: str, part: str, keys: dict[int, str]) -> None:
        """Like ``append_parts``, with new versions of existing rows (see ``update``)."""
        if table not in self.keys:
            raise ValueError(f"{table} has no key for updates")
        self.write_parts(df.hint("rebalance", part), table, UPDATE, part, keys)

    def write_parts(self, df: DataFrame, table: str, kind: str, part: str, keys: dict[int, str], again: bool = False) -> None:
        """Write one run for each of ``keys``: the rows whose column ``part`` has its number.

        One Spark write lays out all parts; each then becomes a run by renaming its folder. Many are
        moved at the same time, but they become complete one after another, in the order of ``keys``. Keys that
        have a run are left alone, unless ``again`` says that theirs are to be replaced. A part without rows becomes an empty run.
        """
        staged = f"{self.folder(table)}/_parts-{uuid.uuid4().hex}"
        df.write.partitionBy(part).parquet(staged)
        runs = self._runs(table)
        done = {run.key for run, complete in runs if complete}
        first = max((run.seq for run, _ in runs), default=0) + 1
        new = [(number, key) for number, key in keys.items() if again or digest(key) not in done]
        paths = [
            f"{self.folder(table)}/{seq:08d}-{kind}-{digest(job_of(key))}-{digest(key)}-{uuid.uuid4().hex[:8]}"
            for seq, (_, key) in enumerate(new, first)
        ]

        def move(part_key: tuple[int, str], path: str) -> None:
            source = f"{staged}/{part}={part_key[0]}"
            write_text(self.spark, f"{source}/{MOVED}", part_key[1])  # makes the folder of a part without rows
            rename(self.spark, source, path)

        at_once(lambda one: move(*one), zip(new, paths, strict=True))
        for path in paths:
            self._publish(path)

    def _publish(self, path: str) -> None:
        """Make a run that was moved to its place complete."""
        rename(self.spark, f"{path}/{MOVED}", f"{path}/_SUCCESS")
        self._complete.add(path)

    def rows_per_run(self, table: str, keys: list[str]) -> dict[str, int]:
        """How many rows the run of each key really holds, counted in one pass; 0 if it has none."""
        names = {run.key: run.name for run in self.runs(table)}
        paths = [f"{self.folder(table)}/{names[digest(key)]}" for key in keys if digest(key) in names]
        if not paths:
            return dict.fromkeys(keys, 0)
        counts = {r[0]: r[1] for r in self._with_run(table, paths).groupBy("_run").count().collect()}
        return {key: counts.get(names.get(digest(key)), 0) for key in keys}


def read_run(store: TableStore, table: str, key: str) -> DataFrame:
    """Rows of the complete run with ``key`` (empty when there is none)."""
    paths = [store.run_path(table, r) for r in store.runs(table) if r.key == digest(key)]
    if not paths:
        return store._empty(table)
    return store._read_many(table, paths)
