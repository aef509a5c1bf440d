"""A warehouse of Parquet tables in three layers, refreshed atomically.

Layout under the warehouse root::

    <layer>/<table>/run=<run_id>/part=<part>/   what one load wrote of a table
    _commits/    one row per table and load: the folders that make up the table since then
    _audit/      one row per table load and per run: rows, seconds, status, error

A load writes every table into new folders (independent tables concurrently),
and only when all of them are written appends their commit rows in a single
write. Readers take, per table, the latest commit. So a failed or interrupted
load leaves the previous versions current, a rerun simply writes a newer
version, and tables committed together (the dimensions and the fact) switch
together. A table laid out in parts can have some of them replaced; the commit
then lists the other folders as before. One load runs at a time. Replaced
folders stay in place for readers that still use them;
:meth:`Warehouse.replaced_folders` lists them for removal.

Each layer is also a database in the session catalog, with one view per table
that looks its folders up in ``_commits`` when it is read. A new load therefore
changes nothing in the catalog: its commit switches all names at once.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")

COMMIT_SCHEMA = "layer string, table_name string, run_id string, folders array<string>, committed_at timestamp_ntz"
WHOLE = "all"  # the part of a table that is not laid out in parts
AUDIT_SCHEMA = (
    "run_id string, layer string, table_name string, row_count bigint, seconds double, "
    "status string, error string, logged_at timestamp_ntz"
)


def new_run_id() -> str:
    """Sortable, unique id of one load: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register

    # --- paths -----------------------------------------------------------

    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/_audit"

    def _children(self, path: str) -> list[str]:
        """Names of the folders in a folder, those of unfinished writes aside."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        found = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder)
        return sorted(f.getPath().getName() for f in found if f.isDirectory() and "=" in f.getPath().getName())

    # --- catalog ---------------------------------------------------------

    def create_namespaces(self) -> None:
        """Creates the layer databases in the session catalog if missing."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def _name(self, layer: str, table: str, columns: list[str]) -> None:
        """Makes a table known by name. A table (not a view) of that name is
        never replaced: Spark raises an error."""
        live = f"SELECT max_by(folders, run_id) FROM parquet.`{self.commits_path}` WHERE layer = '{layer}' AND table_name = '{table}'"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {layer}.{table} AS SELECT {', '.join(f'`{c}`' for c in columns)} "
            f"FROM parquet.`{self.table_path(layer, table)}` "
            f"WHERE array_contains(({live}), concat('run=', run, '/part=', part))"
        )

    # --- reading ---------------------------------------------------------

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def current(self, layer: str | None = None) -> dict[tuple[str, str], list[str]]:
        """The folders that make up each ``(layer, table)``, by its latest commit."""
        c = self.commits()
        if layer is not None:
            c = c.filter(F.col("layer") == layer)
        rows = c.groupBy("layer", "table_name").agg(F.max_by("folders", "run_id").alias("folders")).collect()
        return {(r["layer"], r["table_name"]): list(r["folders"]) for r in rows}

    def tables(self, layer: str | None = None) -> list[tuple[str, str]]:
        return sorted(self.current(layer))

    def _read(self, layer: str, table: str, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.table_path(layer, table)}/{f}" for f in folders])

    def read(self, layer: str, table: str) -> DataFrame:
        """The current version of a table."""
        folders = self.current(layer).get((layer, table))
        if folders is None:
            raise KeyError(f"{layer}.{table} has no committed version under {self.root}")
        return self._read(layer, table, folders)

    def read_layer(self, layer: str) -> dict[str, DataFrame]:
        """All tables of a layer as they were at one moment."""
        return {table: self._read(layer, table, folders) for (_, table), folders in self.current(layer).items()}

    def replaced_folders(self) -> list[str]:
        """Folders that no current table uses: earlier versions and remains of
        failed loads. They may be deleted while no load runs, once the readers
        that began before the latest load have ended."""
        found = []
        for (layer, table), folders in self.current().items():
            path = self.table_path(layer, table)
            written = [f"{run}/{part}" for run in self._children(path) for part in self._children(f"{path}/{run}")]
            found += [f"{path}/{f}" for f in written if f not in folders]
        return found

    def audit(self) -> DataFrame:
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)
        except AnalysisException:
            return self.spark.createDataFrame([], AUDIT_SCHEMA)

    # --- writing ---------------------------------------------------------

    def _log(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.audit_path)

    def log_run(self, run_id: str, seconds: float, error: str | None = None) -> None:
        """One audit row for a run of several loads, without layer and table."""
        status = "failed" if error else "ok"
        self._log([(run_id, None, None, None, seconds, status, error and error[:2000], dt.datetime.now())])

    def _write(self, layer: str, name: str, run_id: str, df: DataFrame, part: Column | None) -> tuple[int, list[str]]:
        """Writes a table, or some parts of it; returns its rows and folders."""
        run = f"{self.table_path(layer, name)}/run={run_id}"
        if part is None:
            df.write.mode("errorifexists").parquet(f"{run}/part={WHOLE}")
        else:
            # Rebalancing gives each part few files, and a large part several tasks.
            spread = df.withColumn("part", part).hint("rebalance", "part")
            spread.write.mode("errorifexists").partitionBy("part").parquet(run)
            if not self._children(run):
                df.limit(0).write.parquet(f"{run}/part=none")
        folders = [f"run={run_id}/{p}" for p in self._children(run)]
        return self._read(layer, name, folders).count(), folders  # file footers hold the counts

    def _commit(self, layer: str, run_id: str, folders: Mapping[str, list[str]]) -> None:
        now = dt.datetime.now()
        rows = [(layer, name, run_id, live, now) for name, live in folders.items()]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_path)

    def replace_parts(
        self, layer: str, table: str, part: Column, parts: list[str], change: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replaces the rows of some parts by ``change`` of them, in one commit.

        ``part`` gives a row's part. A table that a full load wrote as a whole
        is laid out in parts by its first replacement; ``change`` then gets all
        rows, so it must pass on those that it does not mean."""
        run_id, started = new_run_id(), time.monotonic()
        live = self.current(layer)[(layer, table)]
        whole = any(f.endswith(f"/part={WHOLE}") for f in live)
        old = live if whole else [f for f in live if f.split("/part=")[1] in parts]
        rows = self._read(layer, table, old) if old else self._read(layer, table, live).limit(0)
        try:
            n, new = self._write(layer, table, run_id, change(rows), part)
        except Exception as exc:
            self._log([(run_id, layer, table, None, time.monotonic() - started, "failed", str(exc)[:2000], dt.datetime.now())])
            raise
        self._commit(layer, run_id, {table: [f for f in live if f not in old] + new})
        self._log([(run_id, layer, table, n, time.monotonic() - started, "ok", None, dt.datetime.now())])

    def append(self, layer: str, table: str, df: DataFrame) -> None:
        """Adds rows to a table in one commit."""
        run_id, started = new_run_id(), time.monotonic()
        live = self.current(layer)[(layer, table)]
        n, new = self._write(layer, table, run_id, df, None)
        self._commit(layer, run_id, {table: live + new})
        self._log([(run_id, layer, table, n, time.monotonic() - started, "ok", None, dt.datetime.now())])

    def publish(
        self,
        layer: str,
        tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
        then: Mapping[str, Callable[[Mapping[str, DataFrame]], DataFrame]] | None = None,
        checks: Mapping[str, Callable[[], None]] | None = None,
        parts: Mapping[str, Column] | None = None,
    ) -> list[tuple[str, int, float]]:
        """Writes new versions of a layer's tables and commits them together.

        ``tables`` are independent of each other and are written concurrently
        (a value may be a DataFrame or a function building one). ``then``
        entries are written afterwards, in order, each from the tables already
        written in this load (read back from storage).
        ``checks`` may validate a table after its write (for instance
        from observations taken during it) and raise to abort the load.
        ``parts`` lays a table out for :meth:`replace_parts`.

        Returns ``(table_name, row_count, seconds)`` per table. On failure the
        error is logged to the audit table, nothing is committed, and the
        exception propagates.
        """
        run_id = new_run_id()
        results: dict[str, tuple[str, int, float]] = {}
        folders: dict[str, list[str]] = {}
        written: dict[str, DataFrame] = {}

        def one(name: str, build) -> tuple[str, int, float]:
            started = time.monotonic()
            try:
                rows, folders[name] = self._write(layer, name, run_id, build(), (parts or {}).get(name))
                if checks and name in checks:
                    checks[name]()
                return name, rows, time.monotonic() - started
            except Exception as exc:
                self._log(
                    [(run_id, layer, name, None, time.monotonic() - started, "failed", str(exc)[:2000], dt.datetime.now())]
                )
                raise

        builders = {n: (v if callable(v) else (lambda v=v: v)) for n, v in tables.items()}
        with ThreadPoolExecutor(max_workers=max(1, min(len(builders), 8))) as pool:
            futures = {n: pool.submit(one, n, b) for n, b in builders.items()}
            for n, fut in futures.items():
                results[n] = fut.result()
        for n in tables:
            written[n] = self._read(layer, n, folders[n])
        for n, make in (then or {}).items():
            results[n] = one(n, lambda make=make: make(written))
            written[n] = self._read(layer, n, folders[n])
        ordered = [results[n] for n in list(tables) + list(then or {})]
        self._commit(layer, run_id, {name: folders[name] for name, _, _ in ordered})
        now = dt.datetime.now()
        self._log([(run_id, layer, name, rows, secs, "ok", None, now) for name, rows, secs in ordered])
        if self.register:
            self.create_namespaces()
            for name, _, _ in ordered:
                self._name(layer, name, written[name].columns)
        return ordered
