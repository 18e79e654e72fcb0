"""Versioned statistics snapshots that readers see whole or not at all.

Layout under a root folder, per anchor and mode:

    <root>/as_of=<instant>/mode=<mode>/<version>/counts|users|pages/time_range=.../dimension=.../
    <root>/as_of=<instant>/mode=<mode>/_commits/<version>      (JSON: as_of, mode, extra)

A version's data is written first; the commit marker is created afterwards by
an atomic rename.  Readers take the greatest committed version, so a failed
or running write is never seen, and replacing a snapshot is one step.  The
tables are partitioned by time_range and dimension, so a read of one range and
dimension scans only that folder.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wikipulse.functions.instants import to_utc_datetime
from wikipulse.sources import storage

PARTITION_COLUMNS = ["time_range", "dimension"]

TABLE_SCHEMAS = {
    "counts": T.StructType([
        T.StructField("dim_key", T.StringType()),
        T.StructField("pages_created", T.LongType()),
        T.StructField("pages_modified", T.LongType()),
        T.StructField("time_range", T.StringType()),
        T.StructField("dimension", T.StringType()),
    ]),
    "users": T.StructType([
        T.StructField("dim_key", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("num_commits", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("time_range", T.StringType()),
        T.StructField("dimension", T.StringType()),
    ]),
    "pages": T.StructType([
        T.StructField("dim_key", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("num_modifications", T.LongType()),
        T.StructField("time_range", T.StringType()),
        T.StructField("dimension", T.StringType()),
    ]),
}


def snapshot_key(as_of, mode: str) -> str:
    stamp = to_utc_datetime(as_of).strftime("%Y%m%dT%H%M%S%fZ")
    return f"as_of={stamp}/mode={mode}"


def new_version() -> str:
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


class StaleSnapshot(RuntimeError):
    """The snapshot that a change builds on is no longer the current one."""


class SnapshotStore:
    """Statistics snapshots under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, as_of, mode: str) -> str:
        return f"{self.root}/{snapshot_key(as_of, mode)}"

    def write_version(self, as_of, mode: str, tables: dict[str, DataFrame], version: str | None = None) -> str:
        """Write tables into a new, uncommitted version folder and return its path."""
        version = version or new_version()
        base = f"{self.folder(as_of, mode)}/{version}"
        for name, df in tables.items():
            cols = [f.name for f in TABLE_SCHEMAS[name].fields] if name in TABLE_SCHEMAS else df.columns
            writer = df.select(*[c for c in cols if c in df.columns]).write.mode("errorifexists")
            if name in TABLE_SCHEMAS:
                writer = writer.partitionBy(*PARTITION_COLUMNS)
            writer.parquet(f"{base}/{name}")
        return base

    def _commits(self, as_of, mode: str) -> list[str]:
        return [n for n in storage.list_names(self.spark, f"{self.folder(as_of, mode)}/_commits") if not n.startswith(".")]

    def commit(self, as_of, mode: str, version_path: str, extra: dict | None = None, base: str | None = None) -> None:
        """Make a written version the current one.

        Commits are numbered in the order in which they happen.  With `base`, the
        commit that the new version builds on, it fails if another one came first.
        """
        meta = {"as_of": to_utc_datetime(as_of).isoformat(), "mode": mode, "version": version_path.rstrip("/").rsplit("/", 1)[1], **(extra or {})}
        while True:
            names = [base] if base else self._commits(as_of, mode)
            name = f"{int(names[-1]) + 1 if names else 1:012d}"
            if storage.create_text(self.spark, f"{self.folder(as_of, mode)}/_commits/{name}", json.dumps(meta)):
                return
            if base:
                raise StaleSnapshot(f"{snapshot_key(as_of, mode)} has changed since commit {base}")

    def publish(self, as_of, mode: str, tables: dict[str, DataFrame], extra: dict | None = None) -> str:
        path = self.write_version(as_of, mode, tables)
        self.commit(as_of, mode, path, extra)
        return path

    def latest(self, as_of, mode: str) -> tuple[str, dict] | None:
        """Folder and metadata (with the commit's name as `commit`) of the current version."""
        names = self._commits(as_of, mode)
        if not names:
            return None
        meta = json.loads(storage.read_text(self.spark, f"{self.folder(as_of, mode)}/_commits/{names[-1]}"))
        return f"{self.folder(as_of, mode)}/{meta['version']}", {**meta, "commit": names[-1]}

    def read_tables(self, as_of, mode: str, tables: tuple[str, ...]) -> dict[str, DataFrame]:
        """Several tables of one version, however many commits happen meanwhile."""
        found = self.latest(as_of, mode)
        if found is None:
            raise FileNotFoundError(f"no committed snapshot for {snapshot_key(as_of, mode)} under {self.root}")
        return {t: self._read(found[0], t) for t in tables}

    def read(self, as_of, mode: str, table: str) -> DataFrame:
        return self.read_tables(as_of, mode, (table,))[table]

    def _read(self, path: str, table: str) -> DataFrame:
        reader = self.spark.read
        if table in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[table])
        return reader.parquet(f"{path}/{table}")
