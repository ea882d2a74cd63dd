"""Stored tables: versions of Parquet tables and a log that says which ones are current.

Writing a table makes a new folder ``<root>/<layer>/<table>/<version>``. Readers see it when the
store commits: one small file, which appears in the log ``<root>/_tables`` in a single step, names the new versions of
any number of tables. So tables that belong together change together, and a job that
stops halfway leaves the earlier versions as they were. Running it again starts afresh. Earlier versions stay on
disk for readers that still use them.

Tables are compressed with zstd: several repeat a record's long texts once per payment, which Spark's default codec
keeps at several times the size.

A store has one writer at a time.

Scratch output for jobs that are not given a location goes under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never a machine-local folder; only a local session without
that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set to a fresh local folder if unset.

    Setting a folder is only done for a local-mode session; a cluster must name a shared
    folder in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/ledgerline/{purpose}/{uuid.uuid4().hex}"


def set_aside(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new scratch folder and read back, for a job that reads it many times."""
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class TableStore:
    """Parquet tables under one root folder, addressed by layer and table name."""

    LOG = "commit long, layer string, name string, path string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staged: dict[tuple[str, str], str] = {}
        self.commits, self.current = self._logged()

    def _rows(self) -> list[Row]:
        """The log, oldest commit first."""
        try:
            rows = self.spark.read.schema(self.LOG).json(f"{self.root}/_tables").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(rows, key=lambda r: r["commit"])

    def _logged(self) -> tuple[int, dict[tuple[str, str], str]]:
        """The number of the last commit, and each table's current version."""
        rows = self._rows()
        return max((r["commit"] for r in rows), default=0), {(r["layer"], r["name"]): r["path"] for r in rows}

    def path(self, layer: str, name: str) -> str:
        """The folder of a table that a stream appends to; such tables have no versions."""
        return f"{self.root}/{layer}/{name}"

    def stage(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write a table's next version and return it read back; readers see it after ``commit``."""
        version = f"{layer}/{name}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(f"{self.root}/{version}")
        self.staged[layer, name] = version
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{version}")

    def commit(self) -> None:
        """Make all staged versions current at once."""
        rows = [(self.commits + 1, layer, name, path) for (layer, name), path in self.staged.items()]
        self.spark.createDataFrame(rows, self.LOG).coalesce(1).write.mode("append").json(f"{self.root}/_tables")
        self.current |= self.staged
        self.staged, self.commits = {}, self.commits + 1

    def roll_back(self) -> None:
        """Make the versions current that the last commit replaced, all at once; tables that it made first stay."""
        rows = self._rows()
        changed = {(r["layer"], r["name"]) for r in rows if r["commit"] == self.commits}
        self.staged = {(r["layer"], r["name"]): r["path"] for r in rows if r["commit"] < self.commits and (r["layer"], r["name"]) in changed}
        if self.staged:
            self.commit()

    def read_staged(self, layer: str, name: str) -> DataFrame:
        """A table's next version, before readers see it."""
        return self.spark.read.parquet(f"{self.root}/{self.staged[layer, name]}")

    def write(self, df: DataFrame, layer: str, name: str) -> None:
        """Replace one stored table with ``df``."""
        self.stage(df, layer, name)
        self.commit()

    def holds(self, layer: str, name: str) -> bool:
        return (layer, name) in self.current

    def read(self, layer: str, name: str) -> DataFrame:
        """The current version of a stored table."""
        return self.spark.read.parquet(f"{self.root}/{self.current[layer, name]}")
