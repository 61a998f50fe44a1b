"""Stored tables: replace a table's content with a query result and read it back.

Every replacement is a new version in a folder of its own below ``<root>/<database>/<name>``, and
the session catalog's external table points at the newest one.  Results stay bound to the version
that they were read from, so a replacement never takes files away from a running query.  Old
versions stay until the storage's own retention removes them.  Reading the written files back
cuts the lineage of the result, so later steps start from the stored rows.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from homeledger.session import folder_names, path_exists, read_text, write_text


def new_version() -> str:
    """A folder name that sorts after all earlier ones."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


_CATALOG = threading.Lock()  # one thread at a time repoints tables
READY = "_ready"


def run_concurrently(tasks: dict[str, Callable[[], DataFrame]], max_workers: int = 8
                     ) -> dict[str, DataFrame]:
    """Run independent write jobs at the same time; Spark's scheduler shares the executors
    between them, so small jobs no longer leave cores idle while they run one by one."""
    with ThreadPoolExecutor(max_workers=min(max_workers, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def sql_text(text: str) -> str:
    """A text as a literal of Spark SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def path(self, name: str) -> str:
        return f"{self.root}/{self.database}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def replace(self, name: str, df: DataFrame, description: str | None = None,
                column_comments: dict[str, str] | None = None,
                inputs: str | None = None) -> DataFrame:
        """Store ``df`` as the table's new version (schema included) and return the stored rows.

        A marker file written after the data makes the version current.  It holds ``inputs`` (a
        digest of the input files, see ``session.input_state``), so readers can tell whether the
        stored rows still match their inputs.  Parquet readers skip files starting with "_".
        """
        version = self.write(name, df, column_comments)
        write_text(self.spark, f"{version}/{READY}", inputs or "-")
        self.show(name, version, description)
        return self.spark.read.parquet(version)

    def write(self, name: str, df: DataFrame, column_comments: dict[str, str] | None = None) -> str:
        """Write a version that nobody reads yet; its folder."""
        comments = column_comments or {}
        version = f"{self.path(name)}/{new_version()}"
        df.select(*[df[c].alias(c, metadata={"comment": comments[c]}) if c in comments else df[c]
                    for c in df.columns]).write.parquet(version)
        return version

    def show(self, name: str, version: str, description: str | None = None) -> None:
        """Let the catalog's table lead to a version.

        A table that keeps its columns is moved without being dropped, so reading it by name never
        fails.
        """
        schema, table = self.spark.read.parquet(version).schema, self.qualified(name)
        with _CATALOG:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
            if self.spark.catalog.tableExists(table) and self.spark.table(table).schema == schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_text(version)}")
                self.spark.catalog.refreshTable(table)
                if description:
                    self.spark.sql(f"COMMENT ON TABLE {table} IS {sql_text(description)}")
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                self.spark.catalog.createTable(f"{self.database}.{name}", path=version,
                                               source="parquet", schema=schema, description=description)

    def built_on(self, name: str, inputs: str) -> DataFrame | None:
        """The newest version made from exactly these inputs, also if others came after it."""
        for version in sorted(folder_names(self.spark, self.path(name)), reverse=True):
            if read_text(self.spark, f"{self.path(name)}/{version}/{READY}") == inputs:
                return self.spark.read.parquet(f"{self.path(name)}/{version}")
        return None

    def _current(self, name: str) -> str | None:
        """The folder of the newest complete version."""
        for version in sorted(folder_names(self.spark, self.path(name)), reverse=True):
            if path_exists(self.spark, f"{self.path(name)}/{version}/{READY}"):
                return f"{self.path(name)}/{version}"
        return None

    def built_from(self, name: str) -> str | None:
        """The input digest the stored table was built from, or None if unknown."""
        version = self._current(name)
        return version and read_text(self.spark, f"{version}/{READY}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._current(name) or self.path(name))

    def exists(self, name: str) -> bool:
        return self._current(name) is not None
