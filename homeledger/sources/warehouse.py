"""The serving warehouse the dashboards read.

Two implementations share one interface: a JDBC database and tables in the Spark catalog.  Both
publish a group of tables together: either all of them show their new content, or none does.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from homeledger.plans.store import TableStore, new_version, run_concurrently
from homeledger.session import folder_names, read_text, write_text


class Published(NamedTuple):
    """A table to publish: its rows and its descriptions."""
    rows: DataFrame
    description: str | None = None
    column_comments: dict[str, str] | None = None


class CatalogWarehouse:
    """Served tables as external Parquet tables of one catalog database.

    A release names the version of every served table.  Publishing writes the new versions first and
    then one release, so readers move to all of them at once; a failure before that changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "serving"):
        self.store = TableStore(spark, root, database)

    def release(self) -> dict[str, str]:
        """The folder of each served table in the newest complete release."""
        spark, releases = self.store.spark, self.store.path("_releases")
        for name in sorted(folder_names(spark, releases), reverse=True):
            content = read_text(spark, f"{releases}/{name}/tables")
            if content:
                return json.loads(content)
        return {}

    def publish(self, tables: dict[str, Published]) -> None:
        """Replace the content of these tables together; other served tables stay as they are."""
        versions = run_concurrently({
            name: (lambda n=name, t=table: self.store.write(n, t.rows, t.column_comments))
            for name, table in tables.items()})
        write_text(self.store.spark, f"{self.store.path('_releases')}/{new_version()}/tables",
                   json.dumps({**self.release(), **versions}))
        for name, version in versions.items():
            self.store.show(name, version, tables[name].description)

    def read(self, name: str) -> DataFrame:
        return self.store.spark.read.parquet(self.release()[name])

    def served(self) -> dict[str, DataFrame]:
        """All served tables as one release shows them."""
        return {name: self.store.spark.read.parquet(version) for name, version in self.release().items()}


def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def comment_statements(table: str, description: str | None,
                       column_comments: dict[str, str] | None) -> list[str]:
    """Standard ``COMMENT ON`` statements for a table's and its columns' descriptions."""
    out = []
    if description:
        out.append(f"COMMENT ON TABLE {table} IS {_sql_text(description)}")
    for column, text in (column_comments or {}).items():
        out.append(f"COMMENT ON COLUMN {table}.{column} IS {_sql_text(text)}")
    return out


class JdbcWarehouse:
    """Served tables in a JDBC database; connection details come from the caller."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 schema: str | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.schema = schema

    def _table(self, name: str) -> str:
        return f"{self.schema}.{name}" if self.schema else name

    def publish(self, tables: dict[str, Published]) -> None:
        """Write all rows to new tables, then let these take the served names in one transaction."""
        statements = []
        for name, table in tables.items():
            new = f"{name}_next"
            (table.rows.write.mode("overwrite").option("truncate", "false")
             .jdbc(self.url, self._table(new), properties=self.properties))
            statements += [f"DROP TABLE IF EXISTS {self._table(name)}",
                           f"ALTER TABLE {self._table(new)} RENAME TO {name}",
                           *comment_statements(self._table(name), table.description, table.column_comments)]
        self._execute(statements)

    def _execute(self, statements: list[str]) -> None:
        """Run statements in one transaction of a JDBC connection opened on the Spark driver."""
        jvm = self.spark._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for sql in statements:
                stmt.execute(sql)
            stmt.close()
            conn.commit()
        finally:
            conn.close()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, self._table(name), properties=self.properties)
