"""A folder of Parquet tables with all-or-nothing publication.

Plain Parquet has no multi-table transaction, so every write goes to a new
version folder that no reader knows about yet, and a table becomes visible
only through a catalog commit: one small Spark write listing
``(table_name, path)`` for every table it publishes. Readers take the
newest commit. A failed run therefore leaves the last good tables in
place, and a rerun simply writes new versions and commits again, so
nothing is appended twice.

Layout under ``root``::

    tables/<name>/v-<version>/           Parquet data of one version
    tables/<name>/v-<version>/day=<day>/ the same, for tables kept by day
    _catalog/commit=<version>/           JSON rows (table_name, path, columns) of one commit

A published table may consist of several folders. So a load can add a folder to
a table (``appended``) or replace the folders of some days (``staged_days``) and
leave all other files alone.

A table may be written partitioned by some of its columns (such as
``date``), so that readers filtering on them scan only the matching
folders; the catalog keeps the table's column order, which ``read``
restores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def new_version() -> str:
    """A version id that sorts by creation time and never repeats."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _columns_of(written: str | None) -> list[tuple[str, str]]:
    return [tuple(c.split(" ", 1)) for c in (written or "").split(";") if c]


class Warehouse:
    """Versioned tables under ``root`` with a commit log of publications."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._columns: dict[str, list[tuple[str, str]]] = {}
        self._written: set[str] = set()

    # -- writing -----------------------------------------------------------
    def stage_table(
        self,
        df: DataFrame,
        name: str,
        version: str | None = None,
        partition_by: list[str] | None = None,
    ) -> str:
        """Write ``df`` as a new, unpublished version of ``name``; return its path."""
        path = f"{self.root}/tables/{name}/v-{version or new_version()}"
        self._written.add(path)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._columns[path] = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        return path

    def appended(self, df: DataFrame, name: str, version: str | None = None) -> list[str]:
        """Write ``df`` as a new folder of ``name``; the folders of the table with it, unpublished."""
        path = self.stage_table(df, name, version)
        return [*self.folders(name), path]

    def staged_days(self, df: DataFrame, name: str, day: str, days: list) -> dict[str, str]:
        """Write ``df`` with one folder per value of the column ``day``; each folder by its day, unpublished.

        ``days`` are the values that ``df`` holds, ``None`` for rows without one. An
        empty table is one empty folder.
        """
        path = f"{self.root}/tables/{name}/v-{new_version()}"
        label = F.coalesce(F.col(day).cast("string"), F.lit("none"))
        if days:
            df.withColumn("day", label).repartition("day").write.partitionBy("day").parquet(path)
        else:
            df.write.parquet(f"{path}/day=none")
        folders = {str(d or "none"): f"{path}/day={d or 'none'}" for d in days or [None]}
        for folder in folders.values():
            self._columns[folder] = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        return folders

    def commit(self, paths: dict[str, str | list[str]]) -> str:
        """Publish every table's folder, or list of folders, together in one catalog commit."""
        version = new_version()
        rows = []
        for name, path in sorted(paths.items()):
            folders = [path] if isinstance(path, str) else path
            columns = self._columns.get(folders[-1], [])
            rows.append((name, ";".join(folders), ";".join(f"{c} {t}" for c, t in columns)))
        (
            self.spark.createDataFrame(rows, "table_name string, path string, columns string")
            .coalesce(1)
            .write.mode("overwrite")
            .json(f"{self.root}/_catalog/commit={version}")
        )
        return version

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write and publish one table, replacing its old version; read it back."""
        path = self.stage_table(df, name, partition_by=partition_by)
        self.commit({name: path})
        return self.read(name)

    def drop_old_states(self, name: str) -> list[str]:
        """Remove the folders of ``name`` that this object wrote and that are no longer published.

        Returns those written by others, which are left to the warehouse's owner.
        """
        current = self.folders(name)
        listed = self._log().where(F.col("table_name") == name).select(F.explode(F.split("path", ";"))).distinct()
        old = {row[0] for row in listed.collect()} | {p for p in self._written if f"/tables/{name}/" in p}
        old -= set(current)
        for folder in sorted(old & self._written):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(folder)
            old.remove(folder)
        return sorted(folder for folder in old if self._exists(folder))

    def _exists(self, folder: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    # -- reading -----------------------------------------------------------
    def staged(self, path: str) -> DataFrame:
        """A version that this object wrote, published or not."""
        return self._load(path, self._columns[path])

    def _log(self) -> DataFrame:
        schema = "table_name string, path string, columns string, commit string"
        try:
            return self.spark.read.schema(schema).json(f"{self.root}/_catalog")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _catalog(self) -> dict[str, tuple[str, list[tuple[str, str]]]]:
        latest = self._log().groupBy("table_name").agg(
            F.max_by(F.struct("path", "columns"), "commit").alias("v")
        )
        found = {r["table_name"]: (r["v"]["path"], _columns_of(r["v"]["columns"])) for r in latest.collect()}
        for path, columns in found.values():
            self._columns |= {folder: columns for folder in path.split(";") if folder not in self._columns}
        return found

    def published(self) -> dict[str, str]:
        """The newest published folder of every table, or its folders joined by semicolons."""
        return {name: path for name, (path, _) in self._catalog().items()}

    def folders(self, name: str) -> list[str]:
        """The folders of the published table; none before its first publication."""
        return [folder for folder in self.published().get(name, "").split(";") if folder]

    def states(self, name: str) -> list[DataFrame]:
        """Every published state of a table that differs from the one before, oldest first."""
        found: list[DataFrame] = []
        before = None
        for row in self._log().where(F.col("table_name") == name).orderBy("commit").collect():
            if row["path"] != before:
                before = row["path"]
                found.append(self._load(before, _columns_of(row["columns"])))
        return found

    def _load(self, path: str, columns: list[tuple[str, str]]) -> DataFrame:
        df = self.spark.read.parquet(*path.split(";"))
        if not columns:
            return df
        return df.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in columns])

    def read(self, name: str) -> DataFrame:
        """The published version of one table, columns and types as written."""
        catalog = self._catalog()
        if name not in catalog:
            raise KeyError(f"table {name!r} has not been published under {self.root}")
        return self._load(*catalog[name])

    def register_views(self) -> list[str]:
        """Register every published table as a temporary view by its name."""
        names = []
        for name, (path, columns) in self._catalog().items():
            self._load(path, columns).createOrReplaceTempView(name)
            names.append(name)
        return sorted(names)

    def sql(self, query: str) -> DataFrame:
        """Run ad hoc SQL over the published tables, referenced by name."""
        self.register_views()
        return self.spark.sql(query)
