"""Layer tables: namespaces, staged writes and publication in the session catalog.

Every write goes to a new folder ``<root>/<namespace>/<table>/<run_id>`` and the catalog
table is pointed at it only after the write committed and its checks passed. A failed
check therefore leaves the published table untouched, a rerun replaces each table
wholly, and readers never see rows of two runs. Metrics for the checks are gathered by
``DataFrame.observe`` during the write itself, so gating costs no extra pass over data.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from ordermill.session import warehouse_root


@dataclass
class StagedTable:
    """A committed write that is not yet the published table."""

    name: str
    location: str
    metrics: dict = field(default_factory=dict)
    columns: tuple[tuple[str, str], ...] = ()


def _columns(schema: StructType) -> tuple[tuple[str, str], ...]:
    """(name, type) pairs of a schema, as the catalog lists them."""
    return tuple((f.name, f.dataType.simpleString()) for f in schema.fields)


def _plain_path(location: str) -> str:
    """A location's path, without the scheme and escapes that listings write differently."""
    return unquote(urlparse(location).path).rstrip("/")


class LayerStore:
    """Where the raw and enriched layers live, and how they are written.

    ``root`` is a shared folder (on a cluster: the warehouse or lake path); ``fmt`` is
    any file-based table format Spark can write and register, ``parquet`` by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        raw_namespace: str = "raw",
        enriched_namespace: str = "enriched_master_aggregate",
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.raw_namespace = raw_namespace
        self.enriched_namespace = enriched_namespace
        self.run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]
        self.written: dict[str, str] = {}  # folder to table, for all runs that began with this store

    @classmethod
    def in_warehouse(cls, spark: SparkSession, folder: str = "ordermill", **kwargs) -> "LayerStore":
        """A store under the session's warehouse directory."""
        return cls(spark, f"{warehouse_root(spark)}/{folder}", **kwargs)

    def new_run(self) -> "LayerStore":
        """The same store with a fresh run id for the next refresh."""
        run = type(self)(self.spark, self.root, self.fmt, self.raw_namespace, self.enriched_namespace)
        run.written = self.written
        return run

    # Namespaces -------------------------------------------------------------------
    def namespace_of(self, table: str) -> str:
        return self.raw_namespace if table.startswith("raw.") else self.enriched_namespace

    def qualified(self, table: str) -> str:
        """Catalog name of a layer table such as ``raw.order`` or ``order_master``."""
        short = table.split(".", 1)[1] if table.startswith("raw.") else table
        return f"`{self.namespace_of(table)}`.`{short}`"

    def create_namespaces(self) -> list[tuple[str, bool]]:
        """Create both namespaces when missing; returns (namespace, already existed)."""
        out = []
        for ns in (self.raw_namespace, self.enriched_namespace):
            existed = self.spark.catalog.databaseExists(ns)
            location = f"{self.root}/{ns}"
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}` LOCATION '{location}'")
            out.append((ns, existed))
        return out

    # Writes -----------------------------------------------------------------------
    def location_for(self, table: str) -> str:
        short = table.split(".", 1)[1] if table.startswith("raw.") else table
        return f"{self.root}/{self.namespace_of(table)}/{short}/{self.run_id}"

    def stage(self, table: str, df: DataFrame, metrics: list[Column] | None = None,
              partition_by: str | None = None) -> StagedTable:
        """Write ``df`` to a new folder for ``table``, observing ``metrics`` on the way.

        The metrics are aggregate expressions evaluated over exactly the written rows;
        a ``rows`` count is always included. ``partition_by`` names a column whose values
        get a subfolder each, for ``publish_partitions``.
        """
        from pyspark.sql import functions as F

        location = self.location_for(table)
        observation = Observation(f"stage_{uuid.uuid4().hex[:8]}")
        exprs = [F.count(F.lit(1)).alias("rows")] + list(metrics or [])
        observed = df.observe(observation, *exprs)
        self.written[location] = table
        writer = observed.write.format(self.fmt).mode("overwrite")
        (writer.partitionBy(partition_by) if partition_by else writer).save(location)
        return StagedTable(table, location, dict(observation.get), _columns(df.schema))

    def publish(self, staged: StagedTable) -> None:
        """Point the catalog table at a staged folder; the previous folder is left as is.

        A table whose schema is unchanged is repointed in place. When the new folder's
        schema differs (say, a column typed differently by inference), the catalog entry is
        registered again, so readers never see the new files through the old schema.
        """
        name = self.qualified(staged.name)
        if self.spark.catalog.tableExists(name):
            current = tuple((c.name, c.dataType) for c in self.spark.catalog.listColumns(name))
            written = staged.columns or _columns(self.read(staged).schema)
            if current == written:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{staged.location}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, path=staged.location, source=self.fmt)

    def publish_partitions(self, staged: StagedTable, column: str, values: list) -> None:
        """Point the partitions of a catalog table that hold ``values`` at a staged folder.

        All other partitions keep their files. The table is created when missing.
        """
        name = self.qualified(staged.name)
        if not self.spark.catalog.tableExists(name):
            fields = ", ".join(f"`{c}` {t}" for c, t in staged.columns)
            home = f"{staged.location.rsplit('/', 1)[0]}/unpartitioned"  # stays empty: each partition has a folder of its own
            self.spark.sql(f"CREATE TABLE {name} ({fields}) USING {self.fmt} PARTITIONED BY (`{column}`) LOCATION '{home}'")
        held = {r.partition for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
        for value in values:
            folder = f"{column}={value}"
            change = "PARTITION ({0}) SET LOCATION '{1}'" if folder in held else "ADD PARTITION ({0}) LOCATION '{1}'"
            self.spark.sql(f"ALTER TABLE {name} " + change.format(f"`{column}` = {value!r}", f"{staged.location}/{folder}"))
        self.spark.catalog.refreshTable(name)

    # Old copies -------------------------------------------------------------------
    def _file_system(self, location: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path, path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def discard(self, staged: StagedTable) -> None:
        """Delete a folder that this run wrote and did not publish, such as one whose checks failed."""
        if staged.location != self.location_for(staged.name):
            raise ValueError(f"{staged.location} is not a folder of this run")
        path, files = self._file_system(staged.location)
        files.delete(path, True)
        self.written.pop(staged.location, None)

    def published_files(self, table: str) -> set[str]:
        """Paths of the data files that the published table reads; none if it does not exist."""
        if not self.spark.catalog.tableExists(self.qualified(table)):
            return set()
        self.spark.catalog.refreshTable(self.qualified(table))
        return {_plain_path(f) for f in self.read(table).inputFiles()}

    def unused_files(self, table: str) -> list[str]:
        """Data files in the table's storage that are not part of its published rows."""
        path, files = self._file_system(self.location_for(table).rsplit("/", 1)[0])
        if not files.exists(path):
            return []
        found, listing = [], files.listFiles(path, True)
        while listing.hasNext():
            file = listing.next().getPath()
            if not file.getName().startswith(("_", ".")):
                found.append(_plain_path(file.toUri().toString()))
        return sorted(set(found) - self.published_files(table))

    def expire_old_runs(self) -> list[str]:
        """Delete what this store and its ``new_run`` stores wrote and no published table reads.

        That covers replaced tables and failed or stopped writes. Returns the deleted folders.
        Folders that other sessions wrote are left alone; ``unused_files`` lists what they hold.
        No other job may be writing through these stores meanwhile.
        """
        used = {table: self.published_files(table) for table in set(self.written.values())}
        expired = []
        for location, table in list(self.written.items()):
            folder = _plain_path(location) + "/"
            if not any(file.startswith(folder) for file in used[table]):
                path, files = self._file_system(location)
                files.delete(path, True)
                del self.written[location]
                expired.append(location)
        return expired

    def read(self, staged_or_table: StagedTable | str) -> DataFrame:
        """Read a staged folder, or a published table by layer name."""
        if isinstance(staged_or_table, StagedTable):
            return self.spark.read.format(self.fmt).load(staged_or_table.location)
        return self.spark.table(self.qualified(staged_or_table))
