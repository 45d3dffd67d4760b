"""Storing marts and landed tables so that readers never see a partial write.

Each publish writes a new version folder ``<root>/<table>/v<millis>-<id>``.
Spark's output committer writes ``_SUCCESS`` only after every task's files are
committed, so the newest version holding that marker is the current table.  A
run stopped part-way leaves a version without the marker, which readers
ignore, and a rerun simply writes a fresh version: there are never duplicates.
The session catalog table of the same name is then pointed at the new version,
a metadata-only switch.  Older versions are left in place for rollback; their
retention is a housekeeping choice for the operator of the store.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_ROOT_CONF = "spark.shopmarts.storeRoot"
_MARKER = "_SUCCESS"


def default_store_root(spark: SparkSession) -> str:
    """The store root named by the session, else a folder in its warehouse."""
    root = spark.conf.get(STORE_ROOT_CONF, None)
    if root:
        return root
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shopmarts"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Reliable checkpoint folder of the session, taken from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, register: bool = True):
        self.spark = spark
        self.root = (root or default_store_root(spark)).rstrip("/")
        self.register = register
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        table_dir = self._Path(self._table_dir(name))
        if not self._fs.exists(table_dir):
            return []
        found = []
        for status in self._fs.listStatus(table_dir):
            p = status.getPath()
            if status.isDirectory() and p.getName().startswith("v") and self._fs.exists(self._Path(p, _MARKER)):
                found.append(p.getName())
        return [f"{self._table_dir(name)}/{v}" for v in sorted(found)]

    def current(self, name: str) -> str | None:
        """Path of the newest committed version of ``name``, or None."""
        versions = self.versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        """True once ``name`` has a committed version."""
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame:
        """The current version of ``name``."""
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {name} under {self.root}")
        return self.spark.read.parquet(path)

    def publish(self, name: str, df: DataFrame, meta: dict | None = None, descriptions: dict[str, str] | None = None) -> str:
        """Write ``df`` as the new current version of ``name`` and return its path.

        ``descriptions`` says what columns hold; the texts are stored with the
        data and become the comments of the catalog table's columns.

        ``meta`` (JSON-serialisable) is written beside the version before its
        data, so it becomes visible together with the data when Spark's
        committer writes the success marker.
        """
        version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._table_dir(name)}/{version}"
        if meta is not None:
            self._write_text(f"{path}.json", json.dumps(meta, sort_keys=True))
        for column, text in (descriptions or {}).items():
            df = df.withMetadata(column, {"comment": text})
        df.write.mode("errorifexists").parquet(path)
        if self.register:
            self._point_catalog(name, path)
        return path

    def meta(self, name: str) -> dict | None:
        """Metadata written with the current version of ``name``, if any."""
        path = self.current(name)
        if path is None or not self._fs.exists(self._Path(f"{path}.json")):
            return None
        return json.loads(self._read_text(f"{path}.json"))

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def folder(self, name: str) -> str:
        """A folder under the store root for data kept outside versioned tables."""
        return f"{self.root}/{name}"

    def has_data(self, path: str) -> bool:
        """True when something exists at ``path``."""
        return self._fs.exists(self._Path(path))

    def _point_catalog(self, name: str, path: str) -> None:
        spark = self.spark
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            shown = {f.name: f.metadata.get("comment") for f in spark.table(name).schema.fields}
            for field in spark.read.parquet(path).schema.fields:
                text = field.metadata.get("comment")
                if text and field.name in shown and shown[field.name] != text:
                    spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{field.name}` COMMENT :text", args={"text": text})
        else:
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    This cuts the lineage of a result that later steps read more than once,
    computing it exactly once; the folder is the shared one the cluster names
    in ``spark.checkpoint.dir``, so executors lost later do not lose it.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
