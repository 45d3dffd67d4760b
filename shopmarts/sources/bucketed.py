"""Hash-bucketed tables whose buckets can be replaced independently.

A table is a set of bucket folders plus a manifest naming the current folder
of every non-empty bucket.  An upsert rewrites only the buckets that hold
touched keys (one partitioned Spark write) and then commits a new manifest,
written under a temporary name and renamed into place, so readers see either
the old or the new table and a failed upsert changes nothing.  Reading a
subset of buckets reads only their folders.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"


def bucket_of(c, buckets: int) -> Column:
    """Bucket of a key value (or of several key columns); NULL keys share one bucket."""
    cols = [c] if isinstance(c, (str, Column)) else list(c)
    return F.pmod(F.xxhash64(*[F.col(x) if isinstance(x, str) else x for x in cols]), F.lit(buckets)).cast(T.IntegerType())


class BucketedTable:
    """A table hash-bucketed on ``key`` (one column or several) into ``buckets`` buckets, with manifest commits.

    Touched keys are passed as a DataFrame whose columns are named ``k`` for a
    single key, or like the key columns for a composite key.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, key, buckets: int):
        self.spark = spark
        self.dir = f"{root.rstrip('/')}/{name}"
        self.key = key
        self.key_cols = [key] if isinstance(key, str) else list(key)
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.dir).getFileSystem(spark._jsc.hadoopConfiguration())
        self._manifests = f"{self.dir}/_manifests"
        existing = self.manifest()
        # An existing table keeps the bucket count it was created with.
        self.buckets = int(existing["bucket_count"]) if existing else buckets

    # manifest ---------------------------------------------------------------

    def manifest(self) -> dict | None:
        """The newest committed manifest, or None before the first commit."""
        folder = self._Path(self._manifests)
        if not self._fs.exists(folder):
            return None
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)]
        committed = sorted(n for n in names if n.startswith("m") and n.endswith(".json"))
        if not committed:
            return None
        stream = self._fs.open(self._Path(folder, committed[-1]))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, manifest: dict) -> None:
        final = self._Path(f"{self._manifests}/m{manifest['version']:012d}.json")
        temp = self._Path(f"{self._manifests}/_tmp-{uuid.uuid4().hex}")
        out = self._fs.create(temp, False)
        try:
            out.write(bytearray(json.dumps(manifest, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(temp, final):
            raise RuntimeError(f"another writer committed {final} first")

    def meta(self) -> dict:
        """Metadata committed with the newest manifest."""
        m = self.manifest()
        return dict(m["meta"]) if m else {}

    def exists(self) -> bool:
        """True once the table has a committed manifest."""
        return self.manifest() is not None

    # reading ----------------------------------------------------------------

    def read(self, buckets=None) -> DataFrame | None:
        """The table, or only the given buckets; None before the first commit."""
        m = self.manifest()
        if m is None:
            return None
        schema = T.StructType.fromJson(m["schema"])
        wanted = m["buckets"] if buckets is None else {str(b): m["buckets"][str(b)] for b in buckets if str(b) in m["buckets"]}
        if not wanted:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*wanted.values())

    def _touched_cols(self) -> list[str]:
        return ["k"] if isinstance(self.key, str) else self.key_cols

    def bucket_ids(self, touched_keys: DataFrame) -> list[int]:
        """Buckets of the touched keys (at most ``buckets`` small integers)."""
        return [r[0] for r in touched_keys.select(bucket_of(self._touched_cols(), self.buckets)).distinct().collect()]

    def matches(self, rows: DataFrame, touched_keys: DataFrame) -> Column:
        """Join condition: a row's key equals a touched key, NULL matching NULL."""
        pairs = zip(self.key_cols, self._touched_cols())
        conds = [rows[a].eqNullSafe(touched_keys[b]) for a, b in pairs]
        out = conds[0]
        for c in conds[1:]:
            out = out & c
        return out

    # writing ----------------------------------------------------------------

    def upsert(self, changed: DataFrame, touched_keys: DataFrame, meta: dict) -> None:
        """Replace the rows of ``touched_keys`` (column ``k``) with ``changed`` and commit ``meta``.

        Only the buckets of the touched keys are read and rewritten.
        """
        m = self.manifest() or {"version": 0, "buckets": {}, "schema": changed.schema.jsonValue(), "meta": {}, "bucket_count": self.buckets}
        ids = self.bucket_ids(touched_keys)
        old = self.read(ids) if self.manifest() else None
        content = changed
        if old is not None:
            content = old.join(touched_keys, self.matches(old, touched_keys), "left_anti").unionByName(changed)
        stage = f"{self.dir}/data/{uuid.uuid4().hex}"
        # Keys are unique in the table, so clustering by bucket is balanced and
        # gives one file per rewritten bucket.
        bucketed = content.withColumn(BUCKET, bucket_of(self.key_cols, self.buckets))
        bucketed.repartition(len(ids) or 1, BUCKET).write.partitionBy(BUCKET).parquet(stage)
        written = {}
        for status in self._fs.listStatus(self._Path(stage)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{BUCKET}="):
                written[name.split("=", 1)[1]] = f"{stage}/{name}"
        mapping = {b: p for b, p in m["buckets"].items() if int(b) not in ids}
        mapping.update(written)
        self._commit(
            {
                "version": m["version"] + 1,
                "buckets": mapping,
                "schema": changed.schema.jsonValue(),
                "meta": meta,
                "bucket_count": self.buckets,
            }
        )
