"""Raw sources as unbounded streams, and one stream carrying several sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.sources.readers import source_path
from shopmarts.sources.schemas import SOURCE_SCHEMAS

SOURCE_TAG = "_source"


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def source_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of one source's rows with its declared schema.

    ``<source_dir>/<name>.parquet`` may be a folder that files land in, or a
    single file, in which case the folder holding it is watched for that name.
    """
    location = source_path(source_dir, name)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, location):
        return reader.parquet(location)
    folder, file_name = location.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def _envelope_fields(names) -> list[T.StructField]:
    fields: dict[str, T.DataType] = {}
    for n in names:
        for f in SOURCE_SCHEMAS[n].fields:
            fields.setdefault(f.name, f.dataType)
    return [T.StructField(k, v) for k, v in fields.items()]


def envelope_stream(spark: SparkSession, source_dir: str, names, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream carrying rows of several sources, tagged with the source name.

    Rows of all sources share one micro-batch, in whatever order they arrive.
    """
    fields = _envelope_fields(names)
    streams = []
    for n in names:
        own = set(SOURCE_SCHEMAS[n].fieldNames())
        streams.append(
            source_stream(spark, source_dir, n, max_files_per_trigger).select(
                F.lit(n).alias(SOURCE_TAG),
                *[F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name) for f in fields],
            )
        )
    return reduce(DataFrame.unionByName, streams)


def split_envelope(batch: DataFrame, names) -> dict[str, DataFrame]:
    """The rows of each source in one micro-batch of an envelope stream."""
    return {n: batch.where(F.col(SOURCE_TAG) == n).select(*SOURCE_SCHEMAS[n].fieldNames()) for n in names}
