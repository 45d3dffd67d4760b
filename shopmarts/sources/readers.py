"""Reading the raw sources with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopmarts.sources.schemas import PLANNING_SCHEMAS, SOURCE_NAMES, SOURCE_SCHEMAS

_SCHEMAS = SOURCE_SCHEMAS | PLANNING_SCHEMAS


class SourceSchemaError(ValueError):
    """A source lacks a documented column or holds it in an unreadable type."""


def source_path(source_dir: str, name: str) -> str:
    """Location of one landed source inside a folder holding all eight."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def readable_as(found: T.DataType, declared: T.DataType) -> bool:
    """True when a stored column type can be read losslessly as the declared one."""
    if found == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(found, _INTEGRAL)
    if isinstance(declared, T.DoubleType):
        return isinstance(found, (T.FloatType, *_INTEGRAL))
    if isinstance(declared, T.DecimalType) and isinstance(found, T.DecimalType):
        return found.scale == declared.scale and found.precision <= declared.precision
    return False


def schema_problems(found: T.StructType, declared: T.StructType) -> list[str]:
    """Documented columns that are missing or stored in a type that cannot be read as declared."""
    by_name = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = by_name.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif not readable_as(got, field.dataType):
            problems.append(f"column {field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
    return problems


# Locations whose stored schema was already checked, by (location, length, modification time).
_CHECKED: set[tuple[str, int, int]] = set()


def _fingerprint(spark: SparkSession, location: str) -> tuple[str, int, int]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return (location, status.getLen(), status.getModificationTime())


def check_source_schema(spark: SparkSession, location: str, name: str) -> None:
    """Compare the stored schema (Parquet footers only, no data) with the declaration.

    A missing column then fails loudly instead of being read as NULLs.  The
    result is remembered until the location changes.
    """
    key = _fingerprint(spark, location)
    if key in _CHECKED:
        return
    problems = schema_problems(spark.read.parquet(location).schema, _SCHEMAS[name])
    if problems:
        raise SourceSchemaError(f"{name} at {location}: " + "; ".join(problems))
    _CHECKED.add(key)


def read_source(spark: SparkSession, location: str, name: str, check: bool = True) -> DataFrame:
    """Full scan of one named source with its declared schema, checked first with ``check``."""
    if check:
        check_source_schema(spark, location, name)
    return spark.read.schema(_SCHEMAS[name]).parquet(location)


def read_sources(spark: SparkSession, source_dir: str, names=SOURCE_NAMES, check: bool = True) -> dict[str, DataFrame]:
    """The named sources from one folder, as lazy DataFrames keyed by name."""
    return {n: read_source(spark, source_path(source_dir, n), n, check) for n in names}
