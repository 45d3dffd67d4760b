"""Sources and sinks: declared raw schemas, readers, and the versioned table store."""

from shopmarts.sources.readers import SourceSchemaError, read_source, read_sources, source_path
from shopmarts.sources.schemas import FRESHNESS_DAYS, LOAD_TIME, SOURCE_NAMES, SOURCE_SCHEMAS
from shopmarts.sources.store import TableStore, default_store_root, ensure_checkpoint_dir, materialize

__all__ = [
    "FRESHNESS_DAYS",
    "LOAD_TIME",
    "SOURCE_NAMES",
    "SOURCE_SCHEMAS",
    "SourceSchemaError",
    "TableStore",
    "default_store_root",
    "ensure_checkpoint_dir",
    "materialize",
    "read_source",
    "read_sources",
    "source_path",
]
