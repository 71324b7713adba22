"""Declared schemas, table readers and typed loaders."""

from courtline.sources.schemas import SCHEMAS
from courtline.sources.tables import read_table

__all__ = ["SCHEMAS", "read_table"]
