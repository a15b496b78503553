"""Readers and writers: explicit schemas, raw tables, catalog loads."""

from sparkfolio.sources.schemas import RAW_SCHEMAS
from sparkfolio.sources.tables import read_csv, read_raw, write_new_table

__all__ = ["RAW_SCHEMAS", "read_raw", "read_csv", "write_new_table"]
