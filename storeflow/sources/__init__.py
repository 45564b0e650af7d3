"""Readers and writers: raw export, curated catalog, CSV, JDBC and API responses."""

from storeflow.sources.catalog import load_catalog, read_first_available
from storeflow.sources.files import (
    current_set,
    empty_table,
    export_fact,
    read_csv_optional,
    read_written,
    write_curated,
    write_table,
)
from storeflow.sources.jdbc import read_jdbc_table
from storeflow.sources.payloads import decode_order_payloads
from storeflow.sources.raw import read_raw_tables, read_responses, read_table

__all__ = [
    "current_set",
    "decode_order_payloads",
    "empty_table",
    "export_fact",
    "load_catalog",
    "read_csv_optional",
    "read_first_available",
    "read_jdbc_table",
    "read_raw_tables",
    "read_responses",
    "read_table",
    "read_written",
    "write_curated",
    "write_table",
]
