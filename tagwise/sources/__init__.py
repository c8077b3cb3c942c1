"""Readers for the tagger's inputs: parquet tables, CSV name lists, text lines and JSON requests."""

from tagwise.sources.tables import SCHEMAS, read_table, table_path
from tagwise.sources.files import read_name_csv, read_text_lines
from tagwise.sources.requests import request_query, read_requests

__all__ = ["SCHEMAS", "read_table", "table_path", "read_name_csv", "read_text_lines",
           "request_query", "read_requests"]
