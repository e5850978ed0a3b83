"""Readers and writers: poll documents, CSV landing folders, tables, JDBC."""

from playmart.sources.jdbc import read_jdbc, write_jdbc
from playmart.sources.polls import read_polls
from playmart.sources.tables import conform, read_input, read_table, save_table, union_batches

__all__ = [
    "conform", "read_input", "read_jdbc",
    "read_polls", "read_table", "save_table", "union_batches",
    "write_jdbc",
]
