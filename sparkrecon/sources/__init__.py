"""Reading inputs and writing results."""

from sparkrecon.sources.tables import conform, read_input, read_inputs
from sparkrecon.sources.csv import read_csv_inferred, read_csv_table
from sparkrecon.sources.store import VersionedTable, shared_dir

__all__ = [
    "conform",
    "read_input",
    "read_inputs",
    "read_csv_inferred",
    "read_csv_table",
    "VersionedTable",
    "shared_dir",
]
