"""Readers of the input tables.

Each table is one Parquet dataset (a file or a folder of files) named after
the table inside a tables folder.  Schemas are declared, so nothing is
inferred at read time, and every reader is lazy: Catalyst prunes the columns
and pushes the filters of the jobs down to the Parquet scan.
"""

from creditshare.sources.readers import (
    STORED_ROW,
    Tables,
    read_table,
    table_path,
)
from creditshare.sources.schemas import SCHEMAS

__all__ = ["SCHEMAS", "STORED_ROW", "Tables", "read_table", "table_path"]
