"""Reading and writing the tables the jobs work on."""

from trendline.sources.tables import read_table, load_tables, TABLE_COLUMNS
from trendline.sources.files import (
    read_csv_text,
    read_csv_typed,
    write_csv,
    write_if_not_empty,
    write_parquet,
    read_parquet,
    publish_table,
    read_gold,
)

__all__ = [
    "read_table", "load_tables", "TABLE_COLUMNS",
    "read_csv_text", "read_csv_typed", "write_csv", "write_if_not_empty",
    "write_parquet", "read_parquet", "publish_table", "read_gold",
]
