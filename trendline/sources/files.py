"""File sinks and scans: headered CSV for the raw layer, Parquet for silver, a
table format (Parquet by default, Delta where installed) for gold.

CSV texts must survive a write and read-back unchanged: doubled quotes, commas,
line breaks, leading and trailing spaces, the empty string and texts such as
``NA``.  The writer keeps white space and quotes with ``"``; the reader parses
multi-line records and tells an empty field (null) from a quoted empty string.
"""

from __future__ import annotations

import csv
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Options shared by the CSV writer and reader so that texts round-trip.
_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An unquoted empty field reads as the null marker below (so it becomes null), a
# quoted empty field reads as the empty string.  The marker is a lone NUL
# character, which no landed text is expected to hold.
_NULL_MARKER = "\u0000"
_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Headered CSV sink.

    Without ``partition_by`` the whole folder is replaced.  With it, only the
    partitions present in ``df`` are replaced (dynamic overwrite), so a key that
    produced no rows keeps its earlier files.
    """
    writer = _balanced(df, partition_by).write.mode("overwrite").options(**_CSV_WRITE)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.csv(path)


def _balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the output partition key before a partitioned write.

    The rebalance lets adaptive execution split a key with very many rows over
    several writer tasks and merge small keys, so each folder gets few files
    and no task writes a hot key alone.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def is_missing(error: Exception) -> bool:
    """Whether a read failed because nothing has been written to the path yet."""
    return "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error)


def read_csv_text(spark: SparkSession, path: str | list[str], base: str | None = None) -> DataFrame:
    """Headered CSV scan without declared types: every column is text."""
    return _csv_reader(spark, base).option("inferSchema", "false").csv(path)


def _csv_reader(spark: SparkSession, base: str | None):
    reader = spark.read.options(**_CSV_READ)
    return reader.option("basePath", base) if base else reader


def csv_headers(spark: SparkSession, path: str | list[str]) -> list[list[str]]:
    """The different headers of all files, as lists of column names.

    One distributed scan takes each file's first line; a header never spans lines.
    """
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select(
        "value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"))
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header")).select("header").distinct()
    return sorted(next(csv.reader([r.header])) for r in first.collect())


def read_csv_present(spark: SparkSession, path: str | list[str], schema: StructType | str,
                     partition_cols: Sequence[str] = (), base: str | None = None) -> DataFrame:
    """Headered CSV scan of the columns that are there, for checks of what was landed.

    Columns keep their declared type; undeclared ones are read as text, and declared
    ones that the header lacks are left out.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    types = {f.name: f.dataType for f in schema.fields}
    header = next(iter(csv_headers(spark, path)), [])
    found = StructType([StructField(c, types.get(c, StringType())) for c in [*header, *partition_cols]])
    return _csv_reader(spark, base).option("enforceSchema", "false").schema(found).csv(path)


def read_csv_typed(spark: SparkSession, path: str | list[str], schema: StructType | str,
                   partition_cols: Sequence[str] = (), base: str | None = None) -> DataFrame:
    """Headered CSV scan with a declared schema.

    Every file's header must name the declared columns in order, case included; a
    mismatch raises instead of silently binding columns by position.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    expected = [f.name for f in schema.fields if f.name not in set(partition_cols)]
    for found in csv_headers(spark, path):
        if found != expected:
            raise ValueError(f"CSV header {found} does not match declared columns {expected}")
    return _csv_reader(spark, base).option("enforceSchema", "false").schema(schema).csv(path)


def write_if_not_empty(df: DataFrame, sink) -> bool:
    """Call ``sink(df)`` only when ``df`` has a row; return whether it wrote.

    An empty input keeps the previous output in place.
    """
    if df.isEmpty():
        return False
    sink(df)
    return True


def write_parquet(df: DataFrame, path: str, files: int | None = None,
                  partition_by: Sequence[str] = (), replace_all: bool = False) -> None:
    """Parquet sink replacing ``path`` (or, with ``partition_by``, the partitions
    written, unless ``replace_all``).  ``files`` compacts to that many files per partition; it narrows
    the final stage to that many writer tasks, so leave it unset for large data.
    """
    if files:
        df = df.coalesce(files)
    writer = _balanced(df, partition_by).write.mode("overwrite")
    if partition_by:
        mode = "static" if replace_all else "dynamic"
        writer = writer.option("partitionOverwriteMode", mode).partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def publish_table(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df`` in the given table format.

    With a versioned format such as ``delta`` the previous version stays
    readable; plain Parquet keeps no history.
    """
    writer = _balanced(df, partition_by).write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.save(path)


def read_gold(spark: SparkSession, path: str, fmt: str = "parquet",
              schema: StructType | None = None) -> DataFrame:
    """Scan the current version of a published table; ``schema`` lets a table without rows be read."""
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema and fmt == "parquet" else reader).load(path)
