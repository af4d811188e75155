"""Headered CSV landed run by run, of which each request's latest landing counts.

A run writes its rows to a new folder, then lists its requests and their row counts in a
small index next to it.  Only listed rows are read, so a run that stops half-way changes
nothing, and a rerun replaces a request's rows without touching those of others.  Folders
hold whole runs, which keeps their number low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from trendline.sources.files import is_missing, read_csv_present, read_csv_text, read_csv_typed, write_csv


class Landings:
    """Landed rows of one raw table under ``path``, replaced per ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str = "fetch_id"):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.schema = StructType.fromDDL(schema)

    def _runs(self) -> DataFrame:
        """``key, row_count, landing`` of every key and run."""
        schema = f"`{self.key}` {self.schema[self.key].dataType.simpleString()}, row_count long, landing long"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/index")
        except Exception as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    def current(self) -> DataFrame:
        """Each key's latest landing: ``key, landing, row_count``."""
        return self._runs().groupBy(self.key).agg(
            F.max(F.struct("landing", "row_count")).alias("last")).select(self.key, "last.*")

    def row_count(self) -> int:
        """Number of rows that count, from the index alone."""
        return self.current().agg(F.sum("row_count")).first()[0] or 0

    def add(self, rows: DataFrame) -> int:
        """Land the rows of a run and return their number; without rows nothing is written."""
        if rows.isEmpty():
            return 0
        counts = rows.groupBy(self.key).agg(F.count(F.lit(1)).alias("row_count"))
        landing = (self._runs().agg(F.max("landing")).first()[0] or 0) + 1
        write_csv(rows, f"{self.path}/rows/landing={landing}")
        # The index makes the landing count, so it comes last.
        counts.write.mode("overwrite").parquet(f"{self.path}/index/landing={landing}")
        return self._runs().where(F.col("landing") == landing).agg(F.sum("row_count")).first()[0] or 0

    def _read(self, reader) -> DataFrame:
        current = self.current().select(self.key, "landing")
        # One number for each run that still counts.
        folders = [f"{self.path}/rows/landing={r[0]}" for r in current.select("landing").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = reader(folders)
        return rows.join(current.withColumnRenamed(self.key, "landed_key"), (F.col(self.key) == F.col("landed_key"))
                         & (rows["landing"] == current["landing"]), "left_semi").drop("landing")

    def read(self) -> DataFrame:
        """The rows that count, with their declared types; a file with other column names is an error."""
        schema = StructType([*self.schema.fields]).add("landing", "long")
        return self._read(lambda folders: read_csv_typed(self.spark, folders, schema, ["landing"], f"{self.path}/rows"))

    def read_present(self) -> DataFrame:
        """The rows that count, with the columns that the files have."""
        schema = StructType([*self.schema.fields]).add("landing", "long")
        return self._read(lambda folders: read_csv_present(self.spark, folders, schema, ["landing"], f"{self.path}/rows"))

    def read_text(self) -> DataFrame:
        """The rows that count, every column as the text that the files hold; an empty field is null."""
        return self._read(lambda folders: read_csv_text(self.spark, folders, f"{self.path}/rows"))
