"""An append-only Parquet table written one micro-batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class BatchLog:
    """Parquet folder partitioned by ``batch_id``.

    ``write`` replaces the partition of one batch (dynamic overwrite), which
    makes a replayed batch idempotent.  ``read(before=n)`` returns the rows of
    the batches before ``n``, i.e. everything already committed when batch
    ``n`` runs, excluding any half-written earlier attempt of ``n`` itself.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
         .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))

    def read(self, before: int | None = None) -> DataFrame:
        full = StructType([*self.schema.fields, StructField("batch_id", LongType())])
        try:
            df = self.spark.read.schema(full).parquet(self.path)
        except Exception as exc:  # nothing written yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            df = self.spark.createDataFrame([], full)
        if before is not None:
            df = df.where(F.col("batch_id") < F.lit(int(before)))
        return df
