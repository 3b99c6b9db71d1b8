"""Exactly-once micro-batch output.

Each micro-batch writes into a folder named after its batch id, replacing
whatever a failed earlier attempt of the same batch left there.  A restarted
query replays an unfinished batch with the same id and the same input, so a
table read across all batch folders holds every batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch`` under ``table_dir`` (batch id dropped)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).option("basePath", table_dir).parquet(f"{table_dir}/batch_id=*")
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")
