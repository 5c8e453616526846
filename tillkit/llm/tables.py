"""Where corpus tables lie, and tables written once and read several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillkit.sources.storage import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new shared folder and return a plan that reads it.

    Unlike a checkpoint it keeps columns, so later steps read only those they use.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
