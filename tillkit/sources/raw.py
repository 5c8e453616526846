"""Readers for the raw tables of a landing folder.

A landing folder holds one Parquet table per raw table, named ``<table>.parquet``.
Each read uses the declared schema, so Spark never infers types, and an optional
column list is applied right at the scan so Parquet reads only those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillkit.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Scan raw table ``name`` of ``data_dir`` with its declared schema, whole or projected."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


class RawTables:
    """The raw tables of one landing folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_source(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return read_source(self.spark, self.data_dir, name, columns)
