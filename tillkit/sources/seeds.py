"""Seed files: the landed CSV copies of the catalog tables.

Seed loading is opt-in. Text is kept exactly as landed: no trimming, quoted
commas and line breaks allowed, Unicode intact. Values are typed by the declared
schema, and a row that does not fit it fails the load instead of becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillkit.sources.schemas import RAW_SCHEMAS, SEED_TABLES
from tillkit.sources.storage import StoredTable

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def load_seed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed, quoted CSV with a declared schema.

    An empty unquoted field is NULL and a quoted empty field ``""`` is the empty
    string: no text token is reserved for NULL.
    """
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", "\u0000")
            .option("mode", "FAILFAST").option("enforceSchema", "false").csv(path))


def load_seeds(spark: SparkSession, landing_dir: str, raw_dir: str, enabled: bool = False,
               tables: tuple[str, ...] = SEED_TABLES) -> DataFrame:
    """Replace each raw catalog table with its landed ``<table>.csv``; report rows loaded.

    Does nothing unless ``enabled``, so a nightly build touches the catalog only
    when asked to.
    """
    schema = StructType([StructField("table_name", StringType()), StructField("rows_loaded", LongType())])
    if not enabled:
        return spark.createDataFrame([], schema)
    counts = []
    for name in tables:
        target = StoredTable(spark, f"{raw_dir.rstrip('/')}/{name}")
        target.overwrite(load_seed_csv(spark, f"{landing_dir.rstrip('/')}/{name}.csv",
                                       RAW_SCHEMAS[name]))
        counts.append(target.read().agg(F.count(F.lit(1)).alias("rows_loaded"))
                      .select(F.lit(name).alias("table_name"), "rows_loaded"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
