"""Pairing rows with a bounded table, and dense indexes over large key sets.

:func:`pair_with_bounded` pairs every row of a large table with every row of a
small one whose size is bounded by a catalog (products, requested anchors). The
small side is stored and split into blocks, as many as its rows ask for, and joined
block to block. Spark knows the stored table's bytes: under its broadcast threshold
the large side streams past it without a shuffle, above it no task holds either side.

:func:`dense_index` numbers the distinct values of a column 0..n-1 in ascending
order without a single-partition window: values are range-partitioned, each
partition is numbered locally, and partition offsets (one number per partition)
are added. The range-partitioned values are checkpointed first, so both passes
see exactly the same partitions even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillkit.sources.storage import cut_lineage, stored_once

BLOCK_ROWS = 1000


def pair_with_bounded(large: DataFrame, bounded: DataFrame) -> DataFrame:
    """Every (large row, bounded row) combination; columns of both sides."""
    stored = stored_once(bounded)
    blocks = max(1, -(-stored.count() // BLOCK_ROWS))
    right = stored.withColumn("_block", F.pmod(F.xxhash64(*stored.columns), F.lit(blocks)).cast("int"))
    left = large.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return left.join(right, "_block").drop("_block")


def dense_index(values: DataFrame, col: str, index_col: str = "idx",
                partitions: int | None = None) -> DataFrame:
    """``(col, index_col)``: distinct non-NULL values numbered 0..n-1 in ascending order."""
    spark = values.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    ranged = cut_lineage(distinct.repartitionByRange(n_parts, col)
                         .sortWithinPartitions(col)
                         .withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(col)) - 1)
    sizes = ranged.groupBy("_part").count()
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("count").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # ``offsets`` has one row per partition, so its window and broadcast are tiny.
    return local.join(F.broadcast(offsets.select("_part", "_offset")), "_part").select(
        col, (F.col("_offset") + F.col("_local")).cast("long").alias(index_col))
