"""From raw documents to packed training sequences, a stage at a time.

Each stage takes (spark, docs, data_dir) and its result is written and read again before
the next one. All but the last return the columns of the documents they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkit.llm.mixing import cycled_weights, mixed_rows
from tillkit.llm.ngram_join import ngram_join
from tillkit.llm.packing import pack_documents
from tillkit.llm.quality import good_rows
from tillkit.llm.secrets import redact, scan_secrets
from tillkit.llm.tables import read_table, written


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_rows(docs, read_table(spark, data_dir, "labels"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row in ``row``: its id, if no id is missing or repeated."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("row", F.col("doc_id"))
    return written(docs.withColumn("row", F.monotonically_increasing_id()), "corpus-rows")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group sharing 80 percent of five-word shingles."""
    rows = _numbered(docs)
    copies = (ngram_join(rows, n=5, min_percent=80, id_col="row").where("n_shingles > 0 and row != component_id")
              .select("row"))
    return rows.join(copies.hint("shuffle_hash"), "row", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret. Findings meet their texts by content."""
    found = scan_secrets(docs).where(F.size("findings") > 0).select("blob", "findings").dropDuplicates(["blob"])
    text = F.when(F.col("findings").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("findings")))
    return (docs.withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256))
            .join(found.hint("shuffle_hash"), "blob", "left").withColumn("text", text)
            .withColumn("n_chars", F.when(F.col("findings").isNull(), F.col("n_chars"))
                        .otherwise(F.length("text")).cast("long")).select(*docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as a mix of sources weighing 1, 2, 3, 1, ... takes them."""
    return mixed_rows(docs, cycled_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's place in training sequences of at most 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                          keep_words=False)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
