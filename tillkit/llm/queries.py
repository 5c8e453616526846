"""Corpus jobs over a folder of tables: f(spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillkit.llm.collocations import collocations
from tillkit.llm.kernel_quality import kernel_quality_scores
from tillkit.llm.mixing import cycled_weights, mix_sources
from tillkit.llm.ngram_join import ngram_join
from tillkit.llm.packing import pack_documents
from tillkit.llm.pages import main_texts
from tillkit.llm.quality import quality_rules
from tillkit.llm.secrets import BASE_RULES, scan_secrets
from tillkit.llm.tables import read_table
from tillkit.llm.toxicity import THRESHOLD, toxicity_scores
from tillkit.llm.vectors import near_duplicate_vectors


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    return quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def _held_out(doc_id: str = "doc_id"):
    """A fixed third of the documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned without the labels of a held-out third."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out())
    scored = toxicity_scores(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "offending")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class under links of three-word shingle sets at Jaccard 0.9 or more."""
    return ngram_join(read_table(spark, data_dir, "documents"), n=3, min_percent=90)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of sources weighing 1, 2, 3, 1, ... takes."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, cycled_weights(docs))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _joined_spans(findings: Column) -> Column:
    spans = F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"]))
    return F.array_join(spans, ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    base = [rule.kind for rule in BASE_RULES]
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    of = lambda kinds: F.filter("findings", lambda f: f["kind"].isin(kinds))
    return found.select(
        "doc_id", *[F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(_joined_spans(of(base)), 256).alias("base_sha256"), _joined_spans(F.col("findings")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return (main_texts(read_table(spark, data_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links at a cosine of 0.95 or more, and its component."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least=0.95)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases of 2 or 3 words that attract each other most."""
    return collocations(read_table(spark, data_dir, "documents"), top=2000)


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by its statistics, learned without the labels of a held-out third."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out())
    scored = kernel_quality_scores(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
