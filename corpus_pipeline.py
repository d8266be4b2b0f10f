"""From raw documents to training tokens, in five stages.

``run(spark, tables_dir)`` applies them to the documents: toxic ones go, runs of lines
that an earlier document holds are removed, one document of each group of near duplicates
stays, documents with benchmark texts go, and the rest is encoded.  Each stage is written
as Parquet under the session's checkpoint folder and read again by the next one, so a lost
executor costs no more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import byte_bpe, decontamination, line_runs, near_duplicates, toxicity
from saldo.llm.queries import table, vocabulary
from saldo.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, table(spark, tables_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without runs of lines that stand in an earlier one."""
    return line_runs.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return decontamination.drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, the text's ``tokens``, their number, and whether they decode to the text."""
    texts = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), "text")
    encoded = byte_bpe.encode(texts.withColumn("doc", F.struct("doc_id", "digest")), vocabulary(), "doc", decoded=True)
    return encoded.select("doc.doc_id", "tokens", F.size("tokens").alias("n_tokens"), (F.sha2("decoded", 256) == F.col("doc.digest")).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents after all stages."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
