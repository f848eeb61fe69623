"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table, which is
written and read back as the ``docs`` of the next one.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import stored, stored_alone
from tessera.llm.decontamination import find_leaks
from tessera.llm.jobs import packed, read
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.repeats import repeated_passages, without_repeats
from tessera.llm.toxicity import score_toxicity, train_toxicity

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier finds toxic go; all stay if the labels didn't teach it anything."""
    model = train_toxicity(docs, read(spark, tables_dir, "labels"))
    if not model.weights.any():
        return docs
    return score_toxicity(docs, model, "__toxicity").where(F.col("__toxicity") < TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest doc_id stays."""
    copies = stored_alone(lambda: near_duplicates(docs).where("not kept").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Longer passages stay in the first document that has them, and are cut from the others."""
    return without_repeats(docs, repeated_passages(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    leaks = stored_alone(lambda: find_leaks(docs, read(spark, tables_dir, "benchmark")).select("doc_id").distinct(), "leaking")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each remaining document lies in the training sequences."""
    return packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
