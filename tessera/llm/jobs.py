"""The operators applied to the corpus tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import table_path

from .attribution import count_tokens, paragraphs
from .decontamination import find_leaks
from .labelled import held_out
from .near_duplicates import near_duplicates
from .packing import pack
from .personal_data import KINDS, as_text, find_personal_data
from .quality import score_quality, train_quality
from .repeats import repeated_passages
from .toxicity import score_toxicity, train_toxicity
from .vector_codes import compress, fingerprint, with_label_error
from .warc import new_folder, read_archives, write_archives


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its group of near copies and whether it stands for the group."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def classified(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability to be toxic, by a model of the labelled documents."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return classified(score_toxicity(docs, train_toxicity(docs, read(spark, tables_dir, "labels")), "score"), 0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability to be of good quality, by a model of the labelled documents."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return classified(score_quality(docs, train_quality(docs, read(spark, tables_dir, "labels")), "score"), 0.3)


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names, which every machine of the cluster has."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    return packed(read(spark, tables_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` in packed sequences, with a checksum in place of their ids."""
    pieces = pack(docs, tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def paragraph_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each paragraph of each document."""
    return count_tokens(read(spark, tables_dir, "documents"), paragraphs(F.col("text")),
                        tokenizer_file("byte_bpe_50k.tiktoken"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of all pages hold for each page when they are read back."""
    pages = read(spark, tables_dir, "pages")
    folder = new_folder(pages)
    return read_archives(write_archives(pages, folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage that a document holds, also reworded."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every longer passage of a document that a document of smaller id has too."""
    return repeated_passages(read(spark, tables_dir, "documents"))


def count_kind(spans: Column, kind: int) -> Column:
    """How many of the spans are of one kind, given by its number."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data.

    The counts and ``base_sha256`` cover what is found by its form; ``spans`` also
    holds what the words before it reveal.
    """
    found = find_personal_data(read(spark, tables_dir, "documents"))
    counts = [count_kind(F.col("base"), k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(as_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        as_text(F.concat("base", "revealed")).alias("spans"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of each vector, with what coding it loses, alone and per label."""
    codes, books = compress(read(spark, tables_dir, "embeddings"))
    return with_label_error(codes).select("vec_id", "code", "error", "label_error",
                                          F.lit(fingerprint(books)).alias("codebooks_sha256"))
