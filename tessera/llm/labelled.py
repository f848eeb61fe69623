"""Training rows for the text classifiers: a bounded, repeatable sample of labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    max_bytes: int) -> tuple[list[str], list[int]]:
    """Whole texts and labels of at most ``max_rows`` documents and ``max_bytes`` of text.

    Documents are drawn in the order of a hash of their id, never from those
    that are held out.  Texts of over a sixteenth of ``max_bytes`` come after all
    others, the shortest first, so that none of them takes the room of many.
    Rows without id or label don't count; a document with several labels has the
    largest.  An empty table gives empty lists, as do texts that are all too long.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    order = Window.orderBy(F.greatest(F.octet_length("text"), F.lit(max_bytes // 16)), F.xxhash64("doc_id"), "doc_id", "text")
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id")  # at most max_rows rows
            .withColumn("so_far", F.sum(F.octet_length("text")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("so_far") <= max_bytes).select("text", "label").toArrow())
    return rows["text"].to_pylist(), rows["label"].to_pylist()
