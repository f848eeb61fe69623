"""The highest terms of many texts that are much alike."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import contacts


def test_texts_with_equal_terms_are_shared_among_tasks(spark, monkeypatch):
    monkeypatch.setattr(contacts, "TEXTS_PER_TASK", 500, raising=False)
    own = F.concat(F.lit("own"), (F.col("id") % 7).cast("string"))
    texts = spark.range(3000).select("id", F.array(F.lit("all"), own, own).alias("terms"))
    top = contacts.tfidf_top_terms(texts, "id", 1)
    sizes = top.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 3 and max(r["count"] for r in sizes) < 1500
    assert top.where(F.col("term") == F.concat(F.lit("own"), (F.col("id") % 7).cast("string"))).count() == 3000
