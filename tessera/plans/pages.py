"""Web page jobs over a folder holding ``pages.parquet`` (page_id, url, html)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import table_path
from tessera.sources.html_tables import extract_html_tables


def page_table_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of every table in the raw pages, one row per cell."""
    pages = spark.read.parquet(table_path(base_dir, "pages")).select("page_id", "html")
    return extract_html_tables(pages)
