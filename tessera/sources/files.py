"""File sinks and readers: delimited text, JSON Lines and Parquet round trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_json_lines(df: DataFrame, path: str, date_format: str = "yyyy-MM-dd") -> None:
    """One JSON object per line; dates as ``date_format``."""
    df.write.mode("overwrite").option("dateFormat", date_format) \
        .option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType,
                    date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read JSON Lines back with a declared schema."""
    return spark.read.schema(schema).option("dateFormat", date_format).json(path)


_EXACT_TEXT = {"encoding": "UTF-8", "nullValue": "", "escape": "\"",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Stands for quoted empty text while a file is read; else it would become null too.
_EMPTY = "\ue000"


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    single_file: bool = False) -> None:
    """Delimited UTF-8 text with a header, which ``read_delimited`` reads back to
    the same rows: null is written as nothing, empty text as a pair of quotes,
    and white space stays.  ``single_file`` funnels the rows
    through one task and is meant only for small outputs such as a submission."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", str(header).lower()).option("sep", sep) \
        .options(**_EXACT_TEXT).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str,
                   sep: str = ",", header: bool = True,
                   null_values: tuple[str, ...] = ()) -> DataFrame:
    """Delimited text with a declared schema; extra null tokens become null."""
    df = spark.read.schema(schema).option("header", str(header).lower()).option("sep", sep) \
        .options(**_EXACT_TEXT).option("emptyValue", _EMPTY).option("multiLine", "true").csv(path)

    def text(c: str) -> Column:
        value = F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c))
        return F.when(~value.isin(*null_values), value) if null_values else value

    return df.select(*[text(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


ROWS_PER_PARTITION = 50_000


def materialize(df: DataFrame, path: str, rows_per_partition: int | None = None) -> DataFrame:
    """Write a table to Parquet and continue from the written copy; this cuts
    the lineage so a lost executor recomputes from the file, not the source.

    With ``rows_per_partition`` the copy is written in files of at most that many
    rows and re-read in about as many partitions, which suits iterative fits: a
    small table runs as few tasks per iteration, a large one keeps all cores busy.
    """
    writer = df.write.mode("overwrite")
    if rows_per_partition:
        # Spark doesn't divide the row groups of a file among tasks.
        writer = writer.option("maxRecordsPerFile", rows_per_partition)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    if rows_per_partition:
        n = out.count()
        parts = max(1, -(-n // rows_per_partition))
        if parts < out.rdd.getNumPartitions():
            out = out.coalesce(parts)
    return out


def balanced(df: DataFrame, path: str) -> DataFrame:
    """``materialize`` for passes whose arithmetic is slow beside reading: all cores share
    the rows, at least 10,000 to a task, and a task has about a million at most."""
    n = df.count()
    tasks = max(min(df.sparkSession.sparkContext.defaultParallelism, n // 10_000 + 1), n // 1_000_000)
    return materialize(df.repartition(tasks), path)
