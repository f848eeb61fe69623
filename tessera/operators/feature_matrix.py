"""One sparse numeric row per record, with positions that later records keep.

``learn`` stores the levels, tokens and statistics of a table; ``encode`` uses them
for that table or any later one.  A level or token that was not there when they were
learnt has no position and is left out of the row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import global_position


@dataclass(frozen=True)
class Layout:
    """The columns of the matrix: scaled numbers, then a position per level, then one per token of ``tokens``."""

    numbers: tuple[str, ...]
    levels: tuple[str, ...]
    tokens: Column

    def entries(self) -> Column:
        """What a row holds besides numbers: (key, value), with the parts of the key by which positions are ordered."""
        def entry(group: int, number: Column, token: Column, value: Column) -> Column:
            return F.struct(F.lit(group).alias("group"), number.alias("number"), token.alias("token"),
                            F.concat_ws(":", F.lit(group), number.cast("string"), token).alias("key"), value.alias("value"))
        none = F.lit(None)
        levels = [entry(i, F.col(c).cast("bigint"), none.cast("string"), F.lit(1.0)) for i, c in enumerate(self.levels)]
        words = F.coalesce(self.tokens, F.array().cast("array<string>"))
        counted = F.transform(F.array_distinct(words), lambda w: entry(
            len(self.levels), none.cast("bigint"), w, F.size(F.filter(words, lambda x: x == w)).cast("double")))
        return F.concat(F.array(*levels), counted)


def learn(rows: DataFrame, layout: Layout, path: str) -> None:
    """Store positions and statistics below ``path``.  Missing numbers count as the column's median."""
    medians = rows.agg(*[F.median(c).alias(c) for c in layout.numbers])
    filled = rows.select(*layout.numbers).crossJoin(F.broadcast(medians.select(*[F.col(c).alias(f"m_{c}") for c in layout.numbers])))
    values = {c: F.coalesce(c, f"m_{c}") for c in layout.numbers}
    spread = filled.agg(*[f(v).alias(f"{name}_{c}") for c, v in values.items() for name, f in (("mean", F.avg), ("sd", F.stddev_pop))])
    spread.crossJoin(medians.select(*[F.col(c).alias(f"median_{c}") for c in layout.numbers])).write.mode("overwrite").parquet(f"{path}/statistics")
    found = rows.select(F.explode(layout.entries()).alias("e")).select("e.group", "e.number", "e.token", "e.key").distinct()
    found = found.withColumn("missing", F.col("number").isNull().cast("int"))
    (global_position(found, ["group", "missing", "number", "token"])
     .select("key", (F.col("position") + len(layout.numbers)).cast("int").alias("position"))
     .write.mode("overwrite").parquet(f"{path}/positions"))


def encode(spark: SparkSession, rows: DataFrame, layout: Layout, path: str, keep: list[str]) -> DataFrame:
    """``keep``, ``size``, ``indices`` and ``values`` of each row, repeated rows kept.

    Scaled numbers come first and are always listed; a constant column is 0.
    """
    positions, statistics = spark.read.parquet(f"{path}/positions"), spark.read.parquet(f"{path}/statistics")
    size = len(layout.numbers) + positions.count()
    scaled = [F.coalesce(F.when(F.col(f"sd_{c}") > 0, (F.coalesce(c, f"median_{c}") - F.col(f"mean_{c}")) / F.col(f"sd_{c}")), F.lit(0.0))
              for c in layout.numbers]
    entries = (rows.withColumns({"__row": F.monotonically_increasing_id(), "__entries": layout.entries()})
               .crossJoin(F.broadcast(statistics))
               .select("__row", *keep, F.array(*scaled).alias("__numbers"), F.explode("__entries").alias("e"))
               .select("__row", *keep, "__numbers", "e.key", "e.value").join(positions, "key", "left"))
    listed = F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(), F.struct("position", "value"))))
    return entries.groupBy("__row").agg(*[F.first(c).alias(c) for c in keep], F.first("__numbers").alias("__numbers"), listed.alias("e")).select(
        *keep, F.lit(size).alias("size"),
        F.concat(F.array(*[F.lit(i) for i in range(len(layout.numbers))]), F.col("e.position")).alias("indices"),
        F.concat("__numbers", F.col("e.value")).alias("values"))
