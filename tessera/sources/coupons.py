"""Coupon receipt and purchase logs: raw text to a typed canonical table.

The raw log holds one row per event as exported: user, merchant, coupon id,
discount text, distance band, receipt date and purchase date, all but the
keys as text in one of two dialects.  ``parse_coupon_rows`` turns each row into
typed values plus a validation verdict; ``valid_coupon_log`` keeps the rows
that pass (repeated rows stay repeated) and ``coupon_quarantine`` the rows that
fail, with their raw text and the reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import (discount_is_valid, drop_point_zero, parse_whole,
                                       parse_yyyymmdd, strip_ws)

RAW_LOG_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("coupon_id", T.StringType()),
    T.StructField("discount_rate", T.StringType()),
    T.StructField("distance", T.StringType()),
    T.StructField("date_received", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

RAW_OFFER_SCHEMA = T.StructType([f for f in RAW_LOG_SCHEMA.fields
                                 if f.name not in ("date", "ingest_ts")])

CANONICAL_LOG_COLUMNS = ["user_id", "merchant_id", "coupon_id", "discount_spec", "distance",
                         "date_received", "date_used", "ingest_ts"]
CANONICAL_OFFER_COLUMNS = ["user_id", "merchant_id", "coupon_id", "discount_spec", "distance",
                           "date_received"]

# Bits of the row id: a file's ordinal sits above the row's position in its file.
_ROW_INDEX_BITS = 40


def read_raw_coupon_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw log with its declared schema (no inference)."""
    return spark.read.schema(RAW_LOG_SCHEMA).parquet(path)


def read_raw_offers(spark: SparkSession, path: str) -> DataFrame:
    """The raw offers to score with their declared schema."""
    return spark.read.schema(RAW_OFFER_SCHEMA).parquet(path)


_RAW_TEXT = {"coupon_id": "__c", "discount_rate": "__d", "distance": "__s",
             "date_received": "__r", "date": "__u"}


def _tokens(raw: DataFrame, has_use_date: bool) -> DataFrame:
    """Each raw text field cleaned once, in projections of their own, so later
    expressions refer to the cleaned value instead of repeating the cleaning."""
    fields = [f for f in _RAW_TEXT if has_use_date or f != "date"]
    trimmed = raw.select("*", *[strip_ws(f).alias(f"{_RAW_TEXT[f]}_trim") for f in fields])
    return trimmed.select("*", *[_present(F.col(f"{_RAW_TEXT[f]}_trim"), f).alias(f"{_RAW_TEXT[f]}_tok") for f in fields])


def _present(trimmed: Column, field: str) -> Column:
    """Null for text that means missing; numbers and days lose one trailing ``.0``, a discount stays as written."""
    value = F.when(~F.lower(trimmed).isin("", "null"), trimmed)
    return value if field == "discount_rate" else drop_point_zero(value)


def log_rules() -> dict[str, Column]:
    """What holds for the cleaned ``value`` of each raw column when it is well formed."""
    value, anything = F.col("value"), F.lit(True)
    day = parse_yyyymmdd(value).isNotNull()
    return {"user_id": anything, "merchant_id": anything, "coupon_id": parse_whole(value).isNotNull(),
            "discount_rate": discount_is_valid(value), "distance": parse_whole(value, 0, 10, "int").isNotNull(),
            "date_received": day, "date": day}


def cleaned_text(raw: DataFrame) -> DataFrame:
    """The columns of ``log_rules`` as cleaned text, before any value is checked."""
    return raw.select(*[_present(strip_ws(c), c).alias(c) if c in _RAW_TEXT else F.col(c).cast("string").alias(c) for c in log_rules()])


def _field_checks(has_use_date: bool) -> tuple[dict[str, Column], list[Column]]:
    coupon_tok, discount_tok = F.col("__c_tok"), F.col("__d_tok")
    distance_tok, received_tok = F.col("__s_tok"), F.col("__r_tok")
    parsed = {
        "coupon_id": parse_whole(coupon_tok, dtype="bigint"),
        "discount_spec": discount_tok,
        "distance": parse_whole(distance_tok, 0, 10, dtype="int"),
        "date_received": parse_yyyymmdd(received_tok),
    }
    if has_use_date:
        parsed["date_used"] = parse_yyyymmdd(F.col("__u_tok"))
    return parsed, []


def _reasons(has_use_date: bool) -> list[Column]:
    c_tok, d_tok, s_tok, r_tok = (F.col("__c_tok"), F.col("__d_tok"), F.col("__s_tok"),
                                  F.col("__r_tok"))
    reasons = [
        F.when(c_tok.isNotNull() & F.col("__coupon_id").isNull(), F.lit("bad coupon_id")),
        F.when(d_tok.isNotNull() & ~discount_is_valid(d_tok), F.lit("bad discount")),
        F.when(s_tok.isNotNull() & F.col("__distance").isNull(), F.lit("bad distance")),
        F.when(r_tok.isNotNull() & F.col("__date_received").isNull(),
               F.lit("bad date_received")),
    ]
    if has_use_date:
        reasons.append(F.when(F.col("__u_tok").isNotNull() & F.col("__date_used").isNull(),
                              F.lit("bad date")))
    reasons += [
        F.when(c_tok.isNotNull() & d_tok.isNull(), F.lit("coupon without discount")),
        F.when(c_tok.isNotNull() & r_tok.isNull(), F.lit("coupon without date_received")),
    ]
    return reasons


def parse_coupon_rows(raw: DataFrame, has_use_date: bool = True) -> DataFrame:
    """Typed columns plus ``reason`` (null when the row is valid).

    Raw text is trimmed; empty, ``null`` and null mean missing; one trailing
    ``.0`` is dropped; dates are ``yyyyMMdd``.  A row is invalid when a present
    field fails to parse, or when it has a coupon but no discount or receipt date.
    """
    raw_cols = raw.columns
    tok = _tokens(raw, has_use_date)
    parsed, _ = _field_checks(has_use_date)
    typed = tok.select("*", *[v.alias(f"__{k}") for k, v in parsed.items()])
    reason = F.concat_ws("; ", *_reasons(has_use_date))
    out = typed.select("*", F.when(reason != "", reason).alias("reason"))
    helper = [c for c in out.columns if c.endswith("_trim") or c.endswith("_tok")]
    return out.drop(*helper).select(*raw_cols, *[c for c in out.columns
                                                 if c.startswith("__") and c not in helper],
                                    "reason")


def keep_where(df: DataFrame, flag: Column) -> DataFrame:
    """Rows where ``flag`` holds, evaluated once per row in a projection.

    A plain ``where`` on a flag computed by earlier projections is pushed below
    them with the flag's whole expression substituted in, and filter predicates
    get no common-subexpression elimination, so every regular expression would
    run again.  Emitting each row as a zero- or one-element array keeps the
    verdict in the projection that computed it.
    """
    cols = df.columns
    keep = F.when(flag, F.array(F.struct(*[F.col(c) for c in cols]))).otherwise(
        F.array().cast(T.ArrayType(T.StructType([df.schema[c] for c in cols]))))
    return df.select(F.explode(keep).alias("__r")).select(
        *[F.col(f"__r.{c}").alias(c) for c in cols])


def _canonical(parsed: DataFrame, columns: list[str]) -> DataFrame:
    exprs = []
    for c in columns:
        if f"__{c}" in parsed.columns:
            exprs.append(F.col(f"__{c}").alias(c))
        else:
            exprs.append(F.col(c))
    return parsed.select(*exprs)


def valid_coupon_log(raw: DataFrame) -> DataFrame:
    """Valid rows of a raw log in the canonical typed schema; repeats kept."""
    parsed = parse_coupon_rows(raw, has_use_date=True)
    return _canonical(keep_where(parsed, F.col("reason").isNull()), CANONICAL_LOG_COLUMNS)


def valid_offers(raw: DataFrame) -> DataFrame:
    """Valid rows of a raw offers file in the canonical typed schema; repeats kept."""
    parsed = parse_coupon_rows(raw, has_use_date=False)
    return _canonical(keep_where(parsed, F.col("reason").isNull()), CANONICAL_OFFER_COLUMNS)


def coupon_quarantine(raw: DataFrame, has_use_date: bool = True) -> DataFrame:
    """Invalid rows with their raw text and the reasons they failed."""
    parsed = parse_coupon_rows(raw, has_use_date=has_use_date)
    raw_cols = [c for c in raw.columns if not c.startswith("__")]
    return keep_where(parsed, F.col("reason").isNotNull()).select(*raw_cols, "reason")


def load_coupon_log(spark: SparkSession, path: str) -> DataFrame:
    """Valid, typed coupon log read from a raw Parquet table."""
    return valid_coupon_log(read_raw_coupon_log(spark, path))


def load_offers(spark: SparkSession, path: str) -> DataFrame:
    """Valid, typed offers read from a raw Parquet table."""
    return valid_offers(read_raw_offers(spark, path))


def with_stable_row_id(spark: SparkSession, raw: DataFrame, path_column: str = "__file",
                       index_column: str = "__row_index") -> DataFrame:
    """Add ``row_id``: the file's ordinal in the sorted file list, shifted above
    the row's position in that file.  Reruns over the same files give the same
    ids however the scan is split into tasks.

    The file list is metadata of the scan (one entry per file), so the lookup
    table is bounded by the file count, not by the data.
    """
    with_meta = raw.select("*", F.col("_metadata.file_path").alias(path_column),
                           F.col("_metadata.row_index").alias(index_column))
    files = sorted(r[0] for r in with_meta.select(path_column).distinct().collect())
    lookup = spark.createDataFrame([(f, i) for i, f in enumerate(files)],
                                   f"{path_column} string, __file_no long")
    joined = with_meta.join(F.broadcast(lookup), on=path_column, how="left")
    row_id = (F.shiftleft(F.coalesce("__file_no", F.raise_error(F.lit("a file appeared during the scan")).cast("bigint")),
                          _ROW_INDEX_BITS) + F.col(index_column))
    return joined.withColumn("row_id", row_id).drop(path_column, index_column, "__file_no")
