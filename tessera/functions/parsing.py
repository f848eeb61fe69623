"""Lenient parsing of raw text columns into typed values.

Raw exports mix two dialects: missing values written as null with a ``.0``
suffix on numbers (``20160217.0``), or the literal text ``null`` with plain
integers.  Everything here is a native Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = r"^[0-9]+$"
YYYYMMDD = r"^[0-9]{8}$"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
RATIO_SPEC = r"^([0-9]+):([0-9]+)$"
DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space trimmed from raw text fields: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (no regular expression)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def drop_point_zero(t: Column) -> Column:
    """Drop one trailing ``.0``."""
    return F.when(t.endswith(".0"), F.substring(t, F.lit(1), F.length(t) - 2)).otherwise(t)


def clean_token(c) -> Column:
    """Trimmed text; empty, ``null`` (any case) and null become null; one
    trailing ``.0`` is dropped."""
    t = strip_ws(c)
    t = F.when((t == "") | (F.lower(t) == "null"), F.lit(None).cast("string")).otherwise(t)
    return drop_point_zero(t)


def parse_whole(token: Column, lo: int | None = None, hi: int | None = None,
                dtype: str = "bigint") -> Column:
    """Whole number that fits the type and lies in the range, else null."""
    value = F.when(token.rlike(WHOLE), token.try_cast(dtype))
    ok = value.isNotNull()
    if lo is not None:
        ok = ok & (value >= lo)
    if hi is not None:
        ok = ok & (value <= hi)
    return F.when(ok, value)


def parse_yyyymmdd(token: Column) -> Column:
    """Calendar day written ``yyyyMMdd``, else null."""
    return F.when(token.rlike(YYYYMMDD), F.try_to_date(token, "yyyyMMdd"))


def parse_iso_day(text) -> Column:
    """Calendar day written ``yyyy-MM-dd``, else null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DAY), F.try_to_date(t, "yyyy-MM-dd"))


def discount_is_valid(spec: Column) -> Column:
    """``N:M`` with whole N > 0 and 0 <= M <= N, or a decimal in (0, 1]."""
    is_ratio = spec.rlike(RATIO_SPEC)
    n = F.when(is_ratio, F.regexp_extract(spec, RATIO_SPEC, 1).try_cast("int"))
    m = F.when(is_ratio, F.regexp_extract(spec, RATIO_SPEC, 2).try_cast("int"))
    ratio_ok = is_ratio & (n > 0) & (m >= 0) & (m <= n)
    value = F.when(spec.rlike(DECIMAL), spec.cast("double"))
    decimal_ok = (value > 0) & (value <= 1)
    return F.coalesce(ratio_ok, F.lit(False)) | F.coalesce(decimal_ok, F.lit(False))


def discount_columns(spec: Column) -> dict[str, Column]:
    """Type, effective rate, spend threshold and saving of a discount text.

    ``N:M`` (spend N, save M) gives type 1 and rate 1 - M/N; a decimal gives
    type 0 and its own value; missing text gives a null type and rate 1.0.
    Savings and thresholds are 0 unless the text is ``N:M``.
    """
    is_ratio = spec.rlike(RATIO_SPEC)
    n = F.when(is_ratio, F.regexp_extract(spec, RATIO_SPEC, 1).try_cast("int"))
    m = F.when(is_ratio, F.regexp_extract(spec, RATIO_SPEC, 2).try_cast("int"))
    decimal = F.when(spec.rlike(DECIMAL), spec.cast("double"))
    return {
        "discount_rate": F.when(spec.isNull(), F.lit(1.0))
                          .when(is_ratio, F.lit(1.0) - m.cast("double") / n.cast("double"))
                          .otherwise(decimal),
        "discount_type": F.when(spec.isNull(), F.lit(None).cast("int"))
                          .when(is_ratio, F.lit(1)).otherwise(F.lit(0)),
        "discount_man": F.when(is_ratio, n).otherwise(F.lit(0)).cast("int"),
        "discount_jian": F.when(is_ratio, m).otherwise(F.lit(0)).cast("int"),
    }
