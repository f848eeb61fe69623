"""Small column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den) -> Column:
    """Floating division whose undefined result (zero or null denominator) is 0."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")),
                      F.lit(0.0))


def iso_weekday(date_col) -> Column:
    """Weekday of a date, Monday 1 to Sunday 7 (null for a null date)."""
    return F.weekday(_col(date_col)) + 1


def weekday_columns(date_col, prefix: str = "weekday") -> dict[str, Column]:
    """``weekday``, ``weekday_type`` (1 on Saturday and Sunday) and seven 0/1
    flags.  A null date gives a null weekday and all-zero flags."""
    wd = iso_weekday(date_col)
    cols = {
        prefix: wd.cast("int"),
        f"{prefix}_type": F.coalesce(F.when(wd >= 6, 1).otherwise(0), F.lit(0)).cast("int"),
    }
    for k in range(1, 8):
        cols[f"{prefix}_{k}"] = F.coalesce((wd == k).cast("int"), F.lit(0))
    return cols


def minus_one_to_null(c, dtype: str | None = None) -> Column:
    """The -1 sentinel of a level, code or score column becomes null."""
    col = _col(c)
    out = F.when(col != -1, col)
    return out.cast(dtype) if dtype else out


def row_null_count(cols) -> Column:
    """Number of nulls among the given columns of a row."""
    return F.size(F.filter(F.array(*[F.isnull(_col(c)) for c in cols]), lambda x: x)).cast("int")


def row_mean(cols) -> Column:
    """Mean of the non-null values of a row; null when all are null."""
    arr = F.array_compact(F.array(*[_col(c).cast("double") for c in cols]))
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


def row_max(cols) -> Column:
    """Largest non-null value of a row (``greatest`` skips nulls)."""
    return F.greatest(*[_col(c).cast("double") for c in cols])
