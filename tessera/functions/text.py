"""Short-text cleaning and term extraction as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind, including Unicode separators.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
# Markup words left by emoji spans, deleted in this order.
MARKUP_WORDS = ["span", "class", "emoji"]
# An emoji code: '1f', a digit, and the rest of its line (at least one character).
EMOJI_CODE = r"1f[0-9][^\n]+"
LATIN_TERM = r"[a-z0-9]{2,}"
HAN_RUN = r"\p{IsHan}{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_signature(c) -> Column:
    """Trim, delete markup words and emoji codes, trim again; empty becomes null."""
    t = strip_space(c)
    for word in MARKUP_WORDS:
        t = F.replace(t, F.lit(word), F.lit(""))
    t = strip_space(F.regexp_replace(t, EMOJI_CODE, ""))
    return F.when(F.length(t) > 0, t)


def terms(c) -> Column:
    """Terms of a text: lower-cased runs of two or more Latin letters or digits,
    plus every pair of adjacent Han characters within a run of Han characters."""
    text = _col(c)
    latin = F.regexp_extract_all(F.lower(text), F.lit(LATIN_TERM), 0)
    runs = F.regexp_extract_all(text, F.lit(HAN_RUN), 0)
    bigrams = F.flatten(F.transform(
        runs, lambda r: F.transform(F.sequence(F.lit(1), F.length(r) - 1),
                                    lambda i: F.substring(r, i, 2))))
    return F.concat(latin, bigrams)
