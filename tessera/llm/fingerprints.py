"""Document fingerprints by winnowing, in SQL functions only.

A window of ``k`` words rolls over the text, and each run gets a hash made of its
words' hashes.  Of each ``window`` neighbouring runs the one with the smallest
hash is kept, of equal ones the rightmost.  So two texts that share any run of
``k + window - 1`` words share a kept hash, and its position says where.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST = (1 << 31) - 1
WORD_GAPS = r"[ \t\n\x0B\f\r]+"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time per row, also where ``use`` loops."""
    return F.transform(F.array(value), use)[0]


def _run_hashes(words: Column, k: int) -> Column:
    """Hash (upper 32 bits) and distance from the end (lower 31) of each run of words.

    In this form the smallest value of a window is its smallest hash, and among
    equal hashes the rightmost one.  A text of fewer than ``k`` words is one run.
    """
    def packed(hashes: Column) -> Column:
        def one(first: Column, at: Column) -> Column:
            run = F.xxhash64(first, *(F.get(hashes, at + j) for j in range(1, k)))
            return F.shiftleft(run.bitwiseAND(0xFFFFFFFF), 31) + (F.lit(LAST) - at)
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (k - 1), F.lit(1))), one)

    return _once(F.transform(words, lambda w: F.xxhash64(w)), packed)


def fingerprint(text: Column, k: int = 5, window: int = 4) -> Column:
    """Kept hashes of a text in order, as an array of longs; see ``positions`` and ``hashes``.

    Null counts as the empty text, which has one hash of its own.  Words are
    compared as they are written, and white space between them doesn't count.
    """
    words = F.split(F.trim(F.coalesce(text, F.lit(""))), WORD_GAPS)

    def least(runs: Column) -> Column:
        def one(first: Column, at: Column) -> Column:
            return F.least(first, *(F.get(runs, at + j) for j in range(1, window)))
        return F.array_distinct(F.transform(
            F.slice(runs, 1, F.greatest(F.size(runs) - (window - 1), F.lit(1))), one))

    return _once(_run_hashes(words, k), least)


def hashes(kept: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(kept, lambda v: F.shiftright(v, 31)))


def positions(kept: Column) -> Column:
    """For each kept hash of a fingerprint, the number of the word its run begins with."""
    return F.transform(kept, lambda v: (F.lit(LAST) - v.bitwiseAND(LAST)).cast("int"))


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes over all hashes of two results of ``hashes``, from 0 to 1."""
    shared = F.size(F.array_intersect(left, right))
    return shared / (F.size(left) + F.size(right) - shared)


def as_text(kept: Column) -> Column:
    """A fingerprint as text: equal texts have equal ones."""
    return F.array_join(kept.cast("array<string>"), " ")
