"""Personal data in texts: fixed forms, and more of it found by the words before it.

E-mail addresses, IP addresses, payment cards and international phone numbers are
found by their form.  They are the seeds of a bootstrapped search: the one or two
words before a seed are a lexical pattern, and whatever looks remotely like personal
data is an instance.  Patterns and instances form a graph.  A pattern is as good as
the share of its uses in the corpus that are followed by known instances; an
instance is as good as the patterns before it.  Both are scored in turn, so that
"call me on" learns from +1 555 0100 200 and then finds 555-0199.

All steps are SQL functions; no text leaves the JVM or is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

KINDS = ("email", "ip", "card", "phone")

# Quantifiers that never give back, and starts that are never within a run, keep
# the time in proportion to the text; they find the same matches.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
FORMS = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE)))

LONG_CARD = r"[0-9](?:[ -]?[0-9]){15,}+"
NUMBER = r"[0-9](?:[ ().-]{0,2}[0-9]){5,}+"
SPELT_EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++(?:@| ?(?:\(at\)|\[at\]) ?)[A-Za-z0-9-]++"
               r"(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[A-Za-z0-9-]++)*+")
#: Everything that may be personal data, without and with addresses.
NUMBERS = f"(?=[0-9+])(?:{PHONE}|{IP}|{LONG_CARD}|{NUMBER})"
INSTANCE = f"{SPELT_EMAIL}|{NUMBERS}"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
NO_MATCHES = "cast(array() as array<struct<value:string,before:string,start:int,end:int>>)"
NOT_LETTERS = r"[^\p{L}\p{M}]+"

BEFORE = 48
BLOCK = 256
MIN_SUPPORT, MIN_PATTERN, MIN_INSTANCE = 3, 0.5, 0.3
BROADCAST_ROWS = 2_000_000


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time per row."""
    return F.transform(F.array(value), use)[0]


def running_sums(numbers: Column) -> Column:
    """The sums of an array's first 1, 2, ... elements, made in blocks since arrays are copied to grow."""
    def within(start: Column) -> Column:
        return F.aggregate(F.slice(numbers, start + 1, F.lit(BLOCK)), F.array(F.lit(0)), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))

    def joined(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda sums, b: F.array_append(sums, F.element_at(sums, -1) + F.element_at(b, -1)))
        return once(ends, lambda ends: F.flatten(F.transform(blocks, lambda block, i: F.transform(
            F.slice(block, F.lit(2), F.size(block)), lambda x: x + F.get(ends, i)))))

    return once(F.transform(F.sequence(F.lit(0), F.size(numbers), F.lit(BLOCK)), within), joined)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of the form of ``kind`` is really one."""
    if kind == "ip":
        return value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.length(digits(value)).between(16, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    return F.lit(True)


def matches(text: Column, form: str) -> Column:
    """All matches of a regular expression: array of (value, before, start, end) in code points.

    ``before`` is the text between the match before and this one.
    """
    def placed(values: Column) -> Column:
        def located(gaps: Column) -> Column:
            ends = running_sums(F.zip_with(values, F.slice(gaps, F.lit(1), F.size(values)), lambda v, g: F.length(v) + F.length(g)))
            return once(ends, lambda ends: F.transform(values, lambda v, i: F.struct(
                v.alias("value"), F.get(gaps, i).alias("before"), (F.get(ends, i) - F.length(v)).alias("start"), F.get(ends, i).alias("end"))))
        return F.when(F.size(values) > 0, once(F.split(text, form, -1), located))
    return F.coalesce(once(F.regexp_extract_all(text, F.lit(form), 0), placed), F.expr(NO_MATCHES))


def spans_of(text: Column, kind: str) -> Column:
    """(kind's number, start, end) of the personal data of one kind."""
    found = matches(text, FORMS[kind])
    if kind == "email":  # quicker for most texts
        found = F.when(text.contains("@"), found).otherwise(F.expr(NO_MATCHES))
    found = F.filter(found, lambda m: is_valid(kind, m["value"]))
    return F.transform(found, lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def known_kind(value: Column) -> Column:
    """The number of the kind that a whole value belongs to by its form; null for all others."""
    kind = F.lit(None).cast("int")
    for number, name in reversed(list(enumerate(KINDS))):
        kind = F.when(value.rlike(f"^(?:{FORMS[name]})$") & is_valid(name, value), F.lit(number)).otherwise(kind)
    return kind


def fits(kind: str, value: Column) -> Column:
    """Whether an instance may be personal data of a kind that its form doesn't show."""
    n, letters = F.length(digits(value)), value.rlike("[A-Za-z]")
    return {"email": letters, "ip": F.lit(False), "card": ~letters & n.between(12, 19), "phone": ~letters & n.between(6, 15)}[kind]


def instances(text: Column) -> Column:
    """Everything that may be personal data, with the one and the two words before it (hashed)."""
    def described(m: Column) -> Column:
        def hashed(words: Column) -> Column:
            one, two = F.element_at(words, -1), F.try_element_at(words, F.lit(-2))
            return F.struct(
                F.xxhash64(F.regexp_replace(F.lower(m["value"]), "[^a-z0-9@]", "")).alias("instance"),
                known_kind(m["value"]).alias("known"), F.array(*(fits(kind, m["value"]) for kind in KINDS)).alias("fits"),
                m["start"].alias("start"), m["end"].alias("end"),
                F.when(F.size(words) > 0, F.xxhash64(one)).alias("one"), F.when(F.size(words) > 1, F.xxhash64(two, one)).alias("two"))
        words = F.split(F.lower(F.right(m["before"], F.lit(BEFORE))), NOT_LETTERS)
        # A word that is cut at the start is no word.
        words = F.slice(words, F.when(F.length(m["before"]) > BEFORE, 2).otherwise(1), F.size(words))
        return once(F.filter(words, lambda w: w != ""), hashed)
    # What holds a form that was searched for anyway is found there or was refused.
    addressed = text.contains("@") | text.rlike(r"[(\[]at[)\]]")
    new = F.filter(F.when(addressed, matches(text, INSTANCE)).otherwise(matches(text, NUMBERS)), lambda m: known_kind(m["value"]).isNotNull() | ~m["value"].rlike("|".join((EMAIL, IP, LONG_CARD, PHONE))))
    return F.transform(new, described)


def word_patterns(text: Column) -> Column:
    """Every word and every pair of neighbouring words, hashed as patterns."""
    words = F.filter(F.split(F.lower(text), NOT_LETTERS), lambda w: w != "")
    return once(words, lambda words: F.concat(
        F.transform(words, lambda w: F.xxhash64(w)),
        F.transform(F.slice(words, F.lit(2), F.size(words)), lambda w, i: F.xxhash64(F.get(words, i), w))))


def if_small(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcasting if it has few rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def discovered(docs: DataFrame, found: DataFrame, rounds: int) -> DataFrame:
    """(instance, kind) of what the patterns reveal as personal data."""
    uses = found.select(F.explode("instances").alias("m")).select("m.*")
    uses = stored(uses.groupBy("instance", "one", "two").agg(
        F.max("known").alias("known"), F.first("fits").alias("fits"), F.count("*").alias("n")), "pattern_uses")
    edges = stored(uses.withColumn("pattern", F.explode(F.array("one", "two"))).where("pattern is not null")
                   .groupBy("pattern", "instance").agg(F.max("known").alias("known"), F.sum("n").alias("n")), "pattern_edges")
    # Only patterns that link enough instances, unknown ones among them, can reveal anything.
    useful = stored(edges.groupBy("pattern").agg(F.count("*").alias("all"), F.count("known").alias("seeds"))
                    .where((F.col("all") >= MIN_SUPPORT) & (F.col("all") > F.col("seeds"))).select("pattern"), "patterns")
    everywhere = docs.select(F.explode(word_patterns(F.col("text"))).alias("pattern"))
    if useful.count() > BROADCAST_ROWS:  # too many to send to every task: count all patterns first
        everywhere = everywhere.groupBy("pattern").agg(F.count("*").alias("n")).join(useful, "pattern")
    else:
        everywhere = everywhere.join(F.broadcast(useful), "pattern").withColumn("n", F.lit(1))
    totals = stored(everywhere.groupBy("pattern").agg(F.sum("n").alias("total")), "pattern_totals")
    seeds = edges.where("known is not null").select("pattern", F.col("known").alias("kind"), F.col("n").cast("double").alias("weight"))
    unknown = uses.where("known is null")
    result, before = None, 0
    for _ in range(rounds):
        evidence = seeds
        if result is not None:
            evidence = seeds.union(edges.where("known is null").join(if_small(result), "instance")
                                   .select("pattern", "kind", F.col("n") * F.col("score")))
        patterns = stored(evidence.groupBy("pattern", "kind").agg(F.sum("weight").alias("hits"), F.count("*").alias("support"))
                          .where(F.col("support") >= MIN_SUPPORT).join(totals, "pattern")
                          .withColumn("worth", F.least(F.col("hits") / F.col("total"), F.lit(1.0)))
                          .where(F.col("worth") >= MIN_PATTERN).select("pattern", "kind", "worth"), "pattern_scores")
        worth = (unknown.withColumn("pattern", F.explode(F.array("one", "two"))).join(if_small(patterns), "pattern")
                 .where(F.get("fits", F.col("kind"))).groupBy("instance", "one", "two", "kind")
                 .agg(F.max("worth").alias("worth"), F.first("n").alias("n"))
                 .groupBy("instance", "kind").agg(F.sum(F.col("worth") * F.col("n")).alias("worth")))
        uses_of = unknown.groupBy("instance").agg(F.sum("n").alias("n"))
        result = stored(worth.join(uses_of, "instance").withColumn("score", F.col("worth") / F.col("n"))
                        .where(F.col("score") >= MIN_INSTANCE).groupBy("instance")
                        .agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"), F.max("score").alias("score")), "revealed")
        now = result.count()
        if now == before:
            break
        before = now
    return result.select("instance", "kind")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, rounds: int = 3) -> DataFrame:
    """doc_id, ``base`` (spans found by their form) and ``revealed`` (spans found by the words before them).

    Spans are arrays of (kind, start, end): the place in ``KINDS`` and code points,
    the end exclusive.  One row per row of ``docs``, also for repeated and missing
    ids; a null text counts as empty and has no spans.  Other columns are ignored.
    Each search is linear in the length of a text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    found = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.concat(*(spans_of(text, kind) for kind in KINDS)).alias("base"), instances(text).alias("instances")), "personal_data")
    new = (found.select("row", F.explode("instances").alias("m")).where("m.known is null")
           .select("row", "m.instance", "m.start", "m.end").join(discovered(docs, found, rounds), "instance")
           .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("revealed")))
    nothing = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return found.join(new, "row", "left").select("doc_id", "base", F.coalesce("revealed", nothing).alias("revealed"))
