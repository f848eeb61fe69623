"""Contact-profile jobs over a folder holding ``contacts.parquet`` and
``signature_labels.parquet``.

Each account has many contact records; ``owner_id`` names the account and
``is_self`` marks the owner's own record.  Signatures are free text with emoji
markup; a share of them carries hand ratings used to train a sentiment model.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import clean_signature, strip_space, terms
from tessera.session import table_path, work_path
from tessera.sources.files import write_delimited

UNKNOWN_PROVINCE = "未知"  # "unknown", the label shown for an empty province
SEX_LABELS = [(0, "unknown"), (1, "male"), (2, "female")]
NEGATIVE_BELOW = 0.33
POSITIVE_ABOVE = 0.66
TEXTS_PER_TASK = 20_000


def contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "contacts"))


def signature_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "signature_labels"))


def cleaned_signatures(df: DataFrame) -> DataFrame:
    """``contact_id, clean_signature`` for contacts whose cleaned text is non-empty."""
    return df.select("contact_id", clean_signature("signature").alias("clean_signature")) \
             .where(F.col("clean_signature").isNotNull())


def contact_sex_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and percentage of non-owner contacts per sex code, labelled by code."""
    others = contacts(spark, base_dir).where(~F.col("is_self"))
    counts = others.groupBy("sex").agg(F.count(F.lit(1)).alias("n"))
    codes = spark.createDataFrame(SEX_LABELS, "sex int, label string")
    joined = codes.join(counts, "sex", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    total = F.sum("n").over(Window.partitionBy())
    return joined.select("sex", "label", F.col("n").cast("bigint"),
                         F.coalesce(F.try_divide(100.0 * F.col("n"), total), F.lit(0.0))
                         .alias("pct"))


def contact_signature_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signatures without markup and emoji codes; empty results dropped."""
    return cleaned_signatures(contacts(spark, base_dir))


def signature_terms(cleaned: DataFrame) -> DataFrame:
    """``contact_id, terms`` (array, occurrences kept) of each cleaned signature."""
    return cleaned.select("contact_id", terms("clean_signature").alias("terms"))


def tfidf_top_terms(texts: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The ``k`` highest tf * ln(N / df) terms of each text, ties by term.

    Term frequencies are counted within each text; document frequencies by one
    aggregate over distinct (text, term) pairs; the ranking window is
    partitioned by text, whose size is its own term count.

    Tasks get about ``TEXTS_PER_TASK`` texts each.  Left to itself, Spark sizes them by
    bytes moved, and equal terms compress so well that one task could get nearly all.
    """
    n_texts = texts.count()
    tasks = max(1, -(-n_texts // TEXTS_PER_TASK))
    tf = (texts.select(key, "terms").repartition(tasks, key)
               .select(key, F.explode("terms").alias("term"))
               .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")))
    idf = tf.groupBy("term").agg(F.count(F.lit(1)).alias("__df")).select(
        "term", F.log(F.lit(n_texts) / F.col("__df")).alias("__idf"))
    weighted = tf.join(idf, "term").select(key, "term",
                                           (F.col("tf") * F.col("__idf")).alias("weight"))
    w = Window.partitionBy(key).orderBy(F.desc("weight"), "term")
    ranked = weighted.repartition(tasks, key).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(key, "rank", "term", "weight")


def contact_top_keywords(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five highest TF-IDF terms of each cleaned signature."""
    texts = signature_terms(cleaned_signatures(contacts(spark, base_dir)))
    return tfidf_top_terms(texts, "contact_id", k)


def contact_keyword_frequencies(spark: SparkSession, base_dir: str,
                                top: int = 1200) -> DataFrame:
    """The ``top`` most frequent signature terms (the table behind a word cloud).

    Only the top rows are ordered: Spark keeps a bounded top list per task
    before merging.
    """
    texts = signature_terms(cleaned_signatures(contacts(spark, base_dir)))
    counts = texts.select(F.explode("terms").alias("term")).groupBy("term") \
        .agg(F.count(F.lit(1)).alias("count"))
    best = counts.orderBy(F.desc("count"), "term").limit(top)
    w = Window.orderBy(F.desc("count"), "term")
    return best.withColumn("position", F.row_number().over(w).cast("int"))


def contact_region_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts per province (own records included); empty shown as unknown."""
    df = contacts(spark, base_dir).where(F.col("province").isNotNull())
    province = F.when(strip_space("province") == "", F.lit(UNKNOWN_PROVINCE)) \
        .otherwise(F.col("province"))
    counts = df.groupBy(province.alias("province")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("n", "province")
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def contact_location_export(spark: SparkSession, base_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write nickname, province and city of non-owner contacts as UTF-8 CSV
    with a header; return the exported rows with their contact id."""
    out_dir = out_dir or work_path(spark, "contact_locations")
    rows = contacts(spark, base_dir).where(~F.col("is_self")).select(
        "contact_id", "nick_name", "province", "city")
    write_delimited(rows.select("nick_name", "province", "city"), out_dir)
    return rows


# --------------------------------------------------------------------------- sentiment

def labelled_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, tokenised signatures joined to their hand ratings."""
    texts = signature_terms(cleaned_signatures(contacts(spark, base_dir)))
    labels = signature_labels(spark, base_dir).select(
        "contact_id", F.col("positive").cast("double").alias("label"))
    return texts.join(labels, "contact_id")


def term_weights(training: DataFrame, smoothing: float = 1.0) -> tuple[DataFrame, float]:
    """Multinomial naive Bayes as a table: for each term of the rated texts, how far
    it speaks for the positive class (log ratio), and the log ratio of the classes.

    The whole vocabulary stays in a table, however large it is.
    """
    counts = training.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    total = counts.agg(F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"), F.count(F.lit(1)).alias("size"))
    weight = (F.log((F.col("pos") + smoothing) / (F.col("all_pos") + smoothing * F.col("size")))
              - F.log((F.col("neg") + smoothing) / (F.col("all_neg") + smoothing * F.col("size"))))
    texts = training.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    return (counts.crossJoin(F.broadcast(total)).select("term", weight.alias("weight")),
            math.log((texts[0] + smoothing) / (texts[1] + smoothing)))


def score_sentiment(weights: DataFrame, prior: float, texts: DataFrame) -> DataFrame:
    """``contact_id, score``: probability that each text is positive; terms that no
    rated text has don't count."""
    total = texts.select("contact_id", F.explode_outer("terms").alias("term")).join(weights, "term", "left") \
        .groupBy("contact_id").agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("w"))
    return total.select("contact_id", (1 / (1 + F.exp(-(F.col("w") + prior)))).alias("score"))


def contact_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train naive Bayes on the rated signatures; score every cleaned signature."""
    weights, prior = term_weights(labelled_signatures(spark, base_dir))
    texts = signature_terms(cleaned_signatures(contacts(spark, base_dir)))
    return score_sentiment(weights, prior, texts)


def sentiment_band(score) -> F.Column:
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s < NEGATIVE_BELOW, "negative")
             .when(s <= POSITIVE_ABOVE, "neutral").otherwise("positive"))


def contact_sentiment_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative (< 0.33), neutral (0.33 to 0.66) and positive (> 0.66) counts."""
    scores = contact_sentiment_model(spark, base_dir)
    counts = scores.groupBy(sentiment_band("score").alias("band")).agg(
        F.count(F.lit(1)).alias("n"))
    bands = spark.createDataFrame([("negative",), ("neutral",), ("positive",)], "band string")
    return bands.join(counts, "band", "left").select(
        "band", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def contact_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: contacts, sex split, most common province and the share of
    positive ones among the signatures that have a score."""
    df = contacts(spark, base_dir).where(~F.col("is_self"))
    scores = contact_sentiment_model(spark, base_dir)
    base = df.join(scores, "contact_id", "left")
    agg = base.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("sex") == 1).alias("male"),
        F.count_if(F.col("sex") == 2).alias("female"),
        F.count_if(F.col("sex") == 0).alias("unknown"),
        F.count("score").alias("__scored"), F.count_if(F.col("score") > POSITIVE_ABOVE).alias("__pos"))
    prov = (df.where(strip_space("province") != "")
              .groupBy("owner_id", "province").agg(F.count(F.lit(1)).alias("__n"))
              .groupBy("owner_id").agg(F.min_by("province", F.struct(-F.col("__n"), "province"))
                                       .alias("top_province")))
    return agg.join(prov, "owner_id", "left").select(
        "owner_id", "contacts", "male", "female", "unknown", "top_province",
        F.when(F.col("__scored") > 0, F.col("__pos") / F.col("__scored")).alias("positive_share"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of what several contact jobs return.

_CLEAN_SQL = r"""clean AS (
  SELECT contact_id, c AS clean_signature FROM (
    SELECT contact_id,
      regexp_replace(regexp_replace(
        replace(replace(replace(regexp_replace(signature, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                'span', ''), 'class', ''), 'emoji', ''),
        '1f[0-9][^\n]+', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS c
    FROM contacts WHERE signature IS NOT NULL)
  WHERE length(c) > 0)"""

SIGNATURE_CLEAN_SQL = f"WITH {_CLEAN_SQL} SELECT contact_id, clean_signature FROM clean"

_TERMS_SQL = _CLEAN_SQL + r""",
latin AS (SELECT contact_id, unnest(regexp_extract_all(lower(clean_signature), '[a-z0-9]{2,}')) AS term FROM clean),
runs AS (SELECT contact_id, unnest(regexp_extract_all(clean_signature, '\p{Han}{2,}')) AS r FROM clean),
han AS (SELECT contact_id, substring(r, i, 2) AS term FROM runs, range(1, length(r)) t(i)),
occ AS (SELECT * FROM latin UNION ALL SELECT * FROM han)"""

TOP_KEYWORDS_SQL = f"""WITH {_TERMS_SQL},
tf AS (SELECT contact_id, term, count(*) AS tf FROM occ GROUP BY 1, 2),
n AS (SELECT count(*) AS n FROM clean),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
w AS (SELECT contact_id, term, tf * ln(n / df) AS weight FROM tf JOIN df USING (term), n),
r AS (SELECT contact_id, CAST(row_number() OVER (PARTITION BY contact_id ORDER BY weight DESC, term) AS INTEGER) AS rank,
             term, weight FROM w)
SELECT contact_id, rank, term, weight FROM r WHERE rank <= 5"""

KEYWORD_FREQUENCIES_SQL = f"""WITH {_TERMS_SQL},
c AS (SELECT term, count(*) AS count FROM occ GROUP BY term)
SELECT term, count, CAST(position AS INTEGER) AS position FROM (
  SELECT term, count, row_number() OVER (ORDER BY count DESC, term) AS position FROM c)
WHERE position <= 1200"""

SEX_SHARE_SQL = """WITH codes AS (SELECT * FROM (VALUES (0, 'unknown'), (1, 'male'), (2, 'female')) t(sex, label)),
c AS (SELECT sex, count(*) AS n FROM contacts WHERE NOT is_self GROUP BY sex)
SELECT CAST(codes.sex AS INTEGER) AS sex, label, CAST(coalesce(n, 0) AS BIGINT) AS n,
       coalesce(100.0 * coalesce(n, 0) / nullif(sum(coalesce(n, 0)) OVER (), 0), 0.0) AS pct
FROM codes LEFT JOIN c USING (sex)"""

REGION_COUNTS_SQL = r"""WITH p AS (
  SELECT CASE WHEN regexp_replace(province, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' THEN '未知'
              ELSE province END AS province FROM contacts WHERE province IS NOT NULL),
c AS (SELECT province, count(*) AS n FROM p GROUP BY province)
SELECT province, n, CAST(row_number() OVER (ORDER BY n, province) AS INTEGER) AS position FROM c"""
