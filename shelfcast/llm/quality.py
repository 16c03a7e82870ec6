"""Quality rules: simple text counts and a likelihood ratio against trusted documents.

The words and word pairs of a document are hashed into buckets.  Two
multinomials over these buckets are fitted, one to documents that people
labelled as good and one to the whole corpus.  A document's score is the mean
log-likelihood ratio of its words and pairs; it is kept when the score reaches a
fixed threshold.  Everything is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
BUCKETS = 1 << 16
#: Labelled documents that the trusted multinomial is fitted to, at most.
TRUSTED_DOCUMENTS = 20_000
THRESHOLD = -0.15
SCALE = 1000  # bucket weights are whole thousandths
#: Shorter texts fail.
LEAST_WORDS = 50


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def _words(text: Column) -> Column:
    """Runs without ASCII white space; none for null text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t-\\r]+"))


def _repeat_words(hashes: Column) -> Column:
    """Words that lie in a run of three found twice or more in the text."""
    runs = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)),
    )

    def places(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))

        def equal(x: Column, ordered: Column, k: Column) -> Column:
            return F.coalesce(F.get(ordered, k)["run"] == x["run"], F.lit(False))

        return _let(
            ordered,
            lambda o: F.sort_array(
                F.transform(F.filter(o, lambda x, k: equal(x, o, k - 1) | equal(x, o, k + 1)), lambda x: x["at"])
            ),
        )

    def reach(starts: Column) -> Column:
        return _total(F.transform(starts, lambda x, k: F.least(F.coalesce(F.get(starts, k + 1) - x, F.lit(3)), F.lit(3))))

    return _let(
        runs,
        lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(_let(places(r), reach)),
    )


def _pairs(hashes: Column) -> Column:
    return F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(hashes, i + 1))
    )


def _bucket(x: Column) -> Column:
    return F.pmod(x, F.lit(BUCKETS)).cast("int")


def _hashes(text: Column) -> Column:
    return F.transform(_words(text), lambda w: F.xxhash64(w))


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> str:
    """The log-likelihood ratio of every bucket in thousandths, joined by commas.

    ``trusted`` has the ids of good documents; those with the lowest hashes are
    used, :data:`TRUSTED_DOCUMENTS` at most.  The corpus side counts every word.
    The result has one number per bucket, whatever the size of the corpus.
    """
    chosen = (
        trusted.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    ).withColumn("trusted", F.lit(1))
    counts = (
        docs.select("doc_id", _hashes(F.col("text")).alias("hashes"))
        .join(F.broadcast(chosen), "doc_id", "left")
        .select(F.coalesce("trusted", F.lit(0)).alias("trusted"), F.explode(F.concat("hashes", _pairs(F.col("hashes")))).alias("x"))
        .groupBy(_bucket(F.col("x")).cast("long").alias("id"))
        .agg(F.count("*").alias("every"), F.sum("trusted").alias("good"))
    )
    every = docs.sparkSession.range(BUCKETS).join(counts, "id", "left").fillna(0)
    listed = every.agg(
        F.sum("every").alias("all_every"),
        F.sum("good").alias("all_good"),
        F.sort_array(F.collect_list(F.struct("id", "every", "good"))).alias("buckets"),
    )
    ratio = lambda b: F.log((b["good"] + 1) / (F.col("all_good") + BUCKETS)) - F.log((b["every"] + 1) / (F.col("all_every") + BUCKETS))
    weight = lambda b: F.when(F.col("all_good") == 0, F.lit(0.0)).otherwise(ratio(b))
    whole = F.transform("buckets", lambda b: F.round(weight(b) * SCALE).cast("int").cast("string"))
    return listed.select(F.array_join(whole, ",")).first()[0]


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` (doc_id, text and more) with the columns of :data:`MEASURES` added.

    - ``n_words``: runs without ASCII white space; ``word_chars``: their characters.
    - ``n_symbols``: characters of ``#*$%&|<>``.
    - ``n_dup_lines``: lines with a word that equal an earlier line of the text.
    - ``n_repeat_words``: words in runs of three that the text has twice or more.
    - ``base_failed``: fewer than 50 words, or over half of them repeated.
    - ``quality_score``: mean log-likelihood ratio, 0 for a text without words.
    - ``kept``: the base rules hold and the score is at least ``threshold``.

    Every input row is returned once; null text counts as empty, and columns of
    the input that have one of these names are replaced.  Without trusted
    documents all scores are 0, so the base rules decide alone.
    """
    weights = F.split(F.lit(bucket_weights(docs, trusted)), ",").cast("array<int>")
    weigh = lambda hashes: _total(F.transform(hashes, lambda x: F.get(weights, _bucket(x))))
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")

    def measures(words: Column, hashes: Column) -> Column:
        score = (weigh(hashes) + weigh(_pairs(hashes))) / SCALE / F.greatest(2 * F.size(hashes) - 1, F.lit(1))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(hashes).alias("n_repeat_words"),
            score.alias("quality_score"),
        )

    # The words are bound once, and inline() keeps a later filter from computing all of this again.
    bound = F.transform(F.array(_words(F.col("text"))), lambda w: _let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: measures(w, h)))
    measured = docs.drop(*MEASURES).select("*", F.inline(bound))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality_score") >= threshold))


MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "quality_score", "base_failed", "kept"
)


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return apply_quality_rules(docs, trusted_documents(spark, tables_dir)).select("doc_id", *MEASURES)
