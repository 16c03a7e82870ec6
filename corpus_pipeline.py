"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before left, written as Parquet.
All but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.quality import LEAST_WORDS, apply_quality_rules, trusted_documents
from shelfcast.llm.similar_documents import find_similar_documents
from shelfcast.llm.similar_lines import remove_similar_lines
from shelfcast.sources.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return apply_quality_rules(docs, trusted_documents(spark, tables_dir)).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without lines that an earlier document has.

    A text that loses most of its lines and is then too short for the quality rules goes:
    it is what sets a near copy apart from the document that the other lines stay in.
    """
    scrap = (2 * F.col("n_removed_lines") > F.col("n_lines")) & (F.regexp_count("text", F.lit("[^ \\t-\\r]+")) < LEAST_WORDS)
    left = remove_similar_lines(docs).where((F.col("n_removed_lines") == 0) | ~scrap)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each near-duplicate component; of equal rows one stays.

    Documents that share an id, or have none, count each by itself and after all others.
    """
    repeated = docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id", F.lit(True).alias("_again"))
    rows = docs.withColumn("_again", F.col("doc_id").isNull())
    if not repeated.isEmpty():
        rows = docs.join(repeated, "doc_id", "left").withColumn("_again", F.col("_again").isNotNull() | F.col("doc_id").isNull())
    by_text = F.lit(1 << 62) + F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1)
    rows = rows.withColumn("_row", F.when(F.col("_again"), by_text).otherwise(F.col("doc_id")))
    first = find_similar_documents(rows.select(F.col("_row").alias("doc_id"), "text")).where("doc_id = component_id")
    return rows.join(first.select(F.col("doc_id").alias("_row")), "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' words in training sequences of a fixed length."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", keep_one_of_similar),
    ("source mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
