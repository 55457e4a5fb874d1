"""A language-model corpus from raw documents, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last return the columns of ``documents``.  ``run`` writes every stage's result
as Parquet in the shared folder and hands what it reads back to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timelake.llm.importance_resampling import resample
from timelake.llm.jobs import (REPEATED_WORDS, SIMHASH_BITS, SIMHASH_WORDS, good_documents, pack_texts, table)
from timelake.llm.personal_data import redact_personal_data
from timelake.llm.repeated_passages import remove_repeated_passages
from timelake.llm.simhash import near_duplicates
from timelake.workspace import scratch


def with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def choose_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn for reading like those labelled as good; the others go."""
    _, drawn = resample(docs, good_documents(spark, tables_dir))
    return docs.filter(drawn)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Ids may be NULL or repeated, so rows are told apart by a number of their own.  It
    is stored with them, since another read of the same table might number them differently.
    """
    stored = scratch(spark, "numbered")
    docs.withColumn("__row", F.monotonically_increasing_id()).withColumn("__hash", F.xxhash64("text")).write.parquet(stored)
    rows = spark.read.parquet(stored)
    groups = near_duplicates(rows, id_column="__row", words=SIMHASH_WORDS, max_bits=SIMHASH_BITS)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__hash", "__row")
    kept = rows.select("__row", order.alias("order")).join(groups.withColumnRenamed("id", "__row"), "__row")
    kept = kept.groupBy("component_id").agg(F.min("order")["__row"].alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that stand elsewhere too."""
    return with_length(remove_repeated_passages(docs, window=REPEATED_WORDS)).select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    return with_length(redact_personal_data(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of every piece of every document, and their place in training sequences of 2048 tokens."""
    return pack_texts(spark, docs)


STAGES = [
    ("quality classifier", choose_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeats),
    ("personal data", redact),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stored = scratch(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
