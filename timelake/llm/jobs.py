"""The operators applied to whole tables: ``documents`` and ``embeddings`` of a folder.

Each job takes (spark, tables_dir), reads every row of its table and returns one
row per document, vector or piece.  Tokenizer files come from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timelake.llm.byte_bpe import round_trip, text_digest
from timelake.llm.embedding_join import near_vectors
from timelake.llm.importance_resampling import resample
from timelake.llm.interpolated_model import score_texts
from timelake.llm.license_scan import PHRASES, license_places
from timelake.llm.merkle_manifest import leaf, manifest
from timelake.llm.ordering import group_key
from timelake.llm.packing import cut_pieces, pack
from timelake.llm.personal_data import BASE, find_personal_data, labelled_spans
from timelake.llm.repeated_passages import remove_repeated_passages
from timelake.llm.simhash import near_duplicates
from timelake.llm.token_counts import token_count
from timelake.llm.turn_repair import repair, turn_digests
from timelake.llm.vector_search import top_k
from timelake.llm.word_tokens import token_ids

SEQUENCE_TOKENS = 2048
REPEATED_WORDS = 35
SIMHASH_WORDS = 3
SIMHASH_BITS = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    count = token_count(spark, tokenizer_file("byte_bpe_50k.json"))
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to ids and decoded again: token count, and digests of the ids and the decoded text."""
    trip = round_trip(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    return table(spark, tables_dir, "documents").select("doc_id", trip("text").alias("trip")).select("doc_id", "trip.*")


def text_pieces(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every text as token ids, ended by id 0 and cut into pieces of up to 2048 tokens, with their checksums."""
    ids = token_ids(spark, tokenizer_file("word_bpe_49k.json"))
    ended = docs.select("doc_id", ids("text").alias("ids")).withColumn("ids", F.concat("ids", F.unhex(F.lit("00000000"))))
    return cut_pieces(ended, "ids", SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids"))


def pack_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every text, ended by id 0, cut and packed into sequences of 2048 tokens; one row per piece.

    ``ids`` has the tokens of the piece as packed 32-bit numbers, low byte first.
    A sequence is its pieces in the order of ``offset``.
    """
    return pack(text_pieces(spark, docs), ["doc_id", "piece"], SEQUENCE_TOKENS, group_rows=25_000)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where all documents lie in training sequences (see ``pack_texts``).

    In place of the tokens, ``ids_crc32`` lets a reader check the pieces it assembles.
    """
    pieces = text_pieces(spark, table(spark, tables_dir, "documents")).drop("ids")
    return pack(pieces, ["doc_id", "piece"], SEQUENCE_TOKENS)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that stand elsewhere too: counts and a digest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs, window=REPEATED_WORDS)
    words = F.filter(F.split(F.coalesce("text", F.lit("")), "[ \\t-\\r]+"), lambda word: word != "")
    return cut.select("doc_id", "n_words", "n_removed", text_digest(F.array_join(words, " ")).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document (3-word shingles, up to 2 differing bits)."""
    docs = table(spark, tables_dir, "documents")
    marked = near_duplicates(docs, words=SIMHASH_WORDS, max_bits=SIMHASH_BITS)
    return marked.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document.

    The base columns tell where phrases that name a license stand; ``labels``
    adds the exact licenses whose notices are complete.
    """
    docs = table(spark, tables_dir, "documents")
    found = docs.select("doc_id", license_places(F.col("text")).alias("found"))
    named = F.filter("found.places", lambda place: place["label"].isin(*PHRASES))
    found = found.withColumn("named", named)
    return found.select(
        "doc_id", "found.n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first").alias("first_word"), F.array_max("named.first").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("named.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("found.places.label")), ",").alias("labels"), "found.score")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among those with its label (cosine 0.98 or more); one of each group is kept."""
    found = near_vectors(table(spark, tables_dir, "embeddings"), min_cosine=0.98)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches among all embeddings for every one whose id is divisible by 50."""
    vectors = table(spark, tables_dir, "embeddings")
    found = top_k(vectors, is_query=vectors["vec_id"] % 50 == 0, k=5, scale=256)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return table(spark, tables_dir, "labels").filter("quality = 1 AND toxic = 0")


def document_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document reads like the good ones (``log_weight``), and whether it is drawn into the corpus."""
    scored, _ = resample(table(spark, tables_dir, "documents"), good_documents(spark, tables_dir))
    return scored.select(F.col("id").alias("doc_id"), "log_weight", "noisy", "drawn")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets in every document: counts and a digest of the base kinds, and all spans.

    Spans are written ``kind:start:end``, in code points, the end excluded.
    """
    found, _ = find_personal_data(table(spark, tables_dir, "documents"))
    base = {kind: F.col(kind) for kind in BASE}

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    nothing = F.array().cast(found.schema["added"].dataType)
    return found.select(
        F.col("id").alias("doc_id"), *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE],
        text_digest(listed(labelled_spans(base, nothing))).alias("base_sha256"),
        listed(labelled_spans(base, F.col("added"))).alias("spans"))


def document_manifest(docs: DataFrame, received_text: str) -> DataFrame:
    """The Merkle manifest of documents by language, checked against the texts that were received.

    ``received_text`` names the column with the texts as received; the other fields count as unchanged.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    received = [received_text if field == "text" else field for field in fields]
    leaves = docs.select("doc_id", "lang", leaf(map(F.col, fields)).alias("leaf"), leaf(map(F.col, received)).alias("received"))
    return manifest(leaves, "doc_id", "lang", "leaf", "received").withColumnRenamed("id", "doc_id")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults and least repair of every conversation, with a digest of the repaired turns."""
    audits, repaired = repair(turns, "conv_id")
    nothing = text_digest(F.lit(""))
    joined = audits.withColumn("conversation", group_key(F.col("id"))).join(turn_digests(repaired), "conversation", "left")
    return joined.select(F.col("id").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                         F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a language model of four fifths of them; the others are ``held_out``."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    docs = table(spark, tables_dir, "documents")
    scored = score_texts(docs, training=~held_out).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
