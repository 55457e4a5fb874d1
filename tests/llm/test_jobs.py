"""What the jobs over whole tables return, against plain versions, digests included.  All rows are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import struct
import tempfile
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from timelake.llm import jobs
from timelake.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from timelake.llm.personal_data import matches

RANDOM = random.Random(17)
WORDS = [*"The river runs to a sea of Stones and É ü 日本".split(), "MIT", "license"]
SHARED = " ".join(RANDOM.choices(WORDS, k=45))


def made_text() -> str:
    return RANDOM.choice([" ", "\n"]).join(RANDOM.choices(WORDS, k=RANDOM.randint(0, 60)))


TEXTS = [None, "", " \t\n", *[made_text() for _ in range(60)], SHARED, f"before {SHARED}  after", SHARED.upper(),
         "mail a.b@x.org or c@y.de, call +49 (30) 1234-5678 from 10.0.0.255, not 10.0.0.256; card 4111 1111 1111 1111."]
VECTORS = [[RANDOM.gauss(0, 1) for _ in range(6)] for _ in range(70)]
VECTORS = [*VECTORS, [2 * x for x in VECTORS[0]], VECTORS[0], [0.0] * 6, None, [math.nan] * 6]


@pytest.fixture(scope="module")
def tables_dir(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = tempfile.mkdtemp(prefix="timelake-jobs-")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("id", F.lit("x")).write.parquet(f"{folder}/documents.parquet")
    rows = [(i, vector, i % 2 if i < 70 else 0) for i, vector in enumerate(VECTORS)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("x")).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def by_id(rows) -> dict:
    return {row[0]: tuple(row)[1:] for row in rows.collect()}


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_and_round_trips(spark, tables_dir):
    library = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    with open(jobs.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as handle:
        ranks = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(handle.read()), special_tokens={})
    counts, trips = by_id(jobs.document_token_counts(spark, tables_dir)), by_id(jobs.document_round_trips(spark, tables_dir))
    for i, text in enumerate(text or "" for text in TEXTS):
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert counts[i] == (len(text.encode()), n, n > 1024)
        ids = ranks.encode_ordinary(text)
        assert trips[i] == (len(ids), digest(struct.pack(f"<{len(ids)}I", *ids)), digest(text))


def test_repeated_passages(spark, tables_dir):
    size = jobs.REPEATED_WORDS
    windows = Counter(tuple(w[i:i + size]) for w in map(words_of, TEXTS) for i in range(len(w) - size + 1))
    found = by_id(jobs.documents_without_repeats(spark, tables_dir))
    for i, words in enumerate(map(words_of, TEXTS)):
        gone = {k for j in range(len(words) - size + 1) if windows[tuple(words[j:j + size])] > 1 for k in range(j, j + size)}
        assert found[i] == (len(words), len(gone), digest(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sum(removed for _, removed, _ in found.values()) >= 90


def test_fingerprints(spark, tables_dir):
    prints = []
    for text in TEXTS:
        words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    groups = list(range(len(prints)))
    for _ in prints:
        groups = [min(groups[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(prints))]
    assert by_id(jobs.document_fingerprints(spark, tables_dir)) == {i: (f"{p:016x}", groups[i]) for i, p in enumerate(prints)}


def test_personal_data(spark, tables_dir):
    text, found = TEXTS[-1], by_id(jobs.document_personal_data(spark, tables_dir))
    spans = [("email", "a.b@x.org"), ("email", "c@y.de"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-5678")]
    base = ",".join(f"{kind}:{text.index(value)}:{text.index(value) + len(value)}" for kind, value in spans)
    assert found[len(TEXTS) - 1][:5] == (2, 1, 1, 1, digest(base)) and found[len(TEXTS) - 1][5].startswith(base)
    assert found[0] == found[1] == (0, 0, 0, 0, digest(""), "")


def test_places_of_many_matches(spark):
    text = "".join(f"é{'.' * (i % 3)}{i}" for i in range(1000))
    (row,) = spark.createDataFrame([(text,)], "text string").select(matches(F.col("text"), "[0-9]+", 2).alias("found")).collect()
    assert [(m.start, m.end, m.value) for m in row.found] == [(m.start(), m.end(), m.group()) for m in re.finditer("[0-9]+", text)]


def test_embedding_groups_and_neighbours(spark, tables_dir):
    links = by_id(jobs.near_duplicate_embeddings(spark, tables_dir))
    assert {i: row for i, row in links.items() if row != (0, i, True)} == {0: (2, 0, True), 70: (2, 0, False), 71: (2, 0, False)}
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tables_dir}/embeddings.parquet").collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in stored.items() if v and not math.isnan(v[0])}
    expected = set()
    for query in (0, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in jobs.nearest_embeddings(spark, tables_dir).collect()} == expected
