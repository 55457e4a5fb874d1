"""The whole corpus pipeline over a small table with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from timelake.llm.jobs import tokenizer_file

RANDOM = random.Random(23)
GOOD = "the quiet river runs past old mills and wide green fields where people meet to talk about the day".split()
BAD = "xq zzk 00 %% click buy now qqq wvx jjk ## free".split()


def test_pipeline_keeps_one_clean_copy_of_good_documents(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    good = [" ".join(RANDOM.choices(GOOD, k=80)) for _ in range(150)]
    bad = [" ".join(RANDOM.choices(BAD, k=80)) for _ in range(150)]
    copied, private = good[0], f"{good[1]} write to someone@example.org soon"
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(good + bad)]
    rows += [(900, copied, None, None, None), (901, copied, "en", "web", 1), (None, copied, "en", "web", 1), (902, private, "en", "web", 1),
             (903, None, "en", "web", None), (904, "", None, "web", 0), (5, good[5], "en", "web", 1)]
    folder = tempfile.mkdtemp(prefix="timelake-pipeline-")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 150), 0) for i in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    pieces = corpus_pipeline.run(spark, folder).collect()
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts, rooms = defaultdict(list), defaultdict(list)
    for piece in sorted(pieces, key=lambda p: p.piece):
        texts[piece.doc_id].append(library.decode(np.frombuffer(piece.ids, "<u4").tolist()))
        rooms[piece.sequence_id].append((piece.offset, piece.length))
    assert sum(i in texts for i in range(150)) >= 130 and sum(i in texts for i in range(150, 300)) <= 20
    assert sum(i in texts for i in (0, 900, 901, None)) <= 1
    assert not any("example.org" in "".join(t).replace(" ", "") for t in texts.values())
    for room in rooms.values():
        assert sum(length for _, length in room) <= 2048
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(room), sorted(room)[1:]))


def test_every_stage_keeps_the_columns_and_takes_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    folder = tempfile.mkdtemp(prefix="timelake-pipeline-")
    spark.range(0).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and left.count() == 0, name
