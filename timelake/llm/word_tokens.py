"""Token ids of whole texts by a tokenizer file that merges lower-case words.

Such tokenizers drop white space and merge every word, digit and run of signs
on its own, so the ids of a word are worked out once per process and kept.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from timelake.llm.text_parts import CONTRACTIONS, LETTER, NOT_LATIN, SPACE, Remembered, vocabulary_form

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_WORDS = re.compile(rf"{CONTRACTIONS}|[{LETTER}]+|[0-9]|[^{SPACE}{LETTER}0-9]+")


def merges_lower_case_words(definition: str) -> bool:
    """Whether the tokenizer lower-cases its text and splits it into words, digits and signs."""
    parts = json.loads(definition)
    steps = [step["type"] for step in (parts.get("normalizer") or {}).get("normalizers", [])]
    splits = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (steps == ["NFC", "Replace", "Lowercase"] and len(splits) == 2
            and splits[0].get("pattern") == {"Regex": WORDS} and splits[1].get("use_regex") is False)


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = merges_lower_case_words(definition)
        self.words = Remembered(self.merge)

    def merge(self, word: str) -> bytes:
        ids = [token.id for token in self.tokenizer.model.tokenize(vocabulary_form(word))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        lowered = text.lower()
        if self.by_word and NOT_LATIN.search(lowered) is None and not any(s in text for s in self.special):
            return b"".join(map(self.words.__getitem__, LATIN_WORDS.findall(lowered)))
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    """One encoder per worker process and tokenizer, kept from task to task."""
    return WordEncoder(definition)


def token_ids(spark: SparkSession, tokenizer_file: str):
    """A column function: the ids of a text column as packed little-endian unsigned 32-bit integers.

    NULL and empty texts give empty ids.  No begin or end tokens are added and
    nothing is truncated.  ``tokenizer_file`` is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as handle:
        shared = spark.sparkContext.broadcast(handle.read())

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = _encoder(shared.value)
        return pd.Series([encoder.encode(text) for text in texts], dtype=object)

    return encode
