"""Token counts of whole texts, as a byte-level BPE tokenizer file gives them.

Most pieces that the tokenizer cuts a text into are vocabulary strings.  Which
of those encode alone as one token is proven once, from the file, before any
text is read.  Such pieces then count as one, and only the others are merged.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from timelake.llm.text_parts import LATIN_PIECES, NOT_LATIN, Remembered, parts_at_spaces, vocabulary_form


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that the merges turn into exactly one token when they stand alone."""
    merge = tokenizer.model.tokenize
    return frozenset(piece for piece in tokenizer.get_vocab(with_added_tokens=False) if len(merge(piece)) == 1)


class TokenCounter:
    """Counts tokens of texts; holds the tokenizer and the counts of parts seen so far."""

    def __init__(self, definition: str, whole: frozenset[str] | None = None):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = whole_tokens(self.tokenizer) if whole is None else whole
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.after_space = Remembered(lambda part: self.count_pieces(" " + part))

    def count_pieces(self, text: str) -> int:
        """Tokens of ``text``: one for each piece proven whole, merges for the rest."""
        merge, whole = self.tokenizer.model.tokenize, self.whole
        if NOT_LATIN.search(text) is None:
            pieces = map(vocabulary_form, LATIN_PIECES.findall(text))
        else:
            pieces = (piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        return sum(1 if piece in whole else len(merge(piece)) for piece in pieces)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(string in text for string in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *rest = parts_at_spaces(text)
        return self.count_pieces(first) + sum(map(self.after_space.__getitem__, rest))


@lru_cache(maxsize=2)
def _counter(definition: str, whole: frozenset[str]) -> TokenCounter:
    """One counter per worker process and tokenizer, kept from task to task."""
    return TokenCounter(definition, whole)


def token_count(spark: SparkSession, tokenizer_file: str):
    """A column function: the number of tokens of a text column (NULL and empty texts: 0).

    ``tokenizer_file`` is a byte-level BPE ``tokenizer.json`` without normalizer,
    read here and sent to the tasks.  No begin or end tokens are added and
    nothing is truncated.  Special strings inside a text count as the library's
    default has it.
    """
    with open(tokenizer_file, encoding="utf-8") as handle:
        definition = handle.read()
    shared = spark.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(*shared.value)
        return pd.Series([counter.count(text) for text in texts], dtype="int64")

    def column(text: Column | str) -> Column:
        return count(F.col(text) if isinstance(text, str) else text)

    return column
