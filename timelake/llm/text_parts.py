"""Cutting texts into pieces that can be tokenized, and remembered, on their own.

Byte-level BPE splits a text before it merges, and no split piece runs past a
space that is followed by something visible.  A text may therefore be cut
before every such space.  Within Latin script, the split patterns of the public
tokenizers need no Unicode tables, which makes them several times faster.
"""

from __future__ import annotations

import re

SPACE_RUN = re.compile(r" \s")
CUT = re.compile(r" (?=\S)")

#: ASCII and the Latin blocks from U+00C0 to U+02C1: all but the two signs there are letters.
NOT_LATIN = re.compile("[^\x00-\x7f\xc0-ˁ]")
LETTER = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ˁ"
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
SPACE = r" \t\n\r\f\v"

#: The byte-level split for Latin text: contractions, letters, numbers, other signs, white space.
LATIN_PIECES = re.compile(
    rf"{CONTRACTIONS}| ?[{LETTER}]+| ?[0-9]+| ?[^{SPACE}{LETTER}0-9]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: Byte-level vocabularies write bytes as characters: printable ones as themselves, the others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(0x100) if b not in PRINTABLE)}


def vocabulary_form(text: str) -> str:
    """``text`` as byte-level vocabularies write it, one character for each UTF-8 byte."""
    return text.encode().decode("latin-1").translate(BYTE_CHARACTERS)


def parts_at_spaces(text: str) -> list[str]:
    """``text`` cut at each space before a visible character.

    The space is dropped: every part but the first stands for a space and the part.
    """
    if SPACE_RUN.search(text) is None:
        return text.split(" ")
    return CUT.split(text)


class Remembered(dict):
    """Results of ``compute`` by argument, of which about ``2 * limit`` are kept.

    When ``limit`` entries are full they become the older ones, which the next
    full set replaces; entries still in use move on.  So memory stays bounded
    and frequent arguments stay.
    """

    def __init__(self, compute, limit: int = 150_000):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
