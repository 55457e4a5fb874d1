"""Byte-level BPE encoding as a finite-state transducer, and streaming decoding.

A token sequence is what the merges produce exactly if every two neighbouring
tokens are: merging the bytes of both together must leave the border between
them.  So a machine that reads bytes only has to know which tokens may be under
way, and which token ended where each of them began.  It writes tokens once all
those under way agree on them.  States and transitions are worked out when a
text first needs them and then kept.
"""

from __future__ import annotations

import base64
import codecs
import struct
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timelake.llm.text_parts import LATIN_PIECES, NOT_LATIN, Remembered, parts_at_spaces

#: The public split pattern of the rank files: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 62


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a ``.tiktoken`` file."""
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Merges:
    """What the ranks say about tokens: their last merge, and which may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.left_edge: dict[int, list[bytes]] = {}
        self.right_edge: dict[int, list[bytes]] = {}
        #: The tokens as a tree: from node and byte to node (0 is the root), and the token that ends at a node.
        self.child: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        self.inner: set[int] = set()
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            halves = self.last_merge(token, rank)
            if halves is None:
                continue
            left, right = halves
            self.left_edge[rank] = [*self.left_edge.get(ranks.get(left), []), token]
            self.right_edge[rank] = [*self.right_edge.get(ranks.get(right), []), token]
            node = 0
            for byte in token:
                self.inner.add(node)
                node = self.child.setdefault(node << 8 | byte, len(self.child) + 1)
            self.token_at[node] = rank
        self.apart = Remembered(lambda pair: self.stay_apart(pair >> 32, pair & 0xFFFFFFFF), 250_000)

    def last_merge(self, token: bytes, rank: int) -> tuple[bytes, bytes] | None:
        """The two tokens that ``token`` is merged from; None if merging its bytes never yields it."""
        if len(token) == 1:
            return b"", b""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            options = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = min(options)
            if best >= rank:
                return None
            at = options.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens together yields just these two.

        The tokens at the border grow from single bytes.  The border falls if,
        at some moment, the pair across it ranks before the next merge on
        either side (at equal ranks the merge further left comes first).
        """
        grown_left, grown_right = self.right_edge[left], self.left_edge[right]
        i = j = 0
        while True:
            across = self.ranks.get(grown_left[i] + grown_right[j], NEVER)
            next_left = self.ranks[grown_left[i + 1]] if i + 1 < len(grown_left) else NEVER
            next_right = self.ranks[grown_right[j + 1]] if j + 1 < len(grown_right) else NEVER
            if across < next_left and across <= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1


class Transducer:
    """Reads the bytes of one split piece and writes its token ids.

    A state is the set of tokens that may be under way: the nodes reached from
    every place where one may have begun.  A transition names the tokens that
    may end there, longest first.  Exactly one of them can stand behind the
    token before it, so the last one left needs no look at the merges.
    """

    #: Bytes read before the tokens settled by then are written.
    BLOCK = 4096

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the ranks lack single bytes")
        self.merges = Merges(ranks)
        self.length = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(self.length.values())
        self.under_way = [(0,)]
        self.numbers = {(0,): 0}
        #: By state and byte: the next state, the tokens to check with their lengths, and the one left.
        self.next: dict[int, tuple[int, tuple[tuple[int, int], ...], int]] = {}

    def step(self, state: int, byte: int) -> tuple[int, tuple[tuple[int, int], ...], int]:
        """Work out the transition of ``state`` on ``byte``."""
        merges = self.merges
        reached = [merges.child.get(node << 8 | byte) for node in self.under_way[state]]
        ending = [merges.token_at[node] for node in reached if node in merges.token_at]
        key = (*[node for node in reached if node in merges.inner], 0)
        target = self.numbers.setdefault(key, len(self.under_way))
        if target == len(self.under_way):
            self.under_way.append(key)
        move = target, tuple((token, self.length[token]) for token in ending[:-1]), ending[-1]
        self.next[state << 8 | byte] = move
        return move

    def settled(self, ends: list[int | None]) -> int:
        """The last place where a token ends whatever bytes come next: all tokens that may be under way agree on it."""
        places = set(range(max(0, len(ends) - self.longest), len(ends)))
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - self.length[ends[last]])
        return places.pop()

    def tokens_until(self, ends: list[int | None], place: int) -> list[int]:
        """The tokens from place 0 to ``place``."""
        ids = []
        while place:
            ids.append(ends[place])
            place -= self.length[ends[place]]
        return ids[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one split piece."""
        following, apart, state, ids = self.next, self.merges.apart, 0, []
        #: The token that ends at each place, were the piece to end there; at place 0 the last one written.
        ends: list[int | None] = [None]
        for start in range(0, len(piece), self.BLOCK):
            if start:
                place = self.settled(ends)
                ids += self.tokens_until(ends, place)
                del ends[:place]
            for byte in piece[start:start + self.BLOCK]:
                state, options, token = following.get(state << 8 | byte) or self.step(state, byte)
                for option, length in options:
                    before = ends[-length]
                    if before is None or apart[before << 32 | option]:
                        token = option
                        break
                ends.append(token)
        return ids + self.tokens_until(ends, len(ends) - 1)


class ByteBpe:
    """Encodes and decodes texts by a rank table and a split pattern."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        ranks = read_ranks(rank_lines)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.transducer = Transducer(ranks)
        self.split = regex.compile(pattern)
        self.latin = pattern == SPLIT_PATTERN
        self.after_space = Remembered(lambda part: self.packed(" " + part), 300_000)

    def packed(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers, each split piece encoded alone."""
        encode = self.transducer.encode
        split = LATIN_PIECES if self.latin and NOT_LATIN.search(text) is None else self.split
        ids = [i for piece in split.findall(text) for i in encode(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; ``b''`` for None."""
        if not text:
            return b""
        first, *rest = parts_at_spaces(text)
        return self.packed(first) + b"".join(map(self.after_space.__getitem__, rest))

    def decode(self, packed: bytes, chunk: int = 65_536) -> str:
        """The text of packed ids, decoded chunk by chunk.

        A character may be spread over tokens and chunks: the UTF-8 machine keeps
        its unfinished bytes.  Bytes that are not UTF-8 become U+FFFD.
        """
        utf8, out = codecs.getincrementaldecoder("utf-8")(errors="replace"), []
        for start in range(0, len(packed), 4 * chunk):
            ids = np.frombuffer(packed[start:start + 4 * chunk], dtype="<u4").tolist()
            out.append(utf8.decode(b"".join(map(self.bytes_of.__getitem__, ids))))
        out.append(utf8.decode(b"", final=True))
        return "".join(out)


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes, pattern: str) -> ByteBpe:
    """One codec per worker process and rank file, kept from task to task."""
    return ByteBpe(rank_lines, pattern)


def byte_bpe(spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
    """Two column functions: text to packed ids (binary), and packed ids to text.

    Ids are little-endian unsigned 32-bit integers.  NULL and empty texts give
    empty ids, and no special tokens are made: their strings are ordinary text.
    ``rank_file`` is read here and sent to the tasks.  Splitting at spaces
    assumes a ``pattern`` whose pieces start at a space before a visible
    character, as those of the public rank files do.
    """
    with open(rank_file, "rb") as handle:
        shared = spark.sparkContext.broadcast(handle.read())

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        codec = _codec(shared.value, pattern)
        return pd.Series([codec.encode(text) for text in texts], dtype=object)

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        codec = _codec(shared.value, pattern)
        return pd.Series([codec.decode(ids) if ids is not None else None for ids in packed], dtype=object)

    return encode, decode


ROUND_TRIP = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])


def round_trip(spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
    """A column function that encodes a text, decodes its ids again, and returns their number and both digests.

    Both directions share one worker and one table of tokens, and neither ids nor texts
    leave it.  Digests are SHA-256 in lower-case hex, of the packed ids (see ``byte_bpe``) and of the decoded UTF-8.
    """
    with open(rank_file, "rb") as handle:
        shared = spark.sparkContext.broadcast(handle.read())

    @F.pandas_udf(ROUND_TRIP)
    def trip(texts: pd.Series) -> pd.DataFrame:
        codec, rows = _codec(shared.value, pattern), []
        for text in texts:
            ids = codec.encode(text)
            rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(codec.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=ROUND_TRIP.names)

    return trip


def text_digest(value: Column) -> Column:
    """SHA-256 of a string or binary column in lower-case hex."""
    return F.sha2(value.cast("binary"), 256)
