"""Byte-level BPE by dynamic programming over prefixes.

A byte string has exactly one encoding that merging by rank can produce, and
so has each of its prefixes. It is therefore enough to store the last token of
every prefix: the encoding is read by walking back from the end. A token may
end a prefix if it can follow the last token of what stands before it, which
two tokens decide between themselves (``follows``). Appending bytes leaves all
stored tokens valid, and an edit only changes the pieces around it.

Texts are first cut into pieces by a split pattern; merges never cross pieces.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm.batches import bound_batches, int_lists, texts_of

#: The public split pattern that belongs to the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries held by each of an encoder's memos before it is emptied, and the longest piece remembered.
MEMO_ENTRIES = 150_000
MEMO_PIECE_CHARS = 40


def read_ranks(blob: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    pairs = (line.split() for line in blob.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class PrefixEncoder:
    """Encodes byte strings for one vocabulary of ranked tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.matches = regex.compile(pattern).finditer
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            lengths.setdefault(token[-3:], set()).add(len(token))
        for ending in list(lengths):
            lengths[ending] |= {n for n in range(1, len(ending)) if ending[-n:] in ranks}
        #: For each ending of up to three bytes, the lengths of the tokens that can stand there, longest first.
        self.lengths = {ending: sorted(found, reverse=True) for ending, found in lengths.items()}
        self._edges: dict[int, tuple | None] = {}
        self._follows: dict[tuple[int, int], bool] = {}
        self._prefixes: dict[bytes, tuple[int, bytes]] = {}
        self._pieces: dict[str, bytes] = {}

    def edges(self, token: int) -> tuple[list, list] | None:
        """The tokens that stood at the left and at the right end of ``token``
        while it was merged, each with the rank of the merge that absorbed it.
        None for a token that merging never produces."""
        if token not in self._edges:
            data, found = self.tokens[token], None
            if len(data) == 1:
                found = [(data, math.inf)], [(data, math.inf)]
            for cut in range(1, len(data)):
                left, right = self.ranks.get(data[:cut]), self.ranks.get(data[cut:])
                if (left is not None and right is not None and max(left, right) < token
                        and self._border_holds(left, right, token)):
                    (first, _), *lefts = self.edges(left)[0]
                    (last, _), *rights = self.edges(right)[1]
                    found = ([(data, math.inf), (first, token), *lefts],
                             [(data, math.inf), (last, token), *rights])
                    break
            self._edges[token] = found
        return self._edges[token]

    def _border_holds(self, left: int, right: int, below: float = math.inf) -> bool:
        """Whether no merge of a rank under ``below`` crosses the border of two tokens.

        Merges happen in order of rank, equal ranks from left to right. Two
        neighbours at the border merge if neither was absorbed before."""
        before, after = self.edges(left), self.edges(right)
        if before is None or after is None:
            return False
        for x, x_until in before[1]:
            for y, y_until in after[0]:
                rank = self.ranks.get(x + y)
                if rank is not None and rank < min(x_until, below) and rank <= y_until:
                    return False
        return True

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can stand after ``left`` in an encoding."""
        pair = left, right
        if pair not in self._follows:
            if len(self._follows) >= MEMO_ENTRIES:
                self._follows.clear()
            self._follows[pair] = self._border_holds(left, right)
        return self._follows[pair]

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``piece``; ``known`` holds those of its first prefixes."""
        last = list(known or [])
        rank_of, known_pair, follows = self.ranks.get, self._follows.get, self.follows
        for end in range(len(last) + 1, len(piece) + 1):
            for length in self._lengths_at(piece[max(0, end - 3):end]):
                if length > end:
                    continue
                token = rank_of(piece[end - length:end])
                if token is None:
                    continue
                if length == end:
                    valid = self.edges(token) is not None
                else:
                    left = last[end - length - 1]
                    valid = known_pair((left, token))
                    if valid is None:
                        valid = follows(left, token)
                if valid:
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {piece[end - 1]}")
        return last

    def _lengths_at(self, ending: bytes) -> list[int]:
        """The lengths of the tokens that can end where ``ending`` stands."""
        found = self.lengths.get(ending)
        if found is None:
            found = self.lengths[ending] = [n for n in range(len(ending), 0, -1) if ending[-n:] in self.ranks]
        return found

    def read_back(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes stand for."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return ids[::-1]

    def _prefix(self, prefix: bytes) -> tuple[int, bytes]:
        """A short prefix's last token and packed ids, kept for all pieces that begin with it."""
        found = self._prefixes.get(prefix)
        if found is None:
            for length in self._lengths_at(prefix[-3:]):
                cut = len(prefix) - length
                token = self.ranks.get(prefix[cut:]) if cut >= 0 else None
                if token is None:
                    continue
                if cut == 0 and self.edges(token):
                    found = token, token.to_bytes(4, "little")
                    break
                if cut:
                    left, packed = self._prefix(prefix[:cut])
                    valid = self._follows.get((left, token))
                    if valid or valid is None and self.follows(left, token):
                        found = token, packed + token.to_bytes(4, "little")
                        break
            else:
                raise ValueError(f"the vocabulary has no token for byte {prefix[-1]}")
            self._prefixes[prefix] = found
        return found

    def _packed(self, piece: str) -> bytes:
        """A piece's packed ids: from its shared prefixes, or by a pass of its own if it is long."""
        found = self._pieces.get(piece)
        if found is None:
            if len(piece) > MEMO_PIECE_CHARS:
                return np.array(self.read_back(self.last_tokens(piece.encode())), "<i4").tobytes()
            for memo in (self._prefixes, self._pieces):
                if len(memo) >= MEMO_ENTRIES:
                    memo.clear()
            found = self._pieces[piece] = self._prefix(piece.encode())[1]
        return found

    def encode_packed(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        return b"".join(map(self._packed, self.split(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), "<i4").tolist()


class EncodedText:
    """A text whose encoding stays exact while it is appended to and edited."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self._pieces: list[tuple[str, list[int]]] = []
        self.append(text)

    @property
    def ids(self) -> list[int]:
        return [i for _, last in self._pieces for i in self.encoder.read_back(last)]

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of ``text[start:stop]`` and encode the pieces that changed."""
        old, self.text = self._pieces, self.text[:start] + new + self.text[stop:]
        shift, first, at = len(new) - (stop - start), 0, 0
        # A piece depends on no character beyond the second one after its end.
        while first < len(old) and at + len(old[first][0]) + 1 < start:
            at += len(old[first][0])
            first += 1
        starts, position = {}, at
        for index in range(first, len(old)):
            if position >= stop:
                starts[position + shift] = index
            position += len(old[index][0])
        fresh, rest, reuse = [], len(old), old[first] if first < len(old) else ("", [])
        for match in self.encoder.matches(self.text, at):
            if match.start() in starts:
                rest = starts[match.start()]
                break
            piece, known = match.group().encode(), reuse[0].encode()
            same = next((i for i, (a, b) in enumerate(zip(piece, known)) if a != b), min(len(piece), len(known)))
            fresh.append((match.group(), self.encoder.last_tokens(piece, reuse[1][:same])))
            reuse = "", []
        self._pieces = old[:first] + fresh + old[rest:]


@lru_cache(maxsize=4)
def encoder_for(blob: bytes, pattern: str) -> PrefixEncoder:
    """One encoder for each vocabulary and Python worker; its memos serve later tasks too."""
    return PrefixEncoder(read_ranks(blob), pattern)


@lru_cache(maxsize=4)
def token_table(blob: bytes) -> pa.Array:
    """Token bytes by id; ids without a token are null."""
    ranks = read_ranks(blob)
    table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


def _vocabulary(spark: SparkSession, path: str):
    """The rank file, about a megabyte, for all workers."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_text(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids",
                pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the column ``ids``, the BPE ids of the whole column ``text``.

    Null and empty texts give an empty list. A column that is already called
    ``ids`` is replaced; all others, and all rows, are kept as they are.
    ``ranks_path`` is a file of base64 tokens and ranks that the driver can read.
    """
    bound_batches(df.sparkSession)
    vocabulary = _vocabulary(df.sparkSession, ranks_path)

    @F.arrow_udf("array<int>")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(vocabulary.value, pattern)
        for column in columns:
            yield int_lists([encoder.encode_packed(text) for text in texts_of(column)])

    return df.withColumn(ids, encoded(F.col(f"`{text}`")))


def decode_ids(ids: Column, spark: SparkSession, ranks_path: str) -> Column:
    """The bytes that a column of id lists stands for; null for null. An id
    that the vocabulary lacks is an error."""
    vocabulary = _vocabulary(spark, ranks_path)

    @F.arrow_udf("binary")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_table(vocabulary.value)
        for column in columns:
            tokens = table.take(column.flatten())
            if tokens.null_count:
                raise ValueError("an id has no token in this vocabulary")
            # The taken tokens lie end to end in memory: only the borders of the rows are needed.
            lengths = np.diff(np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1)) if len(tokens) else []
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
            counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            borders = ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)].astype(np.int32)
            nulls = column.is_valid().to_numpy(zero_copy_only=False)
            yield pa.Array.from_buffers(
                pa.binary(), len(column),
                [pa.py_buffer(np.packbits(nulls, bitorder="little").tobytes()), pa.py_buffer(borders.tobytes()),
                 tokens.buffers()[2] or pa.py_buffer(b"")])

    return decoded(ids)
