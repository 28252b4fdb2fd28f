"""SentencePiece ids from a table of distinct chunks.

SentencePiece writes every space as the marker ``▁``. Where no piece of a
vocabulary holds a marker behind another character, no piece can reach from one
word into the next: a text falls into chunks, each a run of markers with the word
behind it, that are segmented independently of each other. Each distinct chunk is
therefore segmented once and kept in a table, and the ids of a text are the
entries of its chunks, joined by position.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelsync.llm.batches import bound_batches, int_lists, texts_of

MARKER = "▁"
#: Chunks that the table holds at most, and the longest chunk that it keeps.
TABLE_CHUNKS = 500_000
TABLE_CHUNK_CHARS = 60
#: Characters of texts whose new chunks go to the model in one call.
TOGETHER_CHARS = 500_000

_chunks = re.compile(" *[^ ]+| +$").findall


class ChunkTable:
    """Encodes texts with one SentencePiece model, segmenting each distinct chunk once.

    The table has two halves. When the newer one is full, it becomes the older
    one, whose chunks are forgotten unless they are met again."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("the vocabulary has pieces that cross a whitespace marker")
        # The model has to put a marker before a text and to leave spaces as they are.
        if self.model.encode("  a ", out_type=str)[:1] == [MARKER + "a"] or not self.model.decode(
                self.model.encode(" a  b ")) == " a  b ":
            raise ValueError("the model does not keep white space as it is")
        self.marker = array("i", [self.model.piece_to_id(MARKER)]).tobytes()
        self._table: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode_packed(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        at = 0
        while at < len(texts):
            start, size = at, 0
            while at < len(texts) and size < TOGETHER_CHARS:
                size, at = size + len(texts[at]), at + 1
            yield from self._encode_together(texts[start:at])

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        split = [_chunks(" " + text.replace(MARKER, " ")) if text else [] for text in texts]
        if len(self._table) >= TABLE_CHUNKS // 2:
            self._table, self._older = {}, self._table
        table, older, new = self._table, self._older, []
        for chunk in set().union(*split).difference(table):
            if chunk in older:
                table[chunk] = older[chunk]
            else:
                new.append(chunk)
        # The model adds the first marker itself, but none to an empty text.
        for chunk, ids in zip(new, self.model.encode([chunk[1:] for chunk in new], num_threads=1) if new else []):
            table[chunk] = array("i", ids).tobytes() if len(chunk) > 1 else self.marker
        packed = [b"".join(map(table.__getitem__, chunks)) for chunks in split]
        for chunk in new:
            if len(chunk) > TABLE_CHUNK_CHARS:
                del table[chunk]
        return packed


@lru_cache(maxsize=2)
def table_for(model: bytes) -> ChunkTable:
    """One table for each model and Python worker; it serves later tasks too."""
    return ChunkTable(model)


def _model(spark: SparkSession, path: str):
    """The model file, about half a megabyte, for all workers."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_text(df: DataFrame, model_path: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the column ``ids``, the SentencePiece ids of the whole column ``text``,
    without begin or end ids.

    Null and empty texts give an empty list. A column that is already called
    ``ids`` is replaced; all others, and all rows, are kept as they are. A model
    whose pieces cross whitespace markers, or that changes white space, is an
    error. ``model_path`` is a file that the driver can read.
    """
    bound_batches(df.sparkSession)
    model = _model(df.sparkSession, model_path)

    @F.arrow_udf("array<int>")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = table_for(model.value)
        for column in columns:
            yield int_lists(list(table.encode_packed(texts_of(column))))

    return df.withColumn(ids, encoded(F.col(f"`{text}`")))


def decode_ids(ids: Column, spark: SparkSession, model_path: str) -> Column:
    """The text that a column of id lists stands for; empty for null and for an empty list."""
    model = _model(spark, model_path)

    @F.arrow_udf("string")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = table_for(model.value).model
        for column in columns:
            # One row's ids at a time as Python numbers: those of a whole batch would fill the worker.
            yield pa.array([processor.decode(row.as_py()) if row.is_valid and len(row) else "" for row in column], pa.string())

    return decoded(ids)
