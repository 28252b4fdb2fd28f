"""Token ids in files of directly addressable codes.

Each id is cut into 8-bit chunks. The first chunks of all ids form the first
level; a bitmap marks the ids that continue, whose next chunks form the next
level, and so on. A rank directory counts the marks before every 512th bit, so
the chunks of any one token are found by their positions alone: nothing before
it is decoded, and frequent (small) ids take one byte.

A folder holds two Parquet tables that Spark writes and commits:

* ``segments``: runs of whole documents in ascending order, about
  ``SEGMENT_TOKENS`` ids each (more only where one document is longer), with the
  levels, bitmaps and directories, and the documents' ids and starts;
* ``parts``: the number of ids before each written partition.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsync.llm.batches import bound_batches, texts_of

SEGMENT_TOKENS = 1 << 20
RANK_BITS = 512
MEMO_WORDS = 800_000
MEMO_WORD_BYTES = 80
#: New words that the tokenizer gets at a time.
WORDS_TOGETHER = 100

#: A letter and the comma or full stop that ends its word.
_before_mark = re.compile(rb"([A-Za-z])([,.])(?=[\t-\r ])").sub

SEGMENT_SCHEMA = ("part int, segment int, first long, n_tokens long, doc_ids array<long>, doc_starts array<long>, "
                  "levels array<binary>, bitmaps array<binary>, ranks array<binary>")


class AddressableCodes:
    """Ids as chunk levels with continuation bitmaps and rank directories."""

    def __init__(self, levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes]):
        self.levels = [np.frombuffer(x, np.uint8) for x in levels]
        self.bitmaps = [np.frombuffer(x, np.uint8) for x in bitmaps]
        self.ranks = [np.frombuffer(x, "<u4") for x in ranks]

    @staticmethod
    def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        levels, bitmaps, ranks, rest = [], [], [], ids.astype(np.uint32)
        while True:
            levels.append((rest & 255).astype(np.uint8).tobytes())
            more = rest > 255
            bits = np.packbits(more, bitorder="little")
            ones = np.bitwise_count(np.pad(bits, (0, -len(bits) % (RANK_BITS // 8)))).reshape(-1, RANK_BITS // 8)
            bitmaps.append(bits.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(ones.sum(axis=1, dtype=np.int64))]).astype("<u4").tobytes())
            if not more.any():
                return levels, bitmaps, ranks
            rest = rest[more] >> 8

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Marks of the level before each position: a directory entry and at most 64 bytes of bitmap."""
        bitmap, block = self.bitmaps[level], at // RANK_BITS
        window = block[:, None] * (RANK_BITS // 8) + np.arange(RANK_BITS // 8)
        data = np.where(window < len(bitmap), bitmap[np.minimum(window, len(bitmap) - 1)], 0).astype(np.uint8)
        before = np.arange(RANK_BITS // 8) * 8
        inside = (at % RANK_BITS)[:, None] - before
        mask = np.where(inside >= 8, 255, np.where(inside <= 0, 0, (1 << np.clip(inside, 0, 8)) - 1)).astype(np.uint8)
        return self.ranks[level][block].astype(np.int64) + np.bitwise_count(data & mask).sum(axis=1, dtype=np.int64)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """The ids at any positions, in the order asked for."""
        positions = np.asarray(positions, np.int64)
        ids, live, where = np.zeros(len(positions), np.uint32), np.arange(len(positions)), positions
        for level, chunks in enumerate(self.levels):
            if not len(live):
                break
            ids[live] |= chunks[where].astype(np.uint32) << np.uint32(8 * level)
            more = (self.bitmaps[level][where // 8] >> (where % 8).astype(np.uint8)) & 1 == 1
            live, where = live[more], where[more]
            if len(live):
                where = self._rank(level, where)
        return ids

    def span(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``: neighbours continue to neighbours, so one rank for each level is enough."""
        ids, live = np.zeros(stop - start, np.uint32), np.arange(stop - start)
        for level, chunks in enumerate(self.levels):
            if start == stop:
                break
            ids[live] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(self.bitmaps[level][start // 8:-(-stop // 8)], bitorder="little")
            more = bits[start % 8:start % 8 + stop - start] == 1
            live = live[more]
            start = int(self._rank(level, np.array([start]))[0]) if len(live) else 0
            stop = start + len(live)
        return ids


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, remembering words.

    The memory has two halves. When the newer one is full, it becomes the older
    one, whose words are forgotten unless they are met again."""

    def __init__(self, blob: bytes):
        # Spark already keeps every core busy: threads of the tokenizer's own would only get in each other's way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_buffer(blob)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        # If the tokenizer does not tell them apart, neither need the remembered words: capitals from small letters,
        # and a word from the same word before a comma or full stop.
        normalizer, pre_tokenizer = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self._lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self._parts_marks = pre_tokenizer is not None and len(pre_tokenizer.pre_tokenize_str("a, b.")) == 4
        self._words: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode_packed(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        data = text.encode()
        if self._lowers:
            data = data.lower()
        if self._parts_marks:
            data = _before_mark(rb"\1 \2", data)
        words = data.split()  # as bytes, only ASCII white space parts words, which every such tokenizer drops
        if len(self._words) >= MEMO_WORDS // 2:
            self._words, self._older = {}, self._words
        memo, older, new = self._words, self._older, []
        for word in set(words).difference(memo):
            if word in older:
                memo[word] = older[word]
            else:
                new.append(word)
        for start in range(0, len(new), WORDS_TOGETHER):
            memo.update(self._encoded(new[start:start + WORDS_TOGETHER]))
        packed = b"".join(map(memo.__getitem__, words))
        for word in new:
            if len(word) > MEMO_WORD_BYTES:
                del memo[word]
        return packed

    def _encoded(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Words with their packed ids, from one text of all: an id belongs to the word that it begins in."""
        texts = [word.decode() for word in words]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        packed, begins = array("I", found.ids).tobytes(), [begin for begin, _ in found.offsets]
        at = first = 0
        for word, text in zip(words, texts):
            at += len(text) + 1
            last = bisect_left(begins, at, first)
            yield word, packed[4 * first:4 * last]
            first = last


@lru_cache(maxsize=2)
def word_encoder_for(blob: bytes) -> WordEncoder:
    return WordEncoder(blob)


def _segment(part: int, number: int, first: int, docs: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(packed for _, packed in docs), "<u4")
    starts = np.concatenate([[0], np.cumsum([len(packed) // 4 for _, packed in docs])])[:-1]
    levels, bitmaps, ranks = AddressableCodes.pack(ids)
    return pa.RecordBatch.from_pydict({
        "part": pa.array([part], pa.int32()), "segment": pa.array([number], pa.int32()), "first": [first],
        "n_tokens": [len(ids)], "doc_ids": pa.array([[i for i, _ in docs]], pa.list_(pa.int64())),
        "doc_starts": pa.array([starts.tolist()], pa.list_(pa.int64())), "levels": [levels], "bitmaps": [bitmaps],
        "ranks": [ranks]})


def write_token_files(df: DataFrame, tokenizer_path: str, path: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode all texts and write them to the folder ``path`` in ascending order of ``doc_id``.

    ``tokenizer_path`` is a tokenizers file whose white space is dropped.
    Every document ends with ``end_id``; a null or empty text is that id alone.
    Null ids come first; documents that share an id are ordered by a hash of
    the text. Other columns are ignored. ``path`` must not exist yet and must be
    on storage that all executors share.
    """
    spark = df.sparkSession
    bound_batches(spark)
    with open(tokenizer_path, "rb") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder_for(tokenizer.value), TaskContext.get().partitionId()
        number, first, size, docs = 0, 0, 0, []
        for batch in batches:
            for i, words in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                docs.append((i, encoder.encode_packed(words) + end))
                size += len(docs[-1][1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield _segment(part, number, first, docs)
                    number, first, size, docs = number + 1, first + size, 0, []
        if docs:
            yield _segment(part, number, first, docs)

    rows = df.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    (rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
     .mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(f"{path}/segments"))
    # A row for each written partition: few, however many documents there are.
    totals = spark.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals.select("part", F.coalesce(before, F.lit(0)).alias("before")).write.parquet(f"{path}/parts")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``start``, the number of ids before each."""
    segments = spark.read.parquet(f"{path}/segments")
    return (segments.join(spark.read.parquet(f"{path}/parts"), "part")
            .select((F.col("before") + F.col("first")).alias("start"), "n_tokens", "doc_ids", "doc_starts", "levels",
                    "bitmaps", "ranks"))


def _codes(batch: pa.RecordBatch, row: int) -> AddressableCodes:
    return AddressableCodes(*(batch.column(name)[row].as_py() for name in ("levels", "bitmaps", "ranks")))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids before it), ``n_tokens``
    and ``ids``, its ids as little-endian unsigned 32-bit integers."""
    bound_batches(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                starts = np.array(batch.column("doc_starts")[row].as_py(), np.int64)
                n, first = batch.column("n_tokens")[row].as_py(), batch.column("start")[row].as_py()
                packed, ends = _codes(batch, row).span(0, n).astype("<u4").tobytes(), np.append(starts[1:], n)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_ids")[row].values, "start": starts + first, "n_tokens": ends - starts,
                    "ids": [packed[4 * a:4 * b] for a, b in zip(starts, ends)]})

    return _stored(spark, path).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_window(spark: SparkSession, path: str, start: int, length: int) -> DataFrame:
    """The ids ``start`` to ``start + length`` of the whole token stream, as ``position`` and ``id``.
    Only these tokens are decoded."""
    stop = start + length

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, n = batch.column("start")[row].as_py(), batch.column("n_tokens")[row].as_py()
                a, b = max(start, first), min(stop, first + n)
                yield pa.RecordBatch.from_pydict({
                    "position": np.arange(a, b), "id": _codes(batch, row).span(a - first, b - first).astype(np.int64)})

    return (_stored(spark, path).where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))
            .mapInArrow(tokens, "position long, id long"))
