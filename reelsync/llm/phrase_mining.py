"""Phrases that occur together more often than their parts suggest.

A phrase is at most as frequent as its parts. So words are counted first, then the
pairs of frequent words, then the three-word windows whose two pairs are both
frequent. Bitmaps of fixed size mark the hashes of what was frequent before.
Each task counts its windows in a trie of word ids. Under a first word lies one hash
container of the windows' endings; where phrases have three words, a container that
grows too large bursts into one for each second word. When the trie is full, its
largest subtrees are spilled whole, as sorted runs of phrases, and Spark merges the
runs of all tasks by their prefix, the first two words.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsync.llm.batches import bound_batches
from reelsync.session import new_run_folder

#: Windows held by a task's trie, and endings in one container before it bursts.
TRIE_WINDOWS = 1_500_000
CONTAINER_WINDOWS = 4_096
#: Words, and bytes of words, that a task numbers before it starts anew.
NUMBERED_WORDS = 500_000
NUMBERED_BYTES = 64 * 1024 * 1024
#: Bytes of text that are split into words at a time, and rows of one spilled batch.
SPLIT_BYTES = 2 * 1024 * 1024
RUN_ROWS = 100_000

#: Bits that mark frequent words, or pairs, by their hash: 16 MB however many there are. Where hashes meet, rare ones
#: are counted too, and left out later.
MARK_BITS = 27
#: The hash of a pair is the first word's times this, plus the second word's.
PAIR_FACTOR = 1_000_003
#: Parts that the phrases of a language are ranked in before the best of all parts meet.
RANK_PARTS = 64

ID_BITS = 21
_ID = (1 << ID_BITS) - 1

#: A-Z become a-z and tabs spaces; the marks that end a piece of text become line breaks.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 10)


class _WordIds(dict):
    """Numbers the words of a language from 1. The end of a piece is 0, and so is a word that ``marks`` lack; -1 is the
    gap between two spaces."""

    def __init__(self, lang: str, marks: bytes | None):
        super().__init__({b"\n": 0, b"": -1})
        self.seed, self.marks = zlib.crc32(f"{lang}\n".encode()), marks
        self.words, self.size, self.hashes = [b""], 0, array("q", [0])

    def __missing__(self, word: bytes) -> int:
        self.size += len(word)
        if self.marks:
            crc = zlib.crc32(word, self.seed)
            place = crc & (1 << MARK_BITS) - 1
            if not self.marks[place >> 3] >> (place & 7) & 1:
                self[word] = 0
                return 0
            self.hashes.append(crc)
        self[word] = number = len(self.words)
        self.words.append(word)
        return number


class _Burst(dict):
    """A container that has burst: second word to third word to count."""


class PhraseTrie:
    """Counts of windows of three words, or of two words and a 0."""

    def __init__(self, words: int):
        self.words, self.containers = words, {}
        self.windows = 0

    def add(self, windows: np.ndarray, counts: np.ndarray) -> None:
        """Add sorted, distinct windows: three word ids in one integer."""
        firsts = windows >> 2 * ID_BITS
        cuts = [0, *(np.flatnonzero(np.diff(firsts)) + 1).tolist(), len(windows)]
        endings, counts = (windows & ((1 << 2 * ID_BITS) - 1)).tolist(), counts.tolist()
        for start, stop, first in zip(cuts, cuts[1:], firsts[cuts[:-1]].tolist() if len(windows) else ()):
            found = self.containers.setdefault(first, {})
            if isinstance(found, _Burst):
                for ending, count in zip(endings[start:stop], counts[start:stop]):
                    thirds = found.setdefault(ending >> ID_BITS, {})
                    self.windows -= len(thirds)
                    thirds[ending & _ID] = thirds.get(ending & _ID, 0) + count
                    self.windows += len(thirds)
                continue
            self.windows -= len(found)
            for ending, count in zip(endings[start:stop], counts[start:stop]):
                found[ending] = found.get(ending, 0) + count
            self.windows += len(found)
            if self.words > 2 and len(found) > CONTAINER_WINDOWS:
                burst = self.containers[first] = _Burst()
                for ending, count in found.items():
                    burst.setdefault(ending >> ID_BITS, {})[ending & _ID] = count

    def spill(self, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest subtrees until no more than ``keep`` windows are left: windows and counts."""
        sizes = {first: sum(map(len, found.values())) if isinstance(found, _Burst) else len(found)
                 for first, found in self.containers.items()}
        windows, counts = [], []
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.windows <= keep:
                break
            self.windows -= sizes[first]
            found = self.containers.pop(first)
            for second, endings in found.items() if isinstance(found, _Burst) else ((0, found),):
                base = first << 2 * ID_BITS | second << ID_BITS
                windows.append(np.fromiter(endings, np.int64, len(endings)) | base)
                counts.append(np.fromiter(endings.values(), np.int64, len(endings)))
        return np.concatenate([*windows, np.zeros(0, np.int64)]), np.concatenate([*counts, np.zeros(0, np.int64)])


def _rows(lang: str, heads: pa.Array, tails: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(heads)), heads, tails, pa.array(counts, pa.int64())],
                                      ["lang", "head", "tail", "n"])


def _run(lang: str, words: list[bytes], windows: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Spilled windows as sorted rows of phrases."""
    order = sorted(range(len(words)), key=words.__getitem__)  # the empty word, 0, stays first
    ranks = np.empty(len(words), np.int64)
    ranks[order] = np.arange(len(words))
    ranked = ranks[windows >> 2 * ID_BITS] << 2 * ID_BITS | ranks[windows >> ID_BITS & _ID] << ID_BITS | ranks[windows & _ID]
    sort = np.argsort(ranked)
    windows, counts = ranked[sort], counts[sort]
    named = pa.array([words[i].decode() for i in order], pa.string())
    for at in range(0, len(windows), RUN_ROWS):
        part = windows[at:at + RUN_ROWS]
        heads = pc.binary_join_element_wise(named.take(pa.array(part >> 2 * ID_BITS)),
                                            named.take(pa.array(part >> ID_BITS & _ID)), " ")
        thirds = part & _ID
        yield _rows(lang, heads, named.take(pa.array(thirds, mask=thirds == 0)), counts[at:at + RUN_ROWS])


def _blocks(texts: list[bytes]) -> Iterator[bytes]:
    """The texts as plain bytes, cut into blocks where pieces end."""
    data, start = b"\n".join(texts).translate(_PLAIN), 0
    while start < len(data):
        stop = data.find(b"\n", start + SPLIT_BYTES)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop]
        start = stop


def _numbered(batches: Iterator[pa.RecordBatch], ids: dict[str, _WordIds], marks: bytes | None,
              ) -> Iterator[tuple[str, np.ndarray]]:
    """The texts of each language as word numbers, block by block. The numbers are given in ``ids``."""
    for batch in batches:
        langs, texts = {}, batch.column(1).cast(pa.binary())
        for lang, text in zip(batch.column(0).to_pylist(), texts.to_pylist()):
            langs.setdefault(lang, []).append(text or b"")
        for lang, found in langs.items():
            for block in _blocks(found):
                split = block.replace(b"\n", b" \n ").split(b" ")
                if lang not in ids:
                    ids[lang] = _WordIds(lang, marks)
                words = np.fromiter(map(ids[lang].__getitem__, split), np.int64, len(split))
                yield lang, words[words >= 0]


def _full(ids: dict[str, _WordIds]) -> bool:
    return sum(map(len, ids.values())) > NUMBERED_WORDS or sum(found.size for found in ids.values()) > NUMBERED_BYTES


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, counts = {}, {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            heads, found[0] = ids[lang].words, found.sum()  # the empty word stands for all
            for at in range(0, len(found), RUN_ROWS):
                part = pa.array([word.decode() for word in heads[at:at + RUN_ROWS]], pa.string())
                yield _rows(lang, part, pa.nulls(len(part), pa.string()), found[at:at + RUN_ROWS])

    for lang, words in _numbered(batches, ids, None):
        found = np.bincount(words[words > 0], minlength=len(ids[lang].words))
        before = counts.get(lang, found[:0])
        found[:len(before)] += before
        counts[lang] = found
        if _full(ids):
            yield from counted()
            ids.clear()
            counts.clear()
    yield from counted()


def _windows(words: np.ndarray, hashes: array, pair_marks: np.ndarray | None) -> np.ndarray:
    """The pairs of a block of word numbers; with ``pair_marks``, the three-word windows of marked pairs instead."""
    first, second = words[:-1], words[1:]
    pairs = (first > 0) & (second > 0)
    if pair_marks is None:
        return (first << 2 * ID_BITS | second << ID_BITS)[pairs]
    crcs = np.array(hashes)[words]
    places = crcs[:-1] * PAIR_FACTOR + crcs[1:] & (1 << MARK_BITS) - 1
    pairs &= (pair_marks[places >> 3] >> (places & 7) & 1).astype(bool)
    starts = np.flatnonzero(pairs[:-1] & pairs[1:])
    return words[starts] << 2 * ID_BITS | words[starts + 1] << ID_BITS | words[starts + 2]


def _count_windows(marks: Callable[[], bytes], pair_marks: Callable[[], bytes] | None = None,
                   ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tries = {}, {}
        marked = np.frombuffer(pair_marks(), np.uint8) if pair_marks else None

        def spilled(keep: int) -> Iterator[pa.RecordBatch]:
            for lang, trie in tries.items():
                yield from _run(lang, ids[lang].words, *trie.spill(keep // len(tries)))

        for lang, words in _numbered(batches, ids, marks()):
            windows = _windows(words, ids[lang].hashes, marked)
            tries.setdefault(lang, PhraseTrie(3 if pair_marks else 2)).add(*np.unique(windows, return_counts=True))
            if _full(ids):
                yield from spilled(0)
                ids.clear()
                tries.clear()
            elif sum(trie.windows for trie in tries.values()) > TRIE_WINDOWS:
                yield from spilled(TRIE_WINDOWS // 2)
        yield from spilled(0)

    return count


def _hash(word: Column) -> Column:
    return F.crc32(F.concat_ws("\n", "lang", word))


def _marks(phrases: DataFrame, hashed: Column) -> bytes:
    """A bit for the hash of every phrase, gathered in pieces of 4 kB."""
    place = hashed.bitwiseAND((1 << MARK_BITS) - 1)
    pieces = phrases.select(F.shiftright(place, 15).alias("piece"), place.bitwiseAND(32767).alias("bit")) \
        .groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("bits"))
    marks = bytearray(1 << MARK_BITS - 3)
    for row in pieces.toLocalIterator():
        marks[row.piece * 4096:(row.piece + 1) * 4096] = row.bits
    return bytes(marks)


def frequent_phrases(df: DataFrame, folder: str, text: str = "text", lang: str = "lang", least: int = 10) -> DataFrame:
    """The phrases of one to three words that occur ``least`` times or more: ``lang, head, tail, n``.

    ``head`` holds the first two words and ``tail`` the third, or null. The row
    with an empty ``head`` counts all words of its language. Words are parted by
    spaces and tabs, phrases end at ``.,;:!?`` and line breaks, and A-Z count as
    a-z. A null text is empty, and a null language ``und``. The counts are written
    to ``folder``, which must be on shared storage.
    """
    bound_batches(df.sparkSession)
    spark, schema = df.sparkSession, "lang string, head string, tail string, n long"
    rows = df.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))

    def merged(name: str, count: Callable) -> DataFrame:
        # No prefix of two words has more endings than there are words, so none can hold a large share of all phrases.
        (rows.mapInArrow(count, schema).repartition("lang", "head").groupBy("lang", "head", "tail").agg(F.sum("n").alias("n"))
         .where((F.col("n") >= least) | (F.col("head") == "")).write.parquet(f"{folder}/{name}"))
        return spark.read.parquet(f"{folder}/{name}")

    words = merged("words", _count_words)
    marks = spark.sparkContext.broadcast(_marks(words.where("head != ''"), _hash(F.col("head"))))
    pairs = merged("pairs", _count_windows(lambda: marks.value))
    first, second = F.substring_index("head", " ", 1), F.substring_index("head", " ", -1)
    pair_marks = spark.sparkContext.broadcast(_marks(pairs, _hash(first) * PAIR_FACTOR + _hash(second)))
    triples = merged("triples", _count_windows(lambda: marks.value, lambda: pair_marks.value))
    return words.unionByName(pairs).unionByName(triples)


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, covered_percent: int = 50,
                 most: int = 2000) -> DataFrame:
    """The phrases of two and three words that hold together best, up to ``most`` for each language.

    A phrase that occurs ``a`` times, at least ``least``, is cut into two parts
    that occur ``l`` and ``r`` times. Its score is the whole part of 10**6 * a * a
    / (l * r), at the cut where that is lowest (of equal ones, the first). A phrase
    is left out if ``covered_percent`` of its occurrences, or more, lie in one
    longer phrase. Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being
    all words of the language; equal scores are ranked by ``a``, then by the bytes
    of the phrase. Without frequent phrases, the result is empty.
    """
    spark, folder = df.sparkSession, new_run_folder(df.sparkSession, "phrases")
    frequent = frequent_phrases(df, folder, text, lang, least)
    short, space = frequent.where("tail is null"), F.instr("head", " ") > 0
    words = short.where(~space).select("lang", F.col("head").alias("word"), "n")
    # A phrase is at most as frequent as its parts, so all of them are among the frequent ones.
    (short.where(space).select("lang", F.col("head").alias("phrase"), F.col("n").alias("a"),
                               F.substring_index("head", " ", 1).alias("first"), F.substring_index("head", " ", -1).alias("last"))
     .join(words.select("lang", F.col("word").alias("first"), F.col("n").alias("first_n")), ["lang", "first"])
     .join(words.select("lang", F.col("word").alias("last"), F.col("n").alias("last_n")), ["lang", "last"])
     .select("lang", "phrase", "a", "first_n", "last_n").write.parquet(f"{folder}/pairs_of_words"))
    pairs = spark.read.parquet(f"{folder}/pairs_of_words")

    def part(name: str) -> DataFrame:
        return pairs.select("lang", F.col("phrase").alias(name), F.struct("a", "first_n", "last_n").alias(f"{name}_n"))

    triples = (frequent.where("tail is not null")
               .select("lang", F.concat_ws(" ", "head", "tail").alias("phrase"), F.col("n").alias("a"), F.col("head").alias("left"),
                       F.concat_ws(" ", F.substring_index("head", " ", -1), "tail").alias("right")))
    longest = (triples.select("lang", "a", F.explode(F.array("left", "right")).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    whole = (pairs.join(longest, ["lang", "phrase"], "left")
             .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
             .select("lang", "phrase", "a", F.array(F.struct(F.col("first_n").alias("l"), F.col("last_n").alias("r"))).alias("cuts")))
    cut = (triples.join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"])
           .select("lang", "phrase", "a", F.array(
               F.struct(F.col("left_n.first_n").alias("l"), F.col("right_n.a").alias("r")),
               F.struct(F.col("left_n.a").alias("l"), F.col("right_n.last_n").alias("r"))).alias("cuts")))
    exact = "decimal(19, 0)"  # products of counts may pass 64 bits
    score = F.expr(f"transform(cuts, (c, k) -> struct(1000000 * (cast(a as {exact}) * cast(a as {exact}))"
                   f" div (cast(c.l as {exact}) * cast(c.r as {exact})) as score, k, c.l, c.r))")
    best = whole.unionByName(cut).withColumn("cut", F.array_min(score)).select("lang", "phrase", "a", "cut.*")
    for groups in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))], ["lang"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return (best
            .join(words.where("word = ''").select("lang", "n"), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
