"""Rules that reject texts whose make-up diverges from every language in the corpus.

Two histograms describe a text: the classes of its characters, and its common
words. Each is compared with the references of all languages by the
Jensen-Shannon distance (0: alike, 1: nothing shared). A text passes if one
language is near enough in both. Short texts have ragged histograms, so a
distance counts only from a minimum length on. A text in a language that has too
few words for a reference is judged by its counts only.

References are summed over all documents of a language: a few hundred numbers
for each, however large the corpus is.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm.batches import bound_batches, texts_of

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: A word is common in a language if it makes up this share of the language's words: so there are at most 200 for each.
COMMON_WORD_SHARE = 1 / 200
#: A language has a reference from this many words on, whatever else the corpus holds: a common word then occurs
#: ten times or more.
LEAST_REFERENCE_WORDS = 2_000
#: Rarer words are not passed on from one batch; a common word's count is low by this share at most.
BATCH_SHARE = COMMON_WORD_SHARE / 50

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Words a text needs before its common words are compared; characters before their classes are.
LEAST_WORDS_COMPARED = 50
LEAST_CHARS_COMPARED = 200
FARTHEST_CLASSES = 0.25
FARTHEST_WORDS = 0.4

CLASSES = ("lower", "upper", "digit", "space", "punctuation", "symbol", "other")
_BY_CATEGORY = {"Ll": 0, "Lo": 0, "Lm": 0, "Lu": 1, "Lt": 1, "N": 2, "Z": 3, "P": 4, "S": 5}


@lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    """The class of every code point. Combining marks count as letters; the symbols of ``SYMBOLS`` as symbols."""
    table = np.full(0x110000, CLASSES.index("other"), np.uint8)
    for point in range(0x30000):
        category = unicodedata.category(chr(point))
        table[point] = _BY_CATEGORY.get(category, _BY_CATEGORY.get(category[0], 0 if category[0] == "M" else 6))
    table[[ord(c) for c in WHITE_SPACE]] = CLASSES.index("space")
    table[[ord(c) for c in SYMBOLS]] = CLASSES.index("symbol")
    return table


def class_counts(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.bincount(class_table()[points], minlength=len(CLASSES))


def repeated_words(words: list) -> int:
    """The words that lie in a window of three which occurs twice or more in the text."""
    if len(words) < 4:
        return 0
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.array(list(map(number.__getitem__, words)), np.int64)
    codes = ids[:-2] * len(number) + ids[1:-1]
    if len(number) >= 1 << 21:  # three such numbers do not fit into 64 bits
        codes = np.unique(codes, return_inverse=True)[1]
    codes = codes * len(number) + ids[2:]
    ordered = np.sort(codes)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    again = np.pad(repeated[np.minimum(np.searchsorted(repeated, codes), len(repeated) - 1)] == codes, 2)
    return int(np.count_nonzero(again[2:] | again[1:-1] | again[:-2]))


def base_counts(text: str) -> dict[str, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text."""
    words = text.encode().split()  # as bytes, only ASCII white space parts words
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, WHITE_SPACE)),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated_words(words)}


def entropy(shares: np.ndarray) -> np.ndarray:
    logs = np.log2(shares, out=np.zeros_like(shares), where=shares > 0)
    return -(shares * logs).sum(axis=-1)


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance of each row of counts from the reference counts; 1 for a row without any."""
    sums = counts.sum(axis=1, keepdims=True)
    p, q = counts / np.maximum(sums, 1), reference / max(reference.sum(), 1)
    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.where(sums[:, 0] > 0, np.sqrt(np.clip(divergence, 0, 1)), 1.0)


@dataclass(frozen=True)
class LanguageReference:
    """Character classes and common words of one language; the last word count is that of all other words."""
    language: str
    classes: np.ndarray
    words: dict[str, int]
    word_counts: np.ndarray


def language_references(documents: DataFrame, text: str = "text", language: str = "lang") -> list[LanguageReference]:
    """The references of all languages that have enough words in ``documents`` for a stable histogram.

    Texts without a language lend nothing. An empty table has no references."""
    bound_batches(documents.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, classes = {}, {}
            for lang, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                words.setdefault(lang, Counter()).update(text.lower().split())
                classes[lang] = classes.get(lang, 0) + class_counts(text)
            rows = []
            for lang, found in words.items():
                total = found.total()
                rows += [(lang, "words", "", total)] + [(lang, "class", str(i), int(n)) for i, n in enumerate(classes[lang])]
                rows += [(lang, "word", word, n) for word, n in found.items() if n >= BATCH_SHARE * total]
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "kind", "item", "n"])

    rows = documents.select(F.col(f"`{language}`").alias("lang"), F.col(f"`{text}`").alias("text"))
    sums = (rows.where(F.col("lang").isNotNull()).mapInArrow(counted, "lang string, kind string, item string, n long")
            .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))
    # Written once: the corpus is not counted again for the second look at the sums.
    sums = sums.checkpoint()
    totals = sums.where("kind = 'words'").select("lang", F.col("n").alias("total"))
    known = totals.where(F.col("total") >= LEAST_REFERENCE_WORDS)
    found = (sums.join(F.broadcast(known), "lang")
             .where((F.col("kind") != "word") | (F.col("n") >= COMMON_WORD_SHARE * F.col("total"))).collect())
    references = []
    for lang in sorted({row.lang for row in found}):
        own = [row for row in found if row.lang == lang]
        words = sorted((row.item, row.n) for row in own if row.kind == "word")
        classes = {int(row.item): row.n for row in own if row.kind == "class"}
        common = np.array([n for _, n in words], float)
        references.append(LanguageReference(
            lang, np.array([classes.get(i, 0) for i in range(len(CLASSES))], float),
            {word: i for i, (word, _) in enumerate(words)}, np.r_[common, own[0].total - common.sum()]))
    return references


def distances(texts: list[str], references: list[LanguageReference]) -> tuple[np.ndarray, np.ndarray]:
    """For each text (rows) and reference (columns), the distance of the character classes and of the common words."""
    classes = np.array([class_counts(text) for text in texts], float).reshape(-1, len(CLASSES))
    by_class, by_word = (np.zeros((len(texts), len(references))) for _ in range(2))
    # One pass over the words for all languages; the last place takes the words that are common in none.
    places = {word: i for i, word in enumerate(sorted({word for own in references for word in own.words}))}
    find, size = places.get, len(places) + 1
    words = np.array([np.bincount([find(word, size - 1) for word in text.lower().split()], minlength=size)
                      for text in texts], float).reshape(-1, size)
    totals = words.sum(axis=1)
    for column, reference in enumerate(references):
        own = words[:, [places[word] for word in reference.words]]
        by_class[:, column] = js_distance(classes, reference.classes)
        by_word[:, column] = js_distance(np.c_[own, totals - own.sum(axis=1)], reference.word_counts)
    return by_class, by_word


RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "kept boolean, class_distance double, word_distance double")


def judge(texts: list[str], languages: list[str | None], references: list[LanguageReference]) -> list[dict]:
    """The counts and the verdict for each text, with its distances from the nearest reference.

    The distances do not count for a text whose language has no reference."""
    by_class, by_word = distances(texts, references)
    comparable = {None} | {reference.language for reference in references}
    rows = []
    for text, language, classes, words in zip(texts, languages, by_class, by_word):
        row = base_counts(text)
        failed = row["n_words"] < LEAST_WORDS or 100 * row["n_repeat_words"] > MOST_REPEATED_PERCENT * row["n_words"]
        # The share of each limit that a distance takes up, where the text is long enough for it.
        used = np.maximum(classes / FARTHEST_CLASSES * (len(text) >= LEAST_CHARS_COMPARED),
                          words / FARTHEST_WORDS * (row["n_words"] >= LEAST_WORDS_COMPARED))
        near = int(used.argmin()) if len(used) else None
        regular = near is None or language not in comparable or bool(used[near] <= 1)
        rows.append(row | {"base_failed": failed, "kept": not failed and regular,
                           "class_distance": None if near is None else float(classes[near]),
                           "word_distance": None if near is None else float(words[near])})
    return rows


def apply_rules(df: DataFrame, references: list[LanguageReference], text: str = "text",
                verdict: str = "rules", language: str = "lang") -> DataFrame:
    """Add the struct ``verdict`` with the counts, ``base_failed`` and ``kept`` for every whole text.

    Null texts count as empty, and empty texts fail. Without a reference for
    the text's language, only the counts decide; a text of unknown language is
    compared with all references. A column called like ``verdict`` is replaced; all rows
    and other columns are kept."""
    bound_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(references)

    @F.arrow_udf(RESULT)
    def judged(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
        kind = pa.struct(list(zip([part.split()[0] for part in RESULT.split(", ")], kinds)))
        for column, named in columns:
            texts, languages = texts_of(column), named.to_pylist()
            yield pa.array([row for i in range(0, len(texts), 200)
                            for row in judge(texts[i:i + 200], languages[i:i + 200], shared.value)], kind)

    return df.withColumn(verdict, judged(F.col(f"`{text}`"), F.col(f"`{language}`")))
