"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of TF-IDF vectors over all terms that depend on
the label, however many and however rare they are. Chance decides which terms
count, not a number of them: a share of ``FALSE_TERMS`` at most is kept by
accident. The examples form an inverted index of sparse posting lists that are
cut into blocks; a block's largest weights bound what any example in it can
reach, so blocks that cannot hold one of the nearest are skipped and the result
is still exact. The nearest examples vote by their similarity, and a
logistic calibration on other labelled texts turns the votes into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm.batches import bound_batches, texts_of
from reelsync.llm.labelled import class_share, fit_logistic, labelled_sample, probability

#: Labelled texts of each class that a model is fitted on at most.
SAMPLE_ROWS = 3_000
#: One in so many of them serves to calibrate the votes; the others are the examples.
CALIBRATE_EVERY = 4
#: The share of kept terms that may depend on the label by chance only.
FALSE_TERMS = 0.01
#: Terms in so few examples that chance alone would give a clearer split than this more often are not tested.
TESTABLE = 1e-4
NEIGHBOURS = 10
BLOCK_EXAMPLES = 32
#: Blocks that are looked into at a time, best bounds first.
BLOCKS_AT_ONCE = 8

_words = re.compile(r"\w+").findall


def terms(text: str) -> Counter:
    """A text's terms and how often they occur: lower-case words, and as ``abcd*`` the beginnings of longer words."""
    found = Counter(_words(text.lower()))
    for word, count in list(found.items()):
        for length in (4, 5):
            if len(word) > length:
                found[word[:length] + "*"] += count
    return found


def split_chance(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """How likely chance alone splits a term's texts among the classes at least so unevenly (Fisher's exact test)."""
    holders, rows = toxic + clean, all_toxic + all_clean
    log_choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    splits = range(max(0, holders - all_clean), min(holders, all_toxic) + 1)
    chances = [math.exp(log_choose(all_toxic, k) + log_choose(all_clean, holders - k) - log_choose(rows, holders))
               for k in splits]
    at = toxic - splits[0]
    return min(1.0, 2 * min(sum(chances[:at + 1]), sum(chances[at:])))


def telling_terms(counts: list[tuple[str, int, int]], all_toxic: int, all_clean: int) -> list[str]:
    """The terms that depend on the label, clearest first, from ``(term, toxic texts, clean texts)``.

    The bound on false ones holds for the list as a whole (Benjamini and Hochberg's rule)."""
    chance = lru_cache(maxsize=None)(lambda toxic, clean: split_chance(toxic, clean, all_toxic, all_clean))

    def clearest(holders: int) -> float:
        most, least = min(holders, all_toxic), max(0, holders - all_clean)
        return min(chance(most, holders - most), chance(least, holders - least))

    tested = sorted((chance(toxic, clean), term) for term, toxic, clean in counts if clearest(toxic + clean) <= TESTABLE)
    kept = [i for i, (value, _) in enumerate(tested, 1) if value <= FALSE_TERMS * i / len(tested)]
    return [term for _, term in tested[:max(kept, default=0)]]


class ExampleIndex:
    """Sparse posting lists of example vectors, cut into blocks with their maxima.

    An example is ``(id, label, terms, weights)``, with its terms as ascending numbers below ``size``."""

    def __init__(self, examples: list[tuple[int, int, np.ndarray, np.ndarray]], size: int):
        # Examples that share their strongest term stand together, which keeps the maxima tight.
        strongest = lambda example: int(example[2][example[3].argmax()]) if len(example[2]) else -1
        examples = sorted(examples, key=lambda example: (example[1], strongest(example), example[0]))
        self.ids, self.labels = (np.array([example[i] for example in examples], np.int64) for i in (0, 1))
        self.blocks = -(-len(examples) // BLOCK_EXAMPLES)
        places = np.repeat(np.arange(len(examples)), [len(example[2]) for example in examples])
        at, weights = (np.concatenate([kind([]), *[example[i] for example in examples]])
                       for i, kind in ((2, lambda x: np.array(x, np.int64)), (3, np.array)))
        lists = at * self.blocks + places // BLOCK_EXAMPLES
        order = np.lexsort((places, lists))
        self.places, self.weights = places[order], weights[order]
        #: Where the postings of each term and block begin, and their largest weight.
        self.starts = np.searchsorted(lists[order], np.arange(size * self.blocks + 1))
        self.block_max = np.zeros(size * self.blocks)
        np.maximum.at(self.block_max, lists, weights)
        self.block_max = self.block_max.reshape(size, self.blocks)

    def _cosines(self, at: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples of some blocks that share a term with a vector, and their cosines."""
        lists = (at[:, None] * self.blocks + blocks).ravel()
        starts, lengths = self.starts[lists], self.starts[lists + 1] - self.starts[lists]
        postings = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        found, which = np.unique(self.places[postings], return_inverse=True)
        return found, np.bincount(which, self.weights[postings] * np.repeat(np.repeat(weights, len(blocks)), lengths))

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The positions and cosines of the ``k`` examples nearest to a vector with
        ``weights`` at the terms ``at``; those that share no term with it are left out."""
        found, cosines, least = np.empty(0, np.int64), np.empty(0), 0.0
        bounds = weights @ self.block_max[at] * (1 + 1e-9)
        order = np.argsort(-bounds, kind="stable")
        for first in range(0, len(order), BLOCKS_AT_ONCE):
            blocks = order[first:first + BLOCKS_AT_ONCE]
            blocks = blocks[(bounds[blocks] > 0) & (bounds[blocks] >= least)]
            if not len(blocks):
                break
            near, own = self._cosines(at, weights, blocks)
            found, cosines = np.r_[found, near], np.r_[cosines, own]
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
            least = cosines[-1] if len(found) == k else 0.0
        return found, cosines


@dataclass
class ToxicityModel:
    vocabulary: dict[str, int]
    idf: np.ndarray
    index: ExampleIndex
    calibration: np.ndarray

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return weigh(terms(text), self.vocabulary, self.idf)

    def judge(self, text: str) -> tuple[float, list[tuple[int, float, int]]]:
        """The score and its evidence: id, similarity and label of the nearest examples."""
        found, cosines = self.index.nearest(*self.vector(text))
        labels = self.index.labels[found]
        score = probability(np.array([1.0, vote(cosines, labels)]), self.calibration)
        return float(score), list(zip(self.index.ids[found].tolist(), cosines.tolist(), labels.tolist()))


def weigh(found: Counter, vocabulary: dict[str, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and weights of a unit TF-IDF vector; both empty if no term is known."""
    own = sorted((vocabulary[term], count) for term, count in found.items() if term in vocabulary)
    at = np.array([i for i, _ in own], np.int64)
    weights = np.array([1 + math.log(count) for _, count in own]) * idf[at]
    return at, weights / max(math.sqrt(float(weights @ weights)), 1e-12)


def vote(cosines: np.ndarray, labels: np.ndarray) -> float:
    """The votes for class 1 less those for class 0, each by its similarity, over the number of votes."""
    return 10 * float(cosines @ (2 * labels - 1)) / max(len(labels), 1)


def document_frequencies(documents: DataFrame, vocabulary: dict[str, int]) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that hold each term, over all rows."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rows, total = shared.value, 0, np.zeros(len(shared.value), np.int64)
        for batch in batches:
            rows += batch.num_rows
            for text in texts_of(batch.column(0)):
                total[[known[term] for term in terms(text).keys() & known.keys()]] += 1
        yield pa.RecordBatch.from_pydict({"term": np.arange(-1, len(total)), "n": np.r_[rows, total]})

    sums = documents.select("text").mapInArrow(counts, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    found = np.zeros(len(vocabulary) + 1, np.int64)
    for term, n in sums:
        found[term + 1] = n
    return int(found[0]), found[1:]


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                 sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Index up to ``sample_rows`` labelled texts of each class, a quarter of them to calibrate on.

    Document frequencies are those of all ``documents``. Without labelled texts
    of both classes every text gets the share of class 1 among the labels."""
    bound_batches(documents.sparkSession)
    sample = labelled_sample(documents, labels, label, sample_rows, CALIBRATE_EVERY)
    examples = sample.where(~F.col("calibrates"))

    @F.arrow_udf("array<string>")
    def held(texts: pa.Array) -> pa.Array:
        return pa.array([list(terms(text)) for text in texts_of(texts)], pa.list_(pa.string()))

    classes = {row.label: row["count"] for row in examples.groupBy("label").count().collect()}
    toxic, clean = classes.get(1, 0), classes.get(0, 0)
    # A term in fewer examples than this cannot pass the test, whatever their labels.
    least = next((n for n in range(1, min(toxic, clean) + 1)
                  if min(split_chance(n, 0, toxic, clean), split_chance(0, n, toxic, clean)) <= TESTABLE), 1)
    counts = (examples.select("label", F.explode(held("text")).alias("term")).groupBy("term")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
              .where(F.col("toxic") + F.col("clean") >= least))
    vocabulary = {term: i for i, term in enumerate(telling_terms(list(map(tuple, counts.collect())), toxic, clean))}
    rows, holding = document_frequencies(documents, vocabulary)
    idf = np.log((1 + rows) / (1 + holding)) + 1

    @F.arrow_udf("struct<at: array<long>, weights: array<double>>")
    def vectors(texts: pa.Array) -> pa.Array:
        at, weights = zip(*[weigh(terms(text), vocabulary, idf) for text in texts_of(texts)])
        return pa.StructArray.from_arrays([pa.array(at, pa.list_(pa.int64())), pa.array(weights, pa.list_(pa.float64()))],
                                          ["at", "weights"])

    made = sample.select("calibrates", "doc_id", "label", vectors("text").alias("vector")).select(
        "calibrates", "doc_id", "label", "vector.*").collect()
    made = [(held_back, doc_id, value, np.array(at, np.int64), np.array(weights, float))
            for held_back, doc_id, value, at, weights in sorted(made)]
    index = ExampleIndex([row[1:] for row in made if not row[0]], len(vocabulary))
    votes = []
    calibrate = [row for row in made if row[0]]
    for *_, at, weights in calibrate:
        near, cosines = index.nearest(at, weights)
        votes.append(vote(cosines, index.labels[near]))
    weights = fit_logistic(np.array(votes).reshape(-1, 1), np.array([row[2] for row in calibrate]),
                           class_share(labels, label))
    return ToxicityModel(vocabulary, idf, index, weights)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity",
                   evidence: str = "toxicity_evidence") -> DataFrame:
    """Add the score of every whole text and the labelled examples that it rests on.

    Null texts count as empty; a text without a known term has no evidence.
    Columns of the same names are replaced; all rows and other columns are kept."""
    bound_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)
    near = pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())])

    @F.arrow_udf("score double, evidence array<struct<doc_id: long, similarity: double, label: int>>")
    def judged(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [shared.value.judge(text) for text in texts_of(column)]
            examples = [[dict(zip(("doc_id", "similarity", "label"), x)) for x in own] for _, own in found]
            yield pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.float64()),
                                              pa.array(examples, pa.list_(near))], ["score", "evidence"])

    made = df.withColumn(evidence, judged(F.col(f"`{text}`")))
    return made.withColumns({score: F.col(f"`{evidence}`.score"), evidence: F.col(f"`{evidence}`.evidence")})
