"""Text quality from how well two zstandard dictionaries compress a text.

One dictionary is trained on good and one on bad labelled texts. A text is cut
into short blocks, and each block is compressed with either dictionary: short
blocks hold little to learn from themselves, so the sizes show which kind of
text they resemble. The difference of the sizes over their sum, and how much
the whole text shrinks without a dictionary (repetition), become a
probability by a logistic calibration on other labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsync.llm.batches import bound_batches, texts_of
from reelsync.llm.labelled import class_share, fit_logistic, labelled_sample, probability

BLOCK_BYTES = 400
DICTIONARY_BYTES = 300_000
BLOCKS_PER_TEXT = 4
#: Labelled texts of each class that a model is fitted on at most.
SAMPLE_ROWS = 4_000
LEVEL = 3


def _compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    data = None
    if dictionary is not None:
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _some_blocks(texts: pa.Array) -> pa.Array:
    """A few random blocks of each text, the same ones in every run."""
    made = []
    for text in texts_of(texts):
        own = _blocks(text.encode())
        made.append([own[i] for i in np.random.default_rng(len(own)).permutation(len(own))[:BLOCKS_PER_TEXT]])
    return pa.array(made, pa.list_(pa.binary()))


def _train(blocks: list[bytes]) -> bytes:
    """A dictionary from blocks of texts; the plain blocks if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES]


def _blocks(data: bytes) -> list[bytes]:
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


@lru_cache(maxsize=2)
def _measure(good: bytes, bad: bytes):
    """A function from a text to its two features."""
    with_good, with_bad, plain = (_compressor(data).compress for data in (good, bad, None))

    def features(text: str) -> tuple[float, float]:
        data = text.encode()
        if not data:
            return 0.0, 0.0
        blocks = _blocks(data)
        as_good, as_bad = sum(len(with_good(b)) for b in blocks), sum(len(with_bad(b)) for b in blocks)
        return 10 * (as_bad - as_good) / (as_bad + as_good), 10 * min(0.0, math.log(len(plain(data)) / len(data)))

    return features


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of good quality. Empty texts have no features and get what is left, the intercept."""
        features = _measure(self.good, self.bad)
        x = np.array([(1.0, *features(text)) for text in texts]).reshape(-1, 3)
        return probability(x, np.array(self.weights))


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on up to ``sample_rows`` labelled texts of each class; other columns and rows without a label are ignored.

    Without labelled texts of both classes, every text gets the share of good
    ones among the labels (a half if there are none).
    """
    bound_batches(documents.sparkSession)
    sample = labelled_sample(documents, labels, label, sample_rows)
    blocks = F.arrow_udf(_some_blocks, "array<binary>")("text").alias("blocks")
    rows = sample.where(~F.col("calibrates")).select("label", "place", blocks).collect()
    good, bad = (_train([block for row in sorted(rows) if row.label == kind for block in row.blocks]) for kind in (1, 0))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([_measure(good, bad)(text) for text in texts_of(texts)], pa.list_(pa.float64()))

    held = sorted(sample.where("calibrates").select("label", "place", features("text").alias("features")).collect())
    weights = fit_logistic(np.array([row.features for row in held]).reshape(-1, 2), np.array([row.label for row in held]),
                           class_share(labels, label))
    return QualityModel(good, bad, tuple(weights.tolist()))


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", score: str = "quality_score") -> DataFrame:
    """Add ``score``, the probability that a whole text is of good quality.

    Null texts count as empty. A column that is already called ``score`` is
    replaced; all rows and other columns are kept."""
    bound_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(shared.value.score(texts_of(column)))

    return df.withColumn(score, scored(F.col(f"`{text}`")))
