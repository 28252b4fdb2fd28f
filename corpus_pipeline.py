"""From raw documents to a tokenized training mix.

Each stage takes the documents that the stage before kept and the folder of the
other tables, and returns documents with all their columns; the last one adds
``token_ids``. Between stages the documents are written as Parquet and read
again, so a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm import compression_quality, divergence_rules, near_duplicates, prefix_bpe, source_mix
from reelsync.llm.batches import spare_name
from reelsync.session import new_run_folder


def _where(made: DataFrame, condition, documents: DataFrame) -> DataFrame:
    return made.where(condition).select(*[F.col(f"`{name}`") for name in documents.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier finds more likely bad than good."""
    model = compression_quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = spare_name(docs, "score")
    return _where(compression_quality.score_quality(docs, model, score=score), F.col(score) >= 0.5, docs)


def keep_regular_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, or unlike every language of the corpus."""
    references = divergence_rules.language_references(docs)
    rules = spare_name(docs, "rules")
    return _where(divergence_rules.apply_rules(docs, references, verdict=rules), F.col(f"{rules}.kept"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    return near_duplicates.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources towards their target weights: documents are left out, kept or repeated, and shuffled."""
    mix = spare_name(docs, "mix")
    return source_mix.mixed_rows(source_mix.mix_sources(docs, mix=mix), mix=mix)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the byte-level BPE ids of every text as ``token_ids``."""
    return prefix_bpe.encode_text(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_regular_texts),
    ("near-duplicates", keep_one_of_each),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's rows."""
    folder, docs = new_run_folder(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
