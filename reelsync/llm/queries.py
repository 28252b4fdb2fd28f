"""The corpus operators applied to the tables of a snapshot folder.

Each function takes the session and the folder and returns what its operator
finds for the whole table, with digests in place of long texts and id lists.
Tokenizer files are read from ``tokenizer_dir``, by default the folder named by
the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm import (
    chat_format, compression_quality, divergence_rules, license_rules, merkle_manifest, near_duplicates, phrase_mining,
    piece_table, prefix_bpe, source_mix, token_files, toxicity_neighbours, vector_search,
)
from reelsync.session import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE of every document and back: token count and digests of the ids and of the decoded bytes."""
    ranks = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    encoded = prefix_bpe.encode_text(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    decoded = prefix_bpe.decode_ids(F.col("token_ids"), spark, ranks)
    return (encoded.select("doc_id", "token_ids", decoded.alias("decoded"))
            .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def token_file_contents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to addressable token files and read every document back from them."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"),
                                  _tokenizer_file(tokenizer_dir, "word_bpe_49k.json"), path, end_id=1)
    return token_files.read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of the assistant's texts, which a loss covers."""

    @F.arrow_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        template, rows = chat_format.MarkedTurns, []
        for text, turns in zip(formatted.to_pylist(), spans.to_pylist()):
            found = template.read(text)
            loss = "".join(template.unescape(text[turn["text_start"]:turn["text_stop"]])
                           for turn in turns if turn["role"] == "assistant")
            said = "".join(f"{role}\n{words}\n" for role, words in found)
            rows.append((len(found), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                         hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        return pa.StructArray.from_arrays([pa.array(list(x), kind) for x, kind in zip(zip(*rows), kinds)], list(names))

    made = chat_format.format_conversations(conversations)
    return (made.select("conv_id", "rewrites_history", read_back("formatted", "turns").alias("read"))
            .select("conv_id", "read.*", "rewrites_history"))


def _remainder(divisor: int):
    """The remainder of a hash of the document id, which holds rows out of training; null without an id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; the third of the rows marked ``held_out`` lends no labels."""
    documents, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _remainder(3) == 1
    model = compression_quality.fit_quality(documents, _table(spark, folder, "labels").where(~held_out))
    return compression_quality.score_quality(documents, model, score="score").select(
        "doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with its evidence; the fifth of the rows marked ``held_out`` lends no labels."""
    documents, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _remainder(5) == 0
    model = toxicity_neighbours.fit_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    return toxicity_neighbours.score_toxicity(documents, model, score="score", evidence="evidence").select(
        "doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, against references from the whole corpus."""
    documents = _table(spark, folder, "documents")
    references = divergence_rules.language_references(documents)
    return divergence_rules.apply_rules(documents.select("doc_id", "text", "lang"), references).select("doc_id", "rules.*")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document shows, with the sentences that show them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return license_rules.find_licences(documents).select("doc_id", "licences", "licence_sentences")


def source_mix_words(spark: SparkSession, folder: str) -> DataFrame:
    """Write a mix by source weights, and read back how many words it takes of every document.

    Beside them stand the size and the target of the document's source. Equal
    rows are drawn together, so each has an equal share of what the mix holds of them."""
    path, key = new_run_folder(spark, "mix"), ["doc_id", "source", "text_hash"]
    mixed = source_mix.mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    source_mix.mixed_rows(mixed).write.option("compression", "zstd").parquet(path)
    hashed = F.xxhash64("text").alias("text_hash")
    taken = spark.read.parquet(path).select("doc_id", "source", hashed, source_mix.word_count(F.col("text")).alias("taken"))
    rows = mixed.select("doc_id", "source", hashed, "mix.size", "mix.source_size", "mix.target")
    # Documents and mixed rows meet in one grouping: no join, and a missing document has taken nothing.
    own = F.struct("size", "source_size", "target")
    met = (rows.select(*key, own.alias("own"), F.lit(0).cast("long").alias("taken"))
           .unionByName(taken.withColumn("own", F.lit(None)))
           .groupBy(*key).agg(F.first("own", ignorenulls=True).alias("own"), F.count("own").alias("rows"),
                              F.sum("taken").alias("taken")))
    share = F.expr("taken div `rows`").alias("taken")
    return met.select("doc_id", "own.*", share, F.explode(F.expr("array_repeat(0, int(`rows`))")).alias("equal")).drop("equal")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.duplicate_classes(_table(spark, folder, "documents")).select("doc_id", "class_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    embeddings = _table(spark, folder, "embeddings")
    return vector_search.search(embeddings, embeddings.where(F.col("vec_id") % 50 == 0), k=5)


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against a manifest of all of them, after the line breaks of about half were lost."""
    path, columns = new_run_folder(spark, "manifest"), ["doc_id", "source", "lang", "n_chars", "text"]
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    merkle_manifest.write_manifest(
        _table(spark, folder, "documents"), path, columns, key="doc_id", group="source",
        keep={"received": merkle_manifest.row_digest([*map(F.col, columns[:-1]), received])})
    proofs = merkle_manifest.prove(spark, path)
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["after"])), "")
    return (proofs.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          merkle_manifest.folded(F.col("kept.received"), F.col("steps")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def piece_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and back: token count and digests of the ids and of the decoded text."""
    model = _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    encoded = piece_table.encode_text(_table(spark, folder, "documents").select("doc_id", "text"), model)
    decoded = piece_table.decode_ids(F.col("piece_ids"), spark, model)
    return (encoded.select("doc_id", "piece_ids", decoded.alias("decoded"))
            .select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return phrase_mining.collocations(_table(spark, folder, "documents"))
