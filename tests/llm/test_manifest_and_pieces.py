"""Merkle proofs against a plain fold, and SentencePiece ids against the library."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelsync.llm import merkle_manifest, piece_table, queries

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def _digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(row):
    return _digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def _climb(nodes):
    """The root of some nodes and, for each of them, the digests beside its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 3 * 3
            paths[i].append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 3])))
        nodes, at = [_digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [place // 3 for place in at]
    return nodes[0], paths


def _expected(rows):
    """``(doc_id, leaf, subroot, root, steps)`` of all rows, computed in one place."""
    groups = {}
    for row in rows:
        groups.setdefault(row["source"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, _leaf(row), row["doc_id"]))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = [_climb([leaf for *_, leaf, _ in sorted(groups[s], key=lambda x: x[:3])]) for s in order]
    root, above = _climb([subroot for subroot, _ in subtrees])
    return sorted((str(doc_id), leaf, subroot, root, inner + outer)
                  for s, (subroot, paths), outer in zip(order, subtrees, above)
                  for (*_, leaf, doc_id), inner in zip(sorted(groups[s], key=lambda x: x[:3]), paths))


def _found(proofs):
    return sorted((str(r.key), r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in proofs.collect())


def test_proofs_equal_a_plain_fold(spark, documents, tmp_path):
    merkle_manifest.write_manifest(documents, str(tmp_path / "m"), COLUMNS, "doc_id", "source")
    assert _found(merkle_manifest.prove(spark, str(tmp_path / "m"))) == _expected([r.asDict() for r in documents.collect()])


def test_sources_of_several_blocks(spark, tmp_path, monkeypatch):
    rows = [{"doc_id": i, "source": "big" if i % 50 else f"s{i}", "lang": None, "n_chars": i, "text": str(i)} for i in range(2300)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    merkle_manifest.write_manifest(table, str(tmp_path / "m"), COLUMNS, "doc_id", "source", {"url": F.lit("u")})
    want, proofs = _expected(rows), merkle_manifest.prove(spark, str(tmp_path / "m"))
    assert _found(proofs) == want
    assert proofs.where(merkle_manifest.folded(F.col("leaf"), F.col("steps")) != F.col("root")).count() == 0
    some = merkle_manifest.prove(spark, str(tmp_path / "m"), spark.createDataFrame([(3,), (50,), (2299,), (9999,)], "k long"))
    assert _found(some) == [x for x in want if x[0] in ("3", "50", "2299")]


def test_only_changed_documents_fail(spark, documents, tmp_path):
    documents.where("doc_id is not null").write.parquet(str(tmp_path / "documents.parquet"))
    made, kept = queries.manifest_proofs(spark, str(tmp_path)).collect(), documents.where("doc_id is not null").collect()
    broken = {r.doc_id for r in kept if zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (r.text or "")}
    assert len(made) == len(kept) and {r.doc_id for r in made if not r.verified} == broken
    want = {(leaf, _digest(*(a + b for a, b in steps))) for _, leaf, _, _, steps in _expected([r.asDict() for r in kept])}
    assert {(r.leaf, r.proof_sha256) for r in made} == want
    assert all((r.folded_root == r.root) == r.verified for r in made)


def test_empty_manifest(spark, documents, tmp_path):
    merkle_manifest.write_manifest(documents.limit(0), str(tmp_path / "m"), COLUMNS, "doc_id", "source")
    assert merkle_manifest.prove(spark, str(tmp_path / "m")).count() == 0


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return f"{tokenizer_dir}/piece_bpe_32k.model"


def test_chunks_equal_whole_texts(model_path, monkeypatch):
    monkeypatch.setattr(piece_table, "TABLE_CHUNKS", 200)  # chunks are forgotten many times
    monkeypatch.setattr(piece_table, "TOGETHER_CHARS", 300)
    table, rng = piece_table.ChunkTable(open(model_path, "rb").read()), random.Random(5)
    alphabets = ("ab  \n", "the sing ", "é漢🙂a 's ▁", "  \n\tx　\xa0", "0123=-_., ", "\x00\x01a <s></s><unk> ", "ﬁ①Ａ ́e가")
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 50))) for _ in range(3000)]
    library = SentencePieceProcessor(model_file=model_path)
    want = [b"".join(i.to_bytes(4, "little") for i in library.encode(text)) for text in texts]
    assert list(table.encode_packed(texts)) == want


def test_piece_columns_and_digests(spark, documents, model_path, tokenizer_dir, tmp_path):
    library = SentencePieceProcessor(model_file=model_path)
    made = piece_table.encode_text(documents.withColumnRenamed("n_chars", "piece_ids"), model_path)
    rows = made.select("text", "piece_ids", piece_table.decode_ids(made.piece_ids, spark, model_path).alias("back")).collect()
    assert len(rows) == documents.count() and made.columns.count("piece_ids") == 1
    for row in rows:
        assert row.piece_ids == library.encode(row.text or "") and row.back == library.decode(row.piece_ids)
    assert piece_table.encode_text(documents.limit(0), model_path).count() == 0
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.piece_round_trip(spark, str(tmp_path), tokenizer_dir).collect()
    want = {(r.doc_id, len(ids := library.encode(r.text or "")), _digest(",".join(map(str, ids))),
             _digest(library.decode(ids) if ids else "")) for r in documents.collect()}
    assert {tuple(r) for r in found} == want
