"""Encoders against their libraries, edits, random access and file round trips."""

import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from reelsync.llm import prefix_bpe, token_files


def _pair(tokenizer_dir):
    ranks = prefix_bpe.read_ranks(open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb").read())
    return prefix_bpe.PrefixEncoder(ranks), tiktoken.Encoding(
        "own", pat_str=prefix_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encodings_and_edits_equal_plain_merging(tokenizer_dir):
    own, library = _pair(tokenizer_dir)
    rng = random.Random(3)
    for alphabet in ("aaab", "ab \n", "the sing", "é漢🙂a' s", "  \n\tx", "0123=-_.,"):
        for _ in range(150):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 60)))
            assert own.encode(text) == library.encode_ordinary(text)
            edited = prefix_bpe.EncodedText(own, text)
            for _ in range(3):
                a, b = sorted(rng.randint(0, len(edited.text)) for _ in range(2))
                edited.replace(a, b, "".join(rng.choices(alphabet, k=rng.randint(0, 4))))
                assert edited.ids == library.encode_ordinary(edited.text)


def test_columns_are_encoded_and_decoded_whole(spark, documents, tokenizer_dir):
    path, (_, library) = f"{tokenizer_dir}/byte_bpe_50k.tiktoken", _pair(tokenizer_dir)
    made = prefix_bpe.encode_text(documents.withColumnRenamed("n_chars", "token_ids"), path)
    rows = made.select("text", "token_ids", prefix_bpe.decode_ids(made.token_ids, spark, path).alias("back")).collect()
    assert len(rows) == documents.count() and made.columns.count("token_ids") == 1
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "") and row.back == (row.text or "").encode()
    assert prefix_bpe.encode_text(documents.limit(0), path).count() == 0


def test_codes_give_any_token():
    ids = np.random.default_rng(1).choice([0, 3, 255, 256, 65535, 65536, 2**31], 5000).astype(np.uint32)
    codes = token_files.AddressableCodes(*token_files.AddressableCodes.pack(ids))
    at = np.random.default_rng(2).integers(0, 5000, 700)
    assert (codes.at(at) == ids[at]).all() and (codes.span(0, 5000) == ids).all() and (codes.span(77, 1999) == ids[77:1999]).all()


def test_files_hold_all_documents_in_order(spark, documents, tokenizer_dir, tmp_path, monkeypatch):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    tokenizer.encode_special_tokens = True
    token_files.write_token_files(documents, f"{tokenizer_dir}/word_bpe_49k.json", str(tmp_path / "f"), end_id=1)
    rows = sorted(token_files.read_documents(spark, str(tmp_path / "f")).collect(), key=lambda r: r.start)
    stream = [i for r in rows for i in np.frombuffer(r.ids, "<u4").tolist()]
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in documents.collect()), key=lambda i: (i is not None, i))
    want = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in documents.collect()}
    at = 0
    for r in rows:
        assert r.start == at and np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id]
        at += r.n_tokens
    window = token_files.read_window(spark, str(tmp_path / "f"), 100, 50).orderBy("position").collect()
    assert [r.id for r in window] == stream[100:150]


def test_remembered_words_equal_plain_encoding(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(token_files, "MEMO_WORDS", 300)  # words are forgotten many times
    encoder, rng = token_files.WordEncoder(open(f"{tokenizer_dir}/word_bpe_49k.json", "rb").read()), random.Random(3)
    alphabets = ("abAB,.'s  \n", "aé́कक़Å ,.x", "\x1c\x1f\x85\xa0 　 ab.", "İSΣς'Ssß 12,3. 4", "한하 🙂‍,.a")
    for _ in range(1500):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(0, 60)))
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode_packed(text), "<u4").tolist() == want
