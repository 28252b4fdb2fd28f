"""Chat formatting, near-duplicates, mixing and vector search against brute force."""

import numpy as np
import pytest

from reelsync.llm import chat_format, near_duplicates, queries, source_mix, vector_search


def test_turns_are_found_and_read_back(spark):
    # Made-up chat turns that hold markers, escapes and nothing at all.
    turns = [("user", "<|end|>\n<|user|>"), ("assistant", "\\<|"), ("a|b", ""), ("assistant", "<"), ("user", "x\\")]
    text, spans = chat_format.locate_turns(chat_format.MarkedTurns(), turns)
    assert chat_format.MarkedTurns.read(text) == turns
    assert [chat_format.MarkedTurns.unescape(text[a:b]) for *_, a, b in spans] == [said for _, said in turns]
    forgetful = lambda turns: "".join(said for _, said in turns[-1:])
    assert chat_format.locate_turns(forgetful, turns)[1] is None
    rows = spark.createDataFrame([(1, 2, "assistant", None), (1, 1, None, "b"), (None, None, "user", "c")],
                                 "conv_id long, turn long, role string, text string")
    made = {r.conv_id: r for r in chat_format.format_conversations(rows).collect()}
    assert chat_format.MarkedTurns.read(made[1].formatted) == [("", "b"), ("assistant", "")] and len(made) == 2


def test_control_strings_and_probes_in_turns():
    # Made-up turns: control strings of several templates, and the first characters that could serve as probes.
    turns = [("</s>[INST]", "</s>[INST] ok [/INST]"), ("\ue000", "\ue001 <<SYS>> \\[INST] <s> <\\/s>"), ("user", "<start_of_turn><|")]
    text, spans = chat_format.locate_turns(chat_format.MarkedTurns(), turns)
    assert chat_format.MarkedTurns.read(text) == turns
    assert [chat_format.MarkedTurns.unescape(text[a:b]) for *_, a, b in spans] == [said for _, said in turns]
    assert not any(sign in text for sign in ("</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<start_of_turn>"))


def test_classes_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    base = [[f"w{rng.integers(4000)}" for _ in range(200)] for _ in range(12)]
    texts = []
    for words in base:
        for edits in (0, 0, 1, 2, 3, 12):
            own = list(words)
            for at in rng.integers(0, 200, edits):
                own[at] = f"e{rng.integers(10**6)}"
            texts.append(" ".join(own))
    texts += [None, "", "two words", "two words", "Two  words"]
    rows = [(i, text) for i, text in enumerate(texts)] + [(3, texts[3]), (None, texts[0])]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    sets = [set(near_duplicates.shingles(text or "")[0].tolist()) for _, text in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if (rows[i][1] or "") == (rows[j][1] or "") or a and b and len(a & b) >= 0.8 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in range(len(rows))):
            break
    found = near_duplicates.duplicate_classes(df).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found if r.doc_id is not None} == {i: root[k] for k, (i, _) in enumerate(rows) if i is not None}
    assert near_duplicates.keep_one(df).count() == len(set(root))


def test_mix_meets_targets_and_repeats(spark, documents):
    made = source_mix.mix_sources(documents, shard_words=300)
    rows = made.select("doc_id", "source", "mix.*").collect()
    assert len(rows) == documents.count()
    by_source = {}
    for r in rows:
        own = by_source.setdefault(r.source, [r.target, r.source_size, 0])
        own[2] += r.size * len(r.shards)
    assert abs(sum(t for t, *_ in by_source.values()) - 1.5 * sum(s for _, s, _ in by_source.values())) < 1e-6
    assert all(abs(taken - target) <= 120 and target <= 2 * size for target, size, taken in by_source.values())
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_sources(documents, shard_words=300)
                                                .select("doc_id", "source", "mix.*").collect()))
    assert source_mix.mixed_rows(made).count() == sum(len(r.shards) for r in rows)
    assert source_mix.mix_sources(documents.limit(0)).count() == 0


def test_full_sources_give_no_third_copy(spark):
    # Made up: the small source is drawn twice, and most of its documents are empty.
    rows = [(i, "a", "few words" if i % 50 == 0 else "") for i in range(2_000)] + [(i, "b", "word " * 90) for i in range(2_000, 2_300)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    made = source_mix.mix_sources(df, weights=(5, 1), shard_words=5_000).select("source", "mix.shards").collect()
    assert {len(r.shards) for r in made if r.source == "a"} == {2}
    sizes = {}
    for shard in (shard for r in made for shard in r.shards if r.source == "b"):
        sizes[shard] = sizes.get(shard, 0) + 1
    assert len(sizes) == 8 and max(sizes.values()) < 3 * min(sizes.values())


def test_columns_of_any_name_are_kept(spark):
    names = ["own_size", "own_block", "of_source", "of_block", "plan", "own_id", "own_node", "size", "target", "block", "__size", "__id"]
    df = spark.createDataFrame([(1, "a", "some words here", *names), (2, None, None, *names)],
                               ["doc_id", "source", "text", *names])
    mixed = source_mix.mix_sources(df)
    assert sorted(map(str, mixed.drop("mix").collect())) == sorted(map(str, df.collect()))
    assert source_mix.mixed_rows(mixed).columns == df.columns
    assert sorted(map(str, near_duplicates.keep_one(df).collect())) == sorted(map(str, df.collect()))


def test_mixed_words_are_read_back(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.source_mix_words(spark, str(tmp_path)).collect()
    plan = source_mix.mix_sources(documents).selectExpr(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "mix.size * size(mix.shards) taken").collect()
    assert sorted(map(str, found)) == sorted(map(str, plan))


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((400, 24))
    vectors[50:80] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (900, None), (901, [0.0] * 24), (902, [None] + [1.0] * 23), (903, [float("nan")] * 24), (904, [1.0]), (None, [1.0] * 24)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    found = vector_search.search(df, df.where("vec_id % 20 = 0")).collect()
    want = []
    for i in range(0, 400, 20):
        cosines = (vectors * vectors[i]).sum(axis=1) / (np.sqrt((vectors**2).sum(axis=1)) * np.sqrt((vectors[i]**2).sum()))
        order = [j for j in np.lexsort((np.arange(400), -cosines)) if j != i][:5]
        want += [(i, rank, int(j)) for rank, j in enumerate(order, 1)]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == want


def test_tiny_and_huge_vectors_find_their_neighbours(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((60, 16))
    sizes = [1.0, 1e-170, 1e200, 1e-300]
    plain, scaled = (spark.createDataFrame([(i, (v * (sizes[i % 4] if by else 1.0)).tolist()) for i, v in enumerate(vectors)],
                                           "vec_id long, embedding array<double>") for by in (False, True))
    want, found = (vector_search.search(df, df).orderBy("query_id", "rank").collect() for df in (plain, scaled))
    assert len(found) == 300 and [(r.query_id, r.vec_id) for r in found] == [(r.query_id, r.vec_id) for r in want]
    assert np.allclose([r.score for r in found], [r.score for r in want])


def test_edits_of_a_very_common_text_join_it(spark):
    rng = np.random.default_rng(11)
    common = [f"w{i}" for i in range(800)]
    rows = [" ".join(common)] * 50 + [" ".join(f"v{i}" for i in rng.integers(0, 10**6, 100)) for _ in range(60)]
    for i in range(40):  # 17 words of 800 differ: 0.81 alike as sets, 0.66 by weight
        words = list(common)
        for at in range(i, 782, 46):
            words[at] = f"x{i}-{at}"
        rows.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(df).collect()}
    assert found == {i: i if 50 <= i < 110 else 0 for i in range(150)}


@pytest.mark.parametrize("bucket_rows", [4, 1000])
def test_only_partner_is_found_among_relatives(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", bucket_rows)
    rng = np.random.default_rng(3)
    common = [f"w{i}" for i in range(300)]
    texts = [" ".join(common)]
    for i in range(300):  # all are about 0.65 alike; with 6 edits a text is 0.81 like the first one and like no other
        words = list(common)
        for at in rng.permutation(58)[:6 if i % 4 else 9]:
            words[5 * at + 5] = f"x{i}-{at}"
        texts.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    weights = near_duplicates.count_shingles(df)
    sets = [(found, n * weights.of(found)) for found, n in map(near_duplicates.shingles, texts)]
    root = np.arange(len(texts))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if root[i] != root[j] and near_duplicates.similarity(a, b) >= near_duplicates.SIMILARITY:
                root[root == max(root[i], root[j])] = min(root[i], root[j])
    assert 1 < len(set(root)) < 100
    found = near_duplicates.duplicate_classes(df).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))


def test_shingle_weights_do_not_depend_on_partitions(spark):
    # 59 of 1,000 texts share a passage; 50 shingles lie wholly inside it.
    passage = " ".join(f"p{i}" for i in range(54))
    texts = [" ".join(f"w{i}-{k}" for k in range(20)) + (f" {passage}" if i % 17 == 0 else "") for i in range(1000)]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    few, many = (near_duplicates.count_shingles(df.repartition(n)) for n in (2, 100))
    assert np.array_equal(few.weights, many.weights)
    found, _ = near_duplicates.shingles(passage)
    assert np.allclose(many.of(found), np.log(59 / 1000) / np.log(near_duplicates.COMMON_SHARE))
    assert (many.of(near_duplicates.shingles(texts[1])[0]) == 1).all()
