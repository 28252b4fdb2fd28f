"""Phrase mining against a plain count in one place."""

import re
from collections import Counter, defaultdict

import pytest

from reelsync.llm import phrase_mining


def _plain(rows, least, covered, most):
    """The same result from a counter of all phrases of each language."""
    langs = defaultdict(list)
    for lang, text in rows:
        langs[lang or "und"].append(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for lang, texts in langs.items():
        count = Counter()
        for text in texts:
            for piece in re.split(r"[.,;:!?\n-\r]", text):
                words = re.findall(r"[^ \t]+", piece)
                count.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        n = sum(c for phrase, c in count.items() if len(phrase) == 1)
        frequent = {phrase: c for phrase, c in count.items() if len(phrase) > 1 and c >= least}
        kept = []
        for phrase, a in frequent.items():
            if any(phrase in (longer[:2], longer[1:]) and 100 * c >= covered * a for longer, c in frequent.items() if len(longer) > len(phrase)):
                continue
            score, _, l, r = min((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                 for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, rank, phrase.decode(), -a, l, r, n, -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("windows, container, words, split", [(1_500_000, 4096, 500_000, 1 << 21), (40, 5, 60, 64)])
def test_phrases_equal_a_plain_count(spark, documents, monkeypatch, windows, container, words, split):
    # The second case spills, bursts and numbers words anew all the time. Functions by value carry the small limits.
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(phrase_mining)
    for name, value in (("TRIE_WINDOWS", windows), ("CONTAINER_WINDOWS", container), ("NUMBERED_WORDS", words), ("SPLIT_BYTES", split)):
        monkeypatch.setattr(phrase_mining, name, value)
    try:
        odd = spark.createDataFrame([("fr", "a b c.A B\tc  a b,d\x0ba b \x1c x É é a b c") for _ in range(4)]
                                    + [(None, "o o o o o o o o o"), ("fr", None)], "lang string, text string")
        table = documents.select("lang", "text").unionByName(odd)
        made = phrase_mining.collocations(table, least=3, covered_percent=60, most=40)
        assert sorted(map(tuple, made.collect())) == _plain(table.collect(), 3, 60, 40)
    finally:
        cloudpickle.unregister_pickle_by_value(phrase_mining)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_001
    rows = [("en", "", None, 9 * big), ("en", "x", None, big + 7), ("en", "y", None, big + 9), ("en", "x y", None, big)]
    monkeypatch.setattr(phrase_mining, "frequent_phrases", lambda *_: spark.createDataFrame(rows, "lang string, head string, tail string, n long"))
    row = phrase_mining.collocations(spark.range(0)).first()
    assert (row.phrase, row.n, row.score) == ("x y", 9 * big, 10**6 * big * big // ((big + 7) * (big + 9)))


def test_no_phrases(spark, documents):
    assert phrase_mining.collocations(documents.limit(0)).count() == 0
