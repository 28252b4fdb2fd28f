"""Quality, toxicity, rules and licences against brute force and held-out rows."""

import re

import numpy as np

from made_up_texts import WORDS, prose
from reelsync.llm import compression_quality, divergence_rules, license_rules, toxicity_neighbours
from reelsync.llm.queries import _remainder


def _labelled(spark):
    # Made up: bad texts shout and repeat a sign, toxic ones hold an invented insult.
    rows = [(i, prose(i).upper().replace(" ", "!! ") if i % 3 == 0 else prose(i) + (" grumblecake" if i % 4 == 1 else ""),
             int(i % 3 != 0), int(i % 3 != 0 and i % 4 == 1)) for i in range(240)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").coalesce(2)


def test_classifiers_on_held_out_rows(spark, documents):
    rows = _labelled(spark)
    labels, held_out = rows.select("doc_id", "quality", "toxic"), _remainder(3) == 1
    quality = compression_quality.fit_quality(rows, labels.where(~held_out))
    toxic = toxicity_neighbours.fit_toxicity(rows, labels.where(~held_out))
    scored = toxicity_neighbours.score_toxicity(compression_quality.score_quality(rows, quality), toxic)
    found = scored.where(held_out).collect()
    assert np.mean([(r.quality_score >= 0.5) == r.quality for r in found]) > 0.95
    assert np.mean([(r.toxicity >= 0.5) == r.toxic for r in found]) > 0.95
    odd = compression_quality.score_quality(documents, quality, score="n_chars").collect()
    assert len(odd) == documents.count() and all(0 <= r.n_chars <= 1 for r in odd)
    assert all(0 <= r.toxicity <= 1 for r in toxicity_neighbours.score_toxicity(documents, toxic).collect())


def test_models_without_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = compression_quality.fit_quality(documents, none)
    assert {r.s for r in compression_quality.score_quality(documents, model, score="s").collect()} == {0.5}
    model = toxicity_neighbours.fit_toxicity(documents, none)
    assert {r.s for r in toxicity_neighbours.score_toxicity(documents, model, score="s").collect()} == {0.5}


def test_many_rare_insults_are_learned(spark):
    # Made up: 50 invented insults, each in about 30 of 1,500 toxic texts.
    insults = ["".join(chr(97 + (i * 7 + j * j * (i + 3)) % 26) for j in range(9)) for i in range(50)]
    rows = [(i, f"{prose(i, 40)} {insults[i // 2 % 50]}" if i % 2 else prose(i, 40), i % 2) for i in range(3_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held_out = _remainder(5) == 0
    model = toxicity_neighbours.fit_toxicity(df, df.where(~held_out))
    found = toxicity_neighbours.score_toxicity(df.where(held_out), model).collect()
    assert len(found) > 400 and np.mean([(r.toxicity >= 0.5) == r.toxic for r in found]) > 0.98


def test_classes_of_long_texts_are_learned(spark):
    # Made up: the bad and toxic texts are all longer than 100,000 characters.
    rows = [(i, prose(i, 200) if i % 2 else (prose(i, 400).upper() + " grumblecake ") * 60, i % 2, 1 - i % 2) for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").repartition(4)
    held_out = _remainder(3) == 1
    quality = compression_quality.fit_quality(df, df.where(~held_out))
    toxic = toxicity_neighbours.fit_toxicity(df, df.where(~held_out))
    scored = toxicity_neighbours.score_toxicity(compression_quality.score_quality(df, quality), toxic)
    assert all((r.quality_score >= 0.5) == r.quality and (r.toxicity >= 0.5) == r.toxic
               for r in scored.where(held_out).collect())


def test_block_maxima_lose_no_neighbour():
    rng = np.random.default_rng(4)
    vectors = rng.random((300, 20)) * (rng.random((300, 20)) < 0.2)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    examples = [(i, i % 2, np.flatnonzero(vector), vector[vector > 0]) for i, vector in enumerate(vectors)]
    index = toxicity_neighbours.ExampleIndex(examples, 20)
    for _ in range(50):
        at = np.sort(rng.permutation(20)[:4])
        weights = rng.random(4)
        _, cosines = index.nearest(at, weights)
        brute = np.sort((vectors[:, at] * weights).sum(axis=1))[::-1][:10]
        assert np.allclose(cosines, brute[brute > 0])


def test_rule_counts_equal_brute_force(documents):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    texts = [r.text or "" for r in documents.collect()] + ["a b c a b c\n\nx\nx\n", "a a a a", "#| <>\x1c x"]
    for text in texts:
        words, lines = word.findall(text), [line for line in text.split("\n") if word.search(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)}
        assert divergence_rules.base_counts(text) == {
            "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)), "n_repeat_words": len(covered)}


def test_rules_reject_other_make_up(spark):
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(WORDS, 80)), "en") for i in range(60)]
    odd = [(100, " ".join(rng.choice(WORDS, 80)).upper(), "en"), (101, " ".join(f"{i}#{i * 7}" for i in range(90)), None), (102, None, "en")]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    made = divergence_rules.apply_rules(df, divergence_rules.language_references(df)).select("doc_id", "rules.*").collect()
    assert {r.doc_id for r in made if not r.kept} == {100, 101, 102} and {r.doc_id for r in made if r.base_failed} == {102}
    assert divergence_rules.language_references(df.limit(0)) == []


def test_small_languages_are_kept(spark):
    rng = np.random.default_rng(1)
    # Made up: three languages without a common word, of 800,000, 4,000 and 400 words.
    rows = [(f"{lang}{i}", " ".join(f"{lang}{word}" for word in rng.integers(0, 60, size)), lang)
            for lang, count, size in (("ab", 400, 2000), ("cd", 20, 200), ("ef", 2, 200)) for i in range(count)]
    df = spark.createDataFrame(rows, "doc_id string, text string, lang string")
    references = divergence_rules.language_references(df)
    assert [reference.language for reference in references] == ["ab", "cd"]
    assert divergence_rules.apply_rules(df, references).where("not rules.kept").count() == 0


def test_licences_by_sentence_and_order(spark):
    wrapped = ("Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided "
               "that the following conditions are met:\nRedistributions of source code must retain the above copyright notice, "
               "this list of conditions and the following disclaimer.")
    texts = ["Some text. Released under the MIT License.\nAll rights reserved.", wrapped, "MIT License of a kind", None, ""]
    df = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, licences long")
    found = {r.doc_id: r.licences for r in license_rules.find_licences(df).collect()}
    assert found == {0: ["MIT", "all-rights-reserved"], 1: ["BSD"], 2: [], 3: [], 4: []}


NOTICES = {
    "Apache-2.0": """# The ASF licenses this file to You under the Apache License, Version 2.0
# (the "License"); you may not use this file except in compliance with
# the License.  You may obtain a copy of the License at
#
#    http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
""",
    "MIT": """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
""",
    "GPL-3.0": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
""",
    "CC-BY-4.0": "This work is licensed under a Creative Commons\nAttribution 4.0 International License.",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
""",
}
NOTICES |= {
    "LGPL-2.1": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
""",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    "Unlicense": "This is free and unencumbered software released into the public domain.\n",
    "CC-BY-SA-3.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
}
NOTICES["GPL-2.0"] = NOTICES["GPL-3.0"].replace("software:", "software;").replace("Foundation,", "Foundation;").replace("version 3", "version 2")


def test_published_notices_as_wrapped(spark):
    texts = list(NOTICES.items()) + [("Apache-2.0", NOTICES["Apache-2.0"].split("(the \"License\"); ")[1].replace("you may", "You may", 1))]
    df = spark.createDataFrame([(name, f"import os\n\n{text}\nSome more.") for name, text in texts], "name string, text string")
    for row in license_rules.find_licences(df).collect():
        assert row.licences == [row.name], row
        assert row.licence_sentences[0].position >= 2


def test_licences_named_inside_sentences(spark):
    texts = ["This project is licensed under the MIT License.", "See LICENSE; all code is under the MIT\nLicense, as is the logo.",
             "We sat under the tree with a license.", "Not thunder the MIT License."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in license_rules.find_licences(df).collect()}
    assert found == {0: ["MIT"], 1: ["MIT"], 2: [], 3: []}


def test_every_rule_finds_its_sentences_when_wrapped(spark):
    wrapped = [(licence, "Text.\n" + ".\n".join(license_rules.SENTENCES[i].upper().replace(" ", "\n") for i in ids) + ".\nText.")
               for licence, ids in license_rules.RULES]
    df = spark.createDataFrame(wrapped, "name string, text string")
    assert all(row.name in row.licences for row in license_rules.find_licences(df).collect())
