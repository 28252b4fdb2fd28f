"""Licence notices found by their sentences.

Texts are normalised and searched for the known sentences of licences. A known
sentence starts and ends where one of the text does; within it, marks and line ends
do not matter, so notices are found however they are wrapped. Known forms that begin
with "under" name a licence and count anywhere in a sentence. A text then is a short sequence of sentence
identifiers, and each rule names the identifiers that a licence shows in order;
known sentences of other licences may stand between them. Everything is built-in
functions on one row, so no rows are moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Public licence sentences and headings by identifier, in normal form: lower case, single spaces, no punctuation.
SENTENCES = {
    "apache-under": "under the apache license version 2 0",
    "apache-short-under": "under the apache license 2 0",
    "apache-terms": "under the terms of the apache license version 2 0",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license "
                    "is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-under": "under the mit license",
    "mit-terms": "under the terms of the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 "documentation files the software to deal in the software without restriction including without "
                 "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the "
                 "software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-heading": "the mit license",
    "mit-long-heading": "the mit license mit",
    "mit-short-heading": "mit license",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "mit-as-is": "the software is provided as is without warranty of any kind express or implied including but not "
                 "limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "gpl-3-under": "under the gnu general public license version 3",
    "gpl-2-under": "under the gnu general public license version 2",
    "gpl-heading": "gnu general public license",
    "gpl-3-version": "version 3 29 june 2007",
    "gpl-2-version": "version 2 june 1991",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                "general public license as published by the free software foundation either version 3 of the license "
                "or at your option any later version",
    "gpl-2-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation either version 2 of the license "
                  "or at your option any later version",
    "gpl-2-only": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license version 2 as published by the free software foundation",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty without even "
                "the implied warranty of merchantability or fitness for a particular purpose",
    "lgpl-2-free": "this library is free software you can redistribute it and or modify it under the terms of the gnu "
                   "lesser general public license as published by the free software foundation either version 2 1 of "
                   "the license or at your option any later version",
    "lgpl-3-free": "this library is free software you can redistribute it and or modify it under the terms of the gnu "
                   "lesser general public license as published by the free software foundation either version 3 of "
                   "the license or at your option any later version",
    "agpl-3-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                   "affero general public license as published by the free software foundation either version 3 of the "
                   "license or at your option any later version",
    "mpl-terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-under": "under the mozilla public license 2 0",
    "epl-terms": "under the terms of the eclipse public license 2 0",
    "epl-long-terms": "under the terms of the eclipse public license v 2 0",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                 "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-old-grant": "permission to use copy modify and distribute this software for any purpose with or without fee is "
                     "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-under": "under the isc license",
    "unlicense-free": "this is free and unencumbered software released into the public domain",
    "boost-under": "under the boost software license version 1 0",
    "zlib-as-is": "this software is provided as is without any express or implied warranty",
    "zlib-origin": "the origin of this software must not be misrepresented you must not claim that you wrote the original software",
    "cc-by-nc-name": "under cc by nc 4 0",
    "cc-by-name": "under cc by 4 0",
    "cc-by-sa-name": "under cc by sa 4 0",
    "cc-by-sa-3-name": "under cc by sa 3 0",
    "cc-by-nc-notice": "under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-notice": "under a creative commons attribution 4 0 international license",
    "cc-by-sa-notice": "under a creative commons attribution sharealike 4 0 international license",
    "cc-by-3-notice": "under a creative commons attribution 3 0 unported license",
    "cc-by-sa-3-notice": "under a creative commons attribution sharealike 3 0 unported license",
    "cc-by-sa-3-long-notice": "under the creative commons attribution sharealike 3 0 unported license",
    "cc-0-name": "under cc0 1 0",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
                  "and the following disclaimer in the documentation and or other materials provided with the distribution",
    "reserved": "all rights reserved",
}

#: Ordered rules: a licence, and sentences that show it when they follow one another in this order.
RULES = [
    ("Apache-2.0", ["apache-under"]),
    ("Apache-2.0", ["apache-short-under"]),
    ("Apache-2.0", ["apache-terms"]),
    ("Apache-2.0", ["apache-use", "apache-copy", "apache-as-is"]),
    ("MIT", ["mit-under"]),
    ("MIT", ["mit-terms"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-heading", "mit-notice"]),
    ("MIT", ["mit-long-heading", "mit-notice"]),
    ("MIT", ["mit-short-heading", "mit-notice"]),
    ("MIT", ["mit-notice", "mit-as-is"]),
    ("GPL-3.0", ["gpl-3-under"]),
    ("GPL-3.0", ["gpl-heading", "gpl-3-version"]),
    ("GPL-3.0", ["gpl-free", "gpl-hope"]),
    ("GPL-2.0", ["gpl-2-under"]),
    ("GPL-2.0", ["gpl-heading", "gpl-2-version"]),
    ("GPL-2.0", ["gpl-2-free", "gpl-hope"]),
    ("GPL-2.0", ["gpl-2-only"]),
    ("LGPL-2.1", ["lgpl-2-free"]),
    ("LGPL-3.0", ["lgpl-3-free"]),
    ("AGPL-3.0", ["agpl-3-free"]),
    ("MPL-2.0", ["mpl-terms"]),
    ("MPL-2.0", ["mpl-under"]),
    ("EPL-2.0", ["epl-terms"]),
    ("EPL-2.0", ["epl-long-terms"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-old-grant"]),
    ("ISC", ["isc-under"]),
    ("Unlicense", ["unlicense-free"]),
    ("BSL-1.0", ["boost-under"]),
    ("Zlib", ["zlib-as-is", "zlib-origin"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-name"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-3.0", ["cc-by-3-notice"]),
    ("CC-BY-SA-3.0", ["cc-by-sa-3-name"]),
    ("CC-BY-SA-3.0", ["cc-by-sa-3-notice"]),
    ("CC-BY-SA-3.0", ["cc-by-sa-3-long-notice"]),
    ("CC0-1.0", ["cc-0-name"]),
    ("BSD", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD", ["bsd-grant", "bsd-source"]),
    ("all-rights-reserved", ["reserved"]),
]

#: Sentences end at a mark that white space follows, and at the end of a line. A line that goes on with a small
#: letter, perhaps behind comment signs, is wrapped: the sentence does not end there.
SENTENCE_END = r"[.!?:;][\"')\]]*\s+|\n(?![ \t\r*#/]*\p{Ll})"

#: Characters that no text uses stand for the end of a sentence and for the start of a known one.
_END, _KNOWN = "\uffff", "\ufffe"


def normalised(text: Column) -> Column:
    """Lower case, with a sign before each sentence and every run of other characters than letters and digits as one space."""
    ends = F.regexp_replace(F.coalesce(text, F.lit("")), SENTENCE_END, _END)
    return F.concat(F.lit(_END), F.regexp_replace(F.lower(ends), rf"[^\p{{L}}\p{{N}}{_END}]+", " "))


def _with(value: Column, made: Callable[[Column], Column]) -> Column:
    """What ``made`` builds from a value that is computed once."""
    return F.get(F.transform(F.array(value), made), F.lit(0))


def sentence_ids(text: Column, sentences: dict[str, str] | None = None) -> Column:
    """The known sentences of a text in order, as an array of ``position`` (from 0, among all sentences) and ``id``."""
    known = sentences or SENTENCES
    ids, forms = F.array(*map(F.lit, known)), F.array(*map(F.lit, known.values()))
    gap = f"[ {_END}]+"
    names = "|".join(form.removeprefix("under").replace(" ", gap) for form in known.values() if form.startswith("under "))
    # A sentence that names a licence is cut down to that name, which then is a known sentence.
    naming = f"{_END}(?:[^{_END}]* )?(under(?:{names}))(?=[ {_END}]|$)[^{_END}]*"
    pattern = f"{_END} ?({'|'.join(form.replace(' ', gap) for form in known.values())})(?= ?(?:{_END}|$))"

    def numbered(normal: Column, found: Column) -> Column:
        pieces = F.split(F.regexp_replace(normal, pattern, f"{_END}{_KNOWN}$1"), _END)
        # The text starts with a sign, so its first sentence is the second piece.
        starts = F.array_compact(F.transform(pieces, lambda piece, i: F.when(piece.startswith(_KNOWN), i - 1)))
        return F.zip_with(starts, found, lambda position, form: F.struct(
            position.alias("position"),
            F.get(ids, (F.array_position(forms, F.regexp_replace(form, gap, " ")) - 1).cast("int")).alias("id")))

    normal = F.regexp_replace(normalised(text), naming, f"{_END}$1") if names else normalised(text)
    return _with(normal, lambda normal: _with(
        F.regexp_extract_all(normal, F.lit(pattern), F.lit(1)),
        lambda found: F.when(F.size(found) > 0, numbered(normal, found)).otherwise(
            F.array().cast("array<struct<position:int,id:string>>"))))


def find_licences(df: DataFrame, text: str = "text", licences: str = "licences", evidence: str = "licence_sentences",
                  sentences: dict[str, str] | None = None, rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Add the licences that a whole text shows, each once and in the order of the rules, and the sentences seen.

    Null and empty texts show none. Columns of the same names are replaced; all
    rows and other columns are kept."""
    made = df.withColumn(evidence, sentence_ids(F.col(f"`{text}`"), sentences))
    sequence = F.concat(F.lit(" "), F.array_join(F.col(f"`{evidence}`.id"), " "), F.lit(" "))
    shown = [F.when(sequence.rlike(" " + " (?:.* )?".join(ids) + " "), F.lit(licence))
             for licence, ids in (rules or RULES)]
    return made.withColumn(licences, F.when(F.size(f"`{evidence}`") == 0, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.array_compact(F.array(*shown)))))
