"""Text analysis for the search fields: the Russian-English analyzer chain.

Chain, in declared order: tokenize (word boundaries) and lowercase, drop
English stop words, Porter stem, strip English possessives, drop Russian
stop words, Snowball Russian stem. Stop-word removal leaves position gaps.

Tokenizing and English stop-word removal are built-in expressions (JVM side).
The later stages run in one pandas UDF.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pyarrow as pa

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reelsync.functions.stemmers import porter_stem, russian_stem

# A token: a maximal run of letters, digits, combining marks and underscores;
# an apostrophe (' or ’) between letters stays inside the word, so hyphens and
# other punctuation split.
TOKEN_PATTERN = r"(?:[\p{L}\p{N}\p{M}_]|(?<=[\p{L}\p{M}])['’](?=\p{L}))+"
# Tokens must hold at least one letter or digit to count as words.
WORD_PATTERN = r"[\p{L}\p{N}]"

# English stop words (the search server's _english_ set).
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their "
    "then there these they this to was will with"
).split()

# Russian stop words (the Snowball Russian list, the search server's _russian_ set).
RUSSIAN_STOP_WORDS = (
    "и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по только "
    "ее мне было вот от меня еще нет о из ему теперь когда даже ну вдруг ли если уже или ни "
    "быть был него до вас нибудь опять уж вам сказал ведь там потом себя ничего ей может они "
    "тут где есть надо ней для мы тебя их чем была сам чтоб без будто человек чего раз тоже "
    "себе под жизнь будет ж тогда кто этот говорил того потому этого какой совсем ним здесь "
    "этом один почти мой тем чтобы нее кажется сейчас были куда зачем сказать всех никогда "
    "сегодня можно при наконец два об другой хоть после над больше тот через эти нас про "
    "всего них какая много разве сказала три эту моя впрочем хорошо свою этой перед иногда "
    "лучше чуть том нельзя такой им более всегда конечно всю между"
).split()

_LATIN = r"[a-z]"
_CYRILLIC = r"[Ѐ-ӿ]"
_POSSESSIVE = r"['’][sS]$"

# Stages after English stop-word removal, in chain order.
STAGES = ("stem_english", "strip_possessives", "drop_russian_stopwords", "stem_russian")


def tokens(text: Column) -> Column:
    """Array of lowercase word tokens of a text value (empty for null)."""
    found = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0))
    return F.filter(F.coalesce(found, F.array().cast("array<string>")),
                    lambda t: t.rlike(WORD_PATTERN))


def not_english_stop_word(term: Column) -> Column:
    return ~term.isin(ENGLISH_STOP_WORDS)


def _possessive_stripped(term: str) -> str:
    if len(term) >= 2 and term[-2] in "'’" and term[-1] in "sS":
        return term[:-2]
    return term


def analyze_term(term: str, upto: str = "stem_russian") -> str | None:
    """Run one term (after English stop-word removal) through the chain up to a stage.

    Returns None when a stop-word stage drops the term.
    """
    import re
    t = term
    for stage in STAGES:
        if stage == "stem_english":
            if re.search(_LATIN, t):
                t = porter_stem(t)
        elif stage == "strip_possessives":
            t = _possessive_stripped(t)
        elif stage == "drop_russian_stopwords":
            if t in _RU_STOP_SET:
                return None
        elif stage == "stem_russian":
            if re.search(_CYRILLIC, t):
                t = russian_stem(t)
        if stage == upto:
            break
    return t


_RU_STOP_SET = frozenset(RUSSIAN_STOP_WORDS)


def analyzer_udf(upto: str):
    """A pandas UDF mapping terms through the chain up to ``upto``; each distinct term of a batch is mapped once.

    It counts as nondeterministic, or a filter on its result would run it a second time.
    """
    if upto not in STAGES:
        raise ValueError(f"unknown stage {upto!r}")
    from reelsync.session import ship_python_helpers
    ship_python_helpers()

    @pandas_udf("string")
    def analyze(terms: pd.Series) -> pd.Series:
        return terms.map({t: analyze_term(t, upto) for t in terms.dropna().unique()})

    return analyze.asNondeterministic()


def term_counts_udf():
    """A UDF from the words of a text to its terms, after the whole chain, and how often each occurs."""
    from reelsync.session import ship_python_helpers
    ship_python_helpers()

    @F.arrow_udf("map<string,bigint>")
    def count(words: pa.Array) -> pa.Array:
        texts = words.to_pylist()
        terms = {word: analyze_term(word) for word in set().union(*texts)}
        counts = (Counter(terms[word] for word in text if terms[word] is not None) for text in texts)
        return pa.array([list(found.items()) for found in counts], pa.map_(pa.string(), pa.int64()))

    return count.asNondeterministic()
