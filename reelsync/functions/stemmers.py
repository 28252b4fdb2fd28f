"""Word stemmers, written from the published algorithms.

* ``porter_stem``: M.F. Porter, "An algorithm for suffix stripping",
  Program 14(3), 1980 -- the original rules (``abli -> able``, no ``logi``
  rule), for lowercase words with Latin letters.
* ``russian_stem``: the Snowball Russian stemming algorithm, without folding
  ``ё`` to ``е``.

These are small per-word helpers. Jobs apply them to the distinct
vocabulary of a token table inside a pandas UDF and join the stems back,
so Python work grows with the vocabulary, not with the number of tokens.
"""

from __future__ import annotations

# ------------------------------------------------------------------ Porter


def _consonants(w: str) -> list[bool]:
    """Which letters are consonants; a y is one at the start of a word and behind a vowel."""
    found: list[bool] = []
    for ch in w:
        found.append(ch not in "aeiou" and (ch != "y" or not found or not found[-1]))
    return found


def _is_cons(w: str, i: int) -> bool:
    return _consonants(w)[i]


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]: how often a consonant follows a vowel."""
    found = _consonants(stem)
    return sum(later and not earlier for earlier, later in zip(found, found[1:]))


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _double_cons(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _is_cons(w, len(w) - 1)


def _cvc(w: str) -> bool:
    if len(w) < 3:
        return False
    return (_is_cons(w, len(w) - 3) and not _is_cons(w, len(w) - 2)
            and _is_cons(w, len(w) - 1) and w[-1] not in "wxy")


_STEP2 = (("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
          ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
          ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
          ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
          ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"))
_STEP3 = (("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
          ("ful", ""), ("ness", ""))
_STEP4 = ("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
          "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize")


def _longest(w: str, suffixes):
    best = None
    for s in suffixes:
        key = s[0] if isinstance(s, tuple) else s
        if w.endswith(key) and (best is None or len(key) > len(best[0] if isinstance(best, tuple) else best)):
            best = s
    return best


def porter_stem(word: str) -> str:
    """Porter (1980) stem of a lowercase word; words of two letters or less are kept."""
    w = word
    if len(w) <= 2:
        return w
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    extra = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w, extra = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w, extra = w[:-3], True
    if extra:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_cons(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Step 2
    rule = _longest(w, _STEP2)
    if rule and _measure(w[:-len(rule[0])]) > 0:
        w = w[:-len(rule[0])] + rule[1]
    # Step 3
    rule = _longest(w, _STEP3)
    if rule and _measure(w[:-len(rule[0])]) > 0:
        w = w[:-len(rule[0])] + rule[1]
    # Step 4
    suf = _longest(w, _STEP4)
    if suf:
        stem = w[:-len(suf)]
        if _measure(stem) > 1 and (suf != "ion" or stem.endswith(("s", "t"))):
            w = stem
    # Step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # Step 5b
    if _measure(w) > 1 and _double_cons(w) and w.endswith("l"):
        w = w[:-1]
    return w


# ----------------------------------------------------------------- Russian

_RU_VOWELS = "аеиоуыэюя"

# Ending classes of the Snowball Russian stemmer. Endings in a "*_AFTER_A"
# group must follow а or я, which stays in the word.
_PERFECTIVE_GERUND_AFTER_A = ("в", "вши", "вшись")
_PERFECTIVE_GERUND = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
_ADJECTIVE = ("ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым",
              "ом", "его", "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею")
_PARTICIPLE_AFTER_A = ("ем", "нн", "вш", "ющ", "щ")
_PARTICIPLE = ("ивш", "ывш", "ующ")
_REFLEXIVE = ("ся", "сь")
_VERB_AFTER_A = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют",
                 "ны", "ть", "ешь", "нно")
_VERB = ("ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им",
         "ым", "ен", "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть",
         "ишь", "ую", "ю")
_NOUN = ("а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей",
         "ой", "ий", "й", "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы",
         "ь", "ию", "ью", "ю", "ия", "ья", "я")
_SUPERLATIVE = ("ейш", "ейше")
_DERIVATIONAL = ("ост", "ость")


def _ru_regions(w: str) -> tuple[int, int]:
    """(pV, p2): start of RV and of R2."""
    n = len(w)
    i = 0
    while i < n and w[i] not in _RU_VOWELS:
        i += 1
    if i >= n:
        return n, n
    pv = i + 1
    j = pv
    # R1: after the first non-vowel following a vowel
    while j < n and w[j] in _RU_VOWELS:
        j += 1
    if j >= n:
        return pv, n
    p1 = j + 1
    k = p1
    while k < n and w[k] not in _RU_VOWELS:
        k += 1
    while k < n and w[k] in _RU_VOWELS:
        k += 1
    if k >= n:
        return pv, n
    return pv, k + 1


def _match(w: str, start: int, after_a: tuple, plain: tuple) -> int:
    """Length of the longest ending found in ``w[start:]``; 0 when none applies.

    Only the longest matching ending is considered; a group-one ending whose
    condition (preceded by а or я) fails removes nothing.
    """
    best, best_after_a = "", False
    for e in after_a:
        if len(e) > len(best) and w.endswith(e) and len(w) - len(e) >= start:
            best, best_after_a = e, True
    for e in plain:
        if len(e) > len(best) and w.endswith(e) and len(w) - len(e) >= start:
            best, best_after_a = e, False
    if not best:
        return 0
    if best_after_a:
        pos = len(w) - len(best)
        if pos - 1 < start or w[pos - 1] not in "ая":
            return 0
    return len(best)


def russian_stem(word: str) -> str:
    """Snowball Russian stem of a lowercase word (``ё`` is not folded)."""
    w = word
    pv, p2 = _ru_regions(w)
    # Step 1
    k = _match(w, pv, _PERFECTIVE_GERUND_AFTER_A, _PERFECTIVE_GERUND)
    if k:
        w = w[:-k]
    else:
        k = _match(w, pv, (), _REFLEXIVE)
        if k:
            w = w[:-k]
        k = _match(w, pv, (), _ADJECTIVE)
        if k:
            w = w[:-k]
            k = _match(w, pv, _PARTICIPLE_AFTER_A, _PARTICIPLE)
            if k:
                w = w[:-k]
        else:
            k = _match(w, pv, _VERB_AFTER_A, _VERB)
            if k:
                w = w[:-k]
            else:
                k = _match(w, pv, (), _NOUN)
                if k:
                    w = w[:-k]
    # Step 2
    if w.endswith("и") and len(w) - 1 >= pv:
        w = w[:-1]
    # Step 3
    k = _match(w, max(pv, p2), (), _DERIVATIONAL)
    if k:
        w = w[:-k]
    # Step 4
    k = _match(w, pv, (), _SUPERLATIVE + ("н", "ь"))
    if k:
        ending = w[-k:]
        if ending in _SUPERLATIVE:
            w = w[:-k]
            if w.endswith("нн") and len(w) - 2 >= pv:
                w = w[:-1]
        elif ending == "н":
            if w.endswith("нн") and len(w) - 2 >= pv:
                w = w[:-1]
        else:
            w = w[:-1]
    return w
