"""Porter (1980) suffix-stripping stemmer for lower-case ASCII words.

Two variants are kept on purpose: words of one or two letters are returned
unchanged, and step 2 maps the ending ``bli`` to ``ble`` (instead of ``abli`` to
``able``) and ``logi`` to ``log``.  Used through ``stem_column`` on distinct
tokens only; the stems are then joined back to the corpus.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_VOWELS = set("aeiou")


def _is_cons(w: str, i: int) -> bool:
    c = w[i]
    if c in _VOWELS:
        return False
    if c == "y":
        return i == 0 or not _is_cons(w, i - 1)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    m, i, n = 0, 0, len(stem)
    while i < n and _is_cons(stem, i):
        i += 1
    while i < n:
        while i < n and not _is_cons(stem, i):
            i += 1
        if i >= n:
            break
        while i < n and _is_cons(stem, i):
            i += 1
        m += 1
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_cons(stem, i) for i in range(len(stem)))


def _double_cons(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _is_cons(w, len(w) - 1)


def _cvc(w: str) -> bool:
    """Ends consonant-vowel-consonant, the last not w, x or y."""
    if len(w) < 3:
        return False
    return (_is_cons(w, len(w) - 1) and not _is_cons(w, len(w) - 2) and _is_cons(w, len(w) - 3)
            and w[-1] not in "wxy")


# Suffix rules of steps 2 and 3, tried in this order; the first suffix that
# matches decides (it is replaced only when the remaining stem has m > 0).
STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
         ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
         ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
         ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
         ("logi", "log")]
STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
         ("ness", "")]
# Step 4 endings removed when the remaining stem has m > 1 ("ion" only after s or t).
STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
         "ism", "ate", "iti", "ous", "ive", "ize"]


def _group_key(suffix: str) -> str:
    return suffix[-2]


def _rule_step(w: str, rules: list[tuple[str, str]]) -> str:
    # Rules are grouped by their second-to-last letter; within the group of the
    # word's second-to-last letter the first matching suffix decides.
    if len(w) < 2:
        return w
    key = w[-2]
    for suf, rep in rules:
        if _group_key(suf) != key:
            continue
        if w.endswith(suf):
            stem = w[: -len(suf)]
            return stem + rep if _measure(stem) > 0 else w
    return w


def _step4(w: str) -> str:
    if len(w) < 2:
        return w
    key = w[-2]
    for suf in STEP4:
        if _group_key(suf) != key or not w.endswith(suf):
            continue
        stem = w[: -len(suf)]
        if suf == "ion" and not (stem and stem[-1] in "st"):
            return w
        return stem if _measure(stem) > 1 else w
    return w


def stem(word: str) -> str:
    """Porter stem of a lower-case word."""
    w = word
    if len(w) <= 2:
        return w
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("s") and not w.endswith("ss"):
        w = w[:-1]
    # Step 1b
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    else:
        for suf in ("ed", "ing"):
            if w.endswith(suf) and _has_vowel(w[: -len(suf)]):
                w = w[: -len(suf)]
                if w.endswith("at") or w.endswith("bl") or w.endswith("iz"):
                    w = w + "e"
                elif _double_cons(w) and w[-1] not in "lsz":
                    w = w[:-1]
                elif _measure(w) == 1 and _cvc(w):
                    w = w + "e"
                break
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    w = _rule_step(w, STEP2)
    w = _rule_step(w, STEP3)
    w = _step4(w)
    # Step 5a
    if w.endswith("e"):
        m = _measure(w[:-1])
        if m > 1 or (m == 1 and not _cvc(w[:-1])):
            w = w[:-1]
    # Step 5b
    if w.endswith("l") and _double_cons(w) and _measure(w) > 1:
        w = w[:-1]
    return w


def stem_column(col):
    """A vectorized (Arrow) UDF applying ``stem`` to a string column.

    Marked as nondeterministic so that the optimizer does not copy it below the
    ``distinct`` that it follows, where it would run for every occurrence.
    """
    return porter_stem.asNondeterministic()(col)


@pandas_udf(StringType())
def porter_stem(words: pd.Series) -> pd.Series:
    return words.map(lambda w: None if w is None else stem(w))
