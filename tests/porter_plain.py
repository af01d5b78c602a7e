"""A word-at-a-time Porter stemmer, used only to check the Spark one.

It follows the published algorithm step by step with the common extensions
(short words kept, irregular forms, ``-ies``/``-ied``, ``y`` after a consonant,
``alli``/``bli``/``fulli``/``logi``, two-letter vowel-consonant stems).  It is
written the direct way, with a recursive consonant test and an explicit
measure, so it shares no trick with the regular-expression version.
"""

from __future__ import annotations

IRREGULAR = {
    "sky": "sky", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "news": "news", "innings": "inning", "inning": "inning", "outings": "outing",
    "outing": "outing", "cannings": "canning", "canning": "canning", "howe": "howe",
    "proceed": "proceed", "exceed": "exceed", "succeed": "succeed",
}


def _cons(w: str, i: int) -> bool:
    c = w[i]
    if c in "aeiou":
        return False
    if c == "y":
        return True if i == 0 else not _cons(w, i - 1)
    return True


def _measure(s: str) -> int:
    seq = "".join("c" if _cons(s, i) else "v" for i in range(len(s)))
    return seq.count("vc")


def _vowel_in(s: str) -> bool:
    return any(not _cons(s, i) for i in range(len(s)))


def _double(s: str) -> bool:
    return len(s) >= 2 and s[-1] == s[-2] and _cons(s, len(s) - 1)


def _cvc(s: str) -> bool:
    if len(s) >= 3 and _cons(s, len(s) - 3) and not _cons(s, len(s) - 2) \
            and _cons(s, len(s) - 1) and s[-1] not in "wxy":
        return True
    return len(s) == 2 and not _cons(s, 0) and _cons(s, 1)


def _first(word, rules):
    for suffix, rep, cond in rules:
        if word.endswith(suffix):
            stem = word[: len(word) - len(suffix)]
            return stem + rep if cond is None or cond(stem) else word
    return word


def stem(word: str) -> str:
    if word in IRREGULAR:
        return IRREGULAR[word]
    if len(word) <= 2:
        return word
    w = word
    # 1a
    if w.endswith("ies") and len(w) == 4:
        w = w[:-3] + "ie"
    else:
        w = _first(w, [("sses", "ss", None), ("ies", "i", None), ("ss", "ss", None), ("s", "", None)])
    # 1b
    if w.endswith("ied"):
        w = w[:-3] + ("ie" if len(w) == 4 else "i")
    elif w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-3] + "ee"
    else:
        s = None
        if w.endswith("ed") and _vowel_in(w[:-2]):
            s = w[:-2]
        elif w.endswith("ing") and _vowel_in(w[:-3]):
            s = w[:-3]
        if s is not None:
            if s.endswith(("at", "bl", "iz")):
                w = s + "e"
            elif _double(s):
                w = s if s[-1] in "lsz" else s[:-1]
            elif _measure(s) == 1 and _cvc(s):
                w = s + "e"
            else:
                w = s
    # 1c
    if w.endswith("y") and len(w) > 2 and _cons(w, len(w) - 2):
        w = w[:-1] + "i"
    # 2
    def pos(s):
        return _measure(s) > 0

    if w.endswith("alli") and pos(w[:-4]):
        w = w[:-4] + "al"
    step2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
             ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
             ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
             ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
             ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"), ("fulli", "ful")]
    rules = [(a, b, pos) for a, b in step2]
    cur = w
    rules.append(("logi", "log", lambda stem: pos(cur[:-3])))
    w = _first(w, rules)
    # 3
    w = _first(w, [(a, b, pos) for a, b in [("icate", "ic"), ("ative", ""), ("alize", "al"),
                                             ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
                                             ("ness", "")]])
    # 4
    def gt1(s):
        return _measure(s) > 1

    rules = []
    for suf in ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent"]:
        rules.append((suf, "", gt1))
    rules.append(("ion", "", lambda s: gt1(s) and s[-1:] in ("s", "t")))
    for suf in ["ou", "ism", "ate", "iti", "ous", "ive", "ize"]:
        rules.append((suf, "", gt1))
    w = _first(w, rules)
    # 5a
    if w.endswith("e"):
        s = w[:-1]
        if _measure(s) > 1 or (_measure(s) == 1 and not _cvc(s)):
            w = s
    # 5b
    if w.endswith("ll") and _measure(w[:-1]) > 1:
        w = w[:-1]
    return w
