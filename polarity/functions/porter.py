"""The Porter (1980) suffix-stripping stemmer as Spark column expressions.

The variant is the one NLTK uses by default, which departs from the paper in a
few places: words of one or two letters are left alone, a short list of
irregular forms is looked up first, ``-ies``/``-ied`` become ``-ie`` in
four-letter words, a final ``y`` turns into ``i`` only after a consonant that
is not the first letter, step 2 rewrites ``alli`` first and has ``bli``,
``fulli`` and ``logi`` rules, and a two-letter vowel-consonant stem counts as
ending consonant-vowel-consonant.

How it runs: consonant ``y`` is marked as ``Y`` once, up front, so that every
condition of the algorithm becomes a regular expression over the marked word:

* a vowel is ``[aeiouy]`` (lower-case ``y`` is a vowel ``y``),
* measure > 0 is ``[aeiouy][^aeiouy]`` somewhere in the stem,
* measure > 1 is ``[aeiouy][^aeiouy]+[aeiouy]+[^aeiouy]``.

Each step is one projection; within a step the first listed suffix that
matches decides, even when its condition then fails.  The stemmer is meant to
run over *distinct* words (see ``operators.cleaning.stem_dictionary``), so the
regular-expression work is paid once per word, not once per token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOWEL = "[aeiouy]"
CONSONANT = "[^aeiouy]"
MEASURE_GT0 = f"{VOWEL}{CONSONANT}"
MEASURE_GT1 = f"{VOWEL}{CONSONANT}+{VOWEL}+{CONSONANT}"

# Irregular forms looked up before any rule: surface word -> stem.
IRREGULAR_FORMS = {
    "sky": "sky",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "news": "news",
    "innings": "inning",
    "inning": "inning",
    "outings": "outing",
    "outing": "outing",
    "cannings": "canning",
    "canning": "canning",
    "howe": "howe",
    "proceed": "proceed",
    "exceed": "exceed",
    "succeed": "succeed",
}

# Step 1a suffix rules (suffix, replacement), unconditional.
STEP1A_RULES = [("sses", "ss"), ("ies", "i"), ("ss", "ss"), ("s", "")]

# Step 2 rules (suffix, replacement); each needs measure > 0 of the stem,
# except ``logi`` whose condition keeps the ``l`` on the stem.
STEP2_RULES = [
    ("ational", "ate"),
    ("tional", "tion"),
    ("enci", "ence"),
    ("anci", "ance"),
    ("izer", "ize"),
    ("bli", "ble"),
    ("alli", "al"),
    ("entli", "ent"),
    ("eli", "e"),
    ("ousli", "ous"),
    ("ization", "ize"),
    ("ation", "ate"),
    ("ator", "ate"),
    ("alism", "al"),
    ("iveness", "ive"),
    ("fulness", "ful"),
    ("ousness", "ous"),
    ("aliti", "al"),
    ("iviti", "ive"),
    ("biliti", "ble"),
    ("fulli", "ful"),
    ("logi", "log"),
]

# Step 3 rules (suffix, replacement), each needing measure > 0 of the stem.
STEP3_RULES = [
    ("icate", "ic"),
    ("ative", ""),
    ("alize", "al"),
    ("iciti", "ic"),
    ("ical", "ic"),
    ("ful", ""),
    ("ness", ""),
]

# Step 4 suffixes, removed when the stem has measure > 1; ``ion`` also needs
# the stem to end in ``s`` or ``t``.
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _drop(w: Column, k: int) -> Column:
    """``w`` without its last ``k`` characters."""
    return w.substr(F.lit(1), F.length(w) - F.lit(k))


def _has_vowel(s: Column) -> Column:
    return s.rlike(VOWEL)


def _m_gt0(s: Column) -> Column:
    return s.rlike(MEASURE_GT0)


def _m_gt1(s: Column) -> Column:
    return s.rlike(MEASURE_GT1)


def _m_eq1(s: Column) -> Column:
    return _m_gt0(s) & ~_m_gt1(s)


def _ends_cvc(s: Column) -> Column:
    return s.rlike(f"{CONSONANT}{VOWEL}[^aeiouywxY]$") | s.rlike(f"^{VOWEL}{CONSONANT}$")


def _last(s: Column, k: int = 1) -> Column:
    """The character ``k`` places from the end (1 = last)."""
    return F.substring(s, -k, 1)


def _ends_double_consonant(s: Column) -> Column:
    return (
        (F.length(s) >= 2)
        & (F.lower(_last(s, 1)) == F.lower(_last(s, 2)))
        & _last(s, 1).rlike(CONSONANT)
    )


def _rule_chain(w: Column, rules) -> Column:
    """First matching suffix decides; ``rules`` holds (suffix, result, cond)."""
    chain = None
    for suffix, result, cond in rules:
        value = result if cond is None else F.when(cond, result).otherwise(w)
        test = w.endswith(suffix)
        chain = F.when(test, value) if chain is None else chain.when(test, value)
    return chain.otherwise(w)


def _step1a(w: Column) -> Column:
    rules = [(suffix, F.concat(_drop(w, len(suffix)), F.lit(rep)), None)
             for suffix, rep in STEP1A_RULES]
    four_letter_ies = (w.endswith("ies") & (F.length(w) == 4), F.concat(_drop(w, 3), F.lit("ie")))
    return F.when(*four_letter_ies).otherwise(_rule_chain(w, rules))


def _step1b_stem(w: Column) -> Column:
    """The stem left by removing ``ed`` or ``ing``, when it has a vowel."""
    ed, ing = _drop(w, 2), _drop(w, 3)
    return (F.when(w.endswith("ed") & _has_vowel(ed), ed)
            .when(w.endswith("ing") & _has_vowel(ing), ing))


def _step1b(w: Column, s: Column) -> Column:
    stem3 = _drop(w, 3)
    tidy = (
        F.when(s.endswith("at") | s.endswith("bl") | s.endswith("iz"), F.concat(s, F.lit("e")))
        .when(_ends_double_consonant(s),
              F.when(F.lower(_last(s)).isin("l", "s", "z"), s).otherwise(_drop(s, 1)))
        .when(_m_eq1(s) & _ends_cvc(s), F.concat(s, F.lit("e")))
        .otherwise(s)
    )
    return (
        F.when(w.endswith("ied"),
               F.when(F.length(w) == 4, F.concat(stem3, F.lit("ie")))
               .otherwise(F.concat(stem3, F.lit("i"))))
        .when(w.endswith("eed"),
              F.when(_m_gt0(stem3), F.concat(stem3, F.lit("ee"))).otherwise(w))
        .when(s.isNotNull(), tidy)
        .otherwise(w)
    )


def _step1c(w: Column) -> Column:
    return (F.when(w.rlike("[yY]$") & (F.length(w) > 2) & _last(w, 2).rlike(CONSONANT),
                   F.concat(_drop(w, 1), F.lit("i")))
            .otherwise(w))


def _step2_prefix(w: Column) -> Column:
    """``alli`` becomes ``al`` before the rule list, which then runs again."""
    stem = _drop(w, 4)
    return F.when(w.endswith("alli") & _m_gt0(stem), F.concat(stem, F.lit("al"))).otherwise(w)


def _step2(w: Column) -> Column:
    rules = []
    for suffix, rep in STEP2_RULES:
        stem = _drop(w, len(suffix))
        cond_stem = _drop(w, 3) if suffix == "logi" else stem
        rules.append((suffix, F.concat(stem, F.lit(rep)), _m_gt0(cond_stem)))
    return _rule_chain(w, rules)


def _step3(w: Column) -> Column:
    rules = []
    for suffix, rep in STEP3_RULES:
        stem = _drop(w, len(suffix))
        rules.append((suffix, F.concat(stem, F.lit(rep)), _m_gt0(stem)))
    return _rule_chain(w, rules)


def _step4(w: Column) -> Column:
    rules = []
    for suffix in STEP4_SUFFIXES:
        stem = _drop(w, len(suffix))
        cond = _m_gt1(stem)
        if suffix == "ion":
            cond = cond & _last(stem).isin("s", "t")
        rules.append((suffix, stem, cond))
    return _rule_chain(w, rules)


def _step5(w: Column) -> Column:
    stem = _drop(w, 1)
    return F.when(w.endswith("e") & (_m_gt1(stem) | (_m_eq1(stem) & ~_ends_cvc(stem))), stem).otherwise(w)


def _step5b(w: Column) -> Column:
    return F.when(w.endswith("ll") & _m_gt1(_drop(w, 1)), _drop(w, 1)).otherwise(w)


def with_stem(df: DataFrame, word_col: str = "word", stem_col: str = "stem") -> DataFrame:
    """Add the Porter stem of the lower-case a-z word in ``word_col``.

    One projection per step keeps the plan linear: Catalyst does not merge a
    step into the next when that would repeat its expression.
    """
    w = "_porter_w"
    s1b = "_porter_s1b"
    irregular = F.create_map(*[F.lit(x) for kv in IRREGULAR_FORMS.items() for x in kv])
    word = F.col(word_col)
    out = (
        df.withColumn(w, F.regexp_replace(word, "(^|[aeiouy])y", "$1Y"))
        .withColumn(w, _step1a(F.col(w)))
        .withColumn(s1b, _step1b_stem(F.col(w)))
        .withColumn(w, _step1b(F.col(w), F.col(s1b)))
        .withColumn(w, _step1c(F.col(w)))
        .withColumn(w, _step2_prefix(F.col(w)))
        .withColumn(w, _step2(F.col(w)))
        .withColumn(w, _step3(F.col(w)))
        .withColumn(w, _step4(F.col(w)))
        .withColumn(w, _step5(F.col(w)))
        .withColumn(w, _step5b(F.col(w)))
    )
    stem = (F.when(F.try_element_at(irregular, word).isNotNull(), F.try_element_at(irregular, word))
            .when(F.length(word) <= 2, word)
            .otherwise(F.lower(F.col(w))))
    return out.withColumn(stem_col, stem).drop(w, s1b)
