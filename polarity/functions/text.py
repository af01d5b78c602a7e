"""Text cleaning as built-in column expressions.

Cleaning follows four steps: lower-case, delete every character that is not
a-z or white space, split on runs of white space, and drop English stop words
while keeping words that carry sentiment.  Stemming is in ``porter``.

Everything here is a JVM expression, so cleaning stays inside whole-stage
code generation except for the one higher-order ``filter`` over the token
array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space characters of Python's ``str.isspace`` (tab, newline,
# vertical tab, form feed, carriage return, the four information separators
# U+001C-U+001F, space, U+0085, no-break space, U+1680, U+2000-U+200A, line and
# paragraph separators, U+202F, U+205F and the ideographic space).  Spark's own
# ``\s`` knows only six of them, so the class is spelled out.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Characters deleted by normalisation: anything but a-z and white space.
DELETE_PATTERN = f"[^a-z{WHITESPACE_CLASS}]"
# The same in two steps.  Testing a character against the long class is slow, so it
# is done only for those beyond ASCII.
DELETE_ASCII = r"[\x00-\x08\x0E-\x1B\x21-\x60\x7B-\x7F]+"
DELETE_OTHERS = f"[^\\x00-\\x7F](?<![{WHITESPACE_CLASS}])"

# After normalisation only a-z and white space remain, so a token is a
# maximal run of letters.
TOKEN_PATTERN = "[a-z]+"

# NLTK's English stop-word list, in its published order (179 entries).
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd your "
    "yours yourself yourselves he him his himself she she's her hers herself it "
    "it's its itself they them their theirs themselves what which who whom this "
    "that that'll these those am is are was were be been being have has had "
    "having do does did doing a an the and but if or because as until while of "
    "at by for with about against between into through during before after "
    "above below to from up down in out on off over under again further then "
    "once here there when where why how all any both each few more most other "
    "some such no nor not only own same so than too very s t can will just don "
    "don't should should've now d ll m o re ve y ain aren aren't couldn couldn't "
    "didn didn't doesn doesn't hadn hadn't hasn hasn't haven haven't isn isn't "
    "ma mightn mightn't mustn mustn't needn needn't shan shan't shouldn "
    "shouldn't wasn wasn't weren weren't won won't wouldn wouldn't"
).split()

# Negators and degree words that flip or scale sentiment; never dropped.
SENTIMENT_KEEP_WORDS = (
    "not no nor never nothing nobody nowhere neither very too so more most "
    "less least quite rather really truly just only"
).split()

# Words removed by cleaning (143).  Entries with an apostrophe are left out:
# they can never match a token, because normalisation deletes apostrophes.
STOP_WORDS = tuple(sorted({w for w in ENGLISH_STOP_WORDS if w.isalpha()} - set(SENTIMENT_KEEP_WORDS)))


def normalize(text: Column) -> Column:
    """Lower-case by Unicode rules, then delete all but a-z and white space.

    A null text becomes the empty string.  Nothing is replaced by a space:
    ``Well-made`` becomes ``wellmade``.
    """
    kept = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), DELETE_ASCII, "")
    return F.regexp_replace(kept, DELETE_OTHERS, "")


def tokenize(norm: Column) -> Column:
    """Split a normalised string into its runs of a-z, in order, repeats kept."""
    return F.regexp_extract_all(norm, F.lit(TOKEN_PATTERN), 0)


def words(text: Column) -> Column:
    """Normalise and tokenise raw text in one expression."""
    return tokenize(normalize(text))


def is_stop_word(token: Column, stop_words=STOP_WORDS) -> Column:
    return token.isin(list(stop_words))


def remove_stop_words(tokens: Column, stop_words=STOP_WORDS) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    stops = list(stop_words)
    return F.filter(tokens, lambda t: ~t.isin(stops))


def content_words(text: Column, stop_words=STOP_WORDS) -> Column:
    """Raw text to the token array that stemming works on."""
    return remove_stop_words(words(text), stop_words)
