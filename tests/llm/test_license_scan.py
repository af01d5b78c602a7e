"""License spans against a search of the word list."""

import random
import re

from polarity.llm.license_scan import NOTICES, PHRASES, license_spans

SCHEMA = "doc_id long, text string, label string, at int, spans int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text):
    found, text = [], words(text)
    for phrase, label in PHRASES.items():
        phrase = phrase.split()
        found += [(label, i, i + len(phrase) - 1) for i in range(len(text)) if text[i:i + len(phrase)] == phrase]
    return sorted(found)


def test_every_place_of_every_phrase(spark):
    rng = random.Random(4)
    parts = ["MIT", "License", "apache", "gnu", "General", "public", "license", "cc", "by", "É", "x1", "the"]
    gaps = [" ", ", ", "-", "\n", "_", " \x7f"]
    texts = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randrange(300))) for _ in range(150)]
    texts += [None, "", "mit", "mit license " * 30_000, "GNU General Public License", "apache", "license"]
    rows = [(i, text, "", 0, 0) for i, text in enumerate(texts)]
    found = license_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.n_words == len(words(texts[row.doc_id]))
        assert sorted((s.label, s.start, s.end) for s in row.spans if s.phrase) == plain(texts[row.doc_id])


def test_notices_with_changed_words(spark):
    notice = next(text for text, label in NOTICES.items() if label == "bsd")
    changed = notice.replace("or without", "or indeed without").replace("that the", "that all the")
    rows = [(1, "Start. " + notice, "", 0, 0), (2, "a b c d e " + changed + " end", "", 0, 0),
            (3, "redistribution and use in source is one thing", "", 0, 0)]
    spans = {r.doc_id: [(s.label, s.start, s.end) for s in r.spans]
             for r in license_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    n = len(words(notice))
    assert spans == {1: [("bsd", 1, n)], 2: [("bsd", 5, 5 + n + 1)], 3: []}


def test_empty_table(spark):
    assert license_spans(spark.createDataFrame([], SCHEMA)).count() == 0
