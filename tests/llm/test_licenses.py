"""Licence notices in made-up texts, against a plain comparison with every notice."""

import random
import re
import textwrap

from hourglass.llm.licenses import find_licenses
from hourglass.llm.license_texts import NOTICES
from tests.llm.samples import words


def shingles(text):
    tokens = [w for w in re.split(r"[\s!-/:-@\[-`{-~]+", (text or "").lower()) if w]
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} if tokens else set()


KNOWN = [(name, shingles(notice)) for name, notice in NOTICES]


def licenses_of(text):
    """Every licence with a notice that the text holds, of which it also holds what no other licence says."""
    held, found = shingles(text), set()
    for name, known in KNOWN:
        own = known - set().union(*(k for other, k in KNOWN if other != name))
        if len(known & held) >= 0.75 * len(known) and len(own & held) >= 0.75 * len(own):
            found.add(name)
    return found


def found_in(spark, rows):
    found = {}
    for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    return found


def test_every_notice_is_told_from_the_others(spark):
    rng, rows, expected = random.Random(3), [], {}
    for copy in range(6):
        for name, notice in NOTICES:
            inside = " ".join(words(rng, 45 + copy) + [notice.upper() if copy % 2 else notice] + words(rng, 45))
            for text in (inside, textwrap.fill(inside, 60), "\n".join(inside.split())):
                expected[len(rows)] = {name}
                rows.append((len(rows), text))
    assert found_in(spark, rows) == expected


def test_changed_notices(spark):
    rng, rows = random.Random(5), []
    for _ in range(25):
        for _, notice in NOTICES:
            text = notice.split()
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                text[rng.randrange(len(text))] = "changed"
            rows.append((len(rows), " ".join(words(rng, rng.randrange(30)) + text + words(rng, 20))))
    expected = {(i, name) for i, text in rows for name in licenses_of(text)}
    found = {(i, name) for i, names in found_in(spark, rows).items() for name in names}
    assert found <= expected and len(found) >= 0.99 * len(expected) > 100


def test_texts_without_a_notice(spark):
    rng = random.Random(9)
    rows = [(0, " ".join(words(rng, 500))), (1, None), (2, ""), (3, " . "), (4, "released under"), (5, "the license of the Apache version")]
    assert found_in(spark, rows) == {}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License")] * 2, "doc_id long, text string")
    assert [tuple(r) for r in find_licenses(docs).collect()] == [(1, "MIT", 1.0)]
    assert find_licenses(docs.limit(0)).collect() == []
    assert find_licenses(docs, [("none", " . ")]).collect() == []
