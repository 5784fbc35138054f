"""Repeated passages are cut out, everything else stays (made-up texts)."""

import random

from hourglass.llm.line_dedup import remove_repeated_passages
from tests.llm.samples import words


def paragraph(rng, lines, size):
    return [" ".join(words(rng, size, 5000)) for _ in range(lines)]


def without_repeats(docs, size):
    """Every run of lines with ``size`` words, compared with all runs before it."""
    seen, out = {}, {}
    for i, text in sorted(docs.items()):
        lines, gone = text.split("\n"), set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x.split()) for x in lines[a:b]) >= size:
                    doc, _, end = seen.setdefault(tuple(lines[a:b]), (i, a, b))
                    if seen[tuple(lines[a:b])] != (i, a, b):
                        gone |= set(range(max(a, end) if doc == i else a, b))
        out[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone), sum(len(lines[k].split()) for k in gone)
    return out


def test_texts_without_repeats_stay_as_they_are(spark):
    texts = ["", "\n", "a", "a\n\nb\n", "\n".join(paragraph(random.Random(1), 40, 5)), "\n \n" + "\n\n".join(paragraph(random.Random(2), 9, 30)) + "\n", None]
    rows = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["removed_words"]) for r in rows} == {i: (t, 0) for i, t in enumerate(texts)}


def test_passages_of_short_lines_go_whole(spark):
    rng, docs, expected = random.Random(6), {}, {}
    for k, (lines, size) in enumerate([(5, 12), (8, 8), (8, 12), (10, 10), (12, 12), (50, 1)] * 3):
        passage = paragraph(rng, lines, size)
        for i in (k, 100 + k):
            before, after = paragraph(rng, 4, 9), paragraph(rng, 4, 9)
            docs[i] = "\n".join(before + passage + after)
            expected[i] = (docs[i], 0) if i == k else ("\n".join(before + after), lines * size)
    rows = remove_repeated_passages(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["removed_words"]) for r in rows} == expected


def test_matches_comparing_every_run_of_lines(spark):
    rng = random.Random(8)
    known = [" ".join(words(rng, rng.choice([1, 2, 3, 7, 12]))) for _ in range(12)]
    docs = {i: "\n".join(rng.choice(known) for _ in range(rng.randrange(1, 25))) for i in range(60)}
    docs[60], docs[61] = "\n".join(["la la"] * 30), "\n".join(known + known[:5] + known)
    rows = remove_repeated_passages(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), 10).collect()
    assert {r["doc_id"]: (r["text"], r["removed_words"]) for r in rows} == without_repeats(docs, 10)


def test_words_are_counted_whatever_blanks_separate_them(spark):
    rng = random.Random(7)
    spaced, tabbed = "two" + " " * 60 + "words", "\t".join(words(rng, 120, 5000))
    docs = [(i, "\n".join([f"own {i}", text])) for i, text in enumerate([spaced, spaced, tabbed, tabbed])]
    rows = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["removed_words"]) for r in rows} == {**{i: (t, 0) for i, t in docs[:3]}, 3: ("own 3", 120)}


def test_blank_lines_go_with_the_passage(spark):
    a, b, c = paragraph(random.Random(3), 3, 30)
    docs = [(1, f"{a}\n{b}\n{c}"), (2, f"\n{a}\n\n{b}\n"), (3, f"new\n\n{b}\n\n{c}\n\nend")]
    rows = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {1: docs[0][1], 2: "", 3: "new\n\nend"}


def test_repeated_passages_go_but_for_the_first(spark):
    rng = random.Random(4)
    long_line, block, short = paragraph(rng, 1, 60), paragraph(rng, 4, 20), ["All rights reserved."]
    docs = {i: paragraph(rng, 3, 12) + short for i in range(20)}
    clean = {i: "\n".join(t) for i, t in docs.items()}
    for i in (3, 8, 12):
        docs[i] = docs[i][:1] + long_line + docs[i][1:]
    for i in (5, 9):
        docs[i] = docs[i][:2] + block + docs[i][2:]
    rows = [(i, "\n".join(t), "en") for i, t in docs.items()] + [(50, "\n".join(docs[3]), "en"), (60, None, None), (61, "", "en")]
    got = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(got) == len(rows)
    for i in range(20):
        assert got[i]["text"] == (clean[i] if i in (8, 12, 9) else "\n".join(docs[i])), i
    assert got[8]["removed_words"] == 60 and got[9]["removed_words"] == 80 and got[3]["removed_words"] == 0
    assert got[50]["text"] == "" and got[60]["text"] is None and got[61]["text"] == ""


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
