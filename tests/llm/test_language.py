"""Language of made-up pages, with evidence that agrees, is missing or misleads."""

import random

from hourglass.llm.language import identify_languages

WORDS = {"en": "the and of that with have this from they which".split(), "fr": "le les des est une dans pour que avec été".split()}


def text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_evidence_is_fused(spark):
    rng = random.Random(3)
    docs = [(i, text(rng, lang, 60), lang) for i, lang in enumerate(["en", "fr"] * 40)] + [(999, None, "en"), (998, "x", None)]
    pages, truth = [], {}
    for i in range(120):
        truth[i] = lang = "fr" if i % 3 == 0 else "en"
        pages.append((i, f"https://www.{lang}{i % 4}.example/{i}", f'<html lang="{lang}"><script>the the</script><p>{text(rng, lang, 30)}</p>', lang))
    truth |= {200: "fr", 201: "fr", 202: "en"}
    pages += [
        (200, "https://www.fr0.example/x", "<html><p>zzz</p>", ""),  # only the host speaks
        (201, None, "<html lang='fr'>", ""),  # only the declaration
        (202, "https://www.fr0.example/y", f"<html lang=fr>{text(rng, 'en', 60)}", ""),  # clear text against both
        (203, None, None, ""), (204, "::", "", ""),
    ]
    documents = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, lang string")
    got = {r["page_id"]: r for r in identify_languages(frame, documents).collect()}
    assert len(got) == len(pages)
    assert {i: got[i]["lang"] for i in truth} == truth
    assert got[203]["text_lang"] is None and 0 < got[203]["probability"] <= 1
    assert {r["lang"] for r in identify_languages(frame, documents.limit(0)).collect()} == {None}
    assert identify_languages(frame.limit(0), documents).collect() == []
