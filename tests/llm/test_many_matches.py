"""Texts with tens of thousands of matches: right places, right redaction, in linear time."""

from __future__ import annotations

import re
import time

from riskframe.llm.personal_data import BLOCK, find_personal_data, redact

# The addresses and numbers are made up for this test.
NUMBERS = " ".join(str(10 + i % 90) + "é" for i in range(40_000))
ADDRESSES = " ".join(f"é a{i}@mail.example" for i in range(40_000))


def test_many_matches_in_one_text(spark):
    docs = spark.createDataFrame([(1, NUMBERS), (2, ADDRESSES)], "doc_id long, text string").coalesce(1)
    before = time.monotonic()
    found = {r.doc_id: r for r in redact(docs).collect()}
    assert time.monotonic() - before < 60
    assert found[1].text == NUMBERS
    assert found[2].text == re.sub(r"a\d+@mail\.example", "[EMAIL]", ADDRESSES)
    spans = find_personal_data(docs.where("doc_id = 2")).first().spans
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer(r"a\d+@mail\.example", ADDRESSES)]


def test_matches_at_the_edges_of_blocks(spark):
    texts = [" - ".join(["10.0.0.1", "a@b.example"] * n) + tail for n in (BLOCK // 2, BLOCK, BLOCK + 1) for tail in ("", " end")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in redact(docs).collect():
        assert r.text == texts[r.doc_id].replace("10.0.0.1", "[IP]").replace("a@b.example", "[EMAIL]")
