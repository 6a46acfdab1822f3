"""Ranked search against scoring every document, on texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskframe.llm import ball_search, queries

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t, *_ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held_by = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 90 + (90 * sum(c.values()) * n_docs) // max(1, n_terms)
            weigh = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1)))
            scores.append((-sum(weigh(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c), i))
        best = sorted((s, i) for s, i in scores if s < 0 and i is not None)[:10]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


def made_up() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(8)
    words = [rng.choice(("Straße", "x", "Él", "日本", "ZETA", "İ", "9")) + str(int(rng.paretovariate(0.6)) % 400) for _ in range(3000)]
    mixed = lambda n: "".join(rng.choice(words) + rng.choice((" ", "-", "\n", "_", "’", "\x00", "., ")) for _ in range(n))
    texts = [mixed(rng.choice((1, 5, 30, 200))) for _ in range(500)]
    texts += [texts[3]] * 60 + [None, "", " .,-", mixed(20_000), texts[4].upper()]
    docs = [(5 * i % 1009, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[5], "x", 1)]
    items = [(i, mixed(rng.choice((1, 3, 40)))) for i in range(40)] + [(40, None), (41, "?"), (42, texts[3]), (43, "nowhere")]
    return docs, items


@pytest.mark.parametrize("block, tree", [(1000, 4096), (17, 100)])
def test_results_equal_scoring_every_document(spark, tmp_path, monkeypatch, block, tree):
    monkeypatch.setattr(ball_search, "BLOCK", block)
    monkeypatch.setattr(ball_search, "TREE", tree)
    docs, items = made_up()
    spark.createDataFrame(docs, "doc_id long, text string, score string, rank int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = queries.ranked_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, out)) == plain(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ball_search.search(docs.limit(0), items).count() == 0
    assert ball_search.search(docs, items.limit(0)).count() == 0
    assert ball_search.search(docs, items).count() == 1


def test_a_bound_is_never_below_a_score():
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 40, 700)
    dims = np.concatenate([np.sort(rng.choice(60, n, replace=False)) for n in sizes])
    rows = ball_search.Rows(np.concatenate([[0], np.cumsum(sizes)]), dims, rng.integers(1, 10**6, len(dims)))
    query = np.where(rng.random(60) < 0.3, rng.integers(0, 30_000, 60), 0)
    norm = math.sqrt(float(query @ query))

    def highest(ball) -> int:
        below = max(map(highest, ball.children)) if ball.children else int(ball.rows.times(query).max())
        assert ball.bound(query, norm) >= below
        return below

    assert highest(ball_search.ball_tree(rows, np.arange(700), 60)) == rows.times(query).max()
