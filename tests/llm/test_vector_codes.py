"""Vector codes against a plain search through all entries, on small vectors made here."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from riskframe.llm import queries
from riskframe.llm.vector_codes import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows: list[tuple], parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[dict, dict, list]:
    """Codes and errors by id, errors by label, and the codebooks."""
    kept = {i: (v, label) for i, v, label, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    whole = {i: [math.floor(256 * x) for x in v] for i, (v, _) in kept.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    find = lambda part, book: min((far(part, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members: dict[int, list] = {}
            for v in cut.values():
                members.setdefault(find(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else e for k, e in enumerate(book)]
    codes, by_label = {}, {}
    for i, v in cut.items():
        found = [find(part, book) for part, book in zip(v, books)]
        codes[i] = ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found))
        by_label[kept[i][1]] = by_label.get(kept[i][1], 0) + codes[i][1]
    return codes, by_label, books


def made_up(n: int, length: int = 32) -> list[tuple]:
    """Vectors with many equal parts and ties, copies, and some that can't be used."""
    rng = random.Random(n)
    rows = [(i * 3, [rng.choice((-0.5, -0.25, 0.0, 0.125, rng.random())) for _ in range(length)], rng.choice((None, 1, 1, 1, 2)), "x") for i in range(n)]
    rows += [(10_000 + i, rows[i % 5][1], 1, None) for i in range(40)]
    odd = [None, [], [math.nan] * length, [math.inf] + [0.0] * (length - 1), [None] + [0.0] * (length - 1)]
    return rows + [(-i - 1, v, 1, "x") for i, v in enumerate(odd)]


@pytest.mark.parametrize("n", [7, 300])
def test_codes_equal_a_search_through_all_entries(spark, tmp_path, n):
    rows = made_up(n)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    out = queries.vector_codes(spark, str(tmp_path)).collect()
    codes, by_label, books = plain(rows)
    assert {r.vec_id: (r.code, r.error) for r in out} == codes and len(out) == len(codes)
    labels = {i: label for i, _, label, _ in rows}
    assert all(r.label_error == by_label[labels[r.vec_id]] for r in out)
    numbers = ",".join(str(x) for book in books for e in book for x in e)
    assert {r.codebooks_sha256 for r in out} == {hashlib.sha256(numbers.encode()).hexdigest()}


def test_an_empty_table_has_no_codes(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.vector_codes(spark, str(tmp_path)).count() == 0


def test_vectors_of_other_lengths_are_an_error(spark, tmp_path):
    spark.createDataFrame([(1, [0.5] * 32, 1, ""), (2, [0.5] * 16, 1, "")], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    with pytest.raises(Exception, match="components"):
        queries.vector_codes(spark, str(tmp_path)).collect()


def test_the_lowest_of_equally_near_entries_counts():
    entries = np.array([[3, 1], [1, 3], [1, 1], [1, 3]])
    number, distance = nearest(np.array([[2, 2], [1, 3], [9, 9]]), entries)
    assert number.tolist() == [0, 1, 0] and distance.tolist() == [2, 0, 100]
