"""Near-duplicate classes against comparing all pairs, on texts made up here."""

from __future__ import annotations

import random

import pytest

from riskframe.llm.near_duplicates import near_duplicates


def shingles(text: str | None) -> set[tuple]:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(rows: list[tuple]) -> dict[int, tuple]:
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, i in enumerate(ids):
        for j in ids[:k]:
            common = len(sets[i] & sets[j])
            if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize("seed", [1, 2])
def test_classes_equal_those_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    word = lambda: str(rng.randint(0, 10**6))
    template = [word() for _ in range(90)]
    # One large group, whose copies often are too far from each other to be linked.
    texts = [" ".join(word() if rng.random() < 0.03 else w for w in template) for _ in range(500)]
    for _ in range(60):
        base = [word() for _ in range(rng.choice((3, 6, 40, 300)))]
        for _ in range(rng.randint(1, 5)):
            edited = [word() if rng.random() < 0.02 else w for w in base]
            texts.append(" ".join(edited[rng.randint(0, len(base) // 8) :]).replace(" ", rng.choice((" ", "  ", "\n"))))
    texts += [None, "", " \t", "A b C", "a B c"] + [texts[0]] * 20
    rng.shuffle(texts)
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    expected = plain(rows)
    assert len(out) == len(rows) and len({c for _, c, _ in expected.values()}) > 100
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == expected
