"""Removal of shared lines against a plain version, on texts made up here."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from riskframe.llm import queries
from riskframe.llm.line_runs import LineRuns, drop_repeated_lines

SCHEMA = "doc_id long, text string, n_lines string, hash string, gone int"
SPACE = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain(rows: list[tuple]) -> dict[int, tuple]:
    held = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    repeated = {k: max(ids) for k, ids in held.items() if len(k) >= 40 and len(ids) >= 5}
    out = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if repeated.get(key(x), i) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def made_up() -> list[tuple]:
    rng = random.Random(5)
    shared = ["Ärger über geteilte Zeilen " + str(i) * 20 for i in range(30)] + ["short and shared", "", " "]
    own = lambda: " ".join(str(rng.random()) for _ in range(3))
    change = lambda x: rng.choice((x, x.upper() if x.isascii() else x, f" \t{x}\r", f"\x0b{x}\x0c", x.replace("Z", "z"), x + " "))
    texts = ["\n".join(change(rng.choice(shared)) if rng.random() < 0.4 else own() for _ in range(rng.randint(1, 12))) for _ in range(200)]
    everywhere = "One line that a third of all documents hold, some of them twice."
    texts += [f"{everywhere}\n{own()}\n{everywhere.lower()}" for _ in range(100)]
    texts += [None, "", "\n", "\n\n" + everywhere, "\n".join([everywhere] * 5_000 + [own() for _ in range(5_000)])]
    return [(7 * i - 300, t, "x", None, 1) for i, t in enumerate(texts)]


def test_lines_are_dropped_as_in_a_plain_version(spark, tmp_path):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = plain(rows)
    out = drop_repeated_lines(docs)
    assert sorted(out.columns) == sorted(docs.columns + ["n_dropped"])
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in out.collect()} == expected
    assert sum(n for _, n, _ in expected.values()) > 200
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digests = {r.doc_id: r.kept_sha256 for r in queries.shared_line_removal(spark, str(tmp_path)).collect()}
    assert digests == {i: hashlib.sha256(t.encode()).hexdigest() for i, (_, _, t) in expected.items()}


def test_repeated_and_missing_ids(spark):
    line = "This line was made up and stands in many documents."
    rows = [(1, f"{line}\na"), (1, f"b\n{line}"), (1, f"b\n{line}"), (2, line), (3, f"c\n{line}"), (3, f"{line}\nd"), (None, line)]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = sorted(((r.doc_id or 0), r.text) for r in out.collect())
    assert kept == sorted([(0, line), (1, "a"), (1, "b"), (1, "b"), (2, ""), (3, f"c\n{line}"), (3, f"{line}\nd")])


def test_an_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("batches", [1, 4, 21])
def test_runs_hold_each_line_once_and_stay_few(spark, batches):
    runs = LineRuns(spark)
    for b in range(batches):
        runs.add(spark.createDataFrame([(bytes([x]), 1000 - b) for x in range(b, b + 3)] * 2, "hash binary, doc_id long"))
    assert len(runs.tables()) == {1: 1, 4: 1, 21: 3}[batches]
    lines = sorted((r.hash[0], r.doc_id) for r in runs.lines().collect())
    assert lines == [(x, 1000 - max(0, x - 2)) for x in range(batches + 2)]
