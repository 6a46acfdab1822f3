"""Exports are read as Python's csv module reads them, wherever files are split."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.sources.exports import read_export
from riskframe.sources.tables import profile_schema

TEXTS = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "a", "b")])


def _made_up(n: int) -> list[list[str]]:
    """Texts with line breaks, quotes, outer spaces and Chinese characters, some of them long."""
    rng = random.Random(n)
    pieces = ['"', ",", "\n", "\n\n", " ", "中文", "镕", "a", "\\", "\\N", "007", "'"]
    text = lambda: "".join(rng.choices(pieces, k=rng.choice((1, 3, 9, 400 if rng.random() < 0.1 else 2))))
    return [[f"{i:05}", text(), text()] for i in range(n)]


@pytest.mark.parametrize("split", [100, 1_000, 1_000_000])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_survive_every_split(spark, tmp_path, split, end):
    rows = _made_up(400)
    for k in range(2):
        out = io.StringIO(newline="")
        csv.writer(out, lineterminator=end).writerows([["编号", "", "b"], *rows[k::2]])
        (tmp_path / f"part{k}.csv").write_bytes(out.getvalue().encode("gbk"))
    sizes = {"spark.sql.files.maxPartitionBytes": str(split), "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in sizes}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    try:
        assert sorted(map(tuple, read_export(spark, str(tmp_path), TEXTS).collect())) == sorted(map(tuple, rows))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_empty_fields_types_and_bad_values(spark, tmp_path):
    text = 'h\n01,,M,7,"",x\n02,"a ""b"""," ",seven\n\n'
    (tmp_path / "x.csv").write_bytes(text.encode("gbk"))
    schema = T.StructType(profile_schema(False).fields[:4])  # id, gdr_cd, age, mrg_situ_cd
    rows = read_export(spark, str(tmp_path), schema).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("01", None, None, "7"), ("02", 'a "b"', None, "seven")]
    blank = read_export(spark, str(tmp_path), TEXTS).where(F.col("a").isNull()).count()
    assert blank == 1
    (tmp_path / "x.csv").write_bytes(b"")
    assert read_export(spark, str(tmp_path), schema).count() == 0


def test_lines_are_joined_to_records_once(spark, tmp_path):
    (tmp_path / "x.csv").write_text('id,a,b\n1,"two\nlines",x\n\n2,y,z\n')
    found = read_export(spark, str(tmp_path), TEXTS)
    assert sorted(map(tuple, found.collect())) == [("1", "two\nlines", "x"), ("2", "y", "z")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
