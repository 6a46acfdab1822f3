"""Turns a folder of raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last return the columns
they were given, whatever these are called. A run that fails can be taken up from the last stage it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.near_duplicates import near_duplicates
from riskframe.llm.packing import pack
from riskframe.llm.passages import remove_repeated_passages
from riskframe.llm.personal_data import redact
from riskframe.llm.quality import judge_quality
from riskframe.llm.queries import trusted_texts
from riskframe.session import run_path


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one, where no stage can touch them."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("input_columns"))


def _whole(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the text of ``changed``, and the character count of that."""
    held = {c: F.col("input_columns")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in held:
        held["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*(value.alias(c) for c, value in held.items()))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are too short, repetitive, or unlike trusted texts."""
    judged = judge_quality(_apart(docs), trusted_texts(spark, docs, sf_dir)).where("kept")
    return judged.select(*(F.col("text") if c == "text" else F.col("input_columns")[c].alias(c) for c in docs.columns))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every near-duplicate class, and rows without an id. Rows that repeat
    both id and text are dropped; an id used for several texts keeps them all if one stays."""
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    one = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return one.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 35 or more words that occur more than once."""
    return _whole(remove_repeated_passages(_apart(docs)), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _whole(redact(_apart(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every piece of every document its place in a training sequence."""
    return pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` in ``sf_dir`` and returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_path(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
