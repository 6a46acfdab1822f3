"""Toxicity scores from compression lengths.

Two zstandard dictionaries are trained: one on ordinary texts, one that also holds the words
typical of toxic texts. A window of eight words that compresses better with the second
resembles toxic text. A logistic curve, fitted on labelled texts, turns a document's gains
into a score between 0 and 1. No word list is given; languages need no separate treatment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.words import texts

WINDOW = 8
LEVEL = 3
ORDINARY_BYTES = 16_384
#: Windows of ordinary text, drawn by hash, that train the ordinary dictionary.
ORDINARY_WINDOWS = 20_000
#: A word is typical of toxic texts by its own counts, or by those of all words that share its
#: first letters, which covers inflected forms. Its share of toxic texts must be so many times
#: its share of ordinary texts, and the log-likelihood ratio must rule out chance.
STEM = 4
TYPICAL_RATIO = 6
TYPICAL_EVIDENCE = 30
TYPICAL_WORDS = 1_000
#: Bounds on the groups and on the words of each group in the toxic dictionary.
TYPICAL_STEMS = 500
WORDS_PER_STEM = 2


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.ordinary, self.ordinary + self.toxic + self.ordinary[-16:]):
            table = zstandard.ZstdCompressionDict(content or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            table.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(dict_data=table, write_content_size=False, write_dict_id=False))
        return out


def _gains(text: bytes, ordinary, toxic) -> list[float]:
    """What describes a text's windows by the bytes that the toxic dictionary saves."""
    words = text.decode().lower().encode().split()
    windows = (b" ".join([b"", *words[i : i + WINDOW], b""]) for i in range(0, len(words), WINDOW))
    gain = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows] or [0.0], float)
    some = np.maximum(gain, 0)
    return [gain.max(), gain.mean(), np.log1p((gain >= 3).sum()), (gain >= 3).mean(), (some**2).sum() / (len(gain) + 3)]


def _features(model: ToxicityModel):
    @F.arrow_udf("array<double>")
    def features(text: pa.Array) -> pa.Array:
        ordinary, toxic = (c.compress for c in model.compressors())
        return pa.array([_gains(t, ordinary, toxic) for t in texts(text)], pa.list_(pa.float64()))

    return features


def _typical_words(labelled: DataFrame) -> bytes:
    """Words that toxic texts prefer, the commonest last (nearest to the text)."""
    sizes = labelled.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    if not sizes.t:
        return b""
    part = sizes.t / sizes.n

    def typical(t: Column, n: Column) -> Column:
        other = n - t
        rest = F.when(other > 0, other * F.log(other / (n * (1 - part)))).otherwise(0.0)
        often = t / sizes.t > TYPICAL_RATIO * (other + 1) / (sizes.n - sizes.t + 1)
        return (t > 0) & often & (2 * (t * F.log(t / (n * part)) + rest) >= TYPICAL_EVIDENCE)

    def counted(items: Column, name: str) -> DataFrame:
        rows = labelled.select("toxic", F.explode(F.array_distinct(items)).alias(name))
        return rows.groupBy(name).agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))

    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    by_word = counted(words, "word").where("t > 0")
    own = by_word.where(typical(F.col("t"), F.col("n"))).orderBy(F.desc("t"), "word").limit(TYPICAL_WORDS)
    long = F.filter(words, lambda w: F.length(w) >= STEM)
    stems = counted(F.transform(long, lambda w: F.substring(w, 1, STEM)), "stem").where(typical(F.col("t"), F.col("n")))
    stems = stems.orderBy(F.desc("t"), "stem").limit(TYPICAL_STEMS).select("stem")
    top = F.slice(F.sort_array(F.collect_list(F.struct("t", "word")), asc=False), 1, WORDS_PER_STEM)
    related = by_word.where(F.length("word") >= STEM).withColumn("stem", F.substring("word", 1, STEM)).join(F.broadcast(stems), "stem")
    related = related.groupBy("stem").agg(top.alias("words")).select(F.inline("words"))
    found = own.select("t", "word").union(related).distinct().orderBy("t", "word").collect()
    # The compressor doesn't index the very end of a dictionary, so ordinary text follows there.
    return " ".join(["", *(r.word for r in found), ""]).encode()


def _ordinary_words(labelled: DataFrame) -> bytes:
    words = F.split(F.lower("text"), r"[\x20\x09-\x0D]+")
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(WINDOW))
    windows = F.transform(starts, lambda i: F.array_join(F.slice("words", i, F.lit(WINDOW)), " "))
    windows = labelled.where("toxic = 0").select(words.alias("words")).select(F.explode(windows).alias("w"))
    rows = windows.orderBy(F.xxhash64("w"), "w").limit(ORDINARY_WINDOWS).collect()
    samples = [f" {r.w} ".encode() for r in rows]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: they are the dictionary
        return b"".join(samples)[-ORDINARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a lightly ridged logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), 0.1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def train_toxicity(labelled: DataFrame, drawn: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """A model from ``labelled(text, toxic)``, toxic being 0 or 1; rows without a text or label
    are left out. The caller bounds the number of rows: one row of five figures for each
    comes to the driver. Without both labels every score is 0.5 or the labels' only value.

    ``drawn`` tells which share of all texts labelled 0, and of those labelled 1, these rows are.
    Scores then fit the texts they were drawn from, where toxic ones are rarer or commoner."""
    labelled = labelled.select(F.col("toxic").cast("int").alias("toxic"), "text").where("text is not null and toxic is not null")
    model = ToxicityModel(_ordinary_words(labelled), _typical_words(labelled), ())
    rows = labelled.select(_features(model)("text").alias("f"), "toxic").collect()
    x, y = np.array([r.f for r in rows]).reshape(len(rows), 5), np.array([r.toxic for r in rows], float)
    start, *weights = _logistic(x, y)
    return ToxicityModel(model.ordinary, model.toxic, (start + float(np.log(drawn[0] / drawn[1])), *weights))


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """Score of a text column, 0 to 1; higher is likelier toxic. A null text counts as empty."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        ordinary, toxic = (c.compress for c in model.compressors())
        weights = np.array(model.weights)
        x = np.array([[1.0, *_gains(t, ordinary, toxic)] for t in texts(column)]).reshape(-1, len(weights))
        return pa.array(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))

    return score(text)
