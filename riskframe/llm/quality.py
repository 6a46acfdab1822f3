"""Quality rules for documents: text statistics and an n-gram likelihood-ratio filter.

The statistics catch very short and repetitive texts. The filter compares two multinomials
over hashed words and word pairs: one of trusted texts, one of the whole corpus. A document's
score is its mean log-likelihood ratio per n-gram, so long and short texts are judged alike.
Every document is decided by one threshold: the score that all but a small share of trusted
texts reach, measured on trusted texts that the multinomial has not seen.

Everything runs as built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets of the multinomials, which bound what the driver reads of them.
BUCKETS = 16_384
#: Share of unseen trusted texts that may fall below the threshold.
TRUSTED_LOSS = 0.002
#: Shares of repeated words (percent) and number of words at which a text fails outright.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "quality_score", "kept")

_SPACE = r"[\x20\x09-\x0D]+"


def _word_columns(docs: DataFrame) -> DataFrame:
    """Adds ``_words`` and their ``_hashes``."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), _SPACE), "")
    return docs.withColumn("_words", words).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))


def _buckets() -> Column:
    """Bucket of every word, and of every word with the next one."""
    place = lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")
    pairs = F.zip_with("_hashes", F.slice("_hashes", 2, F.size("_hashes")), lambda h, after: place(F.xxhash64(h, after)))
    return F.concat(F.transform("_hashes", place), pairs)


def _counts(docs: DataFrame, name: str) -> DataFrame:
    return _word_columns(docs.select("text")).select(F.explode(_buckets()).alias("bucket")).groupBy("bucket").agg(F.count("*").alias(name))


def _weights(docs: DataFrame, trusted: DataFrame) -> Column:
    """The log-likelihood ratio of each bucket, as a constant array."""
    spark = docs.sparkSession
    both = spark.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    both = both.join(_counts(docs, "raw"), "bucket", "left").join(_counts(trusted, "target"), "bucket", "left").fillna(0)
    rows = both.select("bucket", "raw", "target").collect()  # one row per bucket
    raw, target = (sum(r[i] for r in rows) + BUCKETS for i in (1, 2))
    ratio = {r.bucket: math.log((r.target + 1) / target * raw / (r.raw + 1)) for r in rows}
    return F.split(F.lit(",".join(f"{ratio[b]:.6g}" for b in range(BUCKETS))), ",").cast("array<double>")


def _score(weights: Column) -> Column:
    total = F.aggregate("_buckets", F.lit(0.0), lambda s, b: s + F.get(weights, b))
    return F.coalesce(total / F.nullif(F.size("_buckets"), F.lit(0)), F.lit(0.0))


def _repeated_words() -> tuple[dict[str, Column], ...]:
    """Steps that end in ``n_repeat_words``: words inside five-word windows that occur twice.

    Windows are sorted by hash only in texts in which one repeats. Of the sorted starts, each
    adds as many words as separate it from the next, five at most."""
    windows = F.transform("_hashes", lambda h, i: F.xxhash64(h, *(F.get("_hashes", i + k) for k in range(1, 5))))
    windows = F.slice(windows, F.lit(1), F.greatest(F.size("_hashes") - 4, F.lit(0)))
    pairs = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    same = lambda x, i, j: F.coalesce(x["h"] == F.get("_sorted", j)["h"], F.lit(False))
    twice = F.filter("_sorted", lambda x, i: same(x, i, i + 1) | ((i > 0) & same(x, i, F.greatest(i - 1, F.lit(0)))))
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    steps = F.transform("_starts", lambda s, i: F.least(F.lit(5), F.coalesce(F.get("_starts", i + 1) - s, F.lit(5))))
    none = F.array().cast("array<struct<h: bigint, i: int>>")
    return (
        {"_windows": windows},
        {"_sorted": F.when(repeats, F.sort_array(pairs)).otherwise(none)},
        {"_starts": starts},
        {"n_repeat_words": F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)},
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with statistics of ``text``; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    five-word windows found at least twice in the text), and ``base_failed``: under 10 words, or
    over 20 percent repeated. Columns that already have these names are replaced."""
    docs = _word_columns(docs)
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
            "_lines": F.split(text, "\n"),
        }
    )
    docs = docs.withColumn("_distinct", F.array_distinct("_lines"))
    with_words = lambda lines: F.size(F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    repeated = F.when(F.size("_distinct") < F.size("_lines"), with_words("_lines") - with_words("_distinct")).otherwise(0)
    docs = docs.withColumn("n_dup_lines", repeated.cast("long")).drop("_lines", "_distinct")
    for step in _repeated_words():
        docs = docs.withColumns(step)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return docs.withColumn("base_failed", failed).drop("_words", "_windows", "_sorted", "_starts")


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with ``text_statistics``, ``quality_score`` and ``kept``.

    ``trusted(text)`` holds texts of the wanted kind; half of them, by hash, shape the
    multinomial and the others set the threshold. Without trusted texts, only ``base_failed``
    decides. A document is kept if it passes both. The corpus side counts every row of ``docs``."""
    half = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    weights = _weights(docs, trusted.where(half))
    unseen = _word_columns(trusted.select("text").where(~half)).withColumn("_buckets", _buckets())
    least = unseen.select(_score(weights).alias("s")).agg(F.percentile_approx("s", TRUSTED_LOSS, 10_000)).first()[0]
    judged = text_statistics(docs).withColumn("_buckets", _buckets()).withColumn("quality_score", _score(weights))
    passes = F.lit(True) if least is None else F.col("quality_score") >= least
    judged = judged.withColumn("kept", ~F.col("base_failed") & passes)
    # As generated columns, the results can be filtered without being computed again.
    results = F.inline(F.array(F.struct(*RESULTS)))
    return judged.select(*(c for c in docs.columns if c.lower() not in RESULTS), results)
