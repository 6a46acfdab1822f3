"""The text operations applied to a folder of tables.

Each function takes ``(spark, sf_dir)``, reads whole tables (``documents``, ``labels``,
``pages``, ``embeddings``, ``benchmark``) from that folder and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import passages, quality
from riskframe.llm import near_duplicates as near
from riskframe.llm.ball_search import search
from riskframe.llm.byte_bpe import decode, encode, read_ranks
from riskframe.llm.hot_keys import join_lookup
from riskframe.llm.line_runs import drop_repeated_lines
from riskframe.llm.packing import pack
from riskframe.llm.personal_data import find_personal_data
from riskframe.llm.sparse_suffixes import repeated_passages
from riskframe.llm.toxicity import toxicity, train_toxicity
from riskframe.llm.vector_codes import train_codebooks, usable, vector_code
from riskframe.llm.warc import archive, labelled_digest
from riskframe.session import ensure_checkpoint_dir, run_path, written

#: Labelled good texts that the quality filter learns from.
TRUSTED_ROWS = 20_000
#: Labelled texts that the toxicity model is fitted on, by label.
TOXICITY_ROWS = {1: 4_000, 0: 8_000}
#: Partitions of these texts. Each sends its share of sample windows to the driver.
TOXICITY_PARTS = 16


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and which member of it stays."""
    return near.near_duplicates(table(spark, sf_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once repeated 35-word windows are removed: word counts
    and the SHA-256 of the words that stay, joined by single spaces."""
    cut = passages.remove_repeated_passages(table(spark, sf_dir, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def trusted_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts of ``docs`` that ``labels`` marks as good, ``TRUSTED_ROWS`` of them at most, drawn
    by a hash of the id. That bound is what makes the broadcast of their ids safe."""
    good = table(spark, sf_dir, "labels").where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    good = good.orderBy(F.xxhash64("_good"), "_good").limit(TRUSTED_ROWS)
    return docs.join(F.broadcast(good), F.col("doc_id") == F.col("_good"), "left_semi").select("text")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it is good enough to train on."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    judged = quality.judge_quality(docs, trusted_texts(spark, docs, sf_dir))
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept quality_score"
    return judged.select(*columns.split())


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document. A quarter of the ids, by hash, is held out: their
    labels are never read, so they can measure the scores."""
    ensure_checkpoint_dir(spark)
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = table(spark, sf_dir, "labels").where(~held_out & F.col("toxic").isNotNull()).select(F.col("doc_id").alias("_of"), "toxic")
    drawn = [labels.where(F.col("toxic") == t).orderBy(F.xxhash64("_of"), "_of").limit(n) for t, n in TOXICITY_ROWS.items()]
    ids = drawn[0].unionByName(drawn[1])
    texts = docs.join(F.broadcast(ids), F.col("doc_id") == F.col("_of")).select("text", "toxic")
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = lambda t: min(1.0, TOXICITY_ROWS[t] / counts.get(t, 1))
    model = train_toxicity(texts.repartition(TOXICITY_PARTS).checkpoint(), (share(0), share(1)))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans that are found by
    form alone, and all spans as ``kind:start:end``."""
    found = find_personal_data(table(spark, sf_dir, "documents").select("doc_id", "text"))
    by_form = ("email", "ip", "card", "phone")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*by_form))), 256).alias("base_sha256")
    return found.select("doc_id", *map(number, by_form), digest, listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    return pack(table(spark, sf_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens, and digests of its ids
    (decimal, joined by commas) and of the decoded bytes. The rank file is looked up in the
    folder that ``TOKENIZER_DIR`` names."""
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = encode(table(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2(decode("ids", ranks), 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to web archives and listed from them: size and digest of each payload,
    and which record holds it."""
    path = run_path(spark, "warc")
    path = path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}"
    archive(table(spark, sf_dir, "pages"), path)
    return pages_in(spark, path)


def pages_in(spark: SparkSession, path: str) -> DataFrame:
    """The pages in a folder of archives. Size and digest are those of the content that is read
    back; a revisit has none, so its header tells them."""
    records = spark.read.format("warc").load(path).where(F.col("record_type").isin("response", "revisit"))
    held = F.col("record_type") == "response"
    page = lambda c: F.regexp_extract(c, "([0-9-]+)>$", 1).cast("long")
    size = F.when(held, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length"))
    found = F.when(held, labelled_digest(F.sha1("payload"))).otherwise(F.col("payload_digest"))
    return records.select(page("record_id").alias("page_id"), size.alias("payload_bytes"), F.regexp_replace(found, "^sha1:", "").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def repeated_passage_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The passages that each document shares with other places, as word ranges."""
    return repeated_passages(table(spark, sf_dir, "documents"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every embedding, its error, the error of all embeddings with its label, and a
    digest of the codebooks. Embeddings with missing or infinite components have no code."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label").where(usable("embedding"))
    books = train_codebooks(vectors, "vec_id", "embedding")
    coded = written(vectors.select("vec_id", "label", F.inline(F.array(vector_code("embedding", books)))), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    found = join_lookup(coded, by_label, "label")
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once lines that many documents share are removed: line
    counts and the SHA-256 of the text that stays."""
    kept = drop_repeated_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find texts that leak it."""
    return search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
