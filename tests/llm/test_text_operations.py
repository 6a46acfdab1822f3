"""The text operations on small rows built here, compared with plain Python versions.

The texts are invented for these tests: random words, copies with edits, and made-up
addresses, numbers and tokens."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from riskframe.llm import byte_bpe, fingerprints, packing, warc
from riskframe.llm.near_duplicates import near_duplicates
from riskframe.llm.passages import remove_repeated_passages
from riskframe.llm.personal_data import find_personal_data, redact
from riskframe.llm.quality import judge_quality, text_statistics
from riskframe.llm.queries import pages_in
from riskframe.llm.sparse_suffixes import repeated_passages
from riskframe.llm.toxicity import ToxicityModel, toxicity, train_toxicity

SCHEMA = "doc_id long, text string, component string, ranges int, n_words int"


def invented(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(("ka", "lo", "mi", "ru", "se", "té")) for _ in range(rng.randint(1, 5))) + str(seed) for _ in range(n)]


def rows() -> list[tuple]:
    base, shared = invented(1, 120), invented(2, 60)
    texts = {
        1: " ".join(base),
        2: " ".join([*base[:60], "EDIT", *base[61:]]),
        3: " ".join(base).upper().replace("TÉ", "té"),
        4: " ".join(invented(4, 50) + shared) + "\n" + " ".join(invented(5, 20)),
        5: " ".join(invented(6, 30) + shared + invented(7, 10)),
        6: None,
        7: "",
        8: " \t\n\x0b ",
        9: "one two",
        10: "one  two",
        11: " ".join(invented(8, 30_000)),
        12: "said mara.lo@mail.example.com or +1 (017) 555-7713 from 10.0.0.256 and 10.0.0.25",
    }
    out = [(i, t, "x", 1, 2) for i, t in texts.items()]
    return [*out, out[3], (None, " ".join(base), "x", 1, 2)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect() if r.doc_id is not None}


def repeated(size: int) -> dict[int, set[int]]:
    """Word positions of each document that lie in repeated windows of a size."""
    split = [(i, (t or "").encode().split()) for i, t, *_ in rows() if i is not None]
    seen = Counter(tuple(w[k : k + size]) for _, w in split for k in range(len(w) - size + 1))
    return {i: {j for k in range(len(w) - size + 1) if seen[tuple(w[k : k + size])] > 1 for j in range(k, k + size)} for i, w in split}


def test_near_duplicates(docs, nothing):
    out = by_id(near_duplicates(docs))
    assert {i for i, r in out.items() if r.component_id == 1} == {1, 2, 3} - ({3} if out[3].component_id == 3 else set())
    assert out[2].component_id == 1 and not out[2].kept and out[1].kept
    assert out[10].component_id == 9 and [out[i].n_shingles for i in (6, 7, 8, 9)] == [0, 0, 0, 1]
    assert all(out[i].kept for i in (6, 7, 8, 11))
    assert near_duplicates(docs).count() == docs.count()
    assert near_duplicates(nothing).count() == 0


def test_repeated_passages_are_cut(docs, nothing):
    out, gone = by_id(remove_repeated_passages(docs)), repeated(35)
    for i, text, *_ in rows():
        if i is not None:
            words = (text or "").split()
            assert out[i].n_words == len(words) and out[i].n_removed == len(gone[i])
            assert out[i].text.split() == [w for j, w in enumerate(words) if j not in gone[i]]
    assert out[11].text == dict((r[0], r[1]) for r in rows())[11]
    assert remove_repeated_passages(nothing).count() == 0


def test_sparse_suffixes_find_long_repeats(docs, nothing):
    out = by_id(repeated_passages(docs))
    long, least = repeated(50), repeated(35)
    assert {i for i in long if long[i]} <= set(out) <= {i for i in least if least[i]}
    for i in out:
        covered = {j for p in out[i].passages for j in range(p.start, p.end)}
        assert len(long[i] - covered) <= 15 and out[i].n_repeated == len(covered)
    assert repeated_passages(nothing).count() == 0


def test_text_statistics(spark, nothing):
    text = "a b c d e f\n\na b c d e f\n#| x%"
    row = text_statistics(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row[0][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [14, 16, 3, 1, 12]
    assert row[0].base_failed and row[1].n_words == 0 and row[1].base_failed
    assert text_statistics(nothing).count() == 0


def test_quality_prefers_texts_like_the_trusted(spark, nothing):
    good = [" ".join(random.Random(i).choices(invented(1, 80), k=60)) for i in range(60)]
    junk = [" ".join(random.Random(i).choices(invented(9, 80), k=60)) for i in range(60)]
    docs = spark.createDataFrame([*((i, t) for i, t in enumerate(good)), *((100 + i, t) for i, t in enumerate(junk))], "doc_id long, text string")
    out = by_id(judge_quality(docs, docs.where("doc_id < 60").select("text")))
    assert sum(out[i].kept for i in range(60)) >= 58 and not any(out[100 + i].kept for i in range(60))
    assert judge_quality(nothing, nothing).count() == 0


def test_personal_data(docs, nothing, spark):
    found = by_id(find_personal_data(docs))
    assert [s.kind for s in found[12].spans] == ["email", "ip", "phone"]
    text = dict((r[0], r[1]) for r in rows())[12]
    assert all(text[s.start : s.end] == s.value for s in found[12].spans) and found[6].spans == []
    clean = by_id(redact(docs))
    assert clean[12].text == "said [EMAIL] or [PHONE] from 10.0.0.256 and [IP]" and clean[6].text is None
    secret = 'x token = "f3ef4d6b2755a36d7d9c25bd72c4d5f67e061fda" y'
    assert "[SECRET]" in redact(spark.createDataFrame([(1, secret)] * 9, "doc_id long, text string")).first().text
    assert redact(nothing).count() == 0


def test_short_secrets_are_found_by_their_context(spark):
    # The passwords and the key are made up for this test.
    texts = ["so password = hunter2 it is", 'and "password": "letmein" too', "a token economy grows", "the secret garden", "use ghp_a1b2 now"] * 5
    clean = by_id(redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert clean[0].text == "so password = [SECRET] it is" and clean[1].text == 'and "password": "[SECRET]" too'
    assert [clean[i].text for i in (2, 3)] == texts[2:4] and clean[4].text == "use [SECRET] now"


def test_packing(docs, nothing):
    out = packing.pack(docs, capacities=(64, 512, 4096)).collect()
    total = sum(len((t or "").encode()) for _, t, *_ in rows())
    assert sum(r.piece_length for r in out) == total
    bins: dict[int, list] = {}
    for r in out:
        bins.setdefault(r.sequence_id, []).append(r)
    for pieces in bins.values():
        ends = [0]
        for p in sorted(pieces, key=lambda p: p.sequence_start):
            assert p.sequence_start == ends[-1]
            ends.append(ends[-1] + p.piece_length)
        assert pieces[0].sequence_length == min(c for c in (64, 512, 4096) if c >= ends[-1])
    assert packing.pack(nothing).count() == 0


def test_packing_opens_several_lengths():
    lengths = np.array([30_000] * 30 + [8_000] * 200 + [2_000] * 500)
    sequence, _, total = packing.best_fit(lengths, packing.CAPACITIES)
    opened = Counter(dict(zip(sequence.tolist(), total.tolist())).values())
    assert all(opened[c] > 20 for c in packing.CAPACITIES)


def test_ids_used_twice_keep_both_texts(spark):
    texts = [(1, " ".join(invented(1, 40))), (1, " ".join(invented(2, 40))), (2, " ".join(invented(3, 40)))]
    docs = spark.createDataFrame([*texts, texts[0]], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == sorted(texts)


def test_texts_that_share_an_id_are_cut_apart(spark):
    shared, alone = " ".join(invented(1, 60)), " ".join(invented(2, 60))
    docs = spark.createDataFrame([(1, shared), (1, alone), (2, shared)], "doc_id long, text string")
    assert sorted(map(tuple, remove_repeated_passages(docs).select("doc_id", "text").collect())) == [(1, ""), (1, alone), (2, "")]


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    names = ["n_words", "kept", "spans", "_text", "_words", "_ranges", "n_removed", "quality_score", "key", "others"]
    texts = [" ".join(invented(i, 60)) for i in range(5)] + ["write to made.up@example.com " + " ".join(invented(9, 60))]
    docs = spark.createDataFrame([(i, t, *names) for i, t in enumerate(texts)], ["doc_id", "text", *names])
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and {tuple(r)[2:] for r in out.collect()} == {tuple(names)} and out.count() == 6
    assert out.where("text like 'write to [EMAIL] %'").count() == 1


def test_toxicity_separates_held_out_texts(spark):
    rng = random.Random(3)
    make = lambda toxic: " ".join(rng.choices(invented(1, 300), k=80) + ["zorblat", "grumfex"] * (2 * toxic))
    data = [(i, make(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    model = train_toxicity(df.where("doc_id < 200"))
    scores = by_id(df.where("doc_id >= 200").select("doc_id", toxicity(model).alias("score")))
    right = sum((scores[i].score >= 0.3) == bool(t) for i, _, t in data[200:])
    assert right >= 190
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string").select(toxicity(model).alias("s")).collect()
    assert empty[0].s == empty[1].s and 0 <= empty[0].s <= 1


def test_toxicity_ignores_case_in_every_alphabet(spark):
    # A made-up word stands for a toxic one.
    model = ToxicityModel(b" ordinary words ", " грумфекс ".encode(), (-3.0, 1.0, 0.0, 0.0, 0.0, 0.0))
    texts = [("грумфекс",), ("ГРУМФЕКС",), ("тлорьбиз",)]
    lower, upper, other = (r.s for r in spark.createDataFrame(texts, "text string").select(toxicity(model).alias("s")).collect())
    assert lower == upper > other


def test_toxicity_allows_for_how_the_labelled_texts_were_drawn(spark):
    data = [(" ".join(invented(i % 7, 20) + ["zorblat"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(60)]
    df = spark.createDataFrame(data, "text string, toxic int")
    even, rare = train_toxicity(df), train_toxicity(df, (0.1, 1.0))
    assert rare.weights[0] == pytest.approx(even.weights[0] + np.log(0.1)) and rare.weights[1:] == even.weights[1:]


def test_typical_words_are_judged_by_themselves(spark):
    # Made-up texts: one typical word shares its first letters with a common one, one is short.
    data = [(" ".join([*invented(i, 5), "worth"] + ["worthless", "git"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    words = train_toxicity(spark.createDataFrame(data, "text string, toxic int")).toxic.decode().split()
    assert {"worthless", "git"} <= set(words) and "worth" not in words


def test_fingerprints_survive_shifts(docs):
    text = " ".join(invented(1, 400)).encode()
    same = fingerprints.likeness(fingerprints.sketch(text), fingerprints.sketch(b"shifted by this " + text))
    other = fingerprints.likeness(fingerprints.sketch(text), fingerprints.sketch(" ".join(invented(2, 400)).encode()))
    assert same > 0.8 > 0.1 > other
    assert all(r.f for r in docs.select(fingerprints.fingerprint("text").alias("f")).collect())


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/ x", None), (4, "u", "z" * 200_000)]
    path = f"file://{tmp_path}/archive"
    warc.archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    out = {r.record_id: r for r in spark.read.format("warc").load(path).collect()}
    assert [out[f"<urn:page:{i}>"].record_type for i in (1, 2, 3, 4)] == ["revisit", "response", "response", "response"]
    assert out["<urn:page:1>"].refers_to == "<urn:page:2>" and out["<urn:page:1>"].payload_length == len("<p>é</p>".encode())
    assert bytes(out["<urn:page:2>"].payload).decode() == "<p>é</p>" and len(out["<urn:page:4>"].payload) == 200_000
    assert spark.read.format("warc").load(path).where("record_type = 'revisit'").count() == 1


def test_pages_without_an_id_keep_their_content(spark, tmp_path):
    path = f"file://{tmp_path}/archive"
    pages = [(None, "u", "<p>only here</p>"), (None, "v", "<p>twice</p>"), (7, "w", "<p>twice</p>")]
    warc.archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    out = {r.target_uri: bytes(r.payload).decode() for r in spark.read.format("warc").load(path).collect()}
    assert out == {u: html for _, u, html in pages}


def test_listed_pages_are_measured_by_their_content(spark, tmp_path):
    # The header's length and digest are deliberately wrong, made up for this test.
    warc.register(spark)
    path = f"file://{tmp_path}/archive"
    row = ("<urn:page:1>", "response", "u", "1970-01-01T00:00:00Z", "sha1:WRONG", None, 99, b"abc")
    spark.createDataFrame([row], warc.SCHEMA).write.format("warc").mode("append").save(path)
    listed = pages_in(spark, path).first()
    assert listed.payload_bytes == 3 and listed.payload_digest == base64.b32encode(hashlib.sha1(b"abc").digest()).decode()


def test_byte_bpe_equals_the_plain_tokenizer(spark, docs, nothing):
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["", None, "it's  \x1c\x1f a b　\n\n 12½ ﬁ 日本語 it'll", "<|endoftext|>", "x" * 5000, " \t\r\n", "é́ \U0001f600!"]
    df = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    ids = byte_bpe.encode(df, ranks)
    out = by_id(ids.select("doc_id", "ids", byte_bpe.decode("ids", ranks).alias("back")))
    for r in df.where(F.col("doc_id").isNotNull()).collect():
        assert out[r.doc_id].ids == plain.encode_ordinary(r.text or "")
        assert bytes(out[r.doc_id].back).decode() == (r.text or "")
    assert byte_bpe.encode(nothing, ranks).count() == 0


def test_byte_bpe_keeps_texts_without_an_id_or_with_a_shared_one_apart(spark):
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    # Words that occur once are no common words, so these texts are mostly gaps.
    texts = [" ".join([*invented(i, 30), "again", "again"]) for i in range(20, 26)]
    data = [(None if i < 3 else 7, t) for i, t in enumerate(texts)] + [(7, texts[5])]
    ids = byte_bpe.encode(spark.createDataFrame(data, "doc_id long, text string"), ranks).collect()
    expected = [(str(i), plain.encode_ordinary(t)) for i, t in data]
    assert sorted((str(r.doc_id), r.ids) for r in ids) == sorted(expected)
