"""Held-out labels, digests of results and keys that clash. All texts, labels and credentials are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from evotrace.llm import packing, quality, repeats, secrets, tokens, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def marked(spark):
    """Documents of which every third is loud and names something nasty, and their labels."""
    rand = random.Random(12)
    plain = ["".join(rand.choices("etaoin", k=5)) for _ in range(300)]
    rows = []
    for i in range(900):
        text = " ".join(rand.choices(plain, k=50))
        rows.append((i, f"{text.upper()}!! nasty{i % 9} end!" if i % 3 == 0 else text, "en", "web", 0))
    return spark.createDataFrame([*rows, (900, None, "en", "web", 0), (901, "", "en", "web", 0)], SCHEMA).cache(), [
        (i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(900) if i % 10 < 7]


@pytest.mark.parametrize("model, parts, rest, column", [(quality, 5, 0, 1), (toxicity, 3, 1, 2)])
def test_classifiers_never_see_held_out_labels(spark, marked, model, parts, rest, column):
    docs, labels = marked
    held_out = {i for i in range(902) if zlib.crc32(str(i).encode()) % parts == rest}
    schema = "doc_id long, quality int, toxic int"
    wrong = [(i, 1 - q, 1 - t) if i in held_out else (i, q, t) for i, q, t in labels]
    scores = [{r["doc_id"]: r["score"] for r in model.score(docs, model.fitted(docs, spark.createDataFrame(x, schema))).collect()}
              for x in (labels, wrong)]
    assert scores[0] == scores[1] and len(scores[0]) == 902 and all(0 <= x <= 1 for x in scores[0].values())
    right = [(scores[0][x[0]] >= model.CUT) == (x[column] == 1) for x in labels if x[0] in held_out]
    assert len(right) > 80 and np.mean(right) > 0.95


def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PART", 60_000)
    seen, begin = [], toxicity.begin
    monkeypatch.setattr(toxicity, "begin", lambda counts: seen.append(counts) or begin(counts))
    cuts, with_cuts = [], toxicity.with_cuts
    monkeypatch.setattr(toxicity, "with_cuts", lambda *args: cuts.append(args[-1].sum()) or with_cuts(*args))
    rand = random.Random(5)     # the texts are made up for this test
    docs = [(i, " ".join(rand.choices(["calm", "warm", "kind", "mild"], k=8)) + (f" nasty{i % 5}" if i % 2 else "")) for i in range(9000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    model = toxicity.fitted(frame, spark.createDataFrame([(i, i % 2) for i, _ in docs], "doc_id long, toxic int"))
    open_ids = [i for i, _ in docs if zlib.crc32(str(i).encode()) % 3 != 1]
    assert seen[0][:, -1].sum() + cuts[0] == len(open_ids) > 5000
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(frame, model).collect()}
    assert np.mean([(scores[i] >= toxicity.CUT) == i % 2 for i, _ in docs]) > 0.99


def test_toxicity_leaves_no_copy_of_its_texts(spark, marked):
    docs, labels = marked
    folder = urlparse(spark.sparkContext.getCheckpointDir()).path
    before = sorted(os.listdir(folder))
    toxicity.fitted(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(os.listdir(folder)) == before


def test_quality_never_uses_bad_labels(spark, marked):
    docs, labels = marked
    schema = "doc_id long, quality int, toxic int"
    models = [quality.fitted(docs, spark.createDataFrame(x, schema)) for x in (labels, [r for r in labels if r[1] == 1])]
    assert all((a == b).all() for a, b in zip(*(m.layers for m in models)))
    assert models[0].prior == pytest.approx(2 / 3, abs=0.1)


def test_class_prior():
    rand = np.random.default_rng(5)
    for share in (0.1, 0.5, 0.9):
        good = rand.normal(2, 1, 4000)
        mixed = np.r_[rand.normal(2, 1, round(4000 * share)), rand.normal(-2, 1, round(4000 * (1 - share)))]
        assert quality.class_prior(good, mixed) == pytest.approx(share, abs=0.05)


def test_digests(spark, tmp_path):
    key = "AKIA" + "Q7" * 10
    passage = " ".join(f"w{k}" for k in range(40))
    texts = [None, "", "Ein Satz, é! 12", f"password = 'hunter22' {key} {'0af' * 9}", f"a {passage} b", f"c\n{passage}", 'API_KEY: "x" token=abcdef']
    spark.createDataFrame([(i, t, "en", "web", 0) for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(tokens.vocabulary(None))
    for r in tokens.documents_encoded(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))
    left = {4: "a b", 5: "c"}
    for r in repeats.documents_without_repeats(spark, str(tmp_path)).collect():
        words = (texts[r.doc_id] or "").split()
        kept = left.get(r.doc_id, " ".join(words))
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(words) - len(kept.split()), digest(kept))
    kinds = {"assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    for r in secrets.documents_secrets(spark, str(tmp_path)).collect():
        spans = [(m.start(), k, kind, m.end()) for k, (kind, pattern) in enumerate(kinds.items())
                 for m in re.finditer(pattern, texts[r.doc_id] or "") if len(m[1]) >= least[kind]]
        assert r.base_sha256 == digest(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans)))
        assert Counter(s[2] for s in spans) == Counter({k: r[f"n_{k}"] for k in kinds})


def test_clashing_short_keys_lose_no_document(spark, monkeypatch):
    true_hash = corpus_pipeline._hash
    monkeypatch.setattr(corpus_pipeline, "_hash", lambda docs, seed: F.pmod(true_hash(docs, seed), F.lit(2)) if seed == 0
                        else true_hash(docs, seed))
    texts = [" ".join(f"{i}-{k}" for k in range(45)) for i in range(12)]
    rows = [(None if i < 4 else 7, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts)
    assert sorted(r["text"] for r in corpus_pipeline.cut_repeats(spark, kept, "").collect()) == sorted(texts)
    packed = corpus_pipeline.pack_sequences(spark, kept, "").collect()
    assert len({r["row_key"] for r in packed}) == 12 and {r["doc_id"] for r in packed} == {None, 7}


def test_pieces_keep_the_columns_that_name_documents(spark):
    docs = spark.createDataFrame([("a", 1, 250, "s", "x"), ("b", 1, 40, "s", "y"), ("c", None, 60, None, None)],
                                 "name string, doc_id long, n long, source string, text string")
    found = sorted(packing.pack(docs, F.col("n"), 100, name=("name", "doc_id")).select("name", "doc_id", "piece", "start", "length").collect())
    assert [tuple(r) for r in found] == [("a", 1, 0, 0, 100), ("a", 1, 1, 100, 100), ("a", 1, 2, 200, 50), ("b", 1, 0, 0, 40), ("c", None, 0, 0, 60)]
