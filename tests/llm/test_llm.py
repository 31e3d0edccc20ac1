"""The text-corpus operators against brute force, round trips and small odd tables.

All texts, labels and credentials here are made up for the tests.
"""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from evotrace.llm import (learning, near_duplicates, near_vectors, packing, quality, repeats, secrets, shared, tokens,
                          top_k, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Random prose with exact and near copies, a shared passage, and odd rows."""
    rand = random.Random(5)
    vocabulary = ["".join(rand.choices("abcdeé", k=4)) for _ in range(400)]
    texts = [rand.choices(vocabulary, k=rand.choice([3, 30, 90, 200])) for _ in range(40)]
    passage = rand.choices(vocabulary, k=50)
    for i in range(6):
        copy = list(texts[i])
        copy[rand.randrange(len(copy))] = "other"
        texts += [copy, list(texts[i]), texts[i + 8][:20] + passage + texts[i + 9]]
    return [" ".join(t) for t in texts] + [None, "", " \n", "x", "X", "one two\tthree", "same " * 200]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t) if t else None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("clash")).withColumn("n_words", F.lit(0)).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("coalesce,sample", [("true", 64), ("false", 2)])   # false: equal suffixes lie in several tasks
def test_repeats_match_brute_force(spark, docs, empty, coalesce, sample, request, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLE", sample)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    request.addfinalizer(lambda: spark.conf.unset(setting))
    spark.conf.set(setting, coalesce)
    words = {i: WORD.findall(t or "") for i, t in enumerate(made_up_texts())}
    starts = Counter(tuple(w[i: i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    assert found.keys() == words.keys()
    for k, w in words.items():
        gone = {j for i in range(len(w) - 34) if starts[tuple(w[i: i + 35])] > 1 for j in range(i, i + 35)}
        assert found[k]["text"] == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert found[k]["n_removed"] == len(gone) == sum(b - a for a, b in found[k]["spans"])
    assert repeats.remove_repeats(empty).count() == 0


def test_equal_suffixes_are_found_across_tasks():
    def task(*prefixes):
        rows = pa.table({**{f"part_{k}": pa.array(prefixes, pa.int64()) for k in range(repeats.PARTS)},
                         "doc_id": pa.array(range(len(prefixes)), pa.int64()), "place": pa.array([0] * len(prefixes), pa.int32())})
        out = pa.Table.from_batches(repeats._deep_nodes(rows.to_batches(max_chunksize=2))).to_pylist() if prefixes else []
        return [r["doc_id"] for r in out if r["edge"] is None], [r["edge"][0] for r in out if r["edge"]]

    assert task(1, 2, 2, 2, 3, 4, 4) == ([1, 2, 3, 5, 6], [1, 4])
    assert task(5) == ([], [5])     # one suffix is one edge, or it would count as its own copy
    assert task(5, 5) == ([0, 1], [5, 5])
    assert list(repeats._deep_nodes([])) == []


@pytest.mark.parametrize("block", [1000, 3])
def test_near_duplicates_match_brute_force(docs, empty, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    words = {i: WORD.findall((t or "").lower()) for i, t in enumerate(made_up_texts())}
    sets = {k: {tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in words.items()}
    root = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == root
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in found)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_groups_grow_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    monkeypatch.setattr(near_duplicates, "GUIDES", 2)

    def dealt(n):       # a group of n documents, of which the first 10 are not connected to the others yet
        columns = "node long, component long, n_shingles long, members long, blocks long, linked long"
        group = spark.createDataFrame([(i, 0, 9, n, n // 20, i if i < 10 else 10) for i in range(n)], columns)
        rows = near_duplicates.first_tasks(group).collect(), near_duplicates.rest_tasks(group).collect()
        tasks = {}
        for r in rows[1]:
            tasks.setdefault((r["part"], r["i"], r["j"]), set()).add(r["doc_id"])
        met = {(a, b) for members in tasks.values() for a in members if a < 10 for b in members}
        assert met == {(a, b) for a in range(10) for b in range(n)}
        assert max(map(len, tasks.values())) < 60
        assert {r["doc_id"] for r in rows[0]} == set(range(n))
        return sum(map(len, rows))

    few, many = dealt(400), dealt(1600)
    assert many < 5 * few


def test_components_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(shared, "EDGES", 10)
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 102), (102, 101)], "a long, b long").repartition(8)
    found = {r["node"]: r["component"] for r in shared.components(chain).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def test_secrets_and_redaction(spark, empty):
    texts = ['password = "hunter2hunter" and API_KEY:abc', "AKIA" + "Q" * 16 + " é AKIAQ", "f" * 24 + " " + "0" * 23, None, "",
             "token: " + "ab12" * 8]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = [[tuple(s) for s in r["spans"]] for r in secrets.find_secrets(docs).orderBy("doc_id").collect()]
    assert found == [[("assign", 0, 25)], [("access", 0, 20)], [("hex", 0, 24)], [], [], [("assign", 0, 39), ("hex", 7, 39)]]
    masked = [r["text"] for r in secrets.redact(docs).orderBy("doc_id").collect()]
    assert masked[0] == '[secret]" and API_KEY:abc' and masked[3:] == [None, "", "[secret]"]
    assert secrets.find_secrets(empty).count() == 0


def test_trigram_queries_keep_every_match():
    assert secrets.trigram_query("[0-9a-f]+") == []
    assert secrets.trigram_query("xAKIA?[0-9]+") == [[["aki", "xak"], ["aki", "kia", "xak"]]]


def test_encoding_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    odd = ["a<|endoftext|>b don't", "İ ΑΣ ß ŉ 日本語 12½", "é́x y z\x85q \x1ca", "😀👍🏽 _a_ $%", "'s 'S it's"]
    encoder = tokens.encoder(tokens.vocabulary(None))
    for text, ids in zip(odd, encoder.encode(odd)):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == wanted
        assert encoder.decode(ids) == library.decode(wanted, skip_special_tokens=False)
    counts = {r["doc_id"]: r["n_tokens"] for r in tokens.count_tokens(docs).collect()}
    assert counts == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(made_up_texts())}


def test_length_histogram_sums(spark):
    lengths = [0, 3, 3, 8, 20, None]
    rows = tokens.length_histogram(spark.createDataFrame([(x,) for x in lengths], "n_tokens long")).collect()
    known = [x or 0 for x in lengths]
    assert [r["n_tokens"] for r in sorted(rows)] == [0, 3, 8, 20]
    for r in rows:
        assert r["tokens_truncated"] == sum(min(x, r["n_tokens"]) for x in known) and r["tokens_total"] == 34
        assert r["documents_up_to"] == sum(x <= r["n_tokens"] for x in known)


def test_packing_has_no_conflicts(docs, empty):
    rows = packing.pack(docs, F.octet_length("text"), 500).collect()
    texts = made_up_texts()
    assert sum(r["length"] for r in rows) == sum(len((t or "").encode()) for t in texts)
    bins = {}
    for r in rows:
        bins.setdefault((r["shard"], r["bin"]), []).append(r)
    for held in bins.values():
        assert sum(r["length"] for r in held) <= 500
        sources = [r["doc_id"] % 3 for r in held if r["doc_id"] % 7]
        assert len(set(sources)) == len(sources)
        same = [texts[r["doc_id"]].lower() for r in held if texts[r["doc_id"]]]
        assert len(set(same)) == len(same)
    assert packing.pack(empty, F.octet_length("text"), 500).count() == 0


def test_sequences_are_filled_by_tokens(spark, docs, tmp_path):
    counts = {r["doc_id"]: r["n_tokens"] for r in tokens.count_tokens(docs).collect()}
    bins = Counter()
    pieces = {}
    for r in packing.pack_tokens(docs, 100).collect():
        bins[r["shard"], r["bin"]] += r["length"]
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
    assert max(bins.values()) == 100
    assert {k: sum(n for _, n in found) for k, found in pieces.items()} == counts
    assert all(start == 100 * k for found in pieces.values() for k, (start, _) in enumerate(sorted(found)))
    table = docs.drop("score", "n_words")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    for packed in (packing.documents_packed(spark, str(tmp_path)), corpus_pipeline.pack_sequences(spark, table, str(tmp_path))):
        assert {r["doc_id"]: r["length"] for r in packed.collect()} == counts


def test_best_fit_takes_the_tightest_bin_without_conflict():
    assert packing.best_fit([7, 6, 3, 3], [1, 2, 1, 4], 10) == [0, 1, 1, 0]


def test_top_k_matches_brute_force(spark):
    rand = np.random.default_rng(1)
    values = {i: (rand.normal(size=5).round(1) * 0.3).tolist() for i in range(120)}
    values |= {7: values[8], 120: None, 121: [1.0, None, 0.0, 0.0, 0.0], 122: [float("nan")] * 5, 123: [0.5]}
    frame = spark.createDataFrame(list(values.items()), "vec_id long, embedding array<double>")
    whole = {k: np.floor(1024 * np.array(v)).astype(int) for k, v in values.items() if k < 120}
    found = {}
    for r in top_k.top_k(frame, frame.where("vec_id % 10 = 0"), 4).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    assert found == {q: [(-s, i) for s, i in sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4]]
                     for q in range(0, 120, 10)}


@pytest.mark.parametrize("block", [3000, 20])
def test_near_vectors_match_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rand = np.random.default_rng(2)
    centres = rand.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rand.normal(size=16) * 0.12).tolist(), i % 2) for i in range(150)]
    rows += [(150, rows[3][1], 1), (151, rows[3][1], None), (152, None, 1), (153, [0.0] * 16, 1), (154, [float("inf")] * 16, 0)]
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:151]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:151]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    assert len(found) == 155 and linked.sum() > 200
    assert [found[i]["n_links"] for i in range(155)] == [*(linked.sum(axis=1) - 1), 0, 0, 0, 0]
    reach = np.linalg.matrix_power(linked.astype(float), 64) > 0
    assert [found[i]["component_id"] for i in range(155)] == [*reach.argmax(axis=1), 151, 152, 153, 154]


@pytest.mark.parametrize("width", [3, 24])      # few dimensions: vectors keep to few of the pivots
def test_near_vectors_lose_no_link_between_many_pivots(spark, width, monkeypatch):
    monkeypatch.setattr(near_vectors, "SPREAD", 8)
    rand = np.random.default_rng(4)
    unit = rand.normal(size=(600, width))
    unit[:200] = unit[0] / np.linalg.norm(unit[0]) + rand.normal(size=(200, width)) * 0.13 / np.sqrt(width)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    rows = [(i, x.tolist(), 0) for i, x in enumerate(unit)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    linked = unit @ unit.T >= 0.98
    reach = linked
    for _ in range(10):
        reach = reach.astype(float) @ reach > 0
    assert [(r["n_links"], r["component_id"]) for r in found.orderBy("vec_id").collect()] == list(
        zip(linked.sum(axis=1) - 1, reach.argmax(axis=1)))


def test_near_vectors_compare_only_within_cells(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL", 100)
    compared = []
    rand = np.random.default_rng(9)
    unit = rand.normal(size=(2000, 64))
    unit[1000:1300] = unit[:300] + rand.normal(size=(300, 64)) * 0.15
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    made = near_vectors.sketches(unit, 5, 0.2)
    for cells in made.cells(unit).T:
        compared.append((np.unique(cells, return_counts=True)[1] ** 2).sum())
    assert sum(compared) < 2000 ** 2
    frame = spark.createDataFrame([(i, x.tolist(), 0) for i, x in enumerate(unit)], "vec_id long, embedding array<double>, label long")
    linked = unit @ unit.T >= 0.98
    assert linked.sum() > 2400
    close = near_vectors.close_groups(frame.withColumnRenamed("vec_id", "node"), 0.2)
    assert close.count() < 700      # scattered vectors are not searched at all
    assert [r["n_links"] for r in near_vectors.near_vectors(frame).orderBy("vec_id").collect()] == (linked.sum(axis=1) - 1).tolist()


def test_pivots_divide_groups_but_not_scattered_vectors():
    rand = np.random.default_rng(6)
    unit = rand.normal(size=(2000, 64))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    assert len(near_vectors.choose_pivots(unit, 50, 0.2)) == 1
    near = unit[np.arange(2000) % 40] + rand.normal(size=(2000, 64)) * 0.01
    near /= np.linalg.norm(near, axis=1)[:, None]
    pivots = near_vectors.choose_pivots(near, 200, 0.2)
    assert len(pivots) == 40 and near_vectors.places(near, pivots, 0.2).sum() == 2000


def test_classifiers_learn_from_texts():
    rand = random.Random(3)
    plain = ["".join(rand.choices("etaoin", k=5)) for _ in range(300)]
    texts = [" ".join(rand.choices(plain, k=60)) for _ in range(600)]
    toxic = np.arange(600) % 3 == 0
    marked = [t + f" nasty{i % 9} end" if bad else t for i, (t, bad) in enumerate(zip(texts, toxic))]
    model = toxicity.train(pa.array(marked[:400]), toxic[:400].astype(float))
    assert ((toxicity._scores(model, pa.array(marked[400:])) >= toxicity.CUT) == toxic[400:]).mean() > 0.9
    loud = quality.features(pa.array([t.upper() + "!!" if bad else t for t, bad in zip(texts, toxic)]))
    model = quality.train(loud[:200][~toxic[:200]], loud[200:400], 2 / 3)
    assert ((quality.value(model, loud[400:]) > 0) == ~toxic[400:]).mean() > 0.9
    assert learning.threshold(np.array([0.0, 1, 2, 3]), np.array([0.0, 0, 1, 1])) == 1.5


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, tmp_path):
    labels = [(i, 1, int(i % 4 == 0)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    table = docs.drop("score", "n_words")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        out = stage(spark, table, str(tmp_path))
        assert out.columns == table.columns, name
    kept = corpus_pipeline.drop_near_duplicates(spark, table, str(tmp_path))
    assert kept.where("doc_id < 8").count() == 8
    assert corpus_pipeline.pack_sequences(spark, kept, str(tmp_path)).select("doc_id").distinct().count() == kept.count()


def test_pipeline_keeps_documents_with_null_and_repeated_ids(spark):
    rand = random.Random(8)
    a, b, c, d, e, passage = (" ".join("".join(rand.choices("abcde", k=6)) for _ in range(60)) for _ in range(6))
    rows = [(None, a), (None, b), (1, c), (1, c), (2, d), (2, f"{e} {passage}"), (3, f"{passage} {b} {a}"),
            (None, d), (5, a), (4, a), (None, None), (None, None), (6, None), (6, "")]
    table = spark.createDataFrame([(i, t, "en", "web", len(t) if t else None) for i, t in rows], SCHEMA)

    def texts(docs):
        return Counter((r["doc_id"], r["text"]) for r in docs.collect())

    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    clean = [(None, b), (1, c), (2, d), (2, f"{e} {passage}"), (3, f"{passage} {b} {a}"), (4, a), (None, None), (6, None), (6, "")]
    assert texts(kept) == Counter(clean)
    cut = corpus_pipeline.cut_repeats(spark, kept.union(kept.where("doc_id = 1")), "")
    assert texts(cut) == Counter([(None, ""), (1, c), (2, d), (2, e), (3, ""), (4, ""), (None, None), (6, None), (6, "")])
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in cut.collect())


def test_toxicity_does_not_depend_on_the_neighbours():
    labels = np.arange(40) % 2
    texts = pa.array([f"{'vile' if x else 'kind'} words number {i}" for i, x in enumerate(labels)])
    model = toxicity.train(texts, labels.astype(float))
    together = toxicity._scores(model, pa.array(["kind words", "vile things", "", "kind words"]))
    alone = [toxicity._scores(model, pa.array([t]))[0] for t in ("kind words", "vile things", "", "kind words")]
    assert np.allclose(together, alone) and together[0] < together[1]


def test_cut_texts_are_not_moved_again(spark):
    # The texts are made up for this test.
    passage = " ".join(f"w{k}" for k in range(40))
    rows = [(1, f"a  {passage}", "en", "web", 0), (2, f"b {passage}  c", "en", "web", 0), (3, "two  spaces", None, "web", 0), (4, None, "en", "web", 0)]
    docs = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, lang string, source string, n_chars long")
    cut = corpus_pipeline.cut_repeats(spark, docs, "")
    assert sorted(map(tuple, cut.collect())) == [
        (1, "a", "en", "web", 1), (2, "b c", "en", "web", 3), (3, "two  spaces", None, "web", 11), (4, None, "en", "web", None)]
    after_cutting = cut._jdf.queryExecution().sparkPlan().toString().split("MapInArrow")[0]
    assert "Join" not in after_cutting and "Aggregate" not in after_cutting
