"""Spelling variants against a comparison of all words. All texts are made up for the tests."""

import random
import re
import zlib
from collections import Counter

import pytest

from evotrace.llm import variants

LATIN = re.compile("[A-Za-zÀ-ÿ]+")


def edits(a, b):
    """Whether one inserted, deleted or replaced character turns a into b, by trying all of them."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected_counts(rows, damage):
    total = Counter()
    for doc_id, text in rows:
        for run in LATIN.findall(text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            total[run[:h % len(run)] + run[h % len(run) + 1:] if damage and h % damage == 0 else run] += 1
    return {w: n for w, n in total.items() if len(w) >= 6 and n >= 5}


@pytest.fixture(scope="module")
def rows():
    rand = random.Random(3)
    vocabulary = ["".join(rand.choices("abÉé", k=rand.randint(4, 7))) for _ in range(600)] + ["aaaaaaa", "aaaaaaaaa", "Ébabab÷"]
    out = [(i, rand.choice([" ", "-", "5", "_"]).join(rand.choices(vocabulary, [1000 / k for k in range(1, len(vocabulary) + 1)], k=400)))
           for i in range(60)]
    return out + [(7, "aaaaaaa " * 400), (7, "aaaaaaa " * 400), (None, "BABABAB aaaaaaa"), (90, None), (91, ""), (92, "1 é")]


@pytest.mark.parametrize("damage", [None, 7, 1])
def test_counts_match_brute_force(spark, rows, damage):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    found = {r["word"]: r["n"] for r in variants.word_counts(docs, damage=damage).collect()}
    assert found == expected_counts(rows, damage)


def test_variants_match_brute_force(spark):
    rand = random.Random(6)
    counts = {"".join(rand.choices("abÉ", k=rand.randint(4, 8))): int(5 ** rand.uniform(0, 6)) for _ in range(1500)}
    found = {r["word"]: r for r in variants.spelling_variants(
        spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found.keys() == counts.keys()
    near = {w: [x for x in counts if edits(w, x)] for w in counts}
    assert sum(map(len, near.values())) > 500
    form = {w: min(xs, key=lambda x: (-counts[x], x)) if xs else None for w, xs in near.items()}
    form = {w: x if x and counts[x] >= 5 * counts[w] else None for w, x in form.items()}
    for w, r in found.items():
        root = w
        while form[root]:
            root = form[root]
        assert (r["n"], r["n_near"], r["form"], r["root"], r["form_n"]) == (
            counts[w], len(near[w]), form[w], root, counts.get(form[w])), w
    assert any(r["root"] != r["form"] for r in found.values() if r["form"])


def test_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert variants.spelling_variants(variants.word_counts(docs)).collect() == []


def test_pivots_do_not_overlap():
    rand = random.Random(1)
    for _ in range(500):
        word = "".join(rand.choices("abc", k=rand.randint(4, 12)))
        often = {a + b: rand.randint(1, 5) for a in "abc" for b in "abc"}
        prefix, pivots = variants.pivotal(word, often)
        cheapest = min(often[word[a:a + 2]] + often[word[b:b + 2]] for a in prefix for b in prefix if b - a >= 2)
        assert set(pivots) <= set(prefix) and pivots[1] - pivots[0] >= 2
        assert sum(often[word[k:k + 2]] for k in pivots) == cheapest
