"""Token counts against the tokenizers library. All texts are made up for the tests."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from evotrace.llm import tokens

SIGNS = ["a", "B", "é", "É", "ß", "ÿ", "×", "÷", "ñ", "z", "the", "tion", "7", "²", "'s", "'", "<|endoftext|>", "<|", "<", "_", "-", ",", ".",
         "é", "́", "İ", "ſ", "字", "😀", "\xa0", " ", "\x00", "\x1f", "\x7f", "œ", "µ", "#", " ", " ", "\n", "\t\r", "\x0b"]


@pytest.fixture(scope="module")
def path():
    return tokens.vocabulary(None)


def test_counts_match_the_library(path):
    rand = random.Random(9)
    texts = [None, "", " ", "x", "é", "'", *SIGNS, *("".join(rand.choices(SIGNS, k=rand.randint(1, 40))) for _ in range(4000))]
    library = Tokenizer.from_file(path)
    library.no_truncation()
    expected = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    encoder = tokens.Encoder(path)
    for size in (len(texts), 1, 7):     # words already known, and texts on their own
        found = [n for k in range(0, len(texts), size) for n in encoder.count(pa.array(texts[k:k + size], pa.string())).tolist()]
        wrong = [(t, a, b) for t, a, b in zip(texts, found, expected) if a != b]
        assert not wrong, wrong[:5]
    assert encoder.count(pa.array([], pa.string())).tolist() == []


def test_counts_after_forgetting(path, monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 3)
    encoder = tokens.Encoder(path)
    assert [encoder.count(pa.array([t])).tolist() for t in ("one two three", "four five", "one")] == [[3], [2], [1]]


def test_counted_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "one two", 5), (None, None, 6), (1, "", 7)], "doc_id long, text string, n_tokens int")
    assert sorted(tuple(r) for r in tokens.count_tokens(docs.withColumnRenamed("n_tokens", "kept"), keep=("kept",)).collect()) == [
        (5, 2), (6, 0), (7, 0)]
