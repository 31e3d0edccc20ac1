"""Byte-pair encoding of whole texts, and exact statistics of their lengths in tokens."""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evotrace.llm import words

VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a Python worker keeps at a time, about 200 bytes each.
KEPT_WORDS = 1_000_000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Letters and signs of Latin scripts: they have no decomposed forms, and Python agrees with the
#: vocabulary's own rules on their case and on which are letters.
_LATIN = re.compile(r"[\x21-\x7e\xa1-\u012f\u0131-\u024f]+")
_LATIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\s\w]|_)+")
#: Kinds of bytes. ODD ones make a word one that only the vocabulary's own rules can take apart.
SPACE, LETTER, DIGIT, SIGN, ODD = range(5)
_KIND = np.array([SPACE if words.SPACE[b] else ODD if b < 33 or b > 126 or chr(b) in "'<" else LETTER if chr(b).isalpha()
                  else DIGIT if chr(b).isdigit() else SIGN for b in range(256)], np.uint8)


class Parts(NamedTuple):
    """Parts of words that are encoded on their own, and words that can't be parted by their bytes alone."""

    start: np.ndarray
    end: np.ndarray
    odd_start: np.ndarray
    odd_end: np.ndarray


def parted(data: np.ndarray, offsets: np.ndarray) -> Parts:
    """Runs of letters, single digits and runs of signs in the UTF-8 bytes of several texts."""
    kind = np.append(_KIND[data], np.uint8(SPACE))
    # Letters of two bytes from U+00C0 to U+00FF, without the signs for times and divided by.
    second = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)) + 1
    kind[second] = kind[second - 1] = LETTER
    change = np.ones(len(kind), bool)
    change[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
    change[offsets] = True
    filled = kind != SPACE
    start = np.flatnonzero(change & filled)
    end = np.flatnonzero(change[1:] & filled[:-1]) + 1
    word = np.ones(len(start), bool)
    word[1:] = start[1:] > end[:-1]
    word |= np.isin(start, offsets)
    first = np.flatnonzero(word)
    odd = np.logical_or.reduceat(kind[start] == ODD, first) if len(first) else np.zeros(0, bool)
    plain = ~np.repeat(odd, np.diff(np.r_[first, len(start)]))
    last = np.r_[first[1:], len(start)] - 1
    return Parts(start[plain], end[plain], start[first[odd]], end[last[odd]])


class Encoder:
    """A word-level BPE vocabulary that cuts words where no token can cross.

    Two symbols that stand side by side in no vocabulary token can't end up in one token, so
    every word is cut between them, and the pieces are encoded on their own. Only a word's
    last piece carries the mark for the end of a word. Each different word is encoded once.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark runs a task on each core
        from tokenizers import Tokenizer, models, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        model, self.whole = saved["model"], Tokenizer.from_file(path)
        suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ends = Tokenizer(models.BPE(model["vocab"], merges, end_of_word_suffix=suffix))
        self.inner = Tokenizer(models.BPE(model["vocab"], merges))
        for one in (self.ends, self.inner):
            one.pre_tokenizer = pre_tokenizers.Split("\n", "removed")
        self.special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        names = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.names = np.array([names.get(i, "") for i in range(max(names) + 1)], object)
        plain = [t.removesuffix(suffix) for t in model["vocab"]]
        self.joined = {pair for t in plain for pair in zip(t, t[1:])}
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.symbols = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xA1, 0x250)}
        self.by_byte = np.arange(256, dtype="<u4")      # symbols of the bytes of letters up to U+00FF
        for c in range(0xC0, 0x100):
            self.by_byte[list(chr(c).encode())] = [ord(x) for x in self.symbols[c]]
        self.known: dict[str, bytes] = {}
        self.sizes: dict[int, int] = {}     # tokens of each part of a word, by its hash

    def parts(self, text: str) -> list[str]:
        """The text's pre-tokens in the vocabulary's byte symbols."""
        if _LATIN.fullmatch(text):
            found = _LATIN_PARTS.findall(text.lower())
            return found if text.isascii() else [x.translate(self.symbols) for x in found]
        return [x for x, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(text))]

    def pieces(self, part: str) -> list[str]:
        """A pre-token cut at every pair of symbols that no token holds."""
        if self.joined.issuperset(zip(part, part[1:])):
            return [part]
        cuts = [0, *(i + 1 for i, pair in enumerate(zip(part, part[1:])) if pair not in self.joined), len(part)]
        return [part[a:b] for a, b in zip(cuts, cuts[1:])]

    @staticmethod
    def ids(model, pieces: list[str]) -> list[bytes]:
        """Ids of each piece. Pieces hold byte symbols only, so a newline can part them."""
        if not pieces:
            return []
        found = model.encode("\n".join(pieces), add_special_tokens=False)
        raw = np.array(found.ids, "<u4").tobytes()
        first = np.searchsorted(np.array(found.word_ids), np.arange(len(pieces) + 1)) * 4
        return [raw[a:b] for a, b in zip(first.tolist(), first[1:].tolist())]

    def learn(self, fresh: list[str]) -> None:
        """Encode words that are not known yet: all last pieces at once, then all others."""
        last: dict[str, int] = {}
        inner: dict[str, int] = {}
        order: list[int] = []       # pieces of all words: numbers in last, or -1 - number in inner
        stops: list[int] = []       # where each word's pieces end
        for word in fresh:
            for text in self.specials.split(word) if "<|" in word else (word,):
                if text in self.special:
                    order.append(last.setdefault(text, len(last)))
                    continue
                for part in self.parts(text):
                    pieces = self.pieces(part)
                    for piece in pieces[:-1]:
                        order.append(-1 - inner.setdefault(piece, len(inner)))
                    order.append(last.setdefault(pieces[-1], len(last)))
            stops.append(len(order))
        pool = self.ids(self.ends, list(last)) + self.ids(self.inner, list(inner))[::-1]
        for text in self.special.keys() & last.keys():
            pool[last[text]] = self.special[text].to_bytes(4, "little")
        start = 0
        for word, stop in zip(fresh, stops):
            self.known[word] = pool[order[start]] if stop == start + 1 else b"".join([pool[i] for i in order[start:stop]])
            start = stop

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [_WORD.findall(text or "") for text in texts]
        every = set().union(*split)
        fresh = [w for w in every if w not in self.known]
        if len(self.known) + len(fresh) > KEPT_WORDS:
            self.known.clear()
            fresh = list(every)
        self.learn(fresh)
        return [b"".join(map(self.known.__getitem__, found)) for found in split]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text, as encode would give them.

        Words stay bytes and are told apart by 64-bit hashes; only parts that are new become strings.
        """
        data, offsets = words.joined(texts)
        parts = parted(data, offsets)
        every, which = np.unique(words.hashed(data, parts.start, parts.end, lower=True), return_inverse=True)
        if len(self.sizes) + len(every) > KEPT_WORDS:
            self.sizes.clear()
        keys = every.tolist()
        fresh = np.array([k for k, key in enumerate(keys) if key not in self.sizes], np.int64)
        if len(fresh):
            at = np.zeros(len(every), np.int64)
            at[which] = np.arange(len(which))
            raw = data.tobytes()
            found = b"\n".join([raw[a:b] for a, b in zip(parts.start[at[fresh]].tolist(), parts.end[at[fresh]].tolist())])
            symbols = self.by_byte[np.frombuffer(found.decode().lower().encode(), np.uint8)].tobytes().decode("utf-32-le")
            numbers = self.ends.encode(symbols, add_special_tokens=False).word_ids
            self.sizes.update(zip(every[fresh].tolist(), np.bincount(np.array(numbers), minlength=len(fresh)).tolist()))
        sizes = np.array([self.sizes[key] for key in keys], np.int64)[which]
        total = np.r_[0, np.cumsum(sizes)][np.searchsorted(parts.start, offsets)]
        odd = [data[a:b].tobytes().decode() for a, b in zip(parts.odd_start, parts.odd_end)]
        more = np.r_[0, np.cumsum([len(ids) // 4 for ids in self.encode(odd)], dtype=np.int64)][np.searchsorted(parts.odd_start, offsets)]
        return np.diff(total + more)

    def decode(self, ids: bytes) -> str:
        """The tokens' own spelling joined by spaces."""
        return " ".join(self.names[np.frombuffer(ids, "<u4")].tolist())


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker, kept from task to task."""
    return Encoder(path)


def vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _mapped(docs: DataFrame, path: str | None, schema: str, row: Callable[[Encoder, bytes], tuple]) -> DataFrame:
    """doc_id and the columns of schema that row makes of each text's ids."""
    path = vocabulary(path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            rows = [row(encoder(path), ids) for ids in encoder(path).encode(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))], names)

    names = ["doc_id", *(x.split()[0] for x in schema.split(", "))]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {schema}")


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, ids (binary: little-endian unsigned 32-bit integers), n_tokens and decoded.

    One row for each row of docs; null and empty texts have no tokens. decoded is the
    tokens' own spelling joined by spaces, as the vocabulary has no decoder of its own.
    path: a vocabulary file; its default lies in the folder that TOKENIZER_DIR names.
    """
    return _mapped(docs, path, "ids binary, n_tokens long, decoded string", lambda encoder, ids: (
        ids, len(ids) // 4, encoder.decode(ids)))


def count_tokens(docs: DataFrame, path: str | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in keep and n_tokens of each row of docs; null and empty texts have none."""
    path = vocabulary(path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(encoder(path).count(batch["text"]), pa.int64())],
                                             [*keep, "n_tokens"])

    kept = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(run, f"{kept}, n_tokens long")


def length_histogram(counted: DataFrame) -> DataFrame:
    """Documents by exact length, with what every context limit needs.

    counted has n_tokens. A row for each length that occurs, as n_tokens: documents and tokens
    of that length; documents_up_to and quantile, the number and share of documents no longer
    than it; tokens_truncated, what all documents hold if each is cut to that length; and
    tokens_total. A limit between two lengths follows from the next length below it: add
    the documents above it times the difference. Null lengths count as 0.

    Rows are aggregated before they are sorted, so the sums run over one row for each length.
    """
    lengths = counted.groupBy(F.coalesce("n_tokens", F.lit(0)).alias("n_tokens")).agg(F.count("*").alias("documents"))
    lengths = lengths.withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    up = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    behind = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return lengths.select(
        "n_tokens", "documents", "tokens", F.sum("documents").over(up).alias("documents_up_to"),
        (F.sum("documents").over(up) / F.sum("documents").over(everything)).alias("quantile"),
        (F.sum("tokens").over(up) + F.col("n_tokens") * F.coalesce(F.sum("documents").over(behind), F.lit(0))).alias("tokens_truncated"),
        F.sum("tokens").over(everything).alias("tokens_total"))


def documents_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the decoded text."""
    return _mapped(spark.read.parquet(f"{tables_dir}/documents.parquet"), None,
                   "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda encoder, ids: (
                       len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                       hashlib.sha256(encoder.decode(ids).encode()).hexdigest()))


def documents_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distribution of the documents' lengths in tokens."""
    return length_histogram(count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet")))
