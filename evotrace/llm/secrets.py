"""Secrets in texts, found through a trigram index of each batch of documents."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evotrace.llm import words


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the group that must have at least so many characters."""

    kind: str
    pattern: str
    group: int
    least: int
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
#: A piece of a pattern may stand for up to this many literal strings; beyond it counts as unknown.
_LITERALS = 64


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What a text that matches pattern must hold: all clauses of any strings of all trigrams.

    Trigrams are in lower case. An empty query means that nothing is certain.
    """
    clauses: list[list[list[str]]] = []

    def close(strings: set[str]) -> None:
        if all(len(x) >= 3 for x in strings):
            clauses.append([sorted({x[i: i + 3].lower() for i in range(len(x) - 2)}) for x in sorted(strings)])

    def literal(node: tuple) -> set[str] | None:
        """All strings that a node matches, or None if there are too many to list."""
        kind, value = str(node[0]), node[1]
        if kind == "LITERAL":
            return {chr(value)}
        if kind == "SUBPATTERN":
            return sequence(value[-1])
        if kind == "BRANCH":
            parts = [sequence(x) for x in value[1]]
            return None if None in parts else set().union(*parts)
        if kind == "MAX_REPEAT" and value[1] == 1 and (inner := sequence(value[2])) is not None:
            return inner | {""} if value[0] == 0 else inner
        return None

    def sequence(nodes: Iterable[tuple]) -> set[str] | None:
        strings = {""}
        for node in nodes:
            more = literal(node)
            if more is None or len(strings) * len(more) > _LITERALS:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    strings = {""}
    for node in re._parser.parse(pattern):
        more = literal(node)
        if more is None or len(strings) * len(more) > _LITERALS:
            close(strings)
            strings = more or {""}
        else:
            strings = {a + b for a in strings for b in more}
    close(strings)
    return clauses


def _postings(texts: pa.Array, trigrams: list[str]) -> dict[str, np.ndarray]:
    """For each trigram, the numbers of the texts that hold it in any case."""
    data, offsets = words.joined(texts)
    low = words.LOWER[data].astype(np.uint32)
    codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:] if len(low) > 2 else low[:0]
    found = {}
    for trigram in trigrams:
        at = np.flatnonzero(codes == int.from_bytes(trigram.encode(), "big"))
        found[trigram] = np.unique(np.searchsorted(offsets, at, "right") - 1)
    return found


def _finder(rules: tuple[Rule, ...]) -> Callable[[pa.Array], list[list[tuple[int, int, int]]]]:
    """A function from texts to the (start, number of the rule, stop) of each text's secrets."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for clause in query for string in clause for t in string})
    compiled = [re.compile(rule.pattern, re.ASCII | re.IGNORECASE * rule.any_case) for rule in rules]

    def find(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        postings = _postings(texts, trigrams)
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for k, (rule, query, pattern) in enumerate(zip(rules, queries, compiled)):
            chosen = np.arange(len(texts))
            for clause in query:
                hits = [_intersect([postings[t] for t in string]) for string in clause]
                chosen = np.intersect1d(chosen, np.concatenate(hits))
            for i in chosen:
                spans[i] += [(m.start(), k, m.end()) for m in pattern.finditer(texts[i].as_py() or "")
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [sorted(row) for row in spans]

    return find


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of docs with spans: array of (kind, start, stop) in characters, stop exclusive.

    Matches of a rule are leftmost and do not overlap; those whose group is too short are
    dropped. Each batch of documents gets an index from trigram to texts. The trigrams that a
    pattern can't do without select the texts to search; a pattern without such trigrams
    searches them all. Spans are in order of their start, then of the rules. Null and empty
    texts have none. All columns stay, but a column named spans gives way to the new one.
    """
    find = _finder(rules)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            rows = [[{"kind": rules[k].kind, "start": a, "stop": b} for a, k, b in row] for row in find(batch["text"])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(rows, kind)], [*kept, "spans"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
    docs = docs.drop("spans")
    kept = docs.columns
    schema = F.lit(None).cast("array<struct<kind:string,start:bigint,stop:bigint>>").alias("spans")
    return docs.mapInArrow(search, docs.select("*", schema).schema)


def _intersect(lists: list[np.ndarray]) -> np.ndarray:
    left, *rest = sorted(lists, key=len)
    for other in rest:
        left = np.intersect1d(left, other, assume_unique=True)
    return left


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """docs with every secret in text replaced by mark; secrets that overlap become one mark."""
    find, kept = _finder(rules), docs.columns

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            texts = batch["text"].to_pylist()
            for i, spans in enumerate(find(batch["text"])):
                out, at = [], 0
                for start, _, stop in spans:
                    if start >= at:
                        out += [texts[i][at: start], mark]
                    at = max(at, stop)
                if spans:
                    texts[i] = "".join([*out, texts[i][at:]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else batch[c] for c in kept], kept)

    return docs.mapInArrow(replace, docs.schema)


def documents_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: how many of each kind, where, and a digest of the list."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    count = [(F.size("spans") - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
             for rule in RULES]
    return find_secrets(docs).select("doc_id", *count, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
