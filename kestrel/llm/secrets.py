"""Find credentials with regular expressions behind a trigram inverted index."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kestrel.llm.tokens import byte_table, text_bytes, text_chunks

#: Alternatives of literal text that are kept apart while a query is derived.
MAX_STRINGS = 32


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern` whose `group` has `min_chars` characters or more."""

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    # A run of one class: asking for 32 in the pattern finds the same runs without visiting short ones.
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

#: A query is None (no mandatory trigram) or alternatives, each a set of trigrams that all must occur.
Query = frozenset[frozenset[str]] | None


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of `pattern` must hold."""
    _, required = _derive(regex_parser.parse(pattern))
    return required


def _trigrams(strings: set[str]) -> Query:
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    return None if frozenset() in sets else frozenset(sets)


def _both(a: Query, b: Query) -> Query:
    """What is required when both parts are."""
    if a is None or b is None:
        return b if a is None else a
    if len(a) * len(b) > MAX_STRINGS:
        return min(a, b, key=len)
    return frozenset(x | y for x in a for y in b)


def _derive(parts) -> tuple[set[str] | None, Query]:
    """For a sequence of parsed parts: all its texts if they are few, and its query."""
    exact, required, whole = {""}, None, True
    for op, value in parts:
        name, texts, inner = str(op), None, None
        if name == "LITERAL":
            texts = {chr(value).lower()}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            texts = {chr(c).lower() for _, c in value}
        elif name == "SUBPATTERN":
            texts, inner = _derive(value[3])
        elif name == "BRANCH":
            found = [_derive(x) for x in value[1]]
            texts = None if any(t is None for t, _ in found) else set().union(*(t for t, _ in found))
            if texts is None and all(q is not None for _, q in found):
                inner = frozenset().union(*(q for _, q in found))
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            low, high, body = value
            texts, inner = _derive(body)
            if (low, high) == (0, 1) and texts is not None:
                texts = texts | {""}
            elif (low, high) != (1, 1):
                texts, inner = None, inner if low else None
        joined = None if texts is None else {a + b for a in exact for b in texts}
        if joined is not None and len(joined) <= MAX_STRINGS:
            exact = joined
        else:
            required = _both(_both(required, _trigrams(exact)), inner if texts is None else _trigrams(texts))
            exact, whole = {""}, False
    required = _both(required, _trigrams(exact))
    return (exact if whole else None), required


def trigram_postings(data: np.ndarray, offsets: np.ndarray, lookup: np.ndarray, count: int) -> list[np.ndarray]:
    """For each indexed trigram, the texts that hold it, in order. `lookup` maps trigram codes to numbers from 1."""
    codes = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:] if len(data) > 2 else np.zeros(0, np.uint32)
    numbers = lookup[codes]
    at = np.flatnonzero(numbers)
    numbers, owners = numbers[at], np.searchsorted(offsets, at, "right") - 1
    return [np.unique(owners[numbers == i + 1]) for i in range(count)]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + EXTRA_RULES) -> DataFrame:
    """Spans of secrets in every whole text: doc_id and spans, an array of (kind, start, stop).

    Matches of a rule don't overlap and are the leftmost ones; start and stop
    count code points, stop exclusive. Spans are ordered by start, then by the
    order of the rules. There is one row per input row, also for repeated rows
    and null doc_ids; a null or empty text has no spans, and an empty table
    gives an empty result.

    Each chunk of documents gets an inverted index of the trigrams that the
    rules ask for. A rule's query intersects and unites the postings, and only
    texts that satisfy it are searched. Rules without mandatory trigrams search
    every text. Nothing is shuffled.
    """
    rules = tuple(rules)
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries if query for option in query for t in option if t.isascii()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = np.zeros(1 << 24, np.uint8 if len(trigrams) < 256 else np.uint16)
        for i, t in enumerate(trigrams):
            lookup[ord(t[0]) << 16 | ord(t[1]) << 8 | ord(t[2])] = i + 1
        number = {t: i for i, t in enumerate(trigrams)}
        patterns = [re.compile(rule.pattern) for rule in rules]
        lower = byte_table(lower=True, separators=b"")
        for chunk in text_chunks(batches):
            texts = [t or "" for t in chunk.column("text").to_pylist()]
            data, offsets = text_bytes(chunk.column("text"))
            postings = trigram_postings(lower[data], offsets, lookup, len(trigrams))
            found: list[list[tuple[int, int, str, int]]] = [[] for _ in texts]
            for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns, strict=True)):
                for i in range(len(texts)) if query is None else _candidates(query, postings, number, len(texts)):
                    for match in pattern.finditer(texts[i]):
                        if match.end(rule.group) - match.start(rule.group) >= rule.min_chars:
                            found[i].append((match.start(), order, rule.kind, match.end()))
            spans = [[{"kind": k, "start": a, "stop": b} for a, _, k, b in sorted(f)] for f in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind string, start int, stop int>>")


def _candidates(query: Query, postings: list[np.ndarray], number: dict[str, int], n_texts: int) -> list[int]:
    chosen = np.zeros(n_texts, bool)
    for option in query:
        # Trigrams outside ASCII aren't indexed, so they can't rule a text out.
        lists = sorted((postings[number[t]] for t in option if t in number), key=len)
        hits = lists[0] if lists else np.arange(n_texts)
        for more in lists[1:]:
            hits = np.intersect1d(hits, more, assume_unique=True)
        chosen[hits] = True
    return np.flatnonzero(chosen).tolist()
