"""Tag toxic spans with a linear-chain conditional random field and score documents by them."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from kestrel.llm.labelled import labelled_sample, quoted_fields
from kestrel.llm.tokens import SEPARATORS, byte_table, mix, span_hashes, text_bytes, text_chunks, word_spans

#: Tokens of one chain; longer texts are several chains.
CHAIN = 64
#: Tokens that a chain shares with the next one on each side while tagging, so that no span loses its context.
CONTEXT = 8
#: Weights for words and for word beginnings.
SLOTS = 1 << 18
PREFIX_BYTES = 5

_TABLE = byte_table(lower=True, separators=SEPARATORS + string.punctuation.encode())


@dataclass(frozen=True)
class Tokens:
    """Tokens of a column of texts: byte spans, features, and each text's first token."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    words: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        folded, starts, ends, first = word_spans(texts, _TABLE)
        words = span_hashes(folded, starts, ends)
        prefixes = span_hashes(folded, starts, np.minimum(ends, starts + PREFIX_BYTES))
        features = np.stack([words % np.uint64(SLOTS), prefixes % np.uint64(SLOTS) + np.uint64(SLOTS)]).astype(np.int32)
        return cls(starts, ends, first, words, features)

    def chains(self) -> tuple[np.ndarray, int]:
        """The cell of each token in a table of chains, filled by row, and the number of chains."""
        sizes = np.diff(self.first)
        rows = -(-sizes // CHAIN)
        begin = np.r_[0, np.cumsum(rows)]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        return begin[owner] * CHAIN + np.arange(len(owner)) - self.first[owner], int(begin[-1])

    def overlapping_chains(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Chains that reach `CONTEXT` tokens into their neighbours.

        Returns the token and the cell of every entry, a mask of the entries that are
        not context (one for each token, in order), and the number of chains.
        """
        sizes, step = np.diff(self.first), CHAIN - 2 * CONTEXT
        rows = -(-sizes // step)
        text = np.repeat(np.arange(len(sizes)), rows)
        number = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
        begin = np.maximum(number * step - CONTEXT, 0)
        lengths = np.minimum((number + 1) * step + CONTEXT, sizes[text]) - begin
        chain = np.repeat(np.arange(len(text)), lengths)
        within = np.arange(len(chain)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        place = begin[chain] + within
        return self.first[text[chain]] + place, chain * CHAIN + within, place // step == number[chain], len(text)


def _odds(x: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(x, -40, 40))


def marginals(emission: np.ndarray, cells: np.ndarray, n_chains: int, moves: np.ndarray, learning: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward-backward over all chains at once.

    `emission` is each token's log odds of being toxic and `moves[a, b]` the score
    of state b after state a. Returns each token's probability of being toxic and,
    while learning, the expected number of moves between states.
    """
    score = np.zeros((CHAIN, n_chains), np.float32)
    real = np.zeros((CHAIN, n_chains), bool)
    score[cells % CHAIN, cells // CHAIN] = emission
    real[cells % CHAIN, cells // CHAIN] = True
    ahead, back = score.copy(), np.zeros_like(score)
    # With two states, the odds of the second one carry all of a message.
    (m00, m01), (m10, m11) = np.exp(moves).astype(np.float32)
    for t in range(1, CHAIN):
        odds = _odds(ahead[t - 1])
        ahead[t] += np.log((m01 + m11 * odds) / (m00 + m10 * odds))
    for t in range(CHAIN - 2, -1, -1):
        odds = _odds(score[t + 1] + back[t + 1])
        back[t] = np.where(real[t + 1], np.log((m10 + m11 * odds) / (m00 + m01 * odds)), 0)
    toxic = 1 / (1 + np.exp(-np.clip(ahead + back, -30, 30)))
    if not learning:
        return toxic[cells % CHAIN, cells // CHAIN], None
    left, right = _odds(ahead[:-1]), _odds((score + back)[1:])
    parts = [[m00, m01 * right], [m10 * left, m11 * left * right]]
    total = (parts[0][0] + parts[0][1] + parts[1][0] + parts[1][1])[real[1:]]
    pairs = np.array([[((part + 0 * left)[real[1:]] / total).sum(dtype=np.float64) for part in row] for row in parts])
    return toxic[cells % CHAIN, cells // CHAIN], pairs


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the tagger, and of the document score over what it tags."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    document: np.ndarray

    def tag(self, tokens: Tokens) -> np.ndarray:
        emission = self.weights[tokens.features[0]] + self.weights[tokens.features[1]] + np.float32(self.bias)
        token, cells, own, n_chains = tokens.overlapping_chains()
        return marginals(emission[token], cells, n_chains, self.moves)[0][own]

    def score(self, tokens: Tokens, toxic: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_summary(tokens.first, toxic) @ self.document))


def _summary(first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each document: 1, the highest token marginal, and the log of their sum."""
    totals = np.diff(np.r_[0, np.cumsum(np.where(toxic > 0.05, toxic, 0), dtype=np.float64)][first])
    highest = np.zeros(len(first) - 1)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        highest[filled] = np.maximum.reduceat(toxic, first[:-1][filled])
    return np.stack([np.ones(len(highest)), highest, np.log1p(totals)], axis=1)


def toxic_words(tokens: Tokens, labels: np.ndarray, min_contexts: int = 5, min_lift: float = 10) -> np.ndarray:
    """Hashes of the words that mark toxic documents.

    Words are counted by distinct words before them, so a text that was copied
    often speaks once. A word is kept if it has `min_contexts` of them in toxic
    documents and is `min_lift` times as frequent there as elsewhere.
    """
    before = np.r_[np.uint64(0), tokens.words[:-1]]
    owner = np.repeat(labels, np.diff(tokens.first))
    counts = []
    for label in (0, 1):
        own = owner == label
        pairs = np.unique(np.stack([tokens.words[own], mix(before[own])]), axis=1)
        counts.append(np.unique(pairs[0], return_counts=True))
    (clean, n_clean), (words, n_toxic) = counts
    if not len(words):
        return words
    at = np.minimum(np.searchsorted(clean, words), max(len(clean) - 1, 0))
    elsewhere = np.where(clean[at] == words, n_clean[at], 0) if len(clean) else np.zeros(len(words))
    lift = (n_toxic / n_toxic.sum()) / ((elsewhere + 0.5) / (n_clean.sum() + 1))
    return words[(n_toxic >= min_contexts) & (lift >= min_lift)]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 6000, max_bytes: int = 64 << 10, rounds: int = 40, rate: float = 0.3, decay: float = 1e-6
) -> ToxicityModel:
    """Learn `labels.toxic` from at most `max_rows` labelled documents of up to `max_bytes` each.

    Labels exist for documents only. The words that mark toxic documents label
    the tokens there; the field learns tokens and their order from these labels,
    and a logistic fit on the tagged documents turns marginals into scores. With
    no labelled row at all, every document scores 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows, max_bytes).orderBy("doc_id", "text").toArrow()
    weights, moves, bias = np.zeros(2 * SLOTS, np.float32), np.zeros((2, 2)), -4.0
    if not sample.num_rows:
        return ToxicityModel(weights, bias, moves, np.zeros(3))
    tokens = Tokens.of(sample["text"].combine_chunks())
    y = sample["label"].to_numpy()
    gold = np.isin(tokens.words, toxic_words(tokens, y)) & (np.repeat(y, np.diff(tokens.first)) == 1)
    cells, n_chains = tokens.chains()
    state = np.zeros(n_chains * CHAIN, np.int8)
    state[cells] = gold
    real = np.zeros(n_chains * CHAIN, bool)
    real[cells] = True
    state, real = state.reshape(-1, CHAIN), real.reshape(-1, CHAIN)
    seen = np.bincount((2 * state[:, :-1] + state[:, 1:])[real[:, 1:]], minlength=4).reshape(2, 2)
    squares, move_squares, bias_square = np.zeros(2 * SLOTS), np.zeros((2, 2)), 0.0
    for _ in range(rounds):
        emission = weights[tokens.features[0]] + weights[tokens.features[1]] + np.float32(bias)
        toxic, pairs = marginals(emission, cells, n_chains, moves, learning=True)
        error = toxic - gold
        slope = sum(np.bincount(f, error, 2 * SLOTS) for f in tokens.features) + decay * weights
        squares += slope**2
        weights -= (rate * slope / (np.sqrt(squares) + 1e-3)).astype(np.float32)
        move_slope = pairs - seen + 0.01 * moves
        move_squares += move_slope**2
        moves = moves - rate * move_slope / (np.sqrt(move_squares) + 1e-3)
        bias_square += error.sum() ** 2
        bias -= rate * error.sum() / (np.sqrt(bias_square) + 1e-3)
    document = np.zeros(3)
    x = _summary(tokens.first, ToxicityModel(weights, bias, moves, document).tag(tokens))
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ document))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 0.1, 0.1])
        document += np.linalg.solve(curve, x.T @ (y - p) - np.array([1e-3, 0.1, 0.1]) * document)
    return ToxicityModel(weights, bias, moves, document)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *keep: Column | str, min_marginal: float = 0.5) -> DataFrame:
    """Score every whole text and name its toxic words.

    Returns doc_id, the columns `keep`, score (0 to 1, higher for more toxic) and
    spans, the code-point offsets (start, stop exclusive) of tokens whose marginal
    is at least `min_marginal`; one row per input row. Null and empty texts get
    the score of a text without toxic words. Repeated rows get equal results,
    and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select("doc_id", *keep, "text")
    span_kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            tokens = Tokens.of(chunk.column("text"))
            toxic = shared.value.tag(tokens)
            data, offsets = text_bytes(chunk.column("text"))
            hits = np.flatnonzero(toxic >= min_marginal)
            owner = np.searchsorted(tokens.first, hits, "right") - 1
            letters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)] if len(hits) else np.zeros(1, int)
            spans: list[list[dict]] = [[] for _ in range(chunk.num_rows)]
            for text, a, b in zip(owner.tolist(), tokens.starts[hits], tokens.ends[hits], strict=True):
                base = letters[offsets[text]]
                spans[text].append({"start": int(letters[a] - base), "stop": int(letters[b] - base)})
            names = chunk.schema.names[:-1]
            columns = [*(chunk.column(n) for n in names), pa.array(shared.value.score(tokens, toxic)), pa.array(spans, span_kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "score", "spans"])

    return rows.mapInArrow(score, f"{quoted_fields(rows.drop('text'))}, score double, spans array<struct<start int, stop int>>")
