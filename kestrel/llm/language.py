"""Identify languages with hyperdimensional letter n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tokens import text_bytes, text_chunks

#: Letters that have a vector of their own; 0 stands for everything between words.
SYMBOLS = 64
N_GRAM = 3
UNKNOWN = "und"


def letter_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts as letter numbers below SYMBOLS, 0 for anything else, and where each text starts.

    Upper and lower case are the same letter, accented ones included. Letters
    of other scripts share the numbers above those of Latin ones.
    """
    data, offsets = text_bytes(texts)
    plain = np.zeros(256, np.uint8)
    for i in range(26):
        plain[[ord("a") + i, ord("A") + i]] = i + 1
    plain[0xC0:] = 255
    follows = (data & 0xC0) == 0x80
    codes = plain[data]
    heads = np.flatnonzero(codes == 255)
    second = data[np.minimum(heads + 1, len(data) - 1)] if len(data) else heads
    tail = second & 0x1F
    # Lead byte 0xC2 starts signs such as no-break spaces and quotes, 0xE2 dashes and symbols, and letters from 0xB0 on.
    sign = (data[heads] == 0xC2) | ((data[heads] == 0xE2) & (second < 0xB0))
    codes[heads] = np.where(sign, 0, 27 + (tail.astype(np.int64) + 7 * (data[heads] & 0x1C)) % (SYMBOLS - 27))
    keep = ~follows
    places = np.r_[0, np.cumsum(keep)]
    return codes[keep], places[offsets]


def gram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct letter n-grams of each text: text number, n-gram number and count."""
    codes, offsets = letter_codes(texts)
    # A run of gaps counts as one, and every text starts and ends with a gap.
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (owner[1:] != owner[:-1])
    codes, owner = codes[keep].astype(np.int64), owner[keep]
    if len(codes) < N_GRAM:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    grams = np.zeros(len(codes) - N_GRAM + 1, np.int64)
    for i in range(N_GRAM):
        grams = grams * SYMBOLS + codes[i : len(codes) - N_GRAM + 1 + i]
    whole = owner[: len(grams)] == owner[N_GRAM - 1 :]
    keys, counts = np.unique(owner[: len(grams)][whole] * SYMBOLS**N_GRAM + grams[whole], return_counts=True)
    return keys // SYMBOLS**N_GRAM, keys % SYMBOLS**N_GRAM, counts


def gram_vectors(grams: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Bind the letters' random sign vectors into one vector per n-gram; a shift marks the place."""
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))
    bound = np.ones((len(grams), dimensions), np.int8)
    for place in range(N_GRAM):
        letter = grams // SYMBOLS ** (N_GRAM - 1 - place) % SYMBOLS
        bound *= np.roll(letters, N_GRAM - 1 - place, axis=1)[letter]
    return bound


@dataclass(frozen=True)
class LanguageProfiles:
    """Language prototypes, reduced to the dot product of each with every n-gram vector."""

    languages: list[str]
    products: np.ndarray
    dimensions: int

    def compare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The closest language's number and its cosine."""
        owner, grams, counts = gram_counts(texts)
        dots = np.stack([np.bincount(owner, counts * row[grams], len(texts)) for row in self.products], axis=1)
        # Distinct n-gram vectors are nearly orthogonal, so their bundle's length follows from the counts.
        length = np.sqrt(self.dimensions * np.bincount(owner, counts.astype(float) ** 2, len(texts)))
        best = dots.argmax(axis=1)
        return best, np.clip(dots[np.arange(len(best)), best] / np.maximum(length, 1), 0, 1)


def learn_languages(docs: DataFrame, dimensions: int = 4096, seed: int = 11) -> LanguageProfiles:
    """Bundle the n-gram vectors of each language's documents into a prototype of length 1.

    Rows without text or lang teach nothing. The n-gram counts are summed in
    Spark; the driver gets one number per language and n-gram.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for chunk in text_chunks(batches):
            owner, grams, counts = gram_counts(chunk.column("text"))
            names = chunk.column("lang").to_pylist()
            for name in set(names):
                own = np.array([n == name for n in names])[owner]
                sums = total.setdefault(name, np.zeros(SYMBOLS**N_GRAM))
                sums += np.bincount(grams[own], counts[own], SYMBOLS**N_GRAM)
        for name, sums in total.items():
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(sums[at])], names=["lang", "gram", "n"])

    known = docs.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    table = known.mapInArrow(count, "lang string, gram long, n double").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    grams = np.sort(table["gram"].unique())
    products = np.zeros((len(languages), SYMBOLS**N_GRAM), np.float32)
    vectors = gram_vectors(grams, dimensions, seed)
    blocks = [slice(i, i + 4096) for i in range(0, len(grams), 4096)]
    for row, language in zip(products, languages, strict=True):
        own = table[table["lang"] == language]
        weights = np.zeros(len(grams), np.float32)
        weights[np.searchsorted(grams, own["gram"])] = own["n"]
        prototype = sum(weights[b] @ vectors[b].astype(np.float32) for b in blocks)
        prototype /= max(np.linalg.norm(prototype), 1e-9)
        for b in blocks:
            row[grams[b]] = vectors[b].astype(np.float32) @ prototype
    return LanguageProfiles(languages, products, dimensions)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, *keep: Column) -> DataFrame:
    """Predict the language of every whole text by the cosine with each prototype.

    Returns doc_id, the columns `keep`, lang_pred and score (the cosine, 0 to 1),
    one row per input row. lang_pred is "und" and score 0 if the text is null or
    has no letter, or if no language was learned. Ties go to the first language
    in code-point order. Repeated rows get equal results.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(profiles)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", *keep, lettered.alias("lettered"), "text")
    names = rows.columns[:-2]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            if model.value.languages:
                best, score = model.value.compare(chunk.column("text"))
                lettered = chunk.column("lettered").to_numpy(zero_copy_only=False)
            else:
                best = score = lettered = np.zeros(chunk.num_rows, int)
            found = [model.value.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
            columns = [*(chunk.column(n) for n in names), pa.array(found, pa.string()), pa.array(np.where(lettered, score, 0.0).astype(float))]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "lang_pred", "score"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-2])
    return rows.mapInArrow(predict, f"{kept}, lang_pred string, score double")
