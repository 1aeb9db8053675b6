"""Toxicity from two Kneser-Ney models, one of toxic and one of ordinary texts.

A class is the context of its words. Each model discounts the words that its class has and
spreads the rest over backoff counts that both share: the number of classes that have a word. A word
that only one text has barely leans to that text's class, while an insult that many toxic
texts and no ordinary one have weighs heavily. Texts are compared by the log-likelihood ratio
per word, passage by passage, because a few words can make a long text toxic: the
passage that leans most to the toxic model decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.language import held_out
from adlens.llm.text import blocks, word_hashes, words
from adlens.session import read_table

TEXTS_PER_CLASS = 4000
DISCOUNT = 0.75
PASSAGE_WORDS = 3
THRESHOLD = 0.7

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(128) if not chr(b).isalnum()]] = True


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of the words of each text, without the punctuation around and in them."""
    plain = np.where(_PUNCTUATION[data], np.uint8(ord(" ")), data)
    starts, ends, bounds = words(plain, offsets)
    return word_hashes(plain, starts, ends), bounds


@dataclass
class ToxicityModel:
    """Log ratios (toxic to ordinary) by sorted word hash, and the rising curve that turns evidence into a score."""

    words: np.ndarray
    ratio: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def ratios(self, hashes: np.ndarray) -> np.ndarray:
        """The log ratio of each word; 0 for one that neither class has."""
        if not len(self.words):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.ratio[at], 0.0)

    def evidence(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text: the largest mean log ratio of a passage; 0 for a text without words."""
        hashes, bounds = text_words(data, offsets)
        total = np.concatenate([[0.0], np.cumsum(self.ratios(hashes))])
        out = np.zeros(len(bounds) - 1)
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if b > a:
                n = min(PASSAGE_WORDS, b - a)
                out[i] = (total[a + n : b + 1] - total[a : b + 1 - n]).max() / PASSAGE_WORDS
        return out

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """Share of toxic texts among those with such evidence; a small part keeps rising on the curve's steps."""
        rising = 1.0 / (1.0 + np.exp(-np.clip(evidence, -30, 30)))
        if self.curve is None:
            return rising
        return 0.98 * np.interp(evidence, *self.curve) + 0.02 * rising


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, toxic, ordinary): how many texts of each class have a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            hashes, bounds = text_words(data, offsets)
            text = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
            order = np.lexsort((text, hashes))
            h, t = hashes[order], text[order]
            new = np.ones(len(h), bool)
            new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
            toxic = np.array(rows.column("toxic").to_pylist(), np.int64)[t[new]]
            words_, at = np.unique(h[new], return_inverse=True)
            counts = [np.bincount(at, x, len(words_)).astype(np.int64) for x in (toxic, 1 - toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (words_.view(np.int64), *counts)], ["word", "toxic", "ordinary"])

    counted = texts.select("text", "toxic").mapInArrow(count, "word long, toxic long, ordinary long")
    return counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def fit_ratios(words: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> ToxicityModel:
    """The model of the given words and their numbers of texts in each class."""
    classes = (toxic > 0).astype(float) + (ordinary > 0)
    logs = []
    for n in (toxic, ordinary):
        left = DISCOUNT * max(1, np.count_nonzero(n))
        share = left * classes / max(1.0, classes.sum())
        # Relative to a word that neither class has, which gets as much of each class's rest.
        logs.append(np.log((np.maximum(n - DISCOUNT, 0) + share) / left))
    order = np.argsort(words)
    return ToxicityModel(words[order], (logs[0] - logs[1])[order])


def rising_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: the rising step curve closest to (x, y), as points to interpolate."""
    steps: list[list[float]] = []  # weight, weighted y, first x, last x
    order = np.argsort(x, kind="stable")
    for xi, yi, wi in zip(x[order].tolist(), y[order].tolist(), weight[order].tolist()):
        steps.append([wi, wi * yi, xi, xi])
        while len(steps) > 1 and (steps[-2][1] * steps[-1][0] >= steps[-1][1] * steps[-2][0] or steps[-2][3] == steps[-1][2]):
            w, wy, _, last = steps.pop()
            steps[-1] = [steps[-1][0] + w, steps[-1][1] + wy, steps[-1][2], last]
    return (
        np.array([e for s in steps for e in s[2:]]),
        np.repeat([s[1] / s[0] for s in steps], 2),
    )


def _fit_curve(model: ToxicityModel, texts: DataFrame) -> None:
    """Set the curve from labelled texts that the ratios have not seen, both classes weighing the same."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.array(model.evidence(data, offsets))], ["toxic", "evidence"])

    found = texts.select("toxic", "text").mapInArrow(weigh, "toxic int, evidence double").toPandas()
    x, y = found["evidence"].to_numpy(float), found["toxic"].to_numpy(float)
    if 0 < y.sum() < len(y):
        model.curve = rising_fit(x, y, np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())))


def learn(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """A model from docs (doc_id, text) and labels (doc_id, toxic 0 or 1).

    Fitted on at most ``texts_per_class`` labelled ids of each class, chosen by a
    hash; a quarter of them only sets the curve. Rows without id or label are
    ignored. Without both classes every score is near 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [known.where(F.col("toxic") == t).orderBy(*order).limit(texts_per_class) for t in (0, 1)]
    ids = chosen[0].unionByName(chosen[1]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").persist()
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    # As many words as the bounded sample of texts has.
    counts = _word_counts(texts.where(~for_curve)).toPandas()
    model = fit_ratios(counts["word"].to_numpy(np.int64).view(np.uint64), counts["toxic"].to_numpy(), counts["ordinary"].to_numpy())
    _fit_curve(model, texts.where(for_curve))
    texts.unpersist()
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row of docs (doc_id, text): near 1 is toxic. A null text scores as an empty one."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            values = model.score(model.evidence(data, offsets))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(values)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = score(docs, learn(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
