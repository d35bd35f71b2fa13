"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few texts are ever confirmed as toxic, and what nobody labelled is a mixture. Positive-unlabelled learning needs no
clean examples: given the share of toxic texts (the class prior), the risk on clean text is the risk on unlabelled text
less the toxic part of it. That difference is kept from going below zero, where it would only reward overfitting.

The classifier is a logistic model of the distinct words and word beginnings of a text, trained in numpy on a bounded
sample and sent to the tasks, which score every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.word_arrays import byte_codes, span_hashes, text_slices, utf8, words
from encore.session import ship_package

MAX_TOXIC, MAX_UNLABELLED = 1_500, 4_000  # texts the classifier is trained on
MIN_TEXTS, MIN_DEVIATION = 5, 5.0  # a known word stands in this many texts, and in toxic ones oftener than by chance
MIN_CHANCE = 0.7  # and by the class prior, this share of the texts with the word is toxic
BEGINNINGS = (6, 8)  # bytes of a word that count by themselves
EPOCHS, RATE, SHRINK = 300, 0.05, 1e-4


def _separators() -> np.ndarray:
    """Words are runs of ASCII letters and characters beyond ASCII."""
    table = np.ones(256, bool)
    table[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
    return table


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's words and word beginnings, A-Z as a-z, and where each text's begin.

    The first 6 and 8 bytes of longer words stand for their inflected forms.
    """
    data, offsets = utf8(texts)
    starts, ends, first = words(data, offsets, _separators())
    codes = byte_codes()[data]
    whole = span_hashes(codes, starts, ends)
    parts = [whole]
    for size in BEGINNINGS:
        cut = np.minimum(starts + size, ends)
        parts.append(np.where(cut < ends, span_hashes(codes, starts, cut) + np.uint64(size), whole))
    hashes, first = np.stack(parts, 1).ravel(), first * len(parts)
    for a, b in zip(first[:-1], first[1:], strict=True):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[first[:-1][first[:-1] < len(hashes)]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[first]


@dataclass(frozen=True)
class WordModel:
    """A logistic model: the known words, sorted by hash, their weights and the bias."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of each text, given its distinct words."""
        if len(self.known) and len(hashes):
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            weights = np.where(self.known[at] == hashes, self.weights[at], 0)
        else:
            weights = np.zeros(len(hashes))
        total = np.concatenate([[0], np.cumsum(weights)])[bounds]
        return 1 / (1 + np.exp(-np.clip(np.diff(total) + self.bias, -30, 30)))


def telling_words(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> np.ndarray:
    """Sorted hashes of the words that tell toxic texts.

    Their share of toxic texts is `MIN_DEVIATION` standard errors above that of unlabelled ones, and by the prior at least
    `MIN_CHANCE` of the texts with the word are toxic: a word that is merely common in them says little.
    """
    none = np.zeros(0, np.uint64)
    known, place = np.unique(np.concatenate([none, *toxic, *unlabelled]), return_inverse=True)
    from_toxic = np.arange(len(place)) < sum(map(len, toxic))
    one, other = (np.bincount(place[own], minlength=len(known)) for own in (from_toxic, ~from_toxic))
    n, m = max(1, len(toxic)), max(1, len(unlabelled))
    share = (one + other) / (n + m)
    error = np.sqrt(share * (1 - share) * (1 / n + 1 / m)) + 1e-9
    likely = prior * one / n >= MIN_CHANCE * other / m
    return known[(one + other >= MIN_TEXTS) & (one / n - other / m >= MIN_DEVIATION * error) & likely]


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> WordModel:
    """Minimise the non-negative risk.

    It is prior * risk(toxic as toxic) + max(0, risk(unlabelled as clean) - prior * risk(toxic as clean)).

    Each text is an array of distinct word hashes. Where the difference is below zero, the step ascends it instead.
    """
    texts = [*toxic, *unlabelled]
    flat = np.concatenate([np.zeros(0, np.uint64), *texts])
    known = telling_words(toxic, unlabelled, prior)
    base = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled or not len(known):
        return WordModel(known[:0], np.zeros(0), base)
    at = np.minimum(np.searchsorted(known, flat), len(known) - 1)
    use = known[at] == flat
    row, column = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[use], at[use]
    positive = np.arange(len(texts)) < len(toxic)
    share = np.where(positive, prior / len(toxic), 1 / len(unlabelled))
    values = np.zeros(len(known) + 1)
    values[-1] = base
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for epoch in range(1, EPOCHS + 1):
        margin = np.bincount(row, values[column], len(texts)) + values[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = np.logaddexp(0, margin)
        clean_risk = (share * as_clean)[~positive].sum() - (share * as_clean)[positive].sum()
        if clean_risk >= 0:
            slope = np.where(positive, -share, share * chance)  # (chance - 1) - chance for toxic texts
        else:
            slope = np.where(positive, share * chance, -share * chance)
        gradient = np.append(np.bincount(column, slope[row], len(known)), slope.sum())
        gradient[:-1] += SHRINK * values[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        values -= RATE * (mean / (1 - 0.9 ** epoch)) / (np.sqrt(square / (1 - 0.999 ** epoch)) + 1e-8)
    return WordModel(known, values[:-1], float(values[-1]))


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        hashes, bounds = distinct_words(part.column("text"))
        found = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(found, pa.binary())], ["toxic", "words"])


def training_texts(docs: DataFrame, labels: DataFrame) -> tuple[list[np.ndarray], list[np.ndarray], float]:
    """Distinct words of a bounded number of confirmed toxic and of arbitrary whole texts, and the share of toxic labels.

    Samples are chosen by a hash of doc_id. Arbitrary texts stay unlabelled, whatever `labels` says about them.
    """
    ids = docs.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).join(ids, "doc_id")
    prior = known.agg(F.avg("toxic")).first()[0]
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = (known.where("toxic = 1").orderBy(*order).limit(MAX_TOXIC).select("doc_id", F.lit(True).alias("toxic"))
              .union(ids.orderBy(*order).limit(MAX_UNLABELLED).select("doc_id", F.lit(False))))
    texts = (docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
             .orderBy("doc_id", "toxic"))
    rows = texts.select("toxic", "text").mapInArrow(_word_rows, "toxic boolean, words binary").collect()
    sets = [(r.toxic, np.frombuffer(r.words, np.uint64)) for r in rows]
    return [s for toxic, s in sets if toxic], [s for toxic, s in sets if not toxic], min(0.5, max(0.001, prior or 0.0))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """The probability that each text of (doc_id, text) is toxic: doc_id and score.

    `labels` has doc_id and toxic (1 or 0); only those of rows where `learn_from` holds are used. A score depends on the
    whole text and nothing else. Texts without a known word, null ones included, get the same low score.
    """
    ship_package(docs.sparkSession)
    model = train(*training_texts(docs.where(learn_from), labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            scores = model.scores(*distinct_words(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
