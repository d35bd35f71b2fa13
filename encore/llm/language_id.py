"""Language of a text by cross-parsing against labelled text.

A suffix automaton of sample text per language tells how far the text at hand can be read before the sample has no such
string: a phrase. Text in the sample's language breaks into few long phrases, other text into many short ones; phrases
times the cost of pointing into the sample, per character, estimate the cross-entropy. The cheapest language wins.

Only letters count: texts are lower-cased, and each run of ASCII characters that are no letters is one space. Every
text is parsed whole, in rows of `ROW` bytes that run side by side in numpy; a phrase ends at the end of its row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.word_arrays import text_slices
from encore.session import ship_package

SAMPLE_TEXTS, SAMPLE_BYTES = 40, 40_000  # whole texts per language that its automaton is built from, and their size
LONG_TEXT = 4_000  # bytes; longer texts are taken only where a language has too few others
ROW = 512
_PAD, _SPACE, _OTHER = 0, 1, 2


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """The transitions of each state of the automaton that accepts exactly the substrings of `text`; 0 is the start."""
    step, link, length = [{}], [-1], [0]
    last = 0
    for symbol in text:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = step[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and step[at].get(symbol) == target:
                    step[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return step


def letters(text: str) -> bytes:
    """The text in lower case as UTF-8, with each run of ASCII non-letters as one space."""
    return re.sub(rb"[\x00-`{-\x7f]+", b" ", text.lower().encode())


class Parser:
    """Counts the phrases of many texts against one automaton per language."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]) -> None:
        self.languages = [language for language, _ in samples]
        seen = sorted(set(b"".join(sample for _, sample in samples)) - {32})
        self.symbol = np.full(256, _OTHER, np.uint8)
        self.symbol[[32, *seen]] = [_SPACE, *range(_OTHER + 1, _OTHER + 1 + len(seen))]
        width, tables, self.starts = _OTHER + 1 + len(seen), [], []
        for _, sample in samples:
            step = suffix_automaton(self.symbol[np.frombuffer(sample, np.uint8)].tolist())
            start = sum(map(len, tables))
            table = np.full((len(step), width), -1, np.int32)
            for state, targets in enumerate(step):
                table[state, list(targets)] = list(targets.values())
            # a missing transition ends the phrase and begins the next one with the same symbol: stored as its complement
            fresh = np.maximum(table[0], 0)
            table = np.where(table < 0, ~(fresh * width + start), table * width + start)
            table[:, _PAD] = start
            tables.append(table.astype(np.int32).ravel())
            self.starts.append(start)
        self.table = np.concatenate(tables)

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases per text and language."""
        flat = self.symbol[np.frombuffer(b"".join(texts), np.uint8)]
        size = np.array([len(t) for t in texts])
        height = -(-size // ROW)
        first = np.cumsum(height) - height
        rows = np.zeros((int(height.sum()), ROW), np.int32)
        begin = np.cumsum(size) - size
        rows.ravel()[np.repeat(first * ROW - begin, size) + np.arange(len(flat))] = flat
        order = np.argsort(-np.count_nonzero(rows, 1), kind="stable")
        columns = np.ascontiguousarray(rows[order].T)
        active = np.count_nonzero(columns, 1)
        states = np.repeat(np.array(self.starts, np.int32)[:, None], len(rows), 1)
        counts = np.ones(states.shape, np.int32)
        for column, n in zip(columns, active, strict=True):
            if not n:
                break
            found = self.table.take(states[:, :n] + column[:n])
            ended = found >> 31  # -1 for a stored complement
            counts[:, :n] -= ended
            states[:, :n] = found ^ ended
        by_row = np.empty_like(counts)
        by_row[:, order] = counts
        total = np.concatenate([np.zeros((len(counts), 1), np.int64), np.cumsum(by_row, 1)], 1)
        return (total[:, first + height] - total[:, first]).T


@lru_cache(maxsize=2)
def _parser(samples: tuple[tuple[str, bytes], ...]) -> Parser:
    return Parser(samples)


def _predict(samples: tuple[tuple[str, bytes], ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            named = np.array([bool(samples) and any(map(str.isalpha, t)) for t in texts])
            best, score = np.full(len(texts), "und", object), np.zeros(len(texts))
            if named.any():
                parser = _parser(samples)
                cost = parser.phrases([letters(t) for t, own in zip(texts, named, strict=True) if own])
                cost = cost * np.log2([max(2, len(sample)) for _, sample in samples])
                best[named] = np.array(parser.languages, object)[cost.argmin(1)]
                ranked = np.sort(cost, 1)
                score[named] = ranked[:, 1] / (ranked[:, 0] + ranked[:, 1]) if ranked.shape[1] > 1 else 1.0
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(best, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return predict


def language_samples(labelled: DataFrame) -> tuple[tuple[str, bytes], ...]:
    """Sample text per language from rows of (doc_id, text, lang) with a non-null lang.

    Whole texts of each language in the order of a hash of doc_id, those above `LONG_TEXT` bytes last: at most
    `SAMPLE_TEXTS`, and none after `SAMPLE_BYTES` bytes are reached.
    """
    order = Window.partitionBy("lang").orderBy(F.col("size") > LONG_TEXT, F.xxhash64("doc_id"), "doc_id")
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("size", F.octet_length("text"))
    ranked = usable.select("lang", "doc_id", "size", F.row_number().over(order).alias("n")).where(F.col("n") <= SAMPLE_TEXTS)
    before = F.sum("size").over(Window.partitionBy("lang").orderBy("n").rowsBetween(Window.unboundedPreceding, -1))
    chosen = ranked.withColumn("before", before).where(F.coalesce("before", F.lit(0)) < SAMPLE_BYTES).select("lang", "doc_id").distinct()
    rows = (usable.select("lang", "doc_id", "text")
            .join(F.broadcast(chosen), ["lang", "doc_id"]).groupBy("lang", "doc_id").agg(F.min("text").alias("text")).collect())
    texts: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.doc_id)):
        texts.setdefault(row.lang, []).append(letters(row.text))
    return tuple((language, b" ".join(parts)) for language, parts in texts.items())


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred and score.

    Languages are learned from the rows of `docs` where `learn_from` holds and lang is not null; a prediction sees the
    text alone. lang_pred is `und`, with score 0, for texts that are null or have no letter, or if nothing could be
    learned. Else the score is the runner-up's share of the two lowest costs: 0.5 is a tie. Ties go to the first
    language by name.
    """
    ship_package(docs.sparkSession)
    samples = language_samples(docs.where(learn_from))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_predict(samples), f"doc_id {id_type}, lang_pred string, score double")
