import random

import numpy as np
from pyspark.sql import functions as F

from encore.llm import toxicity

RUDE = ["grobian", "flegel", "lump"]  # made-up stand-ins for insults


def rows(rng, n):
    for i in range(n):
        words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(rng.randint(5, 80))]
        toxic = i % 8 == 0
        if toxic:
            for _ in range(rng.randint(1, 3)):
                words[rng.randrange(len(words))] = rng.choice(RUDE).upper() + "!"
        yield i, " ".join(words), int(toxic)


def test_held_out_toxic_texts_are_found_from_few_confirmed_ones(spark):
    data = list(rows(random.Random(6), 1_600))
    docs = spark.createDataFrame([(i, t) for i, t, _ in data] + [(9_000, None), (9_001, ""), (None, "Lump"), (5, data[5][1])],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in data if i % 3] + [(None, 1), (7, None)], "doc_id bigint, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, F.col("doc_id") % 5 != 2).collect()}
    held = [(got[i] >= 0.3, bool(y)) for i, _, y in data if i % 5 == 2]
    assert np.mean([p for p, y in held if y]) >= 0.9 and np.mean([p for p, y in held if not y]) <= 0.02
    assert got[9_000] == got[9_001] < 0.3 <= got[None]


def test_without_labels_or_rows(documents, spark):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    docs = documents(["a b", None])
    assert [r.score < 0.3 for r in toxicity.score_toxicity(docs, labels, F.lit(True)).collect()] == [True, True]
    assert toxicity.score_toxicity(docs.limit(0), labels, F.lit(True)).count() == 0


def test_words_late_in_long_texts_are_learned_from(spark):
    docs = spark.createDataFrame([(1, "tea " * 20_000 + "grobian"), (2, "tea")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, toxic int")
    toxicity.ship_package(spark)
    (toxic,), _, _ = toxicity.training_texts(docs, labels)
    _, (alone,), _ = toxicity.training_texts(docs.where("doc_id = 2"), labels)
    assert set(alone) < set(toxic)
