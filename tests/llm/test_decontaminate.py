import random
import re

from encore.llm.decontaminate import SPAN, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id bigint, text string"


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items):
    """Words, hit words and found items of a text, by sliding every window of every item over it."""
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        span = min(SPAN, len(item))
        windows = {tuple(item[i:i + span]) for i in range(len(item) - span + 1)} if item else set()
        for i in range(len(doc) - span + 1):
            if tuple(doc[i:i + span]) in windows:
                hit |= set(range(i, i + span))
                found.add(item_id)
    return len(doc), len(hit), sorted(str(i) for i in found if i is not None), bool(hit)


def check(spark, documents, texts, items):
    rows = contamination(documents(texts), spark.createDataFrame(items, ITEMS)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, list(r.item_ids), r.contaminated) == brute_force(texts[r.doc_id], items), texts[r.doc_id]


def test_equals_sliding_every_window(spark, documents):
    rng = random.Random(2)
    vocabulary = ["ä", "B", "c3", "the", "Of", "É"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(10, 30)))) for i in range(12)]
    items += [(3, items[5][1]), (None, items[6][1]), (90, None), (91, "?!")]
    texts = [None, "", "...", "a"]
    for _ in range(50):
        parts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 30))) for _ in range(2)]
        own = words(rng.choice(items[:12])[1])
        cut = rng.randint(0, 5)
        texts.append("; ".join([parts[0], "\n".join(own[cut:cut + rng.randint(8, 14)]).upper(), parts[1]]))
    texts.append("the " * 500)
    check(spark, documents, texts, items)


def test_items_shorter_than_a_passage(spark, documents):
    items = [(1, "x"), (2, "a b"), (10, "one two three four five six seven eight nine"), (4, "a b a")]
    texts = ["x", "a, b a b", "zero one two three four five six seven eight nine ten", "nothing here", "a", "b a"]
    check(spark, documents, texts, items)


def test_empty_tables_and_clashing_columns(spark, documents):
    from pyspark.sql import functions as F

    docs = documents(["a b c"]).withColumn("n_hit", F.lit("old"))
    none = contamination(docs, spark.createDataFrame([], ITEMS)).first()
    assert (none.n_words, none.n_hit, none.item_ids, none.contaminated) == (3, 0, [], False)
    assert contamination(docs.limit(0), spark.createDataFrame([(1, "a b")], ITEMS)).count() == 0
