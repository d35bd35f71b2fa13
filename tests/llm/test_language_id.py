import random

from pyspark.sql import functions as F

from encore.llm.language_id import Parser, identify_languages, language_samples, letters, suffix_automaton

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["str", "en", "ung", "ch"], "cc": ["ção", "ê", "lho", "um"]}


def made_up(rng, language, words):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2, 1]
    step = suffix_automaton(text)
    found, open_ = set(), [(0, ())]
    while open_:
        state, read = open_.pop()
        found.add(read)
        open_ += [(target, (*read, symbol)) for symbol, target in step[state].items()]
    assert found == {tuple(text[a:b]) for a in range(len(text) + 1) for b in range(a, len(text) + 1)}


def test_phrases_equal_a_plain_greedy_parse():
    rng = random.Random(3)
    samples = tuple((name, letters(made_up(rng, name, 60))) for name in SYLLABLES)
    texts = [letters(made_up(rng, rng.choice(list(SYLLABLES)), rng.randint(1, 90))) for _ in range(30)] + ["ж漢".encode()]
    got = Parser(samples).phrases(texts)
    for text, counts in zip(texts, got, strict=True):
        for (_, sample), count in zip(samples, counts, strict=True):
            want = 0
            for row in range(0, len(text), 512):
                phrase, want = b"", want + 1
                for i in range(row, min(len(text), row + 512)):
                    phrase += text[i:i + 1]
                    if phrase not in sample:
                        want, phrase = want + 1, text[i:i + 1] if text[i:i + 1] in sample else b""
            assert count == want


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(8)
    rows = [(i, made_up(rng, name, 40), name) for i, name in enumerate(list(SYLLABLES) * 40)]
    rows += [(200, None, "aa"), (201, "", "aa"), (202, "12 ?! _ ½ ² Ⅻ", "aa"), (203, "kato miru", None), (None, "kato miru", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 4 != 2).collect()}
    held = [(got[i].lang_pred, name) for i, _, name in rows[:120] if i % 4 == 2]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert [got[i].lang_pred for i in (200, 201, 202, 203, None)] == ["und"] * 3 + ["aa"] * 2
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0


def test_samples_are_whole_texts_and_long_ones_come_last(spark):
    long = "ka " * 3_000 + "end"
    rows = [(1, long, "aa"), (2, "kato", "aa"), (3, long, "bb")] + [(i, "miru " * 600, "cc") for i in range(4, 60)]
    samples = dict(language_samples(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")))
    assert samples["aa"] == letters("kato") + b" " + letters(long) or samples["aa"] == letters(long) + b" " + letters("kato")
    assert samples["bb"] == letters(long)
    assert 40_000 <= len(samples["cc"]) < 45_000
