import random
import re

from encore.llm import quality_rules as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    """The measurements by plain loops."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall("[#*$%&|<>]", text)),
            "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)), "n_repeat_words": len(covered)}


def test_measurements_equal_plain_loops(documents):
    rng = random.Random(5)
    texts = [None, "", " \t\n\x0b", "one", "a b c d e", "a b c d e a b c d e", "x " * 40, "é è 😀 ñ\r\nñ\n\nñ",
             "same line\nsame line\n same line\n\n", "#*$%&|<> # a"]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randint(1, 60))) + "\n" * rng.randint(0, 2) for _ in range(40)]
    got = {r.doc_id: r for r in q.ledger(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = measured(text)
        assert {k: got[i][k] for k in want} == want, text


def test_policies_read_only_the_ledger(documents):
    clean = " ".join(f"word{i}" for i in range(30))
    rows = q.ledger(documents([clean, "too short", clean.replace(" ", " ## "), clean.upper(), None])).cache()
    kept = {r.doc_id for r in rows.where(q.kept_by(q.STANDARD_POLICY)).collect()}
    base = {r.doc_id for r in rows.where(q.kept_by(q.BASE_POLICY)).collect()}
    assert kept == {0} and base == {0, 2, 3}


def test_ablations_count_documents_that_only_one_rule_rejects(documents):
    clean = " ".join(f"word{i}" for i in range(30))
    rows = q.ledger(documents([clean, "short", "short ####", clean.replace(" ", " ## "), clean]))
    got = {(r.policy, r.rule): (r.n_failed, r.n_only, r.n_rejected)
           for r in q.ablations(rows, [q.BASE_POLICY, q.Policy("two", ("few_words", "symbols"))]).collect()}
    assert got == {("base", "few_words"): (2, 2, 2), ("base", "repeated_windows"): (0, 0, 2),
                   ("two", "few_words"): (2, 1, 3), ("two", "symbols"): (2, 1, 3)}


def test_empty_table_and_clashing_columns(documents):
    from pyspark.sql import functions as F

    docs = documents(["a b c"]).withColumn("n_words", F.lit("old")).withColumn("failures", F.lit("old"))
    assert q.ledger(docs).first().n_words == 3
    assert q.ledger(docs.limit(0)).count() == 0
    assert q.ablations(q.ledger(docs.limit(0)), [q.BASE_POLICY]).count() == 2
