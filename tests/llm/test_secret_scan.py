import re

from encore.llm.secret_scan import EXAMPLE_MASK, MASK, candidates, find_secrets, mask_secrets

# All credentials below are made up for these tests.
KEY = "AKIA" + "B7" * 8
DIGEST = "0123456789abcdef01234567"
RANDOM = "q8Zr3LmX0v7Kp2Tn9WcY4s"


def plain(text):
    """The certain spans by the definition: match first, then drop short ones."""
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(spans)]


TEXTS = [None, "", "nothing", f'é😀 PassWord" = "{DIGEST}" x', f"token:abc token : token: abcdefg {KEY}", f"api_key={KEY} apikey='x.y-z/1'",
         f"{DIGEST}{DIGEST} AKIAAKIA{'Z' * 12}", "ſecret=abcdefgh toKen=abcdefgh", "secret=\tabcdefg", f"see {RANDOM} here"]


def test_certain_spans_follow_the_patterns():
    for text in TEXTS[1:]:
        assert [s[:3] for s in candidates(text) if s[0] != "random"] == plain(text)


def test_owner_counts_separate_examples_from_live_values(spark):
    rows = [(i, f"token={DIGEST}", f"owner{i}") for i in range(5)] + [(8, f"a {RANDOM}", "owner0"), (9, f"password={KEY}", None)]
    rows += [(20 + i, f"id {RANDOM[::-1]}", f"owner{i}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: [(s.kind, s.n_owners, s.live) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert got[0] == got[4] == [("assign", 5, False), ("hex", 5, False)]
    assert got[8] == [("owned", 1, True)] and got[20] == []
    assert got[9] == [("assign", 1, True), ("access", 1, True)]


def test_masking_leaves_everything_else(documents):
    docs = documents(TEXTS)
    got = {r.doc_id: r for r in mask_secrets(docs).collect()}
    assert mask_secrets(docs).schema.simpleString() == docs.schema.simpleString()
    assert [got[i].text for i in (0, 1, 2)] == TEXTS[:3]
    assert got[3].text == f'é😀 {MASK}" x' and got[9].text == f"see {MASK} here"
    assert not any(secret in (r.text or "") for r in got.values() for secret in (KEY, DIGEST, RANDOM))


def test_examples_that_many_owners_have_get_a_mask_of_their_own(spark):
    rows = [(i, f"token={DIGEST}", f"owner{i}") for i in range(5)] + [(8, f"token={KEY}", "owner0")]
    masked = {r.doc_id: r.text for r in mask_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert masked[0] == EXAMPLE_MASK and masked[8] == MASK


def test_empty_table_and_repeated_rows(documents):
    docs = documents([(1, f"x {KEY}"), (1, f"x {KEY}"), (None, "y")])
    assert sorted(len(r.secrets) for r in find_secrets(docs).collect()) == [0, 1, 1]
    assert find_secrets(docs.limit(0)).count() == 0
