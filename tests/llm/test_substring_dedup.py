import random
from collections import Counter
from hashlib import sha256

import pytest

from encore.llm import substring_dedup as s


def brute_force(texts):
    """Kept bytes and removed runs of each text, by counting every string of the set length."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + s.LENGTH] for d in data for i in range(len(d) - s.LENGTH + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - s.LENGTH + 1):
            if seen[d[i:i + s.LENGTH]] > 1:
                gone[i:i + s.LENGTH] = [True] * s.LENGTH
        runs = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), sum(gone), runs, sha256(kept).hexdigest(), kept))
    return out


def texts():
    rng = random.Random(12)

    def prose(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    passages = [prose(rng.randint(180, 420)) for _ in range(8)]
    out = [None, "", "x", prose(199), passages[0][:150], "ab" * 400, "ab" * 130 + "c" * 250, "The " * 300]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 60)
            parts += [prose(rng.randint(0, 90)), passage[cut:len(passage) - rng.randint(0, 60)]]
            if rng.random() < 0.4:
                at = rng.randrange(len(parts[-1]))
                parts[-1] = parts[-1][:at] + "#" + parts[-1][at + 1:]
        out.append("".join(parts))
    return out + [out[20], out[20], out[21], prose(3_000)]


@pytest.mark.parametrize("block", [3, 1_000])
def test_equals_counting_every_string(documents, monkeypatch, block):
    monkeypatch.setattr(s, "BLOCK", block)
    given = texts()
    rows = s.remove_repeats(documents(given)).collect()
    want = brute_force(given)
    assert len(rows) == len(given)
    for r in rows:
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) == want[r.doc_id]


def test_short_tables(documents):
    docs = documents([(1, "a"), (None, None), (1, "a")])
    assert [r.n_removed for r in s.remove_repeats(docs).collect()] == [0, 0, 0]
    assert s.remove_repeats(docs.limit(0)).count() == 0
