import random

import pytest

from encore.llm import suffix_sort as s


@pytest.mark.parametrize("shallow", [0, 2, 8])
def test_order_and_common_prefixes(monkeypatch, shallow):
    monkeypatch.setattr(s, "SHALLOW", shallow)
    rng = random.Random(shallow)
    for _ in range(300):
        stem = bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12)))
        texts = [stem[:rng.randint(0, 12)] + bytes(rng.choice(b"ab\x00\xff") for _ in range(rng.randint(0, 6)))
                 for _ in range(rng.randint(1, 12))]
        order, _ = s.deep_shallow_sort(texts)
        assert [texts[i] for i in order] == sorted(texts)
        got = s.common_prefixes(texts)
        for i, a in enumerate(texts):
            for j, b in enumerate(texts):
                if i != j:
                    want = next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b)))
                    assert got[i, j] == want
