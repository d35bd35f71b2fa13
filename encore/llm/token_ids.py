"""Token ids of whole texts, with each distinct word encoded once.

A tokenizer that lower-cases a text, splits it by a pattern and encodes the words one by one gives a word the same ids
wherever it stands. So words are split and compared as numpy arrays, and only new ones go through the tokenizer.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cache, lru_cache

import numpy as np
from tokenizers import Tokenizer

from encore.llm.word_arrays import span_hashes

CACHED_WORDS = 200_000
#: The split pattern that `split_words` follows.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE, _LETTER, _NUMBER, _OTHER = 0, 1, 2, 3


@cache
def _classes() -> np.ndarray:
    """White space, letter, number or other, for every code point."""
    first = np.array([ord(unicodedata.category(chr(i))[0]) for i in range(0x110000)], np.uint8)
    out = np.full(len(first), _OTHER, np.uint8)
    out[first == ord("L")], out[first == ord("N")], out[first == ord("Z")] = _LETTER, _NUMBER, _SPACE
    out[[*range(9, 14), 0x85]] = _SPACE
    return out


@cache
def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: 256 + i for i, byte in enumerate(others)}


def split_words(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words that `WORD_PATTERN` finds in an array of code points ending in white space."""
    kind = _classes()[points]
    start = kind != _SPACE
    start[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER)
    quotes = np.flatnonzero(start[:-1] & (points[:-1] == ord("'")) & (kind[1:] == _LETTER))
    if len(quotes):
        one, two = points[quotes + 1], points[np.minimum(quotes + 2, len(points) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
        quotes, size = quotes[short | long], np.where(short, 2, 3)[short | long]
        start[quotes + 1] = False
        start[quotes + size] |= kind[quotes + size] == _LETTER
    end = (kind[:-1] != _SPACE) & (start[1:] | (kind[1:] == _SPACE))
    return np.flatnonzero(start), np.flatnonzero(end) + 1


class TokenIds:
    """The ids that `Tokenizer.encode` gives for whole texts, without added special tokens.

    Tokenizers of another kind, and texts that contain a special token, are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        kinds = [n["type"] for n in (parts["normalizer"] or {}).get("normalizers", [])]
        first = ((parts["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0]
        second = ((parts["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[-1]
        self.by_word = (kinds == ["NFC", "Replace", "Lowercase"] and first.get("pattern") == {"Regex": WORD_PATTERN}
                        and (second["type"], second.get("use_regex")) == ("ByteLevel", False))
        self.special = [token["content"] for token in parts["added_tokens"]]
        self.known: dict[int, np.ndarray] = {}

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        whole = [i for i, t in enumerate(texts) if not self.by_word or any(s in t for s in self.special)]
        apart = dict(zip(whole, self._encode([texts[i] for i in whole]), strict=True))
        ids = self._by_word(["" if i in apart else t for i, t in enumerate(texts)])
        return [apart.get(i, own) for i, own in enumerate(ids)]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        tokenize, characters = self.tokenizer.model.tokenize, _byte_characters()
        spelled = [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(characters) for w in words]
        return [np.array([token.id for token in tokenize(word)], "<u4") for word in spelled]

    def _by_word(self, texts: list[str]) -> list[np.ndarray]:
        # str.lower() treats a final sigma by its context, the tokenizer does not
        lowered = [unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() + "\n" for t in texts]
        joined = "".join(lowered)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts, ends = split_words(points)
        spelled = span_hashes(points.astype(np.uint64) + np.uint64(1), starts, ends)
        hashes, first, word = np.unique(spelled, return_index=True, return_inverse=True)
        keys = hashes.tolist()
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = [i for i, key in enumerate(keys) if key not in self.known]
        spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
        fresh = self._encode_words([joined[a:b] for a, b in spans])
        self.known.update(zip([keys[i] for i in new], fresh, strict=True))
        found = [self.known[key] for key in keys]
        size = np.array([len(ids) for ids in found], np.int64)
        flat, begin = np.concatenate([np.zeros(0, "<u4"), *found]), np.cumsum(size) - size
        count = size[word]
        at = np.cumsum(count) - count
        ids = flat[np.repeat(begin[word] - at, count) + np.arange(int(count.sum()))]
        text_ends = np.searchsorted(starts, np.cumsum([len(t) for t in lowered]))
        return np.split(ids, np.append(at, len(ids))[text_ends[:-1]]) if texts else []


@lru_cache(maxsize=1)
def token_ids(definition: str) -> TokenIds:
    """One encoder per process, since reading a definition takes about as long as encoding some megabytes."""
    return TokenIds(definition)
