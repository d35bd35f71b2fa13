"""Texts as flat numpy arrays: words, their hashes and shingles for many documents at once.

These run inside Spark tasks on slices of Arrow batches. Work arrays take some tens of bytes per byte of
text, so `text_slices` bounds the text handled at a time; a longer text is a slice of its own, never cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in slices with at most `max_bytes` of text, or a single longer text."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and the offset of each text; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(33))) * _MIX[0]
    values = (values ^ (values >> np.uint64(33))) * _MIX[1]
    return values ^ (values >> np.uint64(33))


@cache
def byte_codes() -> np.ndarray:
    """A 64-bit random-looking value per byte, with A-Z as a-z."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]
    return codes


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, computed once up to the longest slice."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            n = 1 << (n - 1).bit_length()
            cls.up, cls.down = (np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(n - 1, base, np.uint64))])
                                for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        return cls.up, cls.down


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of `codes`, equal for equal content wherever it stands."""
    up, down = _Powers.get(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, word ends, and the index of each text's first word; words end at separators and text ends.

    `separators` marks the byte values that separate words.
    """
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def white_space() -> np.ndarray:
    """Separators of words that are runs of anything but ASCII white space."""
    table = np.zeros(256, bool)
    table[[32, *range(9, 14)]] = True
    return table


def shingle_sets(texts: pa.Array, size: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text (A-Z as a-z) and where each text's begin.

    A text of fewer than `size` words has its whole word sequence as one shingle, or none without words.
    """
    data, offsets = utf8(texts)
    starts, ends, first = words(data, offsets, white_space())
    hashes = span_hashes(byte_codes()[data], starts, ends)
    counts = np.diff(first)
    text_of = np.repeat(np.arange(len(counts)), counts)
    left = first[1:][text_of] - np.arange(len(hashes))  # words from here to the end of the text
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        later = np.concatenate([hashes[k:], np.zeros(min(k, len(hashes)), np.uint64)])
        total += np.where(left > k, later, 0) * mixed(np.uint64([k + 1]))
    total += np.minimum(left, size).astype(np.uint64)
    whole = (left >= size) | ((counts < size)[text_of] & (left == counts[text_of]))
    shingles = mixed(total[whole])
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text_of[whole], minlength=len(counts)))]).astype(np.int64)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        shingles[a:b].sort()
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[bounds[:-1][bounds[:-1] < len(shingles)]] = True
    return shingles[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by `key`; at most one group is held across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        elif held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
