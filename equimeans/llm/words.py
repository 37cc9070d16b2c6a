"""Vectorised word splitting and hashing of Arrow text columns, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once in a task; a longer text is handled alone.
CHUNK_BYTES = 4 << 20

#: Words hashed at once, which bounds the memory that a long text takes.
HASHED_WORDS = 100_000

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and where each text starts and ends; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _valid, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(at), dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def word_spans(
    data: np.ndarray, texts: np.ndarray, between: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts: first byte, end byte, and the first word of each text.

    ``between`` says for each byte value whether it separates words; by default
    ASCII white space does. The third array has one more element than there are texts: the number of words.
    """
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(texts), dtype=np.int64)
    space = between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[texts] = True
    edge[1:-1] |= space[:-1]
    edge[-1] = True
    starts = np.flatnonzero(~space & edge[:-1])
    edge[:-1] |= space
    ends = np.flatnonzero(~space & edge[1:]) + 1
    return starts, ends, np.searchsorted(starts, texts)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task and run; ``lower`` ignores the case of A to Z."""
    out = np.zeros(len(starts), dtype=np.uint64)
    for a in range(0, len(starts), HASHED_WORDS):
        s, e = starts[a : a + HASHED_WORDS], ends[a : a + HASHED_WORDS]
        part = data[s[0] : e[-1]]
        room = 1 << len(part).bit_length()
        powers, inverses = _powers(_BASE, room), _powers(_INVERSE, room)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[lower][part] * powers[: len(part)], out=sums[1:])
        out[a : a + HASHED_WORDS] = mix((sums[e - s[0]] - sums[s - s[0]]) * inverses[s - s[0]])
    return out


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring word hashes, ``len(hashes) - width + 1`` in all."""
    count = max(0, len(hashes) - width + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k, factor in enumerate(_powers(_BASE, width + 1)[1:]):
        out += hashes[k : k + count] * factor
    return mix(out)
