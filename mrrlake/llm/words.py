"""Word boundaries and word hashes of whole Arrow batches of texts, computed with NumPy.

A word is a run of ASCII letters, digits and characters beyond ASCII; ASCII
letters count in either case. No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    code = np.arange(256)
    upper = (code >= 65) & (code <= 90)
    lower = (code >= 97) & (code <= 122)
    word = upper | lower | ((code >= 48) & (code <= 57)) | (code >= 128)
    return word, mix(np.where(upper, code + 32, code).astype("u8") + _ODD)


IS_WORD, FOLDED = _byte_tables()


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    def series(base: int) -> np.ndarray:
        out = np.full(size, base, "u8")
        out[0] = 1
        return np.cumprod(out, dtype="u8")

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def hash_segments(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``; equal segments get equal hashes."""
    power, inverse = _powers(1 << max(20, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, "u8")
    np.cumsum(values * power[:len(values)], dtype="u8", out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype("u8"))


class Words(NamedTuple):
    """Words of a run of texts; ``first[i]:first[i + 1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_chunks(column: pa.Array | pa.ChunkedArray,
                size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, last row + 1, UTF-8 bytes, text offsets.

    A longer text is a run of its own. The column must hold no nulls.
    """
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    base = 0
    for part in parts:
        _, offset_buffer, data_buffer = part.buffers()
        kind = "i8" if pa.types.is_large_string(part.type) else "i4"
        rows = len(part)
        if not rows:
            continue
        offsets = np.frombuffer(offset_buffer, kind)[part.offset:part.offset + rows + 1].astype("i8")
        data = np.frombuffer(data_buffer, "u1") if data_buffer is not None else np.zeros(0, "u1")
        row = 0
        while row < rows:
            last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield base + row, base + last, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
            row = last
        base += rows


def find_runs(inside: np.ndarray, offsets: np.ndarray) -> Words:
    """Maximal runs of marked bytes, none reaching over the end of a text."""
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    before[offsets] = False
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a run of texts, and where each text's words begin."""
    found = find_runs(IS_WORD[data], offsets)
    return hash_segments(FOLDED[data], found.starts, found.ends), found.first


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; one hash over all words if there are fewer."""
    if not len(hashes):
        return hashes.astype("u8")
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    out = np.zeros(count, "u8")
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i:i + count]
    return mix(out + np.uint64(size))


def occurrence_labelled(hashes: np.ndarray) -> np.ndarray:
    """Tell repeats of a value apart: the n-th occurrence gets a hash of its own."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    fresh = np.ones(len(ranked), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    if fresh.all():
        return hashes
    at = np.arange(len(ranked))
    number = at - np.maximum.accumulate(np.where(fresh, at, 0))
    out = np.empty_like(hashes)
    out[order] = np.where(number == 0, ranked, mix(ranked + number.astype("u8") * _ODD))
    return out
