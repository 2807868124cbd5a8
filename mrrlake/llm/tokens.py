"""Byte-level BPE token ids of whole Arrow batches of texts.

The tokenizer splits a text into pieces (words with the space before them,
numbers, punctuation, blanks) and encodes each piece on its own. The same
pieces come back again and again, so they are found and hashed with NumPy, the
tokenizers library encodes each distinct piece once per Python worker, and the
ids of a text are gathered from that table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from mrrlake.llm.words import hash_segments, mix, text_chunks

BLANK, LETTER, NUMBER, OTHER = 0, 1, 2, 3
_SPACE, _QUOTE = 0x20, 0x27
_ENDING = re.compile("s|t|re|ve|m|ll|d")
SLOT_BITS = 21


@lru_cache(maxsize=1)
def _code_point_kinds() -> np.ndarray:
    """Kind of every code point, as the tokenizer's split pattern tells them apart."""
    kinds = np.full(0x110000, OTHER, "u1")
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((BLANK, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, everything):
            first, last = ord(run[0][0]), ord(run[0][-1])
            kinds[first:last + 1] = kind
    return kinds


def piece_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of a run of texts begin; ``offsets`` are the texts' bounds, in code points.

    A piece is a run of one kind with the single space before it. Of other
    blanks before a run the last is a piece of its own, and ``'s``, ``'t``,
    ``'re``, ``'ve``, ``'m``, ``'ll`` and ``'d`` are cut off where they start a
    piece.
    """
    count = len(points)
    kinds = _code_point_kinds()[points]
    edge = np.zeros(count + 1, bool)
    edge[offsets] = True
    change = np.ones(count + 1, bool)
    change[1:-1] = kinds[1:] != kinds[:-1]
    change |= edge
    start = change[:-1].copy()
    # The last blank before a run of another kind leaves the blanks; a space joins the run.
    blank = kinds == BLANK
    last = np.flatnonzero(blank & change[1:] & ~edge[1:])
    start[last] = True
    joined = last[points[last] == _SPACE]
    start[joined + 1] = False
    quotes = np.flatnonzero((points == _QUOTE) & start[:count] & change[1:] & ~edge[1:])
    for at in quotes[kinds[np.minimum(quotes + 1, count - 1)] == LETTER]:
        ending = _ENDING.match("".join(map(chr, points[at + 1:at + 3].tolist())))
        stop = at + 1 + len(ending[0]) if ending else 0
        if stop and not edge[at + 1:stop].any():
            start[at + 1] = False
            if stop < count and kinds[stop] == LETTER:
                start[stop] = True
    return np.flatnonzero(start)


class TokenEncoder:
    """Encodes texts with a byte-level BPE file, keeping the ids of the pieces it has met.

    The table has a fixed number of slots; a piece that finds its slot taken by
    another replaces it, so memory stays bounded whatever the vocabulary.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(1 << SLOT_BITS, "u8")
        self.first = np.zeros(1 << SLOT_BITS, "i4")
        self.length = np.zeros(1 << SLOT_BITS, "i4")
        self.pool, self.used = np.zeros(1 << 22, "u4"), 0

    def _pieces(self, text: str, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where pieces begin. The file's added tokens are pieces of their own, and cut a text in two."""
        found = [m.span() for m in self.added.finditer(text)] if self.added else []
        edges = set(bounds.tolist()) if found else ()
        found = [(a, b) for a, b in found if not any(i in edges for i in range(a + 1, b))]
        if not found:
            return piece_starts(points, bounds)
        cuts = np.array(found)
        starts = piece_starts(points, np.union1d(bounds, cuts))
        token = np.searchsorted(cuts[:, 0], starts, "left") - 1
        return starts[(token < 0) | (starts >= cuts[token, 1])]

    def _learn(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple:
        """Encode pieces that the table lacks; their places in the pool."""
        pieces = [points[a:b].astype("<u4").tobytes().decode("utf-32-le") for a, b in zip(starts, ends)]
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        ids = [e.ids for e in encoded]
        lengths = np.fromiter(map(len, ids), "i8", len(ids))
        total = int(lengths.sum())
        while self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + total] = np.fromiter((i for x in ids for i in x), "u4", total)
        first = self.used + np.cumsum(lengths) - lengths
        self.used += total
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype("i8")
        self.keys[slots], self.first[slots], self.length[slots] = hashes, first, lengths
        return first, lengths

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a run of texts, and where each text's ids begin."""
        if not len(data):
            return np.zeros(0, "u4"), np.zeros(len(offsets), "i8")
        if self.used > 1 << 24:
            self._forget()
        text = data.tobytes().decode()
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        character = np.zeros(len(data) + 1, "i8")
        np.cumsum((data & 0xC0) != 0x80, out=character[1:])
        bounds = character[offsets]
        starts = self._pieces(text, points, bounds)
        ends = np.append(starts[1:], len(points))
        hashes = hash_segments(mix(points.astype("u8") + np.uint64(1)), starts, ends) | np.uint64(1)
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype("i8")
        first, length = self.first[slots].astype("i8"), self.length[slots].astype("i8")
        new = np.flatnonzero(self.keys[slots] != hashes)
        if len(new):
            values, at, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            sample = new[at]
            where, size = self._learn(points, starts[sample], ends[sample], values)
            first[new], length[new] = where[back], size[back]
        total = np.zeros(len(length) + 1, "i8")
        np.cumsum(length, out=total[1:])
        source = np.arange(total[-1]) + np.repeat(first - total[:-1], length)
        return self.pool[source], total[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def token_encoder(path: str) -> TokenEncoder:
    """The worker's encoder for a tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenEncoder(path)


def encode_texts(column: pa.Array | pa.ChunkedArray,
                 path: str) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of the column's texts: first row, last row + 1, their ids, and where each text's ids begin."""
    encoder = token_encoder(path)
    for row, stop, data, offsets in text_chunks(column):
        yield row, stop, *encoder.encode(data, offsets)
