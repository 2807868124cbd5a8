"""Toxicity of documents, with disguised words restored first.

Writers hide words behind look-alike characters (``1d10t``), spaces or marks
between letters (``i d i o t``) and repetition (``idiooot``). Such spans are
read as the output of a noisy channel: every character stands for one of a few
letters, for none or for the end of a word, and the most likely reading under a character trigram
model of the corpus is taken. A linear model then scores the words as written
together with the restored ones.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlake.llm.linear_model import fit, held_out, score
from mrrlake.llm.words import FOLDED, IS_WORD, find_runs, hash_segments, text_chunks

LABELLED_DOCUMENTS = 16_000
TRAINING = {"rounds": 5, "rate": 0.5, "l1": 4.0}
# Letters that a character may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Readings of longer spans are not kept for reuse.
LONGEST_CACHED = 64
PREFIXES = (4, 5)
_SYMBOLS = 27


def _fold_table() -> np.ndarray:
    """Letter number (1 to 26) of each code point below 0x250, accents dropped; 0 for all else."""
    out = np.zeros(0x250, "u1")
    for point in range(len(out)):
        base = unicodedata.normalize("NFKD", chr(point).lower())[0]
        if "a" <= base <= "z":
            out[point] = ord(base) - 96
    return out


FOLD = _fold_table()
IS_LETTER = IS_WORD & ~np.isin(np.arange(256), np.arange(48, 58))
IS_MARK = np.isin(np.arange(256), [ord(c) for c in LOOKALIKES])


def letter_trigrams(documents: DataFrame) -> np.ndarray:
    """Counts of letter trigrams over all texts, with word ends as a letter of their own."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS ** 3, "i8")
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
                letters = FOLD[np.minimum(points, len(FOLD) - 1)].astype("i4")
                keep = np.ones(len(letters), bool)
                keep[1:] = (letters[1:] > 0) | (letters[:-1] > 0)
                letters = np.concatenate([[0], letters[keep], [0]])
                code = (letters[:-2] * _SYMBOLS + letters[1:-1]) * _SYMBOLS + letters[2:]
                total += np.bincount(code, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["trigram", "count"])

    rows = (documents.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(counts, "trigram long, count long")
            .groupBy("trigram").agg(F.sum("count").alias("count")).collect())
    out = np.zeros(_SYMBOLS ** 3)
    for row in rows:
        out[row["trigram"]] = row["count"]
    return out.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)


class Restorer:
    """Most likely plain reading of a disguised span: words with a blank between them."""

    def __init__(self, trigrams: np.ndarray, lookalike_cost: float = 1.0, repeat_cost: float = 1.0,
                 literal_cost: float = 6.0, split_cost: float = 1.5):
        smooth = trigrams + 0.1
        # A word begins alike after any other.
        smooth[0, 0] = trigrams[:, 0].sum(axis=0) + 0.1
        smooth[0, 0, 0] = 0.1
        self.logs = np.log(smooth / smooth.sum(axis=2, keepdims=True))
        self.lookalike_cost, self.repeat_cost = lookalike_cost, repeat_cost
        self.literal_cost, self.split_cost = literal_cost, split_cost
        self.cached = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cached": None}

    def lattice(self, word: str) -> list[list[tuple[str, float]]]:
        """For each character, or run of one letter: the letters it may stand for and what each reading costs.

        A blank as a reading ends a word. A look-alike may be the digit or mark
        it is, which is rare within a word but not for a "!" at its end.
        """
        plain = "".join(c for c in unicodedata.normalize("NFKD", word.lower()) if not unicodedata.combining(c))
        out, at, closing = [], 0, len(plain.rstrip("!"))
        while at < len(plain):
            char, end = plain[at], at + 1
            while end < len(plain) and plain[end] == char:
                end += 1
            readings = [(c, self.lookalike_cost) for c in LOOKALIKES.get(char, "")]
            other = [(" ", 1.0 if at >= closing else self.literal_cost)] if readings else [("", 0.0), (" ", self.split_cost)]
            if "a" <= char <= "z":
                readings, other = [(char, 0.0)], []
            if end - at >= 3:
                out.append([(c * n, cost + self.repeat_cost) for c, cost in readings for n in (1, 2)] + other)
            elif end - at == 2 and char in LOOKALIKES:
                # Both are letters, or neither is.
                out.append([(c + d, 2 * self.lookalike_cost) for c, _ in readings for d, _ in readings]
                           + [(" ", 2 * cost) for _, cost in other])
            else:
                out += [readings + other] * (end - at)
            at = end
        return out

    def restore(self, word: str) -> str:
        """The reading with the least cost under the trigram model, found by dynamic programming."""
        if len(word) > LONGEST_CACHED:
            return self._restore(word)
        if self.cached is None:
            self.cached = lru_cache(maxsize=50_000)(self._restore)
        return self.cached(word)

    def _restore(self, word: str) -> str:
        best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for readings in self.lattice(word):
            after: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, text) in best.items():
                for letters, extra in readings:
                    x, y, total = a, b, cost + extra
                    for letter in letters:
                        if letter != " ":
                            z = ord(letter) - 96
                            total -= self.logs[x, y, z]
                            x, y = y, z
                        elif y:
                            total -= self.logs[x, y, 0]
                            x, y = 0, 0
                    if (x, y) not in after or total < after[x, y][0]:
                        after[x, y] = (total, (text, letters) if letters else text)
            best = after
        _, text = min(((cost - (self.logs[a, b, 0] if b else 0), text) for (a, b), (cost, text) in best.items()),
                      key=lambda found: found[0])
        parts = []
        while text:
            text, letters = text
            parts.append(letters)
        return " ".join("".join(reversed(parts)).split())


def disguised_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of the spans to restore.

    These are runs between blanks that hold a look-alike next to a letter, or a
    letter three times in a row, and rows of three or more single letters.
    """
    starts, ends, first = find_runs(data > 32, offsets)
    of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    letter, mark = IS_LETTER[data], IS_MARK[data]
    odd = np.zeros(len(data) + 1, "i4")
    odd[1:-1] += (mark[:-1] & letter[1:]) | (letter[:-1] & mark[1:])
    odd[2:-1] += letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & (data[2:] < 128)
    seen = np.cumsum(odd)
    inside = seen[ends - 1] > seen[starts]
    word_starts, word_ends, word_first = find_runs(IS_WORD[data], offsets)
    word_of = np.repeat(np.arange(len(offsets) - 1), np.diff(word_first))
    single = word_ends - word_starts == 1
    linked = single[1:] & single[:-1] & (word_starts[1:] - word_ends[:-1] == 1) & (word_of[1:] == word_of[:-1])
    edges = np.diff(np.concatenate([[0], linked.astype("i1"), [0]]))
    a, b = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    rows = b - a >= 2
    return (np.concatenate([of[inside], word_of[a[rows]]]), np.concatenate([starts[inside], word_starts[a[rows]]]),
            np.concatenate([ends[inside], word_ends[b[rows]]]))


class WordFeatures:
    """Words and word beginnings of texts, as written and as restored."""

    def __init__(self, restorer: Restorer):
        self.restorer = restorer

    @staticmethod
    def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        folded = FOLDED[data]
        return np.concatenate([hash_segments(folded, starts, ends)] + [
            hash_segments(folded, starts, np.minimum(ends, starts + size)) + np.uint64(size) for size in PREFIXES])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, "i8"), np.zeros(0, "u8")
        starts, ends, first = find_runs(IS_WORD[data], offsets)
        of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        texts, hashes = [np.tile(of, 1 + len(PREFIXES))], [self._hashes(data, starts, ends)]
        spans = disguised_spans(data, offsets)
        restored = [(text, word.encode()) for text, a, b in zip(*(s.tolist() for s in spans))
                    for word in self.restorer.restore(data[a:b].tobytes().decode(errors="ignore")).split()]
        if restored:
            bounds = np.concatenate([[0], np.cumsum([len(word) for _, word in restored])])
            joined = np.frombuffer(b"".join(word for _, word in restored), "u1")
            texts.append(np.tile([text for text, _ in restored], 1 + len(PREFIXES)))
            hashes.append(self._hashes(joined, bounds[:-1], bounds[1:]))
        return np.concatenate(texts), np.concatenate(hashes)


def toxicity_scores(documents: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> DataFrame:
    """Score every document: doc_id, held_out and score (higher: more likely toxic).

    The letter model counts all texts. The classifier learns from at most
    ``most`` of the rows of ``labels`` whose toxic is 0 or 1. Null and empty
    texts get the score of the base rate. Repeated rows are scored each; other
    columns are ignored. Without labels all score 0.5.
    """
    features = WordFeatures(Restorer(letter_trigrams(documents)))
    weights = fit(documents, labels, "toxic", features, most, **TRAINING)
    return score(documents, weights, features).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score")
