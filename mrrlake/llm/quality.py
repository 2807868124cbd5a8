"""Document quality from hashed word n-grams.

N-grams are taken over the words as written and over their shapes: which
letter cases, digits and marks a word holds and whether it repeats the word
before it. Shapes carry over to words that no labelled document holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlake.llm.linear_model import fit, held_out, keep, score
from mrrlake.llm.words import FOLDED, find_runs, hash_segments, mix

LABELLED_DOCUMENTS = 8_000
# Documents that score less are taken for low quality.
LEAST_SCORE = 0.3
_LOWER, _UPPER, _DIGIT, _STOP, _CALL, _SYMBOL, _SAME = (1 << i for i in range(7))


def _byte_shapes() -> np.ndarray:
    out = np.zeros(256, "u1")
    out[33:127] = _SYMBOL
    out[48:58], out[65:91], out[97:123] = _DIGIT, _UPPER, _LOWER
    out[[ord(c) for c in ".,;:'\"()-"]] = _STOP
    out[[ord(c) for c in "!?"]] = _CALL
    return out


SHAPES = _byte_shapes()
IS_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def word_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of a run of texts: one and two words, and one to three word shapes."""
    starts, ends, first = find_runs(~IS_BLANK[data], offsets)
    if not len(starts):
        return np.zeros(0, "i8"), np.zeros(0, "u8")
    of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    words = hash_segments(FOLDED[data], starts, ends)
    shapes = np.bitwise_or.reduceat(SHAPES[data], starts).astype("u8")
    shapes[1:] |= np.where((words[1:] == words[:-1]) & (of[1:] == of[:-1]), _SAME, 0).astype("u8")
    pairs, triples = of[1:] == of[:-1], of[2:] == of[:-2]
    two = (shapes[:-1] << np.uint64(7) | shapes[1:])[pairs]
    three = (shapes[:-2] << np.uint64(14) | shapes[1:-1] << np.uint64(7) | shapes[2:])[triples]
    return (np.concatenate([of, of[1:][pairs], of, of[1:][pairs], of[2:][triples]]),
            np.concatenate([words, mix(words[:-1] * np.uint64(3) + words[1:])[pairs], mix(shapes + np.uint64(1 << 30)),
                            mix(two + np.uint64(1 << 31)), mix(three + np.uint64(1 << 32))]))


def quality_scores(documents: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> DataFrame:
    """Score every document: doc_id, held_out and score (higher: better).

    Learns from at most ``most`` of the rows of ``labels`` whose quality is 0
    or 1. Null and empty texts get the score of the base rate. Repeated rows
    are scored each; other columns are ignored. Without labels all score 0.5.
    """
    weights = fit(documents, labels, "quality", word_ngrams, most)
    return score(documents, weights, word_ngrams).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score")


def good_documents(documents: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS,
                   least: float = LEAST_SCORE) -> DataFrame:
    """The documents, with all their columns, that do not score as low quality."""
    return keep(documents, fit(documents, labels, "quality", word_ngrams, most), word_ngrams, least)
