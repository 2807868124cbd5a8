"""Logistic regression over hashed features, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlake.llm.words import mix, text_chunks

BITS = 20
# From the bytes and offsets of a run of texts: the number of the text and the hash of each feature found.
Extractor = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def distinct_features(extract: Extractor, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of each text's distinct features, text after text, and where each text's begin.

    Every text has feature 0, which stands for the base rate.
    """
    texts = len(offsets) - 1
    of, hashes = extract(data, offsets)
    index = mix(hashes) >> np.uint64(64 - BITS)
    found = np.sort(np.concatenate([np.arange(texts, dtype="u8") << np.uint64(BITS),
                                    of.astype("u8") << np.uint64(BITS) | index]))
    fresh = np.ones(len(found), bool)
    fresh[1:] = found[1:] != found[:-1]
    found = found[fresh]
    first = np.searchsorted(found >> np.uint64(BITS), np.arange(texts + 1, dtype="u8"))
    return (found & np.uint64((1 << BITS) - 1)).astype("i4"), first


def train(examples: list[tuple[np.ndarray, int]], rounds: int = 3, rate: float = 0.1, smoothing: float = 1.0,
          l1: float = 1.0, l2: float = 1.0) -> np.ndarray:
    """Weights per feature index; features that stay within the ``l1`` margin weigh nothing."""
    pull, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        over = np.maximum(np.abs(pull[at]) - l1, 0)
        return -np.sign(pull[at]) * over / ((smoothing + np.sqrt(squares[at])) / rate + l2)

    for _ in range(rounds):
        for index, label in examples:
            current = weights(index)
            error = 1 / (1 + np.exp(-np.clip(current.sum(), -30, 30))) - label
            before = squares[index]
            squares[index] = before + error * error
            pull[index] += error - (np.sqrt(squares[index]) - np.sqrt(before)) / rate * current
    return weights(slice(None)).astype("f4")


def learning_rows(labels: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` labelled documents to learn from, none of the fifth that is held out for tests."""
    usable = labels.filter(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    return usable.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id")).limit(most)


def held_out(doc_id):
    """Whether a document is kept from learning: its id's CRC-32 is a multiple of five."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit(documents: DataFrame, labels: DataFrame, label: str, extract: Extractor, most: int,
        **training: float) -> np.ndarray:
    """Train on at most ``most`` labelled documents, in the order of a hash of their ids."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                index, first = distinct_features(extract, data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("place")[row:stop], batch.column("label")[row:stop],
                     pa.array([index[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())],
                    ["place", "label", "features"])

    chosen = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(learning_rows(labels, label, most)), "doc_id")
              .select(F.xxhash64("doc_id").alias("place"), "label", "text"))
    rows = chosen.mapInArrow(features, "place long, label int, features binary").collect()
    rows.sort(key=lambda r: r["place"])
    return train([(np.frombuffer(r["features"], "i4"), r["label"]) for r in rows], **training)


def score(documents: DataFrame, weights: np.ndarray, extract: Extractor) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; a null text is scored as an empty one."""
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                index, first = distinct_features(extract, data, offsets)
                total = np.add.reduceat(weights[index].astype("f8"), first[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[row:stop], pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                    ["doc_id", "score"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(scores, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")


def keep(documents: DataFrame, weights: np.ndarray, extract: Extractor, least: float) -> DataFrame:
    """The documents, with all their columns, whose score is ``least`` or more."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_chunks(pc.fill_null(batch.column("text"), "")):
                index, first = distinct_features(extract, data, offsets)
                total = np.add.reduceat(weights[index].astype("f8"), first[:-1])
                good = 1 / (1 + np.exp(-np.clip(total, -30, 30))) >= least
                yield batch.slice(row, stop - row).filter(pa.array(good))

    return documents.mapInArrow(kept, documents.schema)
