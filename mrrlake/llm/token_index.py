"""Token ids of a corpus as wavelet matrices, one per shard of documents.

A wavelet matrix stores a sequence as one bit plane per bit of its values, from
the highest down; before each next plane the values are parted stably by the
bit just stored. With counts of ones kept for every 512 bits, the planes alone
answer what stands at a place, how often a token occurs in a range and where
its n-th occurrence is, without unpacking the sequence.

The index is a Parquet dataset whose rows are shards, so that Spark writes and
reads it wherever its tables lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mrrlake.llm.tokens import encode_texts

TOKENS_PER_SHARD = 1 << 20
RANK_BITS = 512
SHARD = ("part int, number int, start_in_part long, n_tokens long, width int, doc_ids array<long>, "
         "lengths array<long>, zeros array<long>, planes array<binary>, ones_before array<binary>")


@dataclass
class WaveletMatrix:
    """Bit planes of a token sequence with the counts that rank and select need."""

    length: int
    planes: list[np.ndarray]
    zeros: list[int]
    ones_before: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        values = ids.astype("u2" if width <= 16 else "u4")
        out = cls(len(values), [], [], [])
        for shift in range(width - 1, -1, -1):
            ones = (values >> shift & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            padded = np.zeros(-(-len(packed) // 64) * 64, "u1")
            padded[:len(packed)] = packed
            counts = np.bitwise_count(padded.view("u8")).reshape(-1, RANK_BITS // 64).sum(axis=1)
            out.planes.append(packed)
            out.ones_before.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4"))
            low = values[~ones]
            out.zeros.append(len(low))
            values = np.concatenate([low, values[ones]])
        return out

    def _ones(self, plane: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // RANK_BITS
        bits = self.planes[plane][block * RANK_BITS // 8:-(-end // 8)]
        over = np.unpackbits(bits, bitorder="little")[:end - block * RANK_BITS]
        return int(self.ones_before[plane][block]) + int(over.sum())

    def access(self, at: int) -> int:
        """The token at a place."""
        token = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._ones(plane, at)
            bit = self._ones(plane, at + 1) - ones
            at = zeros + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences in [start, end) stand below the last plane."""
        for plane, zeros in enumerate(self.zeros):
            a, b = self._ones(plane, start), self._ones(plane, end)
            if token >> (len(self.zeros) - 1 - plane) & 1:
                start, end = zeros + a, zeros + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs in [start, end)."""
        if token >> len(self.zeros):
            return 0
        first, last = self._range(token, start, self.length if end is None else end)
        return last - first

    def _select_bit(self, plane: int, bit: int, number: int) -> int:
        """Place of the bit with ``number`` equal ones before it."""
        before = self.ones_before[plane].astype("i8")
        if not bit:
            before = np.arange(len(before)) * RANK_BITS - before
        block = int(np.searchsorted(before, number, "right")) - 1
        bits = np.unpackbits(self.planes[plane][block * RANK_BITS // 8:(block + 1) * RANK_BITS // 8], bitorder="little")
        return block * RANK_BITS + int(np.flatnonzero(bits == bit)[number - before[block]])

    def select(self, token: int, number: int) -> int:
        """Place of the token's occurrence with ``number`` others before it."""
        first, last = self._range(token, 0, self.length)
        if not 0 <= number < last - first:
            raise IndexError(number)
        at = first + number
        for plane in range(len(self.zeros) - 1, -1, -1):
            bit = token >> (len(self.zeros) - 1 - plane) & 1
            at = self._select_bit(plane, bit, at - self.zeros[plane] if bit else at)
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        kind = "u2" if len(self.zeros) <= 16 else "u4"
        values = np.zeros(self.length, kind)
        for shift, plane in enumerate(reversed(range(len(self.zeros)))):
            ones = np.unpackbits(self.planes[plane], bitorder="little", count=self.length).astype(bool)
            above = np.empty_like(values)
            above[~ones] = values[:self.zeros[plane]]
            above[ones] = values[self.zeros[plane]:] | np.array(1 << shift, kind)
            values = above
        return values.astype("<u4")


def _shards(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, tokens_per_shard: int,
            width: int) -> Iterator[pa.RecordBatch]:
    part, number, before = TaskContext.get().partitionId(), 0, 0
    ids: list[np.ndarray] = []
    lengths: list[np.ndarray] = []
    docs: list = []

    def shard() -> pa.RecordBatch:
        sequence = np.concatenate(ids)
        matrix = WaveletMatrix.build(sequence, width)
        row = {"part": part, "number": number, "start_in_part": before, "n_tokens": len(sequence), "width": width,
               "doc_ids": docs, "lengths": np.concatenate(lengths), "zeros": matrix.zeros,
               "planes": [p.tobytes() for p in matrix.planes],
               "ones_before": [r.tobytes() for r in matrix.ones_before]}
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), *[pa.list_(pa.int64())] * 3,
                 *[pa.list_(pa.binary())] * 2]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

    for batch in batches:
        for row, stop, found, first in encode_texts(batch.column("text"), tokenizer):
            ids.append(np.insert(found, first[1:], end_id))
            lengths.append(np.diff(first) + 1)
            docs += batch.column("doc_id")[row:stop].to_pylist()
            if sum(map(len, ids)) >= tokens_per_shard:
                yield shard()
                number, before = number + 1, before + sum(map(len, ids))
                ids, lengths, docs = [], [], []
    if ids:
        yield shard()


def write_token_index(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, width: int = 16,
                      tokens_per_shard: int = TOKENS_PER_SHARD) -> None:
    """Encode every text and write the index to the new folder ``path``.

    Documents are stored in ascending order of doc_id, each followed by
    ``end_id``; a null text is stored as an empty one, and repeated rows are
    stored as often as they come. ``width`` is the number of bits of the
    largest id. A shard closes once it holds ``tokens_per_shard`` ids, at the
    end of a document.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(lambda b: _shards(b, tokenizer, end_id, tokens_per_shard, width), SHARD)
     .write.mode("errorifexists").option("compression", "zstd").parquet(path))


def _matrix(shard: dict) -> WaveletMatrix:
    return WaveletMatrix(shard["n_tokens"], [np.frombuffer(p, "u1") for p in shard["planes"]], shard["zeros"],
                         [np.frombuffer(r, "<u4") for r in shard["ones_before"]])


def _open(spark: SparkSession, path: str) -> DataFrame:
    """The shards with the number of ids in all documents before each."""
    shards = spark.read.schema(SHARD).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return shards.join(parts, "part").withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            shard = batch.slice(i, 1).to_pylist()[0]
            ids = _matrix(shard).decode()
            bounds = np.concatenate([[0], np.cumsum(shard["lengths"])])
            stored = pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                           [None, pa.py_buffer((bounds * 4).astype("i4")), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard["doc_ids"], pa.int64()), pa.array(bounds[:-1] + shard["start"]),
                 pa.array(shard["lengths"], pa.int64()), stored], ["doc_id", "start", "n_tokens", "ids"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (ids before it), n_tokens and ids (little-endian 32-bit)."""
    return _open(spark, path).mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token: its doc_id and its place in that document, from 0."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard = batch.slice(i, 1).to_pylist()[0]
                matrix = _matrix(shard)
                found = np.array([matrix.select(token, n) for n in range(matrix.count(token))], "i8")
                bounds = np.concatenate([[0], np.cumsum(shard["lengths"])])
                of = np.searchsorted(bounds, found, "right") - 1
                docs = pa.array(shard["doc_ids"], pa.int64()).take(pa.array(of))
                yield pa.RecordBatch.from_arrays([docs, pa.array(found - bounds[of])], ["doc_id", "place"])

    return _open(spark, path).mapInArrow(places, "doc_id long, place long")
