"""Nearest vectors by collision counting over sorted projections.

Every vector is projected on a number of random directions, and each
projection is kept sorted. A query opens a window around its own projections
and widens all windows step by step, as if hashing anew with wider buckets. A
vector that falls into enough of the windows is verified with its exact inner
product. The answer comes from the least radius at which the k best verified
lie within the radius for which the windows are wide enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

VECTORS_PER_BLOCK = 65_536
QUERIES_AT_ONCE = 512
# So few that their vectors stay in the processor's cache.
VERIFIED_AT_ONCE = 2048
PROJECTIONS = 64
# Share of the windows that a vector at the current radius falls into with near certainty.
COLLISIONS = 0.62
FIRST_RADIUS, GROWTH = 0.6, 1.12


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


class ProjectionIndex:
    """Sorted projections of a block of vectors, searched by inner product.

    Vectors are scaled into the unit ball and lifted onto the sphere, and
    queries scaled to length one; then the largest inner product is the least
    distance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, projections: int = PROJECTIONS):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        scaled = vectors / longest
        lifted = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
        size = vectors.shape[1] + 1
        random = np.random.default_rng(7)
        turns = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(-(-projections // size))]
        self.directions = np.concatenate(turns, axis=1)[:, :projections] * math.sqrt(size)
        self.sorted = np.ascontiguousarray((np.column_stack([scaled, lifted]) @ self.directions).T)
        # Where each vector stands in each sorted projection, in the smallest type that holds it.
        self.places = np.empty(self.sorted.shape, np.min_scalar_type(len(ids)))
        for values, places in zip(self.sorted, self.places):
            order = np.argsort(values)
            places[order] = np.arange(len(ids))
            values[:] = values[order]

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the ids and inner products of its k nearest found, itself left out."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        centres = np.column_stack([unit, np.zeros(len(unit))]) @ self.directions
        radii = FIRST_RADIUS * GROWTH ** np.arange(math.ceil(math.log(2 / FIRST_RADIUS, GROWTH)) + 1)
        first, end = (np.array([[np.searchsorted(row, centre + r) for row, centre in zip(self.sorted, centres.T)]
                                for r in reach], self.places.dtype) for reach in (-radii, radii))
        step = 0
        for number, query in enumerate(queries):
            windows = np.stack([first[:, :, number], end[:, :, number] - first[:, :, number]], axis=2)
            rows, scores, step = self._nearest(ids[number], query, windows, radii, k, step)
            yield self.ids[rows], scores

    def _nearest(self, own: int, query: np.ndarray, windows: np.ndarray, radii: np.ndarray, k: int,
                 step: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The k best at the least radius that holds k vectors of enough collisions, and the step of that radius.

        Wider windows hold all that narrower ones do, so the search may begin at
        any step: it widens the windows until they suffice, then narrows them
        for the few vectors within the radius. The last query's step is a good
        guess that saves most of the counting.
        """
        longest = self.longest * np.linalg.norm(query)
        unseen, scores = self.ids != own, np.full(len(self.ids), -np.inf)

        def verify(rows: np.ndarray) -> None:
            unseen[rows] = False
            for start in range(0, len(rows), VERIFIED_AT_ONCE):
                part = rows[start:start + VERIFIED_AT_ONCE]
                scores[part] = np.einsum("ij,j->i", self.vectors[part], query)

        def within(rows: np.ndarray | slice, step: int) -> np.ndarray:
            return 2 - 2 * scores[rows] / longest <= radii[step] * radii[step]

        while True:
            verify(np.flatnonzero(unseen & self._collide(self.places, windows[step])))
            near = np.flatnonzero(within(slice(None), step))
            if len(near) >= k:
                break
            if step == len(radii) - 1:
                verify(np.flatnonzero(unseen))
                near = np.flatnonzero(self.ids != own)
                return *self._best(near, scores, k), step
            step += 1
        while step:
            fewer = near[within(near, step - 1)]
            fewer = fewer[self._collide(self.places[:, fewer], windows[step - 1])]
            if len(fewer) < k:
                break
            near, step = fewer, step - 1
        return *self._best(near, scores, k), step

    def _collide(self, places: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Whether each vector falls into enough of the windows, given as first place and length."""
        hits = np.zeros(places.shape[1], np.min_scalar_type(len(places)))
        for row, (first, length) in zip(places, windows):
            # Places before the first wrap around to large numbers.
            hits += (row - first < length).view("u1")
        return hits >= COLLISIONS * len(places)

    def _best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best rows by exact inner product and then by id."""
        exact = scores[rows]
        if len(rows) > k:
            near = exact >= np.partition(exact, -k)[-k]
            rows, exact = rows[near], exact[near]
        best = np.lexsort((self.ids[rows], -exact))[:k]
        return rows[best], exact[best]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(vectors), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20,
                    vectors_per_block: int = VECTORS_PER_BLOCK) -> DataFrame:
    """The k vectors of largest inner product found for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. Vectors are dealt into blocks of
    about ``vectors_per_block``. A task indexes one block and then reads the
    queries against it one after the other, so that neither vectors nor indexes
    multiply with the queries. With fewer blocks than cores, several tasks share
    the queries of a block. A query's own id is no answer to it. Ties go to the
    smaller vec_id. Vectors that are null, zero, or hold a null or non-finite
    component take no part; vectors of different lengths are not compared.
    Repeated rows count once. Other columns are ignored.
    """
    valid, asked = (rows.filter(usable(F.col("embedding"))).select("vec_id", "embedding") for rows in (vectors, queries))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    size, longest = valid.agg(F.count(F.lit(1)), F.max(norm)).first()
    blocks = max(1, math.ceil(size / vectors_per_block))
    shares = max(1, math.ceil(vectors.sparkSession.sparkContext.defaultParallelism / blocks))
    place = F.xxhash64("vec_id")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    stored = valid.select("*", F.lit(False).alias("asked"), F.pmod(place, F.lit(blocks)).cast("int").alias("block"),
                          every(shares).alias("share"))
    sought = asked.select("*", F.lit(True).alias("asked"), every(blocks).alias("block"),
                          F.pmod(place, F.lit(shares)).cast("int").alias("share"))
    order = ("length", "block", "share", "asked", "vec_id", "embedding")
    dealt = (stored.unionByName(sought).withColumn("length", F.size("embedding"))
             .repartitionById(blocks * shares, F.col("block") * shares + F.col("share"))
             .sortWithinPartitions(*order).select(*order))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, block, index, last = None, [], None, None
        for ids, embeddings, key, is_query in _runs(batches):
            if key != group:
                group, block, index, last = key, [], None, None
            if not is_query:
                block.append((ids, _matrix(embeddings)))
                continue
            if block:
                known, first = np.unique(np.concatenate([i for i, _ in block]), return_index=True)
                index = ProjectionIndex(known, np.concatenate([v for _, v in block])[first], longest)
                block = []
            new = np.append(ids[:1] != last, ids[1:] != ids[:-1])
            last = ids[-1]
            if index and new.any():
                own = ids[new]
                found = list(index.search(own, _matrix(embeddings)[new], k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, [len(f) for f, _ in found])), pa.array(np.concatenate([f for f, _ in found])),
                     pa.array(np.concatenate([s for _, s in found]))], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (dealt.mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array, tuple[int, ...], bool]]:
    """Ids and vectors of neighbouring rows of one block that are all stored or all queries, a bounded number a time."""
    for batch in batches:
        keys = np.stack([batch.column(n).to_numpy(zero_copy_only=False).astype("i8")
                         for n in ("length", "block", "share", "asked")], axis=1)
        ids = batch.column("vec_id").to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        edges = np.union1d(cuts, np.arange(0, len(ids), QUERIES_AT_ONCE)).tolist() + [len(ids)]
        for a, b in zip(edges[:-1], edges[1:]):
            yield ids[a:b], batch.column("embedding")[a:b], tuple(keys[a, :3].tolist()), bool(keys[a, 3])
