"""Hard negatives: for an anchor and one of its nearest of the same label, the near ones of other labels.

Anchors meet all vectors in blocks. Each block sends on the few it holds of an
anchor's best of the same label and, once those are known, the first of other
labels in each one's range of scores. These pairs are sorted within partitions
by anchor, falling score and id, and read as a stream: a vector of the anchor's
label opens a range, and what follows is given out to the open ranges. No
anchor's vectors are ever held together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mrrlake.sources.storage import materialize

VECTORS_PER_BLOCK = 8_192
ANCHORS_PER_CHUNK = 8_192
ANCHORS_AT_ONCE = 128
# Scores are exact up to here, and so are their hundredfolds.
MOST = 1 << 53


def _in_blocks(vectors: DataFrame, anchors: DataFrame, pick: Callable[[np.ndarray, np.ndarray, np.ndarray, dict],
                                                                     np.ndarray]) -> DataFrame:
    """Pairs (anchor_id, score, vec_id) that ``pick`` takes of each block's scores for each anchor.

    ``pick`` gets an anchor's scores and whether each vector has its label and
    is another one, both by rising id, and the anchor's row.
    """
    blocks = max(1, math.ceil(vectors.count() / VECTORS_PER_BLOCK))
    chunks = max(1, math.ceil(anchors.count() / ANCHORS_PER_CHUNK))

    def spread(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table["x"].combine_chunks().flatten().to_numpy()
        return flat.reshape(len(table), -1).astype("f8")

    def search(stored: pa.Table, sought: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(stored) and len(sought):
            stored = stored.sort_by("vec_id")
            ids, labels = (stored[c].to_numpy() for c in ("vec_id", "label"))
            rows, queries = matrix(stored), matrix(sought)
            if max(np.abs(rows).max(), 1) * np.abs(queries).max() * rows.shape[1] >= MOST:
                raise OverflowError("inner products beyond 2^53 are not exact")
            for start in range(0, len(sought), ANCHORS_AT_ONCE):
                scores = (queries[start:start + ANCHORS_AT_ONCE] @ rows.T).astype("i8")
                for own, anchor in zip(scores, sought.slice(start, ANCHORS_AT_ONCE).drop_columns("x").to_pylist()):
                    taken = pick(own, labels == anchor["label"], ids != anchor["vec_id"], anchor)
                    found.append((np.full(len(taken), anchor["vec_id"]), own[taken], ids[taken]))
        columns = [np.concatenate([np.zeros(0, "i8"), *c]) for c in zip(*found)] if found else [np.zeros(0, "i8")] * 3
        return pa.table(dict(zip(("anchor_id", "score", "vec_id"), columns)))

    keys = ("block", "chunk", "length")
    here = spread(vectors, "block", blocks, "chunk", chunks).withColumn("length", F.size("x"))
    there = spread(anchors, "chunk", chunks, "block", blocks).withColumn("length", F.size("x"))
    return here.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(
        search, "anchor_id long, score long, vec_id long")


def _first(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores among some places; of equal ones the first."""
    if len(among) > count:
        least = np.partition(scores[among], -count)[-count]
        among = among[scores[among] >= least]
    return among[np.argsort(-scores[among], kind="stable")[:count]]


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and positive, the first ``negatives`` vectors of other labels in the positive's range.

    Both tables have vec_id, label and ``x``, an array of whole numbers; every
    anchor is one of the vectors. An anchor's positives are the ``positives``
    others of its label with the largest inner products; a negative's must lie
    between ``least`` and ``most`` per cent of the positive's. Higher ones come
    first, of equal ones the smaller vec_id. Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score; fewer rows where there
    are fewer vectors, none for an anchor without positives. Rows with a null
    take no part; of several rows with one vec_id, the least label and vector
    count. Vectors of different lengths are not compared. Inner products of
    2^53 or more fail the job. Other columns are ignored.
    """
    def known(rows: DataFrame) -> DataFrame:
        whole = rows.filter("vec_id is not null and label is not null and x is not null and size(x) > 0 "
                            "and not exists(x, v -> v is null)")
        typed = whole.selectExpr("cast(vec_id as long) vec_id", "cast(label as long) label", "cast(x as array<long>) x")
        return typed.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.*")

    vectors, anchors = materialize(known(vectors), "vectors"), materialize(known(anchors), "anchors")

    def nearest(scores: np.ndarray, same: np.ndarray, other: np.ndarray, anchor: dict) -> np.ndarray:
        return _first(scores, np.flatnonzero(same & other), positives)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    best = materialize(_in_blocks(vectors, anchors, nearest).withColumn("place", F.row_number().over(order))
                       .filter(F.col("place") <= positives).drop("place"), "positives")

    def within(scores: np.ndarray, same: np.ndarray, other: np.ndarray, anchor: dict) -> np.ndarray:
        taken = []
        for score in anchor["reach"]:
            near = ~same & (100 * scores >= least * score) & (100 * scores <= most * score)
            taken.append(_first(scores, np.flatnonzero(near), negatives))
        return np.unique(np.concatenate(taken))

    reach = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("reach"))
    pairs = _in_blocks(vectors, anchors.join(reach, "vec_id"), within)
    # At equal scores positives come first, so that their range is open.
    keys = (best.withColumn("negative", F.lit(False)).unionByName(pairs.withColumn("negative", F.lit(True)))
            .repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id"))

    def give_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        last, open_ = None, []
        for batch in batches:
            out = []
            for anchor, score, vec_id, negative in zip(*(batch.column(c).to_pylist() for c in
                                                         ("anchor_id", "score", "vec_id", "negative"))):
                if anchor != last:
                    last, open_ = anchor, []
                if not negative:
                    open_.append([vec_id, score, 0])
                    continue
                for window in open_:
                    if window[2] < negatives and least * window[1] <= 100 * score <= most * window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], vec_id, window[1], score))
            columns = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64())
                                              for n, c in zip(names, columns)], names)

    return keys.mapInArrow(give_out, "anchor_id long, positive_id long, rank int, negative_id long, "
                                     "positive_score long, negative_score long")
