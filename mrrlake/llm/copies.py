"""What the operators that compare documents share: exact copies, word codes and classes of linked documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrlake.llm.words import text_chunks, word_hashes
from mrrlake.sources.storage import materialize


def text_key(text: Column) -> Column:
    """A digest that only equal texts share; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


# Bits of the filter that spares most documents that are not wanted the shuffle: 4 MB for any number of documents.
FILTER_BITS, BITMAP_BITS = 1 << 25, 1 << 15


def _filter_place() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))


def id_filter(ids: DataFrame) -> np.ndarray:
    """FILTER_BITS bits in bytes, least bit first, of which those are set that a doc_id hashes to."""
    marked = (ids.select(_filter_place().alias("place"))
              .select(F.shiftright("place", 15).alias("part"), F.pmod("place", F.lit(BITMAP_BITS)).alias("bit"))
              .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    out = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), "u1")
    for part, bits in marked.collect():
        out[part] = np.frombuffer(bits, "u1")
    return out.ravel()


def codes_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and ``codes``, two bytes of hash per word in order, of the documents whose doc_id is in ``wanted``.

    A filter of fixed size drops most other documents where they are read; a
    join drops the rest. The result is stored for repeated reading.
    """
    ids = materialize(wanted.select("doc_id").distinct(), "wanted-documents")
    marked = documents.sparkSession.sparkContext.broadcast(id_filter(ids))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((marked.value[place >> 3] >> (place & 7) & 1).astype(bool)))
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                hashes, first = word_hashes(data, offsets)
                short = (hashes >> np.uint64(48)).astype("<u2")
                stored = pa.Array.from_buffers(pa.binary(), len(first) - 1,
                                               [None, pa.py_buffer((first * 2).astype("i4")), pa.py_buffer(short)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[row:stop], stored], ["doc_id", "codes"])

    texts = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
             .filter("doc_id is not null").select("*", _filter_place().alias("place")))
    return materialize(texts.mapInArrow(codes, "doc_id long, codes binary").join(ids, "doc_id", "left_semi"),
                       "word-codes")


def with_codes(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """Pairs of documents (a, b and other columns) with the word codes of both."""
    left = codes.select(F.col("doc_id").alias("a"), F.col("codes").alias("codes_a"))
    right = codes.select(F.col("doc_id").alias("b"), F.col("codes").alias("codes_b"))
    return pairs.join(left, "a").join(right, "b")


def linked_classes(links: DataFrame) -> DataFrame:
    """doc_id and class_id (the least doc_id it is linked to, over any number of links) from links (a, b).

    Each round hooks every document's class to the least class among its
    neighbours', then follows classes to their own class; the number of rounds
    grows with the logarithm of the longest chain. Documents without a link
    are left out.
    """
    links = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                        .distinct(), "links")
    classes = materialize(links.groupBy("a").agg(F.min("b").alias("least"))
                          .select(F.col("a").alias("doc_id"), F.least("a", "least").alias("class_id")), "classes")
    while True:
        near = classes.select(F.col("doc_id").alias("b"), F.col("class_id").alias("near"))
        seen = (links.join(near, "b").groupBy(F.col("a").alias("doc_id")).agg(F.min("near").alias("near"))
                .join(classes, "doc_id"))
        hooks = (seen.groupBy(F.col("class_id")).agg(F.min("near").alias("near"))
                 .select("class_id", F.least("class_id", "near").alias("to")))
        moved = materialize(hooks.filter("`to` < class_id"), "class-hooks")
        if moved.isEmpty():
            return classes
        onward = moved.select(F.col("class_id").alias("to"), F.col("to").alias("onward"))
        moved = moved.join(onward, "to", "left").select("class_id", F.coalesce("onward", "to").alias("to"))
        classes = materialize(classes.join(moved, "class_id", "left")
                              .select("doc_id", F.coalesce("to", "class_id").alias("class_id")), "classes")
