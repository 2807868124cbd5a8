"""Near duplicates by order min-hashing.

A document's shingles (runs of five words, repeats told apart by number) are
hashed in many ways. Each time the two least are kept in the order in which
they stand in the text, so that two documents agree on such a sketch only if
they share the shingles and their order. Documents that agree on a band of
sketches are aligned, and those similar enough are linked.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrlake.llm.copies import codes_of, linked_classes, text_key, with_codes
from mrrlake.llm.words import mix, occurrence_labelled, shingle_hashes, text_chunks, word_hashes
from mrrlake.sources.storage import materialize

SHINGLE = 5
SIMILARITY = 0.8
# A pair at the least similarity agrees on one of the bands with a chance of over 99 %.
BANDS, SKETCHES_PER_BAND = 16, 3
# Words in one block of a large group; every text counts for some words more, so that blocks of short texts stay small.
BLOCK_WEIGHT, LEAST_WEIGHT = 1_500_000, 200
_SEEDS = np.random.default_rng(11).integers(0, 1 << 32, (2, BANDS * SKETCHES_PER_BAND, 1), dtype="u4")


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key per band from the hashes of a document's words."""
    shingles = occurrence_labelled(shingle_hashes(hashes, SHINGLE))
    values = ((shingles >> np.uint64(32)).astype("u4") ^ _SEEDS[0]) * (_SEEDS[1] | np.uint32(1))
    rows = np.arange(len(values))
    one = values.argmin(axis=1)
    values[rows, one] = np.uint32(0xFFFFFFFF)
    two = values.argmin(axis=1)
    sketches = mix(shingles[np.minimum(one, two)] * np.uint64(3) + shingles[np.maximum(one, two)])
    keys = sketches.reshape(BANDS, SKETCHES_PER_BAND)
    return mix((keys * np.array([3, 5, 7], "u8")).sum(axis=1, dtype="u8") + np.arange(BANDS, dtype="u8"))


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared shingles in common order, as a share of all shingles of the two word sequences.

    Shingles are matched only within the band around the diagonal that a pair
    of at least ``least`` cannot leave.
    """
    x, y = (occurrence_labelled(shingle_hashes(mix(v.astype("u8")), SHINGLE)) for v in (a, b))
    if not len(x) or not len(y) or min(len(x), len(y)) < least * max(len(x), len(y)):
        return 0.0
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    j = j[np.argsort(i)]
    i = np.sort(i)
    j = j[np.abs(i - j) <= (1 - least) / (1 + least) * (len(x) + len(y)) + 1]
    if (j[1:] > j[:-1]).all():
        common = len(j)
    else:
        ends: list[int] = []
        for place in j.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        common = len(ends)
    return common / (len(x) + len(y) - common)


def _sketched(documents: DataFrame) -> DataFrame:
    """doc_id, digest of the text, and band keys (none for a text without words)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                hashes, first = word_hashes(data, offsets)
                keys = [band_keys(hashes[a:b]).view("i8") if b > a else np.zeros(0, "i8")
                        for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[row:stop], batch.column("digest")[row:stop],
                                                  pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "digest", "bands"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("digest"),
                             F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(sketch, "doc_id long, digest binary, bands array<long>")


def _similarities(pairs: DataFrame) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [aligned_similarity(np.frombuffer(a.as_py(), "<u2"), np.frombuffer(b.as_py(), "<u2"))
                     for a, b in zip(batch.column("codes_a"), batch.column("codes_b"))]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())],
                                             ["a", "b", "similarity"])

    return pairs.mapInArrow(align, "a long, b long, similarity double")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each member of a group with the group's lead, the member that shares most bands."""
    leads = members.groupBy("key").agg(F.max(F.struct("shared", "doc_id")).alias("lead"))
    return (members.join(leads.select("key", F.col("lead.doc_id").alias("lead")), "key").filter("lead <> doc_id")
            .select(F.least("lead", "doc_id").alias("a"), F.greatest("lead", "doc_id").alias("b")).distinct())


def _rarest_shingles(numbers: np.ndarray, sizes: np.ndarray, overlap: float) -> np.ndarray:
    """Places of the shingles of which any text sharing ``overlap`` of them must hold one: each text's first few."""
    place = np.arange(len(numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.flatnonzero(place <= np.repeat(sizes - np.ceil(overlap * sizes - 1e-9), sizes))


def links_between(codes: Sequence[np.ndarray], classes: np.ndarray, bands: np.ndarray, band: int,
                  left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the classes of similar texts, one of ``left`` and one of ``right``.

    Shingles are ordered by rarity among the texts. Two similar texts share one
    of the rarest of the shorter text and somewhat more of the longer one, so
    that texts with only a common template are not compared. Of the others,
    those are aligned whose shingles in any order agree well enough, which no
    alignment can exceed. Pairs that share a band before ``band`` are left to
    the group of that band.
    """
    shingles = [occurrence_labelled(shingle_hashes(mix(c.astype("u8")), SHINGLE)) for c in codes]
    sizes = np.array([len(s) for s in shingles])
    first, text = np.concatenate([[0], np.cumsum(sizes)]), np.repeat(np.arange(len(sizes)), sizes)
    _, numbers, counts = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    rarity = np.empty(len(counts), "i8")
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    numbers = np.sort(text * len(counts) + rarity[numbers]) - text * len(counts)

    among_right = np.isin(text, right)
    lookups = []
    for held_by_right, sought in ((2 * SIMILARITY / (1 + SIMILARITY), SIMILARITY),
                                  (SIMILARITY, 2 * SIMILARITY / (1 + SIMILARITY))):
        stored = _rarest_shingles(numbers, sizes, held_by_right)
        stored = stored[among_right[stored]]
        stored = stored[np.argsort(numbers[stored], kind="stable")]
        lookups.append((text[stored], np.searchsorted(numbers[stored], np.arange(len(counts) + 1)),
                        sizes - np.ceil(sought * sizes - 1e-9).astype("i8") + 1))

    held = np.zeros(len(counts), bool)
    classes, links = classes.copy(), []
    for i in left.tolist():
        own = numbers[first[i]:first[i + 1]]
        found = [holders[places] for holders, start, length in lookups
                 for places in [_ranges(start[own[:length[i]]], start[own[:length[i]] + 1])]]
        others = np.unique(np.concatenate(found))
        others = others[(classes[others] != classes[i]) & ~(bands[others, :band] == bands[i, :band]).any(axis=1)]
        if not len(others):
            continue
        held[own] = True
        common = np.add.reduceat(held[numbers[_ranges(first[others], first[others + 1])]],
                                 np.cumsum(sizes[others]) - sizes[others], dtype="i8")
        held[own] = False
        for j in others[common >= SIMILARITY * (sizes[i] + sizes[others] - common)].tolist():
            if classes[i] != classes[j] and aligned_similarity(codes[i], codes[j]) >= SIMILARITY:
                links.append((i, j))
                classes[classes == classes[j]] = classes[i]
    return links


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _remaining_links(members: DataFrame, banded: DataFrame, classes: DataFrame, codes: DataFrame) -> DataFrame:
    """Links (a, b) between texts that share a band but no class.

    In each group, the texts outside its largest class are compared with all
    texts of other classes. Large groups are cut into blocks, and every two
    blocks are compared on their own.
    """
    known = codes.select("doc_id", (F.length("codes") / 2 + LEAST_WEIGHT).alias("weight"))
    members = materialize(members.select("key", "doc_id").join(classes, "doc_id", "left").join(known, "doc_id")
                          .withColumn("class_id", F.coalesce("class_id", "doc_id")), "classes-by-band")
    largest = (members.groupBy("key", "class_id").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight"))
               .groupBy("key").agg(F.max(F.struct("n", "class_id", "weight")).alias("main"),
                                   F.sum("weight").alias("total"), F.count(F.lit(1)).alias("classes"))
               .filter("classes > 1")
               .select("key", F.col("main.class_id").alias("main"),
                       F.ceil(F.col("main.weight") / BLOCK_WEIGHT).alias("main_blocks"),
                       F.ceil((F.col("total") - F.col("main.weight")) / BLOCK_WEIGHT).alias("blocks")))
    # Blocks of the largest class are numbered from -1 downwards, the others from 0 upwards.
    placed = members.join(largest, "key").withColumn("block", F.expr(
        "if(class_id = main, -1 - pmod(xxhash64(doc_id), main_blocks), pmod(xxhash64(doc_id), blocks))"))
    meets = F.expr("if(block < 0, sequence(0, blocks - 1), sequence(-main_blocks, blocks - 1))")
    dealt = (placed.select("key", "doc_id", "class_id", "block", F.explode(meets).alias("other"))
             .select("key", "doc_id", "class_id", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"))
             .join(banded, "doc_id").join(codes, "doc_id"))

    def compare(group: pa.Table) -> pa.Table:
        ids, block = group["doc_id"].to_numpy(), group["block"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links = []
        if len(left) and len(right):
            bands = np.array(group["bands"].to_pylist())
            band = int(np.flatnonzero(bands[0] == group["key"][0].as_py())[0])
            links = links_between([np.frombuffer(c.as_py(), "<u2") for c in group["codes"]],
                                  group["class_id"].to_numpy(), bands, band, left, right)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()),
                         "b": pa.array([ids[j] for _, j in links], pa.int64())})

    return materialize(dealt.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long"), "nearer-copies")


def _classes(documents: DataFrame, banded: DataFrame) -> DataFrame:
    """Classes of the documents (doc_id, bands) that are linked to another.

    First, all that share a band are compared with the one among them that
    shares most bands with others: the text that edited copies go back to.
    Then all that share a band but no class yet are compared with each other.
    """
    keys = banded.select("doc_id", F.explode("bands").alias("key"))
    sizes = keys.groupBy("key").count().filter("count > 1")
    members = materialize(keys.join(sizes, "key"), "shared-bands")
    shared = members.groupBy("doc_id").agg(F.sum("count").alias("shared"))
    codes = codes_of(documents, shared)
    pairs = with_codes(_candidates(members.join(shared, "doc_id")), codes)
    links = materialize(_similarities(pairs).filter(F.col("similarity") >= SIMILARITY).select("a", "b"), "near-copies")
    classes = linked_classes(links)
    more = _remaining_links(members, banded, classes, codes)
    return classes if more.isEmpty() else linked_classes(links.unionByName(more))


def _text_classes(documents: DataFrame, sketched: DataFrame) -> DataFrame:
    """For the digest of every text, the first doc_id that has it and the least doc_id of its class."""
    firsts = materialize(sketched.groupBy("digest").agg(F.min("doc_id").alias("first")), "first-copies")
    banded = (sketched.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").groupBy("doc_id")
              .agg(F.min("digest").alias("digest"), F.max("digest").alias("other"), F.first("bands").alias("bands"))
              .filter((F.col("digest") == F.col("other")) & (F.size("bands") > 0)))
    classes = _classes(documents, banded.select("doc_id", "bands")).withColumnRenamed("doc_id", "first")
    return firsts.join(classes, "first", "left").select("digest", "first",
                                                        F.coalesce("class_id", "first").alias("class_id"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """The class of every document: doc_id and class_id, the least doc_id of its class.

    Equal texts share a class, and so do texts whose shingles, in order, agree
    to 0.8 or more, directly or over others. A text of fewer than five words is
    one shingle. Null and empty texts equal each other. Repeated rows of one
    doc_id give repeated rows; other columns are ignored. Documents without a
    doc_id, or with one that stands for several texts, are compared only for
    equality; without a doc_id on any copy, class_id is null.
    """
    sketched = materialize(_sketched(documents), "sketches")
    classes = _text_classes(documents, sketched).select("digest", "class_id")
    return sketched.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, the first by doc_id, with all its columns.

    Different texts under one doc_id, or without any, are all kept unless an
    earlier document has the same text.
    """
    def named(doc_id: str) -> Column:
        return F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("name")

    classes = _text_classes(documents, materialize(_sketched(documents), "sketches"))
    kept = classes.filter("first <=> class_id").select(named("first"), "digest")
    return (documents.select(F.struct("*").alias("document"), named("doc_id"), text_key(F.col("text")).alias("digest"))
            .join(kept, ["name", "digest"], "left_semi").dropDuplicates(["name", "digest"]).select("document.*"))
