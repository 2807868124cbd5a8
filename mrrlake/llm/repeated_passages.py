"""Passages that documents share, exactly or with small changes.

Runs of five words, thinned to the least hash in every window of sixteen, are
the seeds. Each document's seeds are matched with those of the first document
that holds them, and every two seeds of a possible passage with the first
document that holds both equally far apart: a common phrase may stand in an
earlier document without the passage around it. The matches of a pair are
chained: in the order of both texts, with a cost for every word skipped. The best chain up to each match is
looked up in a Fenwick tree. Chains long enough are aligned word by word. Where
shared seeds are left over, whole runs of 50 words are matched, so that every
document that shares as many words with an earlier one is found.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrlake.llm.copies import codes_of, text_key, with_codes
from mrrlake.llm.words import mix, shingle_hashes, text_chunks, word_hashes
from mrrlake.sources.storage import materialize

SEED_WORDS = 5
WINDOW = 16
LEAST_WORDS = 50
SIMILARITY = 0.8
GAP_COST = 0.1


def seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of a document's seeds, in order; none if it has too few words for a passage.

    Where a few words are repeated over and over, the same runs come back; they
    are told apart by how far the repetition has gone.
    """
    if len(hashes) < LEAST_WORDS:
        return np.zeros(0, "u8"), np.zeros(0, "i8")
    runs = shingle_hashes(hashes, SEED_WORDS)
    plain, at = runs, np.arange(len(runs))
    for period in range(1, WINDOW + 1):
        again = plain[period:] == plain[:-period]
        if again.any():
            far = at[:len(again)] - np.maximum.accumulate(np.where(again, -1, at[:len(again)]))
            fresh = again & (runs[period:] == plain[period:])
            runs = np.append(runs[:period], np.where(fresh, mix(plain[period:] + far.astype("u8")), runs[period:]))
    windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return runs[places], places


def seed_pairs(found: np.ndarray, places: np.ndarray, leads: np.ndarray,
               marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first place and distance of every two seeds that a passage of least length can reach from end to end.

    The outermost seeds of such a passage are at least ``WINDOW`` - 1 words
    apart. ``leads`` and ``marks`` are the document and place to which each seed
    leads. Two seeds that lead to one document, equally far apart there, find
    it without being paired, and so they do wherever else they stand like this.
    """
    low = np.searchsorted(places, places + WINDOW - 1)
    count = np.searchsorted(places, places + LEAST_WORDS - SEED_WORDS, "right") - low
    one = np.repeat(np.arange(len(places)), count)
    two = np.arange(len(one)) - np.repeat(np.cumsum(count) - count - low, count)
    apart = places[two] - places[one]
    new = (leads[one] != leads[two]) | (marks[two] - marks[one] != apart)
    one, two, apart = one[new], two[new], apart[new]
    return mix(mix(found[one] + apart.astype("u8")) + found[two]), places[one], apart


def chains(matches: Sequence[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Part matches (places in a and b) into chains that rise in both texts, best first.

    A match earns its words; every word skipped before it, in either text, costs
    ``GAP_COST``. A match whose best chain would cost more than it brings
    starts a new one.
    """
    ordered = sorted(set(matches))
    rank = {y: i + 1 for i, y in enumerate(sorted({y for _, y in ordered}))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(ordered), [-1] * len(ordered)
    at = 0
    while at < len(ordered):
        end = at
        while end < len(ordered) and ordered[end][0] == ordered[at][0]:
            x, y = ordered[end]
            best, node = (-1e18, -1), rank[y] - 1
            while node:
                best = max(best, tree[node])
                node &= node - 1
            gain = best[0] - GAP_COST * (x + y)
            score[end] = SEED_WORDS + max(gain, 0)
            before[end] = best[1] if gain > 0 else -1
            end += 1
        for i in range(at, end):
            entry, node = (score[i] + GAP_COST * sum(ordered[i]), i), rank[ordered[i][1]]
            while node < len(tree):
                tree[node] = max(tree[node], entry)
                node += node & -node
        at = end
    used, out = [False] * len(ordered), []
    for i in sorted(range(len(ordered)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(ordered[i])
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def common_words(a: Sequence[int], b: Sequence[int]) -> int:
    """Length of the longest common subsequence, one bit of a number per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    rest = full
    for word in b:
        same = rest & places.get(word, 0)
        rest = (rest + same | rest - same) & full
    return len(a) - rest.bit_count()


def align(a: np.ndarray, b: np.ndarray, chain: Sequence[tuple[int, int]]) -> tuple[int, int, int, int, float]:
    """Bounds of a chain's passage in both texts, widened while words agree, and the share of equal words.

    The texts are compared only between one match of the chain and the next.
    """
    (x, y), (u, v) = chain[0], chain[-1]
    start, end = _widen(a, b, x, y, -1), _widen(a, b, u + SEED_WORDS, v + SEED_WORDS, 1)
    equal = start + end + SEED_WORDS
    for (x0, y0), (x1, y1) in zip(chain, chain[1:]):
        step, other = x1 - x0, y1 - y0
        if step == other and (a[x0:x1] == b[y0:y1]).all():
            equal += step
        else:
            equal += common_words(a[x0:x1].tolist(), b[y0:y1].tolist())
    x, y, u, v = x - start, y - start, u + SEED_WORDS + end, v + SEED_WORDS + end
    return x, u, y, v, equal / max(u - x, v - y)


def _widen(a: np.ndarray, b: np.ndarray, x: int, y: int, step: int) -> int:
    """By how many words a bound moves outwards to where equal words most outweigh unequal ones.

    It looks ahead in growing stretches and stops after a bad one.
    """
    room = min(x, y) if step < 0 else min(len(a) - x, len(b) - y)
    size = min(room, 64)
    while size:
        one, two = (a[x - size:x][::-1], b[y - size:y][::-1]) if step < 0 else (a[x:x + size], b[y:y + size])
        total = np.cumsum(np.where(one == two, 1, -3))
        bad = np.flatnonzero(np.maximum.accumulate(np.maximum(total, 0)) - total > 12)
        if len(bad) or size == room:
            total = total[:bad[0]] if len(bad) else total
            return int(total.argmax()) + 1 if len(total) and total.max() > 0 else 0
        size = min(room, 4 * size)
    return 0


def _seeded(documents: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                hashes, first = word_hashes(data, offsets)
                found = [seeds(hashes[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[row:stop], pa.array(np.diff(first)),
                     pa.array([s.view("i8") for s, _ in found], pa.list_(pa.int64())),
                     pa.array([p.astype("i4") for _, p in found], pa.list_(pa.int32()))],
                    ["doc_id", "n_words", "seeds", "places"])

    return documents.mapInArrow(find, "doc_id long, n_words long, seeds array<long>, places array<int>")


def _paired(shared: DataFrame) -> DataFrame:
    """Seed pairs of each document from its shared seeds (doc_id, place, seed, a, x)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, held in zip(batch.column("doc_id").to_pylist(), batch.column("held")):
                places, found, leads, marks = (held.values.field(c).to_numpy() for c in ("place", "seed", "a", "x"))
                keys, first, apart = seed_pairs(found.view("u8"), places.astype("i8"), leads, marks.astype("i8"))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view("i8")), pa.array(np.full(len(keys), doc_id, "i8")),
                                                  pa.array(first.astype("i4")), pa.array(apart.astype("i4"))],
                                                 ["key", "doc_id", "place", "apart"])

    held = shared.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "seed", "a", "x"))).alias("held"))
    return held.mapInArrow(find, "key long, doc_id long, place int, apart int")


def likely_runs(n_words: int, places: np.ndarray, shared: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where runs of ``LEAST_WORDS`` words begin that hold a wanted seed and may stand in another document.

    ``places``, ``shared`` and ``wanted`` are places of seeds. A run that stands
    elsewhere too shares a seed in each stretch of ``WINDOW``, and all seeds in
    its middle; others near its ends depend on the words outside of it.
    """
    runs = max(0, n_words - LEAST_WORDS + 1)

    def holding(some: np.ndarray, low: int) -> np.ndarray:
        """Whether one of some seeds stands in the stretch from ``low`` words on."""
        edges = np.zeros(runs + 1, "i8")
        np.add.at(edges, np.clip(some - low - WINDOW + 1, 0, runs), 1)
        np.add.at(edges, np.clip(some - low + 1, 0, runs), -1)
        return np.cumsum(edges[:-1]) > 0

    stretches = (0, WINDOW - 1, LEAST_WORDS - SEED_WORDS - WINDOW + 1)
    found = ~holding(np.setdiff1d(places, shared), stretches[1])
    for low in stretches:
        found &= holding(shared, low)
    return np.flatnonzero(found & np.logical_or.reduce([holding(wanted, low) for low in stretches]))


def _likely_runs(rows: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [likely_runs(n, *(p.values.to_numpy().astype("i8") for p in places)) for n, *places in zip(
                batch.column("n_words").to_pylist(), *(batch.column(c) for c in ("places", "shared", "wanted")))]
            made = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([r.astype("i4") for r in runs], pa.list_(pa.int32()))], ["doc_id", "runs"])
            yield made.filter(pa.array([len(r) > 0 for r in runs], pa.bool_()))

    return rows.select("doc_id", "n_words", "places", "shared", "wanted").mapInArrow(find, "doc_id long, runs array<int>")


def _hashed_runs(rows: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, runs, codes in zip(*(batch.column(c) for c in ("doc_id", "runs", "codes"))):
                at = runs.values.to_numpy()
                words = np.frombuffer(codes.as_py(), "<u2")[at[0]:at[-1] + LEAST_WORDS]
                keys = shingle_hashes(mix(words.astype("u8")), LEAST_WORDS)[at - at[0]]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view("i8")), pa.array(np.full(len(at), doc_id.as_py(), "i8")),
                                                  pa.array(at)], ["run", "doc_id", "place"])

    return rows.select("doc_id", "runs", "codes").mapInArrow(find, "run long, doc_id long, place int")


def _first_holders(placed: DataFrame, key: str) -> DataFrame:
    """For each key that several documents hold: the first of them (a) and the first place there (x).

    Stored, so that a join with the key of very many documents can be split over tasks.
    """
    return materialize(placed.groupBy(key).agg(F.min(F.struct("doc_id", "place")).alias("lead"), F.max("doc_id").alias("last"))
            .filter("lead.doc_id < last").select(key, F.col("lead.doc_id").alias("a"), F.col("lead.place").alias("x")), f"first-{key}")


def _aligned(pairs: DataFrame) -> DataFrame:
    names = ["partner_id", "doc_id", "partner_start", "partner_end", "start", "end", "similarity"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                a, b = (np.frombuffer(row[c], "<u2") for c in ("codes_a", "codes_b"))
                done: list[tuple[int, int]] = []
                for chain in chains([(m["x"], m["y"]) for m in row["matches"]]):
                    middle = chain[0][1]
                    if any(s <= middle < e for s, e in done):
                        continue
                    x, u, y, v, share = align(a, b, chain)
                    if min(u - x, v - y) >= LEAST_WORDS and share >= SIMILARITY:
                        done.append((y, v))
                        rows.append((row["a"], row["b"], x, u, y, v, share))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.float64() if i == 6 else pa.int64()) for i in range(7)], names)

    return pairs.mapInArrow(find, "partner_id long, doc_id long, partner_start long, partner_end long, "
                                  "start long, `end` long, similarity double")


def _passages_of_the_rest(texts: DataFrame, seeded: DataFrame, shared: DataFrame, found: DataFrame) -> DataFrame:
    """Passages around the shared seeds that no passage found so far holds.

    All their seeds may lead to documents that hold only parts of the passage.
    So whole runs of ``LEAST_WORDS`` words are matched here, but only those that
    hold such a seed and whose other seeds are shared as well.
    """
    spans = found.select("doc_id", "start", F.col("end").alias("stop"))
    inside = (shared["doc_id"] == spans["doc_id"]) & (shared["place"] >= spans["start"]) & (shared["place"] < spans["stop"])
    left = materialize(shared.filter("a <> doc_id").join(spans, inside, "left_anti").select("seed").distinct(), "seeds-left")
    held = shared.join(left.withColumn("left", F.lit(True)), "seed", "left").groupBy("doc_id").agg(
        F.collect_list("place").alias("shared"), F.collect_list(F.when(F.col("left"), F.col("place"))).alias("wanted"))
    rows = materialize(_likely_runs(held.filter(F.size("wanted") > 0).join(seeded.drop("seeds"), "doc_id")), "likely-runs")
    runs = materialize(_hashed_runs(rows.join(codes_of(texts, rows), "doc_id")), "passage-runs")
    # A run counts as matches close enough to each other to be chained.
    steps = range(0, LEAST_WORDS - SEED_WORDS + 1, 15)
    pairs = materialize(
        runs.join(_first_holders(runs, "run"), "run").filter("a <> doc_id")
        .select("a", F.col("doc_id").alias("b"), F.explode(F.array(*[
            F.struct((F.col("x") + i).alias("x"), (F.col("place") + i).alias("y")) for i in steps])).alias("match"))
        .groupBy("a", "b").agg(F.collect_set("match").alias("matches")), "run-matches")
    return _aligned(with_codes(pairs, codes_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one.

    One row per passage: doc_id, start and end, in words; partner_id with
    partner_start and partner_end, where the passage stands in the document of
    least doc_id that it was traced to; and similarity, the share of equal
    words (0.8 or more). A copy of a whole text is one passage of the first
    document with that text. Documents without such passages, null and
    short texts have no row. Repeated rows of one doc_id count once. Other
    columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    copies = materialize(texts.select("doc_id", text_key(F.col("text")).alias("digest")).distinct(), "digests")
    firsts = materialize(copies.groupBy("digest").agg(F.min("doc_id").alias("first")), "first-copies")
    seeded = materialize(_seeded(texts).join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
                         .dropDuplicates(["doc_id"]), "seeds")
    placed = seeded.select("doc_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        F.col("s.seeds").alias("seed"), "doc_id", F.col("s.places").alias("place"))
    shared = materialize(placed.join(_first_holders(placed, "seed"), "seed"), "shared-seeds")
    paired = materialize(_paired(shared), "seed-pairs")
    both = (paired.join(_first_holders(paired, "key"), "key")
            .select("a", "doc_id", F.explode(F.array(F.struct("x", F.col("place").alias("y")), F.struct(
                (F.col("x") + F.col("apart")).alias("x"), (F.col("place") + F.col("apart")).alias("y")))).alias("match")))
    pairs = materialize(shared.select("a", "doc_id", F.struct("x", F.col("place").alias("y")).alias("match"))
                        .unionByName(both).filter("a <> doc_id")
                        .groupBy("a", F.col("doc_id").alias("b")).agg(F.collect_set("match").alias("matches"))
                        .filter(F.size("matches") > 1), "seed-matches")
    codes = codes_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    found = materialize(_aligned(with_codes(pairs, codes)), "passages")
    found = found.unionByName(_passages_of_the_rest(texts, seeded, shared, found))
    whole = (copies.join(firsts, "digest").filter("doc_id <> first")
             .join(seeded.select(F.col("doc_id").alias("first"), "n_words"), "first")
             .filter(F.col("n_words") >= LEAST_WORDS)
             .select(F.col("first").alias("partner_id"), "doc_id", F.lit(0).cast("long").alias("partner_start"),
                     F.col("n_words").alias("partner_end"), F.lit(0).cast("long").alias("start"),
                     F.col("n_words").alias("end"), F.lit(1.0).alias("similarity")))
    return found.unionByName(whole).select(
        "doc_id", "start", "end", "partner_id", "partner_start", "partner_end", "similarity")
