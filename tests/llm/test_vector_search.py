"""Vector search compared with all inner products."""

import numpy as np

from mrrlake.llm.vector_search import COLLISIONS, FIRST_RADIUS, GROWTH, ProjectionIndex, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label string"


def test_recall_and_odd_vectors(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((900, 16)).astype("f4") * random.uniform(0.5, 2, (900, 1)).astype("f4")
    vectors[100:140] = vectors[99]
    odd = [(2000, None, ""), (2001, [0.0] * 16, ""), (2002, [float("nan")] * 16, ""), (2003, [None] * 16, ""),
           (2004, [1.0, 2.0], ""), (0, vectors[0].tolist(), "")]
    table = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)] + odd, SCHEMA)
    found = nearest_vectors(table, table.filter("vec_id % 20 = 0"), k=5, vectors_per_block=400)
    exact = vectors.astype("f8") @ vectors.astype("f8").T
    hits = total = 0
    answers = {}
    for row in found.orderBy("query_id", "rank").collect():
        answers.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert set(answers) == set(range(0, 900, 20))
    for query, near in answers.items():
        best = sorted((i for i in range(900) if i != query), key=lambda i: (-exact[query, i], i))[:5]
        hits, total = hits + len({v for v, _ in near} & set(best)), total + 5
        assert all(abs(score - exact[query, v]) < 1e-9 for v, score in near)
    assert hits / total >= 0.9
    assert [v for v, _ in answers[120]] == [99, 100, 101, 102, 103]
    assert nearest_vectors(table.limit(0), table, 5).isEmpty()


def widened_step_by_step(index, own, query, k):
    """Ids of the k best at the first radius, from the least on, that holds k vectors of enough collisions."""
    length = np.linalg.norm(query)
    exact = np.einsum("ij,j->i", index.vectors, query)
    values = np.take_along_axis(index.sorted, index.places.astype("i8"), axis=1)
    centre = np.append(query / length, 0) @ index.directions
    radius, enough = FIRST_RADIUS, index.ids == own
    while radius < 2 * GROWTH and enough.sum() <= k:
        hits = ((values >= centre[:, None] - radius) & (values < centre[:, None] + radius)).sum(axis=0)
        near = 2 - 2 * exact / (index.longest * length) <= radius * radius
        enough = (hits >= COLLISIONS * len(values)) & near | (index.ids == own)
        radius *= GROWTH
    rows = np.flatnonzero((enough if enough.sum() > k else True) & (index.ids != own))
    return index.ids[rows[np.lexsort((index.ids[rows], -exact[rows]))]][:k].tolist()


def test_answers_do_not_depend_on_the_queries_before():
    """Close copies end a search at once and lone vectors late; each answer is that of widening step by step."""
    random = np.random.default_rng(11)
    lone, centre = random.standard_normal((300, 12)), random.standard_normal(12)
    vectors = np.concatenate([lone, centre + 0.02 * random.standard_normal((60, 12)), np.tile(centre, (30, 1))])
    ids = random.permutation(len(vectors)) * 3
    for size in (len(vectors), 12, 3):
        index = ProjectionIndex(ids[-size:], vectors[-size:], np.linalg.norm(vectors, axis=1).max())
        asked = random.permutation(len(vectors))[:80]
        found = [near.tolist() for near, _ in index.search(ids[asked], vectors[asked], 10)]
        assert found == [widened_step_by_step(index, ids[i], vectors[i], 10) for i in asked]
