"""Vector search against exact cosines."""

import numpy as np

from railboard.llm.vector_search import centroids_for, codebook, nearest_cells, nearest_neighbours, share_to_visit, unit_rows

SCHEMA = "vec_id long, embedding array<float>"


def exact(rows, query, k):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    q = x[ids == query][0]
    score = (x * q).sum(1) / np.sqrt((x * x).sum(1) * (q * q).sum())
    order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:k]
    return ids[order].tolist()


def test_cells_come_by_rising_distance():
    rng = np.random.default_rng(0)
    first, second, counts = rng.random(7), rng.random(5), rng.integers(0, 3, 35).tolist()
    found = nearest_cells(first, second, counts, 10**9)
    total = (first[:, None] + second).ravel()
    assert found == [c for c in np.argsort(total) if counts[c]]


def test_recall_on_random_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(3000)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), at_least=10).collect()
    hits = sum(r.vec_id in exact(rows, r.query_id, 5) for r in found)
    assert len(found) == 300 and hits >= 0.9 * 300


def test_ties_odd_vectors_and_repeated_rows(spark):
    same = [1.0, 2.0, 0.0, 0.0]
    rows = [(i, same) for i in range(20)] + [(0, same), (30, [0.0, 0.0, 1.0, 0.0])]
    rows += [(40, None), (41, [0.0] * 4), (42, [1.0, None, 0.0, 0.0]), (43, [float("nan")] * 4), (44, [float("inf"), 0.0, 0.0, 0.0]), (None, same), (45, [1.0])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(vectors, vectors.filter("vec_id in (0, 3, 19, 41)")).collect()
    by_query = {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 3, 19, 41)}
    assert by_query == {0: [1, 2, 3, 4, 5], 3: [0, 1, 2, 4, 5], 19: [0, 1, 2, 3, 4], 41: []}
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def clustered(n):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(n // 25, 16))
    return unit_rows(centres[rng.integers(0, len(centres), n)] + 0.15 * rng.normal(size=(n, 16)))


def test_larger_tables_have_more_cells_and_need_a_smaller_share():
    assert [centroids_for(n) for n in (0, 10**4, 10**6, 10**8)] == [32, 32, 63, 200]
    shares = []
    for n in (500, 5000):
        x = clustered(n)
        books = [codebook(part, centroids_for(n * 200)) for part in (x[:, :8], x[:, 8:])]
        shares.append(share_to_visit(x, tuple(books), 5))
    assert shares[1] < shares[0] / 2


def test_recall_with_the_measured_share(spark):
    rows = [(i, v) for i, v in enumerate(clustered(6000).tolist())]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), at_least=1).collect()
    assert sum(r.vec_id in exact(rows, r.query_id, 5) for r in found) >= 0.9 * 600
