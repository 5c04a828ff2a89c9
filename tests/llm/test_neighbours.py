"""Nearest neighbours against brute force, on vectors made up for the tests."""

import numpy as np

from gridsite.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, id string"


def brute_force(vectors, queries, k=5):
    found = {}
    for i in queries:
        v = np.array(vectors[i], np.float64)
        scores = []
        for j, w in vectors.items():
            w = np.array(w, np.float64)
            if j != i and len(w) == len(v):
                scores.append((-float(v @ w / np.sqrt((v @ v) * (w @ w))), j))
        found[i] = sorted((round(s, 12), j) for s, j in scores)[:k]
    return found


def collected(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((round(-r.score, 12), r.vec_id))
    return found


def test_small_tables_and_odd_vectors(spark):
    draw = np.random.default_rng(1)
    whole = {i: draw.integers(-9, 9, 6).astype(float).tolist() for i in range(60)}
    whole |= {i: whole[3] for i in range(60, 90)} | {90: [1.0, 2.0], 91: [2.0, 1.0]}
    odd = [(100, None), (101, []), (102, [0.0] * 6), (103, [1.0, None] * 3), (104, [float("nan")] * 6), (None, whole[3])]
    odd += [(105, [float("inf")] + [1.0] * 5), (5, whole[5])]
    df = spark.createDataFrame([(i, v, "x") for i, v in [*whole.items(), *odd]], SCHEMA)
    whole = {i: np.float32(v).tolist() for i, v in whole.items()}
    found = collected(nearest_neighbours(df, df.where("vec_id % 5 = 0 OR vec_id > 90 OR vec_id = 3")))
    assert found == brute_force(whole, [i for i in whole if i % 5 == 0 or i > 90 or i == 3])
    assert nearest_neighbours(df.limit(0), df).count() == 0


def test_recall_without_and_with_clusters(spark):
    draw = np.random.default_rng(2)
    points = draw.standard_normal((9000, 32)).astype(np.float32)
    points[6000:] = points[draw.integers(0, 9, 3000)] + 0.1 * points[6000:]
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(points)], SCHEMA)
    queries = range(0, 9000, 50)
    found = collected(nearest_neighbours(df, df.where("vec_id % 50 = 0")))
    unit = points.astype(np.float64) / np.linalg.norm(points.astype(np.float64), axis=1, keepdims=True)
    near = unit[list(queries)] @ unit.T
    near[np.arange(len(near)), list(queries)] = -2
    true = {q: set(np.argsort(-row)[:5].tolist()) for q, row in zip(queries, near)}
    assert np.mean([len(true[q] & {j for _, j in found[q]}) / 5 for q in queries]) >= 0.9
