import numpy as np

from harvestframe.llm import neighbours


def test_probe_order_starts_at_home_and_never_crosses_both_sides():
    order = neighbours.probe_order(4, 40)
    assert not order[0].any() and order[1].tolist() == [True] + [False] * 7
    assert not (order & order[:, ::-1]).any()
    assert len({tuple(x) for x in order}) == 40


def table(spark, ids, vectors):
    rows = [(int(i), v if v is None else [None if x is None else float(x) for x in v], "x")
            for i, v in zip(ids, vectors, strict=True)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 900)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(2500, 16)) * draw.uniform(0.5, 1.5, (2500, 1))
    vectors[100:400] = vectors[100]
    vectors = vectors.astype(np.float32).astype(float)
    ids = np.arange(2500)
    out = neighbours.nearest(table(spark, ids, vectors), every=20).toPandas()
    assert out.groupby("query_id").size().tolist() == [20] * 125
    hits = 0
    for query, own in out.groupby("query_id"):
        own = own.sort_values("rank")
        scores = vectors @ vectors[query]
        assert np.allclose(own["score"], scores[own["vec_id"]], rtol=1e-12)
        assert own["rank"].tolist() == list(range(1, 21)) and query not in set(own["vec_id"])
        assert own.sort_values(["score", "vec_id"], ascending=[False, True]).equals(own)
        scores[query] = -np.inf
        hits += (own["score"] >= np.sort(scores)[-20] - 1e-12).sum()
    assert hits >= 0.9 * 125 * 20


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    ids = [0, 1, 2, 3, 4, 5, 6, 7, 7, 20]
    vectors = [[1, 0], [0, 1], None, [0, 0], [nan, 1], [inf, 1], [None, 1], [2, 1], [2, 1], []]
    out = neighbours.nearest(table(spark, ids, vectors), every=20).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in sorted(out, key=lambda r: r.rank)] == [
        (0, 1, 7, 2.0), (0, 2, 1, 0.0)]
    assert neighbours.nearest(table(spark, [], []), every=20).count() == 0
