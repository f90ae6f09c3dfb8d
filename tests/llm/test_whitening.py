import numpy as np

from harvestframe.llm.whitening import whiten


def table(spark, rows):
    full = [(i, v, "x") for i, v in rows]
    return spark.createDataFrame(full, "vec_id long, embedding array<double>, whitened string")


def test_matches_the_covariance_of_centred_vectors(spark):
    draw = np.random.default_rng(3)
    mixed = draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) + 10**6
    out = whiten(table(spark, [(i, v.tolist()) for i, v in enumerate(mixed)]).repartition(5),
                 steps=8, components=4).toPandas()
    x = np.floor(mixed * 8)
    centred = x - x.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 400)
    variances, axes = variances[::-1][:4], axes[:, ::-1][:, :4]
    found = out.pivot(index="vec_id", columns="component", values="whitened")
    assert found.shape == (400, 4) and list(found.columns) == [1, 2, 3, 4]
    expected = centred @ axes / np.sqrt(variances)
    sign = np.sign((found.to_numpy() * expected).sum(0))
    np.testing.assert_allclose(found.to_numpy() * sign, expected, atol=1e-8)
    np.testing.assert_allclose(out.groupby("component").explained.first(),
                               variances / centred.var(0).sum(), rtol=1e-9)
    exact = [int(sum((400 * int(a) - int(s))**2 for a, s in zip(row, x.sum(0), strict=True)))
             for row in x]
    assert out.drop_duplicates("vec_id").set_index("vec_id").deviation.sort_index().tolist() == exact
    assert out.identity_error.nunique() == 1 and out.identity_error[0] < 1e-9


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, -1.0]), (2, [0.5, 7.0]), (3, None), (4, []),
            (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [1e300, 0.0]),
            (9, [4.0] * 3), (11, [1e10, 0.0, 1.0]), (12, [0.0, 1.0, 2.0]), (13, [9.0])]
    out = whiten(table(spark, rows), steps=2).toPandas()
    two = out[out.n == 4]
    assert sorted(two.vec_id.fillna(-1)) == [-1, -1, 1, 1, 1, 1, 2, 2]
    assert out.identity_error.max() < 1e-9
    assert set(out[out.n == 4].component) == {1, 2}
    assert set(out.vec_id.dropna()) == {1, 2, 9, 11, 12}
    assert whiten(table(spark, []), steps=2).count() == 0
