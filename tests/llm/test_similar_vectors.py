import numpy as np
import pytest

from clinark.llm import similar_vectors as sv

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows):
    good = lambda v: v is not None and None not in v and np.isfinite(v).all() and np.any(v)
    links = {i: 0 for i, _, _ in rows}
    group = {i: i for i in links}
    for a, x, k in rows:
        for b, y, m in rows:
            if a < b and k == m and k is not None and good(x) and good(y) and len(x) == len(y):
                x_, y_ = np.float32(x).astype(float), np.float32(y).astype(float)
                if x_ @ y_ / np.linalg.norm(x_) / np.linalg.norm(y_) >= 0.98:
                    links[a] += 1
                    links[b] += 1
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
    return {i: (links[i], group[i], group[i] == i) for i in links}


@pytest.mark.parametrize("tile_rows, size", [(1500, 6), (7, 6), (40, 45)])
def test_equals_all_pairs(spark, monkeypatch, tile_rows, size):
    monkeypatch.setattr(sv, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, size))
    rows = [(i, (centres[i % 12] * rng.uniform(0.1, 5) + rng.normal(size=size) * rng.choice([0, 0.1, 0.25])).tolist(), int(rng.integers(2)))
            for i in range(150)]
    rows += [(200, None, 1), (201, [0.0] * 6, 1), (202, [1.0, None, 2.0, 0.0, 0.0, 0.0], 1), (203, [float("nan")] + [1.0] * 5, 1), (204, [], 1),
             (205, [1.0, 2.0], 1), (206, [1.0, 2.0], 1), (207, [1.0, 2.0], None), (208, [float("inf")] * 6, 1), (209, [0.0, 1.0], 1), (210, [-0.0, 1.0], 1)]
    got = {r[0]: tuple(r[1:]) for r in sv.similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got == brute(rows)


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0], 1), (3, [1.0, 2.0], 1)], SCHEMA)
    assert sorted(map(tuple, sv.similar_vectors(df).collect()), key=str) == [(3, 1, 3, True), (None, 1, 3, False)]
    assert sv.similar_vectors(df.limit(0)).count() == 0
